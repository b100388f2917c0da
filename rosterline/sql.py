"""Reference SQL of the queries whose result SQL can state, for checking them with an
independent engine (DuckDB) over the same tables registered as views under their
names. Each statement sits beside its query's code; this module collects them."""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    from rosterline.operators import agents, lookup, matching, merge, profile, quality, staging
    found: dict[str, str] = {}
    for module in (staging, matching, merge, quality, lookup, profile, agents):
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                found[attr[:-4].lower()] = value
    return found
