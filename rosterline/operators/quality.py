"""Checks that Parquet cannot enforce: declared constraints, unique keys, merge
invariants, and the state of the staging queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterline.functions import jsontext, keys, text
from rosterline.sources.schemas import (JSON_COLUMNS, NOT_NULL_COLUMNS, RUN_STATUSES, SCHEMAS,
                                        UNIQUE_KEYS, UUID_COLUMNS)

# Scores a merge run writes.
SCORE_VALUES = [0, 60, 80, 90, 100]


def constraint_rules(table: str, df: DataFrame) -> list[Column]:
    """One ``when(broken, rule)`` per declared rule of ``table``."""
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL_COLUMNS[table]]
    if "confidence_score" in df.columns:
        score = F.col("confidence_score")
        rules.append(F.when((score < 0) | (score > 100), F.lit("score_range")))
    string_cols = {f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)}
    rules += [F.when(F.col(c).isNotNull() & ~keys.is_uuid(F.col(c)), F.lit(f"uuid:{c}"))
              for c in UUID_COLUMNS[table] if c in string_cols]
    rules += [F.when(F.col(c).isNotNull() & ~jsontext.is_valid(F.col(c)), F.lit(f"json:{c}"))
              for c in JSON_COLUMNS[table]]
    if "status" in df.columns:
        rules.append(F.when(F.col("status").isNotNull() & ~F.col("status").isin(*RUN_STATUSES), F.lit("status")))
    return rules


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, row, broken rule); the row key is the row's first column."""
    out = None
    for table, df in tables.items():
        broken = F.array_compact(F.array(*constraint_rules(table, df)))
        part = (df.select(F.lit(table).alias("table_name"), F.col(df.columns[0]).cast("string").alias("row_key"),
                          F.explode(broken).alias("rule")))
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of declared primary and unique keys that occur more than once. UUIDs
    compare case-insensitively; values containing NULL are exempt."""
    out = None
    for table, df in tables.items():
        uuid_cols = set(UUID_COLUMNS[table])
        for key in UNIQUE_KEYS[table]:
            values = [F.lower(F.col(c)) if c in uuid_cols else F.col(c).cast("string") for c in key]
            complete = F.lit(True)
            for v in values:
                complete = complete & v.isNotNull()
            part = (df.select(F.concat_ws("|", *values).alias("key_value"), complete.alias("ok"))
                    .filter("ok").groupBy("key_value").agg(F.count(F.lit(1)).alias("occurrences"))
                    .filter(F.col("occurrences") > 1)
                    .select(F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
                            "key_value", "occurrences"))
            out = part if out is None else out.unionByName(part)
    return out


def golden_invariants(golden: DataFrame) -> DataFrame:
    """Golden records breaking the merge's invariants: score values, review flag, array
    form (sorted, distinct, no NULL or blank item) and time order. A NULL in a checked
    column breaks that rule."""
    score = F.col("confidence_score")

    def array_ok(c):
        return F.col(c).isNotNull() & (F.col(c) == text.clean_items(F.col(c)))

    rules = F.array(
        F.when(score.isNull() | ~score.isin(*SCORE_VALUES), F.lit("score_value")),
        F.when(score.isNull() | F.col("needs_review").isNull() | (F.col("needs_review") != (score <= 60)),
               F.lit("review_flag")),
        F.when(~(array_ok("emails") & array_ok("phone_numbers")), F.lit("array_form")),
        F.when(F.col("created_at").isNull() | F.col("last_updated").isNull()
               | (F.col("last_updated") < F.col("created_at")), F.lit("time_order")),
    )
    return (golden.select("agent_id", F.explode(F.array_compact(rules)).alias("rule"))
            .distinct())


def member_status() -> Column:
    """'done', 'pending' or 'ineligible' for a staging row."""
    return (F.when(F.col("processed") == F.lit(True), "done")
            .when((F.col("processed") == F.lit(False)) & F.col("team_id").isNotNull()
                  & F.col("member_name").isNotNull(), "pending")
            .otherwise("ineligible"))


def processed_status(staged: DataFrame) -> DataFrame:
    """Row count of the staging table per queue status."""
    return staged.groupBy(member_status().alias("status")).agg(F.count(F.lit(1)).alias("members"))


def stuck_members(staged: DataFrame) -> DataFrame:
    """Staged members no merge run will ever process, with the first reason that applies."""
    reason = (F.when(F.col("processed").isNull(), "null_flag")
              .when(F.col("processed") == F.lit(True), None)
              .when(F.col("team_id").isNull(), "no_team")
              .when(F.col("member_name").isNull(), "no_name"))
    return (staged.select("id", "research_uuid", "team_id", "member_name", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


# ---- reference SQL (DuckDB), for checking the queries above with another engine ------

_UUID_RE = "'^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'"


def _violations_sql() -> str:
    parts = []
    for table, schema in SCHEMAS.items():
        key = schema.fieldNames()[0]
        rules = [(f"{c} IS NULL", f"not_null:{c}") for c in NOT_NULL_COLUMNS[table]]
        if "confidence_score" in schema.fieldNames():
            rules.append(("confidence_score < 0 OR confidence_score > 100", "score_range"))
        strings = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
        rules += [(f"{c} IS NOT NULL AND NOT regexp_matches({c}, {_UUID_RE})", f"uuid:{c}")
                  for c in UUID_COLUMNS[table] if c in strings]
        rules += [(f"{c} IS NOT NULL AND TRY_CAST({c} AS JSON) IS NULL", f"json:{c}") for c in JSON_COLUMNS[table]]
        if "status" in schema.fieldNames():
            rules.append(("status IS NOT NULL AND status NOT IN ('running', 'completed', 'failed')", "status"))
        for cond, rule in rules:
            parts.append(f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS row_key, '{rule}' AS rule "
                         f"FROM {table} WHERE {cond}")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _violations_sql()


def _duplicates_sql() -> str:
    parts = []
    for table, key_sets in UNIQUE_KEYS.items():
        for key in key_sets:
            vals = [f"lower({c})" if c in UUID_COLUMNS[table] else f"CAST({c} AS VARCHAR)" for c in key]
            nonnull = " AND ".join(f"{c} IS NOT NULL" for c in key)
            parts.append(f"SELECT '{table}' AS table_name, '{','.join(key)}' AS key_columns, "
                         f"concat_ws('|', {', '.join(vals)}) AS key_value, count(*) AS occurrences "
                         f"FROM {table} WHERE {nonnull} GROUP BY 3 HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


DUPLICATE_KEYS_SQL = _duplicates_sql()

_ARRAY_OK = ("({c} IS NOT NULL AND {c} = list_sort(list_distinct(list_filter({c}, "
             "lambda x: x IS NOT NULL AND trim(x, ' ') <> ''))) AND len({c}) = len(list_filter({c}, lambda x: true)))")

GOLDEN_INVARIANTS_SQL = f"""SELECT DISTINCT agent_id, rule FROM (
  SELECT agent_id, 'score_value' AS rule FROM new_unified_agents
   WHERE confidence_score IS NULL OR confidence_score NOT IN (0, 60, 80, 90, 100)
  UNION ALL SELECT agent_id, 'review_flag' FROM new_unified_agents
   WHERE confidence_score IS NULL OR needs_review IS NULL OR needs_review <> (confidence_score <= 60)
  UNION ALL SELECT agent_id, 'array_form' FROM new_unified_agents
   WHERE NOT ({_ARRAY_OK.format(c='emails')} AND {_ARRAY_OK.format(c='phone_numbers')})
  UNION ALL SELECT agent_id, 'time_order' FROM new_unified_agents
   WHERE created_at IS NULL OR last_updated IS NULL OR last_updated < created_at) r"""

PROCESSED_STATUS_SQL = """SELECT status, count(*) AS members FROM (
  SELECT CASE WHEN processed THEN 'done'
              WHEN processed = false AND team_id IS NOT NULL AND member_name IS NOT NULL THEN 'pending'
              ELSE 'ineligible' END AS status FROM unified_company_member) s GROUP BY status"""

STUCK_MEMBERS_SQL = """SELECT id, research_uuid, team_id, member_name, reason FROM (
  SELECT *, CASE WHEN processed IS NULL THEN 'null_flag' WHEN processed THEN NULL
                 WHEN team_id IS NULL THEN 'no_team' WHEN member_name IS NULL THEN 'no_name' END AS reason
  FROM unified_company_member) s WHERE reason IS NOT NULL"""
