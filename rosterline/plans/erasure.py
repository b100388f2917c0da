"""Erasing people who asked for it, in a way that a stop can't undo."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rosterline.operators import erasure
from rosterline.plans import runs
from rosterline.sources.store import TableStore

ERASED = "_erased"


def erase(store: TableStore, requests: DataFrame) -> DataFrame:
    """Remove whoever holds an ``email`` of ``requests`` from the pages, the staging queue, the golden table and the
    master list. Returns every address erased so far, with how many people and rows held it when it was first asked for.

    The addresses are written down before anything is removed, and each call removes all that are written down. So a
    call after a stop finishes the work, even if the requests can no longer be told from the tables, and people who came
    back with a later delivery go too. Earlier snapshots and delivered files still hold them until they are deleted.
    """
    tables = {name: store.read(name) for name in (erasure.PAGES, *erasure.HOLDERS)}
    requests = erasure.requested(requests)
    if store.version(ERASED):
        requests = requests.join(store.read(ERASED), "email", "left_anti")
        store.append(ERASED, erasure.holdings(tables, requests))
    else:
        store.write(ERASED, erasure.holdings(tables, requests))
    erased = store.read(ERASED)
    store.write(runs.RAW, erasure.pages_without(tables[runs.RAW], erased))
    for name in erasure.HOLDERS:
        store.write(name, erasure.rows_without(tables[name], name, erased))
    return erased
