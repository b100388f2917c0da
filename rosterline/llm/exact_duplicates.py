"""Exact duplicates by a tree-merge of sorted digest runs.

Every partition sorts the digests of its texts into runs that hold each digest once, with the smallest
identifier and the number of rows. Runs then meet in rounds, as in a binomial exchange: a node is known by the
digits of its number, and in round i it hands each part of the digest range to the node that differs from
it in digit i only. The parts that arrive are merged, and of equal digests only the smallest identifier goes on.
After the last round every node holds one range of digests, complete.

A text that a third of all rows share is one entry of each run, so no node holds its rows. What the merge found
reaches the rows by a join on the digest; the few texts that are common enough to burden one task are
broadcast instead.

Defined cases: a null text counts as an empty one; a null id sorts before all others; of rows that repeat both id
and text, one stays; other columns don't matter and may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.keys import fold_ascii, id_key, join_groups, plain_id, settle

RUN_ROWS = 1 << 18      # rows of one run, and digests that a node holds on average
FAN = 16                # most nodes that one round connects

RUN = "node long, digests binary, ids binary, rows binary, counts binary"
FOUND = "digest binary, first_id long, first_row long, group_size long"


def text_digest(text_col: str) -> Column:
    """SHA-256 of a text in which A-Z are lower-cased."""
    return F.unhex(F.sha2(fold_ascii(F.coalesce(F.col(text_col), F.lit(""))).cast("binary"), 256))


def merge_runs(digests: np.ndarray, ids: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """One sorted run from the entries of several, one after another. A digest is four big-endian words;
    two entries are one only if all four agree. An identifier is an id, then a row number."""
    order = np.argsort(digests[:, 0], kind="stable")  # merges what is sorted already
    ranked = digests[order]
    close = ranked[1:, 0] == ranked[:-1, 0]
    if (ranked[1:][close] != ranked[:-1][close]).any():  # different digests that begin alike
        order = np.lexsort(digests.T[::-1])
        ranked = digests[order]
    new = np.append(True, (ranked[1:] != ranked[:-1]).any(1))
    first = np.flatnonzero(new)
    ids, rows = ids[order], rows[order]
    least = np.minimum.reduceat(ids, first)
    rows = np.where(ids == least[np.cumsum(new) - 1], rows, np.iinfo(np.int64).max)
    return ranked[first], least, np.minimum.reduceat(rows, first), np.add.reduceat(counts[order], first)


class Exchange:
    """Which node a digest goes to in each round."""

    def __init__(self, nodes: int):
        self.rounds = max(1, ceil(log(nodes, FAN)))
        self.fan = ceil(nodes ** (1 / self.rounds))
        self.nodes = self.fan ** self.rounds

    def hand_on(self, node: int, number: int, run: tuple[np.ndarray, ...]) -> list[dict]:
        """The parts of a run, each with the node that takes it in a round."""
        step = self.fan ** number
        home = ((run[0][:, 0] >> np.uint64(32)) * np.uint64(self.nodes) >> np.uint64(32)).astype(np.int64)
        digit = home // step % self.fan
        parts = []
        for d in np.unique(digit).tolist():
            digests, *rest = (column[digit == d] for column in run)
            parts.append({"node": node + (d - node // step % self.fan) * step, "digests": digests.astype(">u8").tobytes(),
                          **{name: column.tobytes() for name, column in zip(("ids", "rows", "counts"), rest)}})
        return parts


def _words(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, ">u8").reshape(-1, 4).astype(np.uint64)


def _first_runs(exchange: Exchange):
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, held = TaskContext.get().partitionId(), []

        def run() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            ids, rows = (table[c].to_numpy() for c in ("id", "row"))
            merged = merge_runs(_words(b"".join(table["digest"].to_pylist())), ids, rows, np.ones(len(ids), np.int64))
            return pa.RecordBatch.from_pylist(exchange.hand_on(node % exchange.nodes, 0, merged), _schema(RUN))

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= RUN_ROWS:
                yield run()
                node, held = node + 1, []
        if sum(map(len, held)):
            yield run()
    return sort


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(", "))])


def _merge_parts(parts: pa.Table) -> tuple[np.ndarray, ...]:
    joined = {c: b"".join(parts[c].to_pylist()) for c in ("digests", "ids", "rows", "counts")}
    return merge_runs(_words(joined.pop("digests")), *(np.frombuffer(data, np.int64) for data in joined.values()))


def _next_round(exchange: Exchange, number: int):
    def meet(parts: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(exchange.hand_on(parts["node"][0].as_py(), number, _merge_parts(parts)), _schema(RUN))
    return meet


def _last_round(parts: pa.Table) -> pa.Table:
    digests, *rest = _merge_parts(parts)
    data = pa.py_buffer(digests.astype(">u8").tobytes())
    digest = pa.Array.from_buffers(pa.binary(32), len(digests), [None, data]).cast(pa.binary())
    return pa.table([digest, *map(pa.array, rest)], _schema(FOUND))


def distinct_texts(rows: DataFrame) -> DataFrame:
    """``digest``, ``first_id``, ``first_row`` and ``group_size`` of each distinct ``digest`` among rows of ``id``, ``row``
    and ``digest``."""
    exchange = Exchange(max(8, rows.count() // RUN_ROWS))
    runs = rows.select("id", "row", "digest").mapInArrow(_first_runs(exchange), RUN)
    for number in range(1, exchange.rounds):
        runs = runs.groupBy("node").applyInArrow(_next_round(exchange, number), RUN)
    return runs.groupBy("node").applyInArrow(_last_round, FOUND)


def _ranked(column: Column, keep: str) -> Column:
    """Ids as they are, or in reversed order; applied twice it gives the id back."""
    if keep not in ("first", "last"):
        raise ValueError("keep is 'first' or 'last'")
    return F.bitwise_not(column) if keep == "last" else column


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "first") -> DataFrame:
    """One row for each row of ``docs``: ``id``, ``digest`` of its text, ``keep_id`` (the smallest id with that text, or
    the largest if ``keep`` is 'last'), ``group_size`` and whether this row is the one ``kept``."""
    rows = settle(docs.select(_ranked(id_key(id_col), keep).alias("id"), F.monotonically_increasing_id().alias("row"),
                              text_digest(text_col).alias("digest")))
    texts = settle(distinct_texts(rows))
    found = join_groups(rows, texts, ["digest"], "group_size")
    ids = {name: _ranked(F.col(name), keep) for name in ("id", "first_id")}
    return found.withColumns(ids).select(plain_id("id").alias("id"), "digest", plain_id("first_id").alias("keep_id"),
                                         "group_size", (F.col("row") == F.col("first_row")).alias("kept"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "first") -> DataFrame:
    """Of rows with equal texts, the one that ``exact_duplicates`` keeps, with all its columns."""
    stay = exact_duplicates(docs, id_col, text_col, keep).filter("kept").select(id_key("id").alias("id"), "digest")
    rows = docs.select(F.struct("*").alias("row"), id_key(id_col).alias("id"), text_digest(text_col).alias("digest"))
    return rows.join(stay, ["id", "digest"], "left_semi").dropDuplicates(["id", "digest"]).select("row.*")
