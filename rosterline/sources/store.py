"""Snapshot store for the pipeline's mutable tables.

Parquet has no UPDATE or MERGE, and Spark cannot overwrite a path it is reading. Each
write of a table therefore goes to a new numbered folder ``<root>/<table>/v<n>``; Spark's
file commit writes ``_SUCCESS`` last, so a folder without it is an unfinished write (a
stopped job) and is never read. The current state of a table is its newest finished
folder, or the table's initial source when nothing has been written yet.

Inserts that leave existing rows alone (stage one) append instead: the new folder
``v<n>-on-<m>`` holds only the new rows and means "version m plus these rows". A full
write starts a new chain, as does an append to a table that already took ``MAX_APPENDS`` of them.

Upserts rewrite only a part of a table. The first one writes ``v<n>-in-<count>``, which deals all
rows by the hash of their key into folders ``slice=<number>``. Later ones write ``v<n>-over-<m>``,
which holds the slices that the batch touches and means "version m with these slices replaced".
Rows whose keys the next batches hold can be set apart in a slice of their own (see ``SetApart``), so that
those upserts leave the rest of the table alone.

A merge run writes the golden table, then the members it settled, then the run log. Every write is
a whole new state computed from the previous one, and the merge is idempotent apart
from timestamps, so rerunning a stopped job reaches the state of a clean run.
"""

from __future__ import annotations

import re

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.sources.tables import read_table

MAX_APPENDS = 32

# A table is dealt into slices of about this size, so that their number grows with it.
SLICE_BYTES = 1 << 30
LEAST_SLICES = 8

# The slice of rows that later batches of a series still change. Rows that are final get the slices below it.
APART = -1

_VERSION = re.compile(r"^v(\d+)(?:-(on|over|in)-(\d+))?$")


def _slice(keys: list[str], count: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")


class TableStore:
    """Versioned Parquet snapshots of named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, sources: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sources = dict(sources or {})
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._fs = self._fs_of(self.root)

    def _versions(self, name: str) -> dict[int, tuple[bool, str | None, int | None, str]]:
        """Every numbered folder of ``name``: finished?, its kind (None: a plain snapshot), the
        number after the kind, its name."""
        folder = self._path_cls(f"{self.root}/{name}")
        if not self._fs.exists(folder):
            return {}
        found = {}
        for status in self._fs.listStatus(folder):
            match = _VERSION.match(status.getPath().getName())
            if status.isDirectory() and match:
                done = self._fs.exists(self._path_cls(status.getPath(), "_SUCCESS"))
                number = int(match.group(3)) if match.group(3) is not None else None
                found[int(match.group(1))] = (done, match.group(2), number, status.getPath().getName())
        return found

    def version(self, name: str) -> int:
        """Number of the newest finished snapshot of ``name``; 0 when there is none."""
        finished = [n for n, (done, *_) in self._versions(name).items() if done]
        return max(finished) if finished else 0

    def _chain(self, name: str) -> list[tuple[str | None, int | None, str]]:
        """Kind, number and path of the folders that the current state builds on, newest first."""
        versions = self._versions(name)
        current = self.version(name)
        chain = []
        while current:
            _, kind, number, folder = versions[current]
            chain.append((kind, number, f"{self.root}/{name}/{folder}"))
            if kind not in ("on", "over"):
                return chain
            current = number
        if name not in self.sources:
            raise KeyError(f"table {name!r} has neither a snapshot nor a source")
        return [*chain, (None, None, self.sources[name])]

    def _slices(self, chain) -> dict[int, str]:
        """The newest folder of each slice."""
        found = {}
        for kind, _, folder in chain:
            if kind in ("in", "over"):
                for status in self._fs.listStatus(self._path_cls(folder)):
                    label, _, number = status.getPath().getName().partition("=")
                    if label == "slice":
                        found.setdefault(int(number), f"{folder}/slice={number}")
        return found

    def paths(self, name: str) -> list[str]:
        """Folders that together hold the current state of ``name``: a full snapshot (or the
        initial source) or its slices, then the appends made on top, oldest first."""
        chain = self._chain(name)
        whole = [folder for kind, _, folder in reversed(chain) if kind not in ("in", "over")]
        return [*self._slices(chain).values(), *whole]

    def path(self, name: str) -> str:
        """Path of the current state of ``name`` when it is one folder."""
        found = self.paths(name)
        if len(found) != 1:
            raise ValueError(f"table {name!r} is held in {len(found)} folders")
        return found[0]

    def read(self, name: str) -> DataFrame:
        """The current state of ``name`` under its declared schema."""
        return read_table(self.spark, self.paths(name), name)

    def _next(self, name: str) -> int:
        existing = list(self._versions(name))
        return (max(existing) if existing else 0) + 1

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next full snapshot of ``name`` and return it, read back.

        The number is past every existing folder, finished or not, so a folder left by a
        stopped write is neither reused nor read.
        """
        target = f"{self.root}/{name}/v{self._next(name):06d}"
        df.write.mode("errorifexists").parquet(target)
        return read_table(self.spark, [target], name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` to ``name`` without rewriting it; returns the whole new state."""
        if len(self._chain(name)) > MAX_APPENDS:
            self.compact(name)
        target = f"{self.root}/{name}/v{self._next(name):06d}-on-{self.version(name):06d}"
        rows.write.mode("errorifexists").parquet(target)
        return self.read(name)

    def upsert(self, name: str, batch: DataFrame, keys: list[str],
               change: Callable[[DataFrame, DataFrame], DataFrame], apart: DataFrame | None = None) -> DataFrame:
        """Bring ``batch`` into ``name`` and return the whole new state.

        ``change(rows, batch)`` gets every row whose ``keys`` may be in the batch and returns
        what replaces them: the same rows, altered or not, and new ones with keys of the
        batch. Only slices with such keys are read and written. After other writes or
        ``MAX_APPENDS`` upserts the whole table is dealt into slices again, as many as its
        size then asks for. An empty batch writes nothing.

        ``apart`` holds distinct keys of the batch whose rows get a slice of their own, for ``SetApart``. The next
        upsert of any other kind deals the whole table again.
        """
        if batch.isEmpty():
            return self.read(name)
        chain = self._chain(name)
        kind, count, _ = chain[-1]
        target = f"{self.root}/{name}/v{self._next(name):06d}"
        held = self._slices(chain)
        if kind == "in" and len(chain) <= MAX_APPENDS and all(k != "on" for k, _, _ in chain) and min(held, default=0) >= 0:
            touched = [r[0] for r in batch.select(_slice(keys, count)).distinct().collect()]
            paths = [held[s] for s in touched if s in held]
            rows = read_table(self.spark, paths, name) if paths else self.read(name).limit(0)
            target += f"-over-{self.version(name):06d}"
        else:
            rows = self.read(name)
            size = sum(self._fs_of(p).getContentSummary(self._path_cls(p)).getLength() for p in self.paths(name))
            count = max(LEAST_SLICES, -(-size // SLICE_BYTES))
            target += f"-in-{count}"
        changed = change(rows, batch).withColumn("slice", _slice(keys, count))
        if apart is not None:
            later = apart.select(*keys, F.lit(APART).alias("_apart"))
            changed = changed.join(later, keys, "left").withColumn("slice", F.coalesce("_apart", "slice")).drop("_apart")
        changed.hint("rebalance", "slice").write.mode("errorifexists").partitionBy("slice").parquet(target)
        return self.read(name)

    def _fs_of(self, path: str):
        return self._path_cls(path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path_cls(path))

    def newest(self, name: str) -> DataFrame:
        """The rows that the last plain write or append of ``name`` brought."""
        return read_table(self.spark, self.paths(name)[-1:], name)

    def compact(self, name: str) -> DataFrame:
        """Rewrite ``name`` as one full snapshot."""
        return self.write(name, self.read(name))


class Successor:
    """Writes of one table that follow each other closely, by the only writer.

    Its folders are listed once, at the start, so that a write takes as long as its rows need, however many
    there were before it."""

    def __init__(self, store: TableStore, name: str):
        self.store, self.name = store, name
        self.base = self.version = store.version(name)
        self._last = store._next(name) - 1

    def _write(self, rows: DataFrame, kind: str, number: int, by: tuple[str, ...] = ()) -> str:
        self._last += 1
        target = f"{self.store.root}/{self.name}/v{self._last:06d}-{kind}-{number:06d}"
        rows.write.mode("errorifexists").partitionBy(*by).parquet(target)
        self.version = self._last
        return target

    def append(self, rows: DataFrame) -> None:
        """Add ``rows`` to the table."""
        if self.version - self.base >= MAX_APPENDS:
            self.store.compact(self.name)
            self._last += 1
            self.base = self.version = self._last
        self._write(rows, "on", self.version)

    def replace_added(self, rows: DataFrame) -> DataFrame:
        """Make the table what it was at the start plus ``rows``; returns these, read back."""
        return self.store.spark.read.schema(rows.schema).parquet(self._write(rows, "on", self.base))


class SetApart(Successor):
    """Upserts into the rows that ``TableStore.upsert`` has set apart."""

    def __init__(self, store: TableStore, name: str):
        super().__init__(store, name)
        self._open = store._slices(store._chain(name)).get(APART)
        self._schema = store.read(name).schema

    def upsert(self, batch: DataFrame, change: Callable[[DataFrame, DataFrame], DataFrame], again: str | None) -> None:
        """Bring in a ``batch`` that holds each key set apart once, and no other. ``change`` is as in
        ``TableStore.upsert``, and keeps the batch's column ``again``.

        Rows for which that column is true stay apart for the next batch; there must be one. ``None`` says
        that this is the last batch."""
        changed = change(self.store.spark.read.schema(self._schema).parquet(self._open), batch)
        slice_ = F.when(F.col(again), APART).otherwise(APART - 1 - self._last) if again else F.lit(APART)
        changed = changed.withColumn("slice", slice_).select(*self._schema.names, "slice")
        self._open = f"{self._write(changed, 'over', self.version, ('slice',))}/slice={APART}"
