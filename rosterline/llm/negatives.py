"""Hard negatives for contrastive training, mined by slots of scores.

An anchor's positives are its best rows of the same label. A negative is hard for a positive if it has another
label and a score between two shares of the positive's, so each positive opens a window of scores. The upper limits
of an anchor's windows cut the scores into disjoint slots. Each block of vectors keeps the k best rows of each
slot, and blocks are combined slot by slot. A window is then the union of all slots below its upper limit, so
merging an anchor's slots from the lowest limit up answers all of its windows, however they overlap.

An anchor leaves at most k rows for each positive in each block. Blocks of anchors meet blocks of vectors once for the
positives and once for the negatives. Spark can't tell how large packed blocks are, so it is told to shuffle them: as a
broadcast they would have to fit into the driver.

Defined cases: rows with a null label or without a usable vector take no part; vectors of different lengths compare as
if the shorter ended in zeros; ties go to the smaller id; rows that repeat an id are candidates each, but never for
an anchor of that id; an anchor that is alone in its label has no positive and no result; negative scores open no window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.llm.keys import settle
from rosterline.llm.packing import pack, unpack

VECTORS_PER_BLOCK = 8192
ANCHORS_PER_BLOCK = 4096
ANCHORS_AT_ONCE = 128
LOWEST = np.iinfo(np.int64).min

PACKED = "{0} long, {0}_ids binary, {0}_labels binary, {0}_limits binary, {0}_values binary"
SCORED = "anchor long, slot int, id long, score long"


def _pack(name: str):
    """A block of rows as one row: ids, hashes of labels, limits and vectors."""
    def pack_rows(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")  # so that the first of equal scores has the smallest id

        def matrix(column: str) -> np.ndarray:
            values = rows[column].combine_chunks()
            sizes = values.value_lengths().to_numpy(zero_copy_only=False)
            out = np.full((len(sizes), sizes.max(initial=1)), 0 if column == "vector" else LOWEST, np.int64)
            out[np.arange(out.shape[1]) < sizes[:, None]] = values.flatten().to_numpy()
            return out
        columns = [rows["row"].to_numpy(), rows["id"].to_numpy(), rows["label"].to_numpy()]
        return pa.Table.from_pylist([{name: rows["block"][0].as_py(), f"{name}_ids": pack(np.stack(columns[:2])),
                                      f"{name}_labels": pack(columns[2]), f"{name}_limits": pack(matrix("limits")),
                                      f"{name}_values": pack(matrix("vector"))}])
    return pack_rows


def _blocks(rows: DataFrame, name: str, per_block: int) -> tuple[DataFrame, int]:
    n = 1 + rows.count() // per_block
    dealt = rows.withColumn("block", F.col("row") % n)
    return dealt.groupBy("block").applyInArrow(_pack(name), PACKED.format(name)), n


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices, exact."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    largest = [float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (a, b)]
    if width * largest[0] * largest[1] < 2 ** 53:  # then floating point loses nothing, and is quicker
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the k largest allowed scores of each row; the leftmost of equal ones first."""
    scores, every, found = np.where(allowed, scores, LOWEST), np.arange(len(scores)), []
    for _ in range(k):
        column = scores.argmax(1)
        hit = scores[every, column] > LOWEST
        found.append((every[hit], column[hit]))
        scores[every, column] = LOWEST
    return tuple(np.concatenate(x) for x in zip(*found))


def _compare(choose: Callable) -> Callable:
    """Score a block of anchors against a block of vectors and return what ``choose`` picks, by slot."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = {name: unpack(value) for name, value in row.items() if isinstance(value, bytes)}
                (every, every_id), (_, ids) = (data[f"{x}_ids"].reshape(2, -1) for x in ("anchors", "vectors"))
                values, limits = (data[f"anchors_{x}"].reshape(len(every), -1) for x in ("values", "limits"))
                vectors = data["vectors_values"].reshape(len(ids), -1)
                for i in range(0, len(every), ANCHORS_AT_ONCE):
                    part = slice(i, i + ANCHORS_AT_ONCE)
                    anchors, scores = every[part], _products(values[part], vectors)
                    other = every_id[part, None] != ids
                    same = data["anchors_labels"][part, None] == data["vectors_labels"]
                    for slot, (a, v) in choose(scores, other, same, limits[part]):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(anchors[a]), pa.array(np.full(len(a), slot, np.int32)), pa.array(ids[v]), pa.array(scores[a, v])],
                            names=["anchor", "slot", "id", "score"])
    return compare


def _positives(k: int):
    def choose(scores, other, same, limits):
        yield 0, _best(scores, other & same, k)
    return choose


def _slots(k: int):
    def choose(scores, other, same, limits):
        # How many upper limits a score keeps: the higher the number, the lower the slot.
        slot = sum((scores <= limits[:, i, None]).astype(np.int16) for i in range(1, limits.shape[1]))
        possible = other & ~same & (scores >= limits[:, :1])
        for number in range(1, limits.shape[1]):
            yield number, _best(scores, possible & (slot == number), k)
    return choose


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, k: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """The k best negatives of each anchor and positive with a score of ``low`` to ``high`` percent of the positive's.

    ``vectors`` has ``id``, ``label`` and ``vector`` (arrays of long). Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``."""
    rows = settle(vectors.filter("label IS NOT NULL AND vector IS NOT NULL").select(
        F.monotonically_increasing_id().alias("row"), "id", F.xxhash64("label").alias("label"), "vector",
        F.array().cast("array<long>").alias("limits"), is_anchor.alias("is_anchor")))
    anchors = rows.filter("is_anchor").drop("is_anchor")
    packed, n_blocks = _blocks(rows.drop("is_anchor"), "vectors", VECTORS_PER_BLOCK)
    packed = settle(packed)

    def search(asked: DataFrame, choose: Callable, k: int) -> DataFrame:
        blocks, _ = _blocks(asked, "anchors", ANCHORS_PER_BLOCK)
        every = blocks.withColumn("vectors", F.explode(F.expr(f"sequence(0L, {n_blocks - 1}L)")))
        order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
        return (every.join(packed.hint("merge"), "vectors").mapInArrow(_compare(choose), SCORED)
                .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k))

    positives = settle(search(anchors, _positives(n_positives), n_positives))
    score = F.col("score")
    # First the least score of any window, then each window's upper limit, from the highest down.
    limits = positives.groupBy("anchor").agg(
        F.min(F.ceil(score * low / 100)).alias("least"),
        F.reverse(F.array_sort(F.collect_list(F.floor(score * high / 100)))).alias("tops"))
    asked = (anchors.drop("limits").join(limits, anchors["row"] == limits["anchor"])
             .select("row", "id", "label", "vector", F.concat(F.array("least"), "tops").alias("limits")))
    slots = search(asked, _slots(k), k).groupBy("anchor").agg(
        F.array_sort(F.collect_list(F.struct((-score).alias("below"), "id", "slot"))).alias("slots"))
    merged = F.slice(F.filter("slots", lambda x: x["slot"] >= F.col("place")), 1, k)
    return (positives.join(slots, "anchor").join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", F.col("id").alias("positive_id"), score.alias("positive_score"), F.posexplode(merged).alias("at", "found"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("found.id").alias("negative_id"),
                    "positive_score", (-F.col("found.below")).alias("negative_score"))
            .filter(F.col("negative_score") * 100 >= F.col("positive_score") * low))
