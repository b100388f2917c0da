"""Exact top-k inner-product search with an impact-ordered index.

Vectors hold integers. The index keeps, for each block of vectors, one posting segment per impact
level: the (vector, dimension, value) postings whose magnitude falls between two powers of two. A
search reads the segments from the highest impact down and adds their products to the scores so far.
What the unread postings can still add is bounded by the length of the query times the length of what is
left of a vector; this is looked at whenever that length has halved, as the bound says little before.
Vectors that can't reach the k best any more are dropped; when no vector beyond the candidates can, reading
stops, and the candidates are scored exactly.

A query set that grows with the data is searched in blocks: each block of queries meets each block of
vectors once and leaves k rows per query there. Spark can't tell how large packed blocks are, so it is told
to shuffle them: as a broadcast they would have to fit into the driver.

Defined cases: null vectors and vectors with a null or non-finite component take no part; vectors of
different lengths compare as if the shorter ended in zeros; ties go to the smaller id; rows that repeat an
id are candidates each, but never of their own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.llm.packing import pack, unpack

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096
QUERIES_AT_ONCE = 128
GROUPS = 256              # the best scores of so many groups of vectors bound the k-th best one from below
CANDIDATES = 4            # rescore once so many times k vectors are left for a query

INDEX = ("block long, ids binary, width long, "
         "segments array<struct<dims binary, impacts binary, level long, rows binary>>")
QUERIES = "query_block long, query_ids binary, query_width long, queries binary"
FOUND = "query_id long, vec_id long, score long"


def usable(vector: str) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.col(vector).isNotNull() & finite


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Integer vectors as rows, the shorter ones filled up with zeros."""
    sizes = vectors.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.concatenate([c.flatten().to_numpy() for c in vectors.chunks])
    return out


def _blocks(vectors: DataFrame, per_block: int) -> tuple[DataFrame, int]:
    """Vectors dealt evenly into numbered blocks, and the number of blocks."""
    n = 1 + vectors.count() // per_block
    return vectors.withColumn("block", F.monotonically_increasing_id() % n), n


def build_index(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Posting segments of all rows of ``id`` and ``vector`` (arrays of long), a row for each block, and
    the number of blocks."""
    def segments(rows: pa.Table) -> pa.Table:
        ids, values = rows["id"].to_numpy(), _matrix(rows["vector"])
        row, dim = np.nonzero(values)
        impact = values[row, dim]
        level = np.frexp(np.abs(impact).astype(np.float64))[1]
        held = [{"level": k, **{name: pack(x[level == k]) for name, x in (("rows", row), ("dims", dim), ("impacts", impact))}}
                for k in sorted({*level.tolist(), 0}, reverse=True)]
        return pa.Table.from_pylist([{"block": rows["block"][0].as_py(), "ids": ids.tobytes(), "width": values.shape[1],
                                      "segments": held}])
    dealt, n = _blocks(vectors, VECTORS_PER_BLOCK)
    return dealt.groupBy("block").applyInArrow(segments, INDEX), n


def _parts(size: int, width: int, segments: list[tuple]) -> list[tuple[np.ndarray, np.ndarray]]:
    """A block's postings from the highest impact down, as matrices, each with the length of what is then unread of each vector."""
    squares = [np.bincount(rows, impacts.astype(np.float64) ** 2, size) for rows, _, impacts in segments]
    rest = np.sum([np.zeros(size), *squares], axis=0)
    parts, part, last = [], np.zeros((size, width)), rest.sum()
    for (rows, dims, impacts), read in zip(segments, squares):
        part[rows, dims] = impacts
        rest = np.maximum(rest - read, 0)
        if rest.sum() * 4 <= last:
            parts.append((part, np.sqrt(rest)))
            part, last = np.zeros((size, width)), rest.sum()
    return parts


def _best(queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, whole: np.ndarray, parts: list[tuple], k: int) -> tuple:
    """The k best vectors of a block for each query: query rows, vector rows and scores."""
    reach = np.sqrt((queries.astype(np.float64) ** 2).sum(1))[:, None] * (1 + 1e-9)
    scores = np.zeros((len(queries), len(ids)))
    scores[query_ids[:, None] == ids] = -np.inf
    possible = np.isfinite(scores)
    for part, unread in parts:
        scores += queries.astype(np.float64) @ part.T
        if len(ids) > GROUPS > k:
            unread = reach * unread
            best = np.maximum.reduceat(scores - unread, np.arange(0, len(ids), -(-len(ids) // GROUPS)), axis=1)
            if best.shape[1] > k:
                possible &= scores + unread >= np.partition(best, -k, axis=1)[:, -k, None]
        if possible.sum() <= CANDIDATES * k * len(queries):
            break  # proven: nothing else can be among the k best
    q, v = np.nonzero(possible)
    exact = np.concatenate([(queries[q[i: i + 65536]] * whole[v[i: i + 65536]]).sum(1) for i in range(0, len(q), 65536)]
                           or [np.zeros(0, np.int64)])
    order = np.lexsort((ids[v], -exact, q))
    q, v, exact = q[order], v[order], exact[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], v[rank < k], exact[rank < k]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                r = {name: batch[name][row].as_py() for name in batch.schema.names}
                ids, query_ids = (np.frombuffer(r[c], np.int64) for c in ("ids", "query_ids"))
                queries = unpack(r["queries"]).reshape(len(query_ids), -1)
                width = max(r["width"], r["query_width"])
                queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
                segments = [tuple(unpack(s[c]) for c in ("rows", "dims", "impacts")) for s in r["segments"]]
                parts = _parts(len(ids), width, segments)
                whole = np.zeros((len(ids), width), np.int64)
                for rows, dims, impacts in segments:
                    whole[rows, dims] = impacts
                for i in range(0, len(queries), QUERIES_AT_ONCE):
                    some = query_ids[i: i + QUERIES_AT_ONCE]
                    q, v, score = _best(queries[i: i + QUERIES_AT_ONCE], some, ids, whole, parts, k)
                    yield pa.RecordBatch.from_arrays([pa.array(some[q]), pa.array(ids[v]), pa.array(score)],
                                                     names=["query_id", "vec_id", "score"])
    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k rows of ``vectors`` with the largest inner product for each row of ``queries``. Both have
    ``id`` and ``vector`` (arrays of long). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``."""
    def pack_queries(rows: pa.Table) -> pa.Table:
        values = _matrix(rows["vector"])
        return pa.Table.from_pylist([{"query_block": rows["block"][0].as_py(), "query_ids": rows["id"].to_numpy().tobytes(),
                                      "query_width": values.shape[1], "queries": pack(values)}])
    index, n_blocks = build_index(vectors)
    dealt, _ = _blocks(queries, QUERIES_PER_BLOCK)
    asked = (dealt.groupBy("block").applyInArrow(pack_queries, QUERIES)
             .withColumn("block", F.explode(F.expr(f"sequence(0L, {n_blocks - 1}L)"))))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(index.hint("merge"), "block").mapInArrow(_search(k), FOUND).withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
