"""For each trigram set, the most similar ones of another table.

Names are short and share common trigrams, so at a low threshold a name resembles a large part of all others. Listing
those pairs to keep a few would fill the disks. Instead both tables are dealt into blocks, every block of one side
meets every block of the other in a task of its own, and only the best few of each set leave it. So memory is bounded
by two blocks, and what is shuffled by the tables times the number of blocks. Comparisons grow with both tables.

Within two blocks, trigrams that sets share are counted for all targets of the block at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROBES = 1 << 15
TARGETS = 1 << 16
# A trigram that one target in so many has is kept as a row of flags for all of them, others as a list.
COMMON = 64
# Similarities to look for first: a set with enough matches above one of them needs none below.
LEVELS = [(7, 10), (3, 5), (1, 2), (9, 20), (2, 5)]
FOUND = [("tgs", pa.string()), ("id", pa.string()), ("name", pa.string()), ("shared", pa.int64()), ("union", pa.int64())]


def _best_of_blocks(threshold: tuple[int, int], k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    levels = [x for x in LEVELS if x[0] * threshold[1] > threshold[0] * x[1]] + [threshold]

    def best(probes: pa.Table, targets: pa.Table) -> pa.Table:
        if not len(probes) or not len(targets):
            return pa.schema(FOUND).empty_table()
        targets = targets.take(pc.sort_indices(targets, [("id", "ascending")], null_placement="at_start"))
        sets = pc.split_pattern(pa.chunked_array([*targets["tgs"].chunks, *probes["tgs"].chunks], pa.string()), "|").combine_chunks()
        grams = sets.flatten().dictionary_encode()
        grams, n_grams = grams.indices.to_numpy(), len(grams.dictionary)
        sizes, n = sets.value_lengths().to_numpy().astype(np.int64), len(targets)
        ends = np.append(0, np.cumsum(sizes))
        held = grams[:ends[n]]
        owners = np.repeat(np.arange(n), sizes[:n])[np.argsort(held, kind="stable")]
        owners = np.split(owners, np.cumsum(np.bincount(held, minlength=n_grams))[:-1])
        count = np.min_scalar_type(sizes.max(initial=0))
        flags = {}
        for gram, having in enumerate(owners):
            if len(having) * COMMON > n:
                flags[gram] = np.zeros(n, count)
                flags[gram][having] = 1
        enough, found = {}, []
        shared = np.zeros(n, count)
        for probe, (start, size) in enumerate(zip(ends[n:].tolist(), sizes[n:].tolist())):
            shared[:] = 0
            for gram in grams[start: start + size].tolist():
                if gram in flags:
                    shared += flags[gram]
                else:
                    shared[owners[gram]] += 1
            for level in levels:
                if (size, level) not in enough:
                    enough[size, level] = np.maximum(-(-(sizes[:n] + size) * level[0] // sum(level)), 1).astype(count)
                near = shared >= enough[size, level]
                if np.count_nonzero(near) >= k:
                    break
            at = np.flatnonzero(near)
            both = shared[at].astype(np.int64)
            union = sizes[at] + size - both
            first = np.argsort(-both / union, kind="stable")[:k]  # of equal ones, those with the lowest ids
            found.append((np.full(len(first), probe), at[first], both[first], union[first]))
        probe, at, both, union = (np.concatenate(x) for x in zip(*found))
        return pa.table({"tgs": probes["tgs"].take(pa.array(probe)), "id": targets["id"].take(pa.array(at)),
                         "name": targets["name"].take(pa.array(at)), "shared": pa.array(both), "union": pa.array(union)})
    return best


def nearest_sets(probes: DataFrame, targets: DataFrame, threshold: tuple[int, int], k: int) -> DataFrame:
    """The ``k`` rows of ``targets`` most similar to each set of ``probes``, ties to the lowest ``id``.

    ``probes`` has distinct sets ``tgs``, ``targets`` has ``id`` and ``name`` (strings) and ``tgs``. A set is its trigrams
    joined by ``|``, and never empty. Returns ``tgs``, ``id``, ``name``, ``shared``, ``union`` and ``rank``, from 1.
    """
    n_probes, n_targets = (1 + df.count() // size for df, size in ((probes, PROBES), (targets, TARGETS)))
    n_tasks = n_probes * n_targets

    def block(column, count):
        return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")

    left = probes.select("tgs", block("tgs", n_probes).alias("p"), F.explode(F.sequence(F.lit(0), F.lit(n_targets - 1))).alias("t"))
    right = targets.select("id", "name", "tgs", block("id", n_targets).alias("t"), F.explode(F.sequence(F.lit(0), F.lit(n_probes - 1))).alias("p"))
    met = (left.repartition(n_tasks, "p", "t").groupBy("p", "t").cogroup(right.repartition(n_tasks, "p", "t").groupBy("p", "t"))
           .applyInArrow(_best_of_blocks(threshold, k), "tgs string, id string, name string, shared long, union long"))
    rank = F.row_number().over(Window.partitionBy("tgs").orderBy(F.desc(F.col("shared") / F.col("union")), F.asc("id")))
    return met.withColumn("rank", rank).filter(F.col("rank") <= k)
