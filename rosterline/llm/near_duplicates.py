"""Documents whose word n-gram sets are nearly equal, by a blocked sparse matrix product.

Documents are rows and n-grams columns of a 0/1 matrix; the product of the matrix with its
transpose holds the overlap of every two documents. Almost all of it is never computed:

* Equal rows are one row. Only the first document of equal sets takes part.
* Sizes bound the difference. Two sets that reach the similarity differ in at most d
  n-grams, where d follows from the larger size. The columns are dealt into d + 1 + m blocks, so
  at least m + 1 blocks are equal in both rows. Each row leaves out the m blocks that hold fewest
  n-grams, as these say least; of the equal blocks the fullest is then still in both rows, and
  only rows that share a block can link.
* Rows that share a block form a group, which is compared in tiles of about ``TILE`` rows. Some rows of a large
  group are in all of its tiles. What a tile connects with the group's first row is settled: comparing such rows with
  each other could only connect what is connected. The rest, few among near copies, meet all rows of the group.
* Rows whose n-grams spread too differently over some bins can't link. What remains connected forms
  new, smaller groups, and only for these are the sets fetched.
* The product of a tile with itself adds up overlaps column block by column block. Of the links found, a
  tile returns a spanning forest, never all pairs.

Sizes fall into classes, each with its own number of column blocks; a document also joins
the next class if a partner could be in it.

Defined cases: null and blank texts have an empty set and link with nothing, not even
each other; a text of fewer words than n is one n-gram; rows that repeat an id stay apart
if their texts differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.llm.keys import id_key, join_groups, keyed, plain_id, settle
from rosterline.llm.words import hash_words, lists, mix, release_memory
from rosterline.operators.graph import connected_components

TILE = 512          # rows of a tile
COLUMNS = 2048      # columns multiplied at a time
ROWS_PER_TASK = 4096
GRAMS_PER_TASK = 1 << 20
FEWEST_BINS = 128   # long texts have more, one for two to four n-grams
IN_TILES = [("tiles", "ascending"), ("node", "ascending")]  # the first row of a group comes first


class Bounds:
    """What a similarity of ``percent`` implies for set sizes."""

    def __init__(self, percent: int):
        self.percent = percent
        ratio = max(1.4, 110 / percent)  # so that partners are at most one class apart
        tops = [1]
        while tops[-1] < 1 << 40:
            tops.append(max(tops[-1] + 1, int(tops[-1] * ratio)))
        self.tops = np.array(tops)
        # |A| + |B| - 2 |A and B| for the largest sets of a class that still link.
        differ = 2 * self.tops * (100 - percent) // (100 + percent)
        self.kept = np.where(differ > 0, differ + 1, 0)
        self.blocks = self.kept + np.where(differ > 0, np.maximum(differ // 2, 1), 0)

    def classes(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each size, and whether a larger partner can be in the next one."""
        own = np.searchsorted(self.tops, sizes)
        return own, sizes * 100 // self.percent > self.tops[own]

    def linked(self, overlap: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (a + b - overlap)


def gram_sets(texts: pa.Array, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct n-gram hashes of some texts, one text after another, and the set sizes."""
    for words in hash_words(texts, fold_case=True):
        hashes, at = words.grams(n)
        text = words.text_of_word()[at]
        for short in range(1, n):  # the whole of a text that has too few words
            rows = np.flatnonzero(words.counts == short)
            if len(rows):
                whole, at = words.grams(short)
                whole = whole[np.isin(at, words.first[rows])]
                hashes, text = np.concatenate((hashes, whole + np.uint64(short))), np.concatenate((text, rows))
        order = np.argsort(hashes)
        order = order[np.argsort(text[order], kind="stable")]
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        yield hashes[new], np.bincount(text[new], minlength=len(words.counts))


def _sum_by(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))[ends])


def _block_keys(hashes, sizes, rows, classes, bounds: Bounds) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the column blocks of some rows under the given size classes, with the row of each."""
    ends = np.concatenate(([0], np.cumsum(sizes)))
    n_blocks = bounds.blocks[classes]
    first = np.cumsum(n_blocks) - n_blocks
    per_row = sizes[rows]
    at = np.arange(per_row.sum()) + np.repeat(ends[rows] - (np.cumsum(per_row) - per_row), per_row)
    gram = hashes[at]
    block = (gram >> np.uint64(32)) * np.repeat(n_blocks, per_row).astype(np.uint64) >> np.uint64(32)
    slot = np.repeat(first, per_row) + block.astype(np.int64)
    order = np.argsort(slot, kind="stable")
    held = np.bincount(slot, minlength=int(n_blocks.sum()))
    content = _sum_by(mix(gram[order]), np.concatenate(([0], np.cumsum(held))))
    owner = np.repeat(np.arange(len(rows)), n_blocks)
    number = np.arange(len(owner)) - np.repeat(first, n_blocks)
    place = (np.repeat(classes, n_blocks) << 40) + number
    key = mix(content ^ mix(place.astype(np.uint64) + np.uint64(1)))
    # Fullest blocks first; ties are broken alike in all rows that hold the same blocks.
    rank = (owner.astype(np.uint64) << np.uint64(40)) | ((255 - np.minimum(held, 255)).astype(np.uint64) << np.uint64(32))
    order = np.argsort(rank | (key >> np.uint64(32)), kind="stable")
    kept = order[number < np.repeat(bounds.kept[classes], n_blocks)]
    return key[kept], rows[owner[kept]]


def _contents(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    return mix(_sum_by(mix(hashes + np.uint64(7)), np.concatenate(([0], np.cumsum(sizes)))))


def _profile(n: int):
    @F.arrow_udf("struct<size int, content long, bins binary>")
    def profile(texts: pa.Array) -> pa.Array:
        kinds = [("size", pa.int32()), ("content", pa.int64()), ("bins", pa.binary())]
        out = [pa.array([], pa.struct(kinds))]
        for hashes, sizes in gram_sets(texts, n):
            n_bins = np.maximum(FEWEST_BINS, 1 << np.maximum(np.frexp(sizes)[1] - 2, 0)).astype(np.int64)
            first = np.cumsum(n_bins) - n_bins
            bin_of = (hashes & np.repeat(n_bins - 1, sizes).astype(np.uint64)).astype(np.int64)
            held = np.bincount(np.repeat(first, sizes) + bin_of, minlength=int(n_bins.sum()))
            bins = np.minimum(held, 255).astype(np.uint8).tobytes()
            out.append(pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int32()), pa.array(_contents(hashes, sizes).view(np.int64)),
                 pa.array([bins[at: at + n] for at, n in zip(first.tolist(), n_bins.tolist())], pa.binary())], names=[k for k, _ in kinds]))
        return pa.concat_arrays(out)
    return profile


def _blocks(n: int, percent: int):
    """The hash of a text's set and the keys of its column blocks. Of equal sets that arrive together only
    the first gives keys, so that many copies don't crowd a key."""
    @F.arrow_udf("struct<node long, blocks array<long>>")
    def blocks(texts: pa.Array) -> pa.Array:
        bounds, seen = Bounds(percent), np.zeros(0, np.uint64)
        out = [pa.array([], pa.struct([("node", pa.int64()), ("blocks", pa.list_(pa.int64()))]))]
        for hashes, sizes in gram_sets(texts, n):
            content = _contents(hashes, sizes)
            new = np.zeros(len(sizes), bool)
            new[np.unique(content, return_index=True)[1]] = True
            new &= (sizes > 0) & ~np.isin(content, seen)
            seen = np.union1d(seen, content)
            own, next_too = bounds.classes(sizes)
            rows = np.flatnonzero(new & (bounds.blocks[own] > 0))
            more = np.flatnonzero(new & next_too & (bounds.blocks[own + 1] > 0))
            keys, owner = _block_keys(hashes, sizes, np.concatenate((rows, more)),
                                      np.concatenate((own[rows], own[more] + 1)), bounds)
            keys = keys[np.argsort(owner, kind="stable")]
            out.append(pa.StructArray.from_arrays(
                [pa.array(content.view(np.int64)),
                 lists(keys.view(np.int64), np.bincount(owner, minlength=len(sizes)), pa.int64())], names=["node", "blocks"]))
        return pa.concat_arrays(out)
    return blocks


def _sets(n: int):
    @F.arrow_udf("array<long>")
    def sets(texts: pa.Array) -> pa.Array:
        out = [lists(h.view(np.int64), sizes, pa.int64()) for h, sizes in gram_sets(texts, n)]
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))
    return sets


def _overlaps(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Overlap of every two sets, added up over blocks of columns."""
    order = np.argsort(grams)
    row = np.repeat(np.arange(len(sizes)), sizes)[order]
    new = np.concatenate(([True], np.diff(grams[order]) != 0))
    column = np.cumsum(new) - 1
    total = np.zeros((len(sizes), len(sizes)), np.float32)
    edges = np.searchsorted(column, np.arange(0, column[-1] + COLUMNS + 1, COLUMNS))
    for k, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        block = np.zeros((len(sizes), COLUMNS), np.float32)
        block[row[lo:hi], column[lo:hi] - k * COLUMNS] = 1
        total += block @ block.T
    return total.astype(np.int64)


def _groups(tiles: np.ndarray):
    """Bounds of the runs of two or more equal values."""
    edges = [0, *(np.flatnonzero(np.diff(tiles)) + 1).tolist(), len(tiles)]
    return [(lo, hi) for lo, hi in zip(edges, edges[1:]) if hi - lo > 1]


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that links connect with an earlier one, and the first row they are connected with."""
    label = np.arange(len(linked))
    while True:  # every row takes the smallest label that it is linked with
        least = np.where(linked, label, len(linked)).min(1)
        least = least[least]
        if (least == label).all():
            moved = np.flatnonzero(label != np.arange(len(linked)))
            return moved, label[moved]
        label = least


def _edges(node: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    a, b = (np.concatenate([x[i] for x in found] or [np.zeros(0, np.int64)]) for i in (0, 1))
    return pa.table({"node": node[a], "item": node[b]})


def _least_differences(bins: np.ndarray) -> np.ndarray:
    """In how many n-grams every two rows differ at least: the sum of the differences of their bins.
    It is added up over the levels that a count can pass; leaving out rare extremes only lowers it."""
    low, high = np.percentile(bins, (2, 98)).astype(int)
    passed, both = np.zeros(len(bins), np.float32), np.zeros((len(bins), len(bins)), np.float32)
    for level in range(low + 1, high + 2):
        above = (bins >= level).astype(np.float32)
        passed += above.sum(1)
        both += above @ above.T
    return passed[:, None] + passed - 2 * both


def _sift_tiles(percent: int):
    """Connect rows that may be partners. Sets are compared by how many n-grams fall into
    each bin: the sets differ in at least as many n-grams as the bins do."""
    def fold(rows: list[bytes]) -> np.ndarray:
        """Bins are numbered by the last bits of a hash, so a row of many becomes one of fewer by adding up its parts."""
        least = min(map(len, rows))
        return np.stack([np.frombuffer(row, np.uint8).reshape(-1, least).sum(0, dtype=np.int32) for row in rows])

    def sift(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(IN_TILES)
        size = rows["size"].to_numpy().astype(np.int64)
        bins = rows["bins"].to_pylist()
        found = []
        for lo, hi in _groups(rows["tiles"].to_numpy()):
            both = size[lo:hi, None] + size[lo:hi]
            a, b = _forest(_least_differences(fold(bins[lo:hi])) * (100 + percent) <= both * (100 - percent))
            found.append((a + lo, b + lo))
        return _edges(rows["node"].to_numpy(), found)
    return sift


def _link_tiles(percent: int):
    bounds = Bounds(percent)

    def link(rows: pa.Table) -> pa.Table:
        release_memory()
        rows = rows.sort_by(IN_TILES).combine_chunks()
        tiles = rows["tiles"].to_numpy()
        node = rows["node"].to_numpy()
        sets = rows["grams"].combine_chunks()
        if isinstance(sets, pa.ChunkedArray):
            sets = sets.chunk(0)
        sizes, grams = sets.value_lengths().to_numpy(), sets.flatten().to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes)))
        found = []
        for lo, hi in _groups(tiles):
            size = sizes[lo:hi]
            linked = bounds.linked(_overlaps(grams[ends[lo]: ends[hi]], size), size[:, None], size)
            a, b = _forest(linked)
            found.append((a + lo, b + lo))
        return _edges(node, found)
    return link


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                          percent: int = 80) -> DataFrame:
    """One row for each row of ``docs``: ``id``, ``tag`` (see ``keys``), ``size`` of its set
    of lower-cased n-grams, ``component`` (null without words) and ``first_id``, the smallest id
    that links reach from it. Two sets link if their Jaccard similarity is at least
    ``percent`` in a hundred."""
    text = keyed(docs, id_col, text_col)
    rows = settle(text.select("id", "tag", _profile(n)("text").alias("p")).select("id", "tag", "p.*"))

    # One row stands for all equal sets; it is known by the hash of its set.
    filled = rows.filter("size > 0").withColumn("node", F.col("content"))
    shared = Window.partitionBy("block")
    groups = settle(text.select(_blocks(n, percent)("text").alias("b")).select("b.node", F.explode("b.blocks").alias("block"))
                    .withColumns({"lead": F.min("node").over(shared), "last": F.max("node").over(shared)})
                    .filter("lead != last").select("lead", "node").distinct())
    links = _links(text, filled, groups, n, percent)
    labelled = (rows.select("id", "tag", "size", F.when(F.col("size") > 0, F.col("content")).alias("node"))
                .join(_components(links), "node", "left").withColumn("component", F.coalesce("component", "node")))
    first = labelled.groupBy("component").agg(F.min("id").alias("first_id"))
    first_id = F.when(F.col("size") > 0, F.col("first_id")).otherwise(F.col("id"))
    return (labelled.join(first, "component", "left").withColumn("first_id", first_id)
            .select(plain_id("id").alias("id"), "tag", "size", "component", plain_id("first_id").alias("first_id")))


def _components(links: DataFrame) -> DataFrame:
    ends = links.union(links.select("item", "item"))
    return connected_components(ends.select("node").distinct(), ends)


def _deal(groups: DataFrame) -> DataFrame:
    """Put the rows of each group (``lead``, of ``n`` rows) into tiles. Some rows of a large group, its first among them, are in
    every tile."""
    shared = max(1, TILE // 8)
    large = F.col("n") > TILE
    n_tiles = F.when(large, F.ceil(F.col("n") / (TILE - shared))).otherwise(1)
    everywhere = large & ((F.col("node") == F.col("lead")) | (F.pmod(F.xxhash64("node", F.lit(1)), "n") < shared))
    tile = F.when(everywhere, F.sequence(F.lit(0), n_tiles - 1)).otherwise(F.array(F.pmod(F.xxhash64("node"), n_tiles)))
    return groups.withColumn("tile", F.explode(tile)).select("node", "size", F.xxhash64("lead", "tile").alias("tiles"))


def _pair_up(groups: DataFrame, rest: DataFrame) -> DataFrame:
    """Put rows into tiles so that each row of ``rest`` meets all rows of its group."""
    counted = join_groups(groups, rest.groupBy("lead").agg(F.count("*").alias("n_rest")), ["lead"], "n_rest")
    marked = counted.join(rest.select("lead", "node", F.lit(True).alias("open")), ["lead", "node"], "left")
    # Rows of the rest are dealt into the first parts of the group, the others into the last ones.
    first, last = F.ceil(F.col("n_rest") / TILE), F.ceil((F.col("n") - F.col("n_rest")) / TILE)
    own = F.when(F.col("open"), F.pmod(F.xxhash64("node"), first)).otherwise(first + F.pmod(F.xxhash64("node"), last))
    other = F.explode(F.sequence(F.lit(0), F.when(F.col("open"), first + last).otherwise(first) - 1))
    return (marked.withColumns({"own": own, "other": other})
            .select("node", "size", F.xxhash64("lead", F.least("own", "other"), F.greatest("own", "other")).alias("tiles")))


def _connect(groups: DataFrame, fetch: Callable[[DataFrame], DataFrame], compare: Callable) -> DataFrame:
    """Links (``node``, ``item``) that connect what comparing every two rows of each group would connect. ``fetch``
    adds to rows of ``node`` and ``tiles`` what ``compare`` needs."""
    sizes = groups.groupBy("lead").agg(F.count("*").alias("n")).filter("n > 1")
    groups = settle(join_groups(groups, sizes, ["lead"], "n"))

    def links(placed: DataFrame) -> DataFrame:
        placed = settle(placed)
        rows, grams = placed.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        n_tasks = 1 + max(rows // ROWS_PER_TASK, grams // GRAMS_PER_TASK)
        return settle(fetch(placed).withColumn("task", F.pmod("tiles", F.lit(n_tasks))).groupBy("task")
                      .applyInArrow(compare, "node long, item long").distinct())

    found = links(_deal(groups))
    settled = found.select("node", F.col("item").alias("lead"))
    rest = settle(groups.filter((F.col("n") > TILE) & (F.col("node") != F.col("lead"))).join(settled, ["lead", "node"], "left_anti"))
    return found if rest.isEmpty() else found.unionByName(links(_pair_up(groups, rest)))


def _links(text: DataFrame, filled: DataFrame, groups: DataFrame, n: int, percent: int) -> DataFrame:
    """``node`` and ``item``: links that connect all rows which links within a group connect."""
    first = settle(filled.groupBy("node").agg(F.min(F.struct("id", "tag", "size", "bins")).alias("first")).select("node", "first.*"))

    def bins(placed: DataFrame) -> DataFrame:
        return placed.join(first.select("node", "bins"), "node")

    def sets(placed: DataFrame) -> DataFrame:  # each set is fetched once, then copied to its tiles
        wanted = placed.groupBy("node").agg(F.collect_set("tiles").alias("tiles")).join(first.select("node", "id", "tag"), "node")
        return (text.join(wanted, ["id", "tag"]).dropDuplicates(["id", "tag"])
                .select("node", "tiles", _sets(n)("text").alias("grams")).select("node", "grams", F.explode("tiles").alias("tiles")))

    possible = _connect(groups.join(first.select("node", "size"), "node"), bins, _sift_tiles(percent))
    close = _components(possible).select(F.col("component").alias("lead"), "node").join(first.select("node", "size"), "node")
    return _connect(close, sets, _link_tiles(percent))


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """Rows of ``docs`` without those that are near duplicates of a row with a smaller id, or repeats of a
    row with the same id and text. Rows without words stay."""
    groups = near_duplicate_groups(docs, id_col, text_col, n, percent).filter("size > 0")
    first = groups.groupBy("component").agg(F.min(F.struct(id_key("id").alias("id"), "tag")).alias("first"))
    rows = docs.select(F.struct("*").alias("row"), id_key(id_col).alias("id"), F.xxhash64(text_col).alias("tag"))
    worded = F.coalesce(F.col("row")[text_col].rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = rows.filter(worded).join(first.select("first.*"), ["id", "tag"], "left_semi").dropDuplicates(["id", "tag"])
    return kept.unionByName(rows.filter(~worded)).select("row.*")
