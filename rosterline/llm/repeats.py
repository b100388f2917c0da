"""Removal of passages that repeat across a corpus, by exact matches of long word runs.

Every window of ``window`` consecutive words gets a Rabin-Karp hash. Spark brings equal
hashes together; of each, the earliest window stays and the words under all later ones
go. Order is by id, then by place in the text. Windows are judged on the input as it is.

What is shuffled is small, and in proportion to the text:

* The windows of some hundred documents travel as a packet, cut by hash range. A window is its place in the packet and its
  hash; of windows that repeat within a packet only the first is sent, as the later ones are known to go. So a passage
  that a third of all documents hold costs one hash per packet.
* Each range reports which windows other packets have too. Only for these the packet's list of documents, which travels
  once, is looked up, and the earliest place of each is found.

Ranges are picked by a second hash, so equal windows agree in more than 64 bits, the more the larger the corpus is.

Defined cases: null and blank texts have no words and lose none; rows that repeat both id
and text count as one document and get equal results; of rows that repeat an id with
other texts, an arbitrary but fixed one is the earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.keys import id_key, keyed, settle
from rosterline.llm.words import SECOND_BASE, hash_words, lists, mix, release_memory

WINDOW = 20
PACKET_BYTES = (1 << 21) - 4096
# Text bytes whose windows one hash range holds: somewhat over a million windows.
RANGE_BYTES = 8 << 20

# Windows of one range: ``at`` and ``hashes``. A packet's documents: ``ids``, ``tags``, ``sizes`` and, as ``at``, all known repeats.
PACKET = "range int, packet long, at binary, hashes binary, ids array<long>, tags array<long>, sizes array<int>"
NAMED = "id long, tag long, known array<int>, starts array<int>, ranges array<int>, hashes array<long>"


def _pack(places: np.ndarray) -> bytes:
    """Rising positions as steps, each in as few bytes as the largest needs; the first byte tells how many."""
    steps = np.diff(places, prepend=0)
    kind = np.min_scalar_type(steps.max(initial=0))
    return bytes([kind.itemsize]) + steps.astype(kind).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, f"u{data[0]}", offset=1), dtype=np.int64)


def _packets(window: int, n_ranges: int):
    names = [column.split()[0] for column in PACKET.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("id", "ascending"), ("tag", "ascending")])
            ids, tags = (np.asarray(batch[c]) for c in ("id", "tag"))
            new = np.ones(len(ids), bool)
            new[1:] = (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])
            batch, ids, tags = batch.filter(pa.array(new)), ids[new], tags[new]
            for words in hash_words(batch["text"], size=PACKET_BYTES):
                hashes, _ = words.grams(window)
                if not len(hashes):
                    continue
                sizes = np.maximum(words.counts - window + 1, 0)
                held = np.flatnonzero(sizes)
                docs = ids[words.rows][held], tags[words.rows][held], sizes[held].astype(np.int32)
                packet = int(mix(np.cumsum(mix(docs[0].view(np.uint64) ^ mix(docs[1].view(np.uint64)))))[-1].view(np.int64))
                order = np.argsort(hashes, kind="stable")  # equal hashes stay in document order
                fresh = np.ones(len(hashes), bool)
                fresh[order[1:]] = hashes[order[1:]] != hashes[order[:-1]]
                second = words.grams(window, SECOND_BASE)[0]
                at = np.flatnonzero(fresh)
                own = ((second[at] >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(np.int32)
                at = at[np.argsort(own, kind="stable")]
                edges = np.append(0, np.cumsum(np.bincount(own, minlength=n_ranges)))
                rows = [(r, _pack(at[edges[r]: edges[r + 1]]), hashes[at[edges[r]: edges[r + 1]]].tobytes())
                        for r in np.flatnonzero(np.diff(edges)).tolist()]
                ranges, places, keys = zip(*rows, (packet % n_ranges, _pack(np.flatnonzero(~fresh)), None))
                last = np.append(np.zeros(len(rows), np.int64), 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ranges, pa.int32()), pa.array(np.full(len(ranges), packet)), pa.array(places, pa.binary()),
                     pa.array(keys, pa.binary()), *(lists(x, last * len(held), pa.from_numpy_dtype(x.dtype)) for x in docs)], names=names)
    return pack


def _shared_windows(rows: pa.Table) -> pa.Table:
    """Of the windows in one hash range, those that several packets have. Lists of documents pass through."""
    release_memory()
    windows = rows.filter(pc.is_valid(rows["hashes"]))
    keys = [np.frombuffer(data, np.uint64) for data in windows["hashes"].to_pylist()]
    docs = rows.filter(pc.is_null(rows["hashes"]))
    if not keys:
        return docs
    edges, hashes = np.cumsum([0, *map(len, keys)]), np.concatenate(keys)
    del keys
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    shared = np.zeros(len(hashes), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    del order, same
    kept, places, found = [], [], []
    for row, (lo, hi, at) in enumerate(zip(edges[:-1], edges[1:], windows["at"])):
        if shared[lo:hi].any():
            kept.append(row)
            places.append(_pack(_unpack(at.as_py())[shared[lo:hi]]))
            found.append(hashes[lo:hi][shared[lo:hi]].tobytes())
    windows = windows.take(pa.array(kept, pa.int64()))
    for name, values in (("at", places), ("hashes", found)):
        windows = windows.set_column(windows.column_names.index(name), name, pa.array(values, pa.binary()))
    return pa.concat_tables([windows, docs])


def _name_documents(rows: pa.Table) -> pa.Table:
    """For each document of a packet, the first words of its known repeats and of the windows that other packets have."""
    docs = rows.filter(pc.is_null(rows["hashes"])).slice(0, 1)
    ids, tags, sizes = (docs[c].combine_chunks().flatten().to_numpy() for c in ("ids", "tags", "sizes"))
    ends = np.cumsum(sizes)

    def by_document(places: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
        order = np.argsort(places)
        doc = np.searchsorted(ends, places[order], "right")
        counts = np.bincount(doc, minlength=len(ids))
        starts = (places[order] - (ends - sizes)[doc]).astype(np.int32)
        return [lists(x, counts, pa.from_numpy_dtype(x.dtype)) for x in (starts, *(c[order] for c in columns))]

    windows = rows.filter(pc.is_valid(rows["hashes"]))
    places = [_unpack(data) for data in windows["at"].to_pylist()]
    hashes = np.frombuffer(b"".join(windows["hashes"].to_pylist()), np.int64)
    ranges = np.repeat(windows["range"].to_numpy(), [len(p) for p in places]).astype(np.int32)
    found = pa.table([pa.array(ids), pa.array(tags), *by_document(_unpack(docs["at"][0].as_py())),
                      *by_document(np.concatenate([*places, np.zeros(0, np.int64)]), ranges, hashes)],
                     [column.split()[0] for column in NAMED.split(", ")])
    some = pc.add(pc.list_value_length(found["known"]), pc.list_value_length(found["starts"]))
    return found.filter(pc.greater(some, 0))


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     window: int = WINDOW) -> DataFrame:
    """``id``, ``tag`` (see ``keys``) and ``starts``: the first words of all windows that
    an equal window precedes. Documents without any are left out."""
    text = keyed(docs, id_col, text_col)
    size = text.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packets = text.mapInArrow(_packets(window, 1 + size // RANGE_BYTES), PACKET)
    named = settle(packets.groupBy("range").applyInArrow(_shared_windows, PACKET)
                   .groupBy("packet").applyInArrow(_name_documents, NAMED))
    first = (named.select("id", "tag", F.explode(F.arrays_zip("starts", "ranges", "hashes")).alias("w"))
             .groupBy("w.ranges", "w.hashes").agg(F.min(F.struct("id", "tag", "w.starts")).alias("first")).select("first.*"))
    none = F.array().cast("array<int>")
    both = (named.select("id", "tag", F.concat("known", "starts").alias("all"), none.alias("stay"))
            .unionByName(first.select("id", "tag", none.alias("all"), F.array("starts").alias("stay"))))
    starts = F.array_except(F.flatten(F.collect_list("all")), F.flatten(F.collect_list("stay")))
    return both.groupBy("id", "tag").agg(starts.alias("starts")).filter(F.size("starts") > 0)


def _cut(window: int):
    @F.arrow_udf("struct<text string, n_words long, n_removed long>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        first = np.concatenate(([0], np.cumsum(starts.value_lengths().fill_null(0).to_numpy())))
        flat = starts.flatten().to_numpy()
        n_words, n_removed, kept = [], [], []
        for words in hash_words(texts):
            rows = words.rows
            owner = np.repeat(np.arange(rows.start, rows.stop), np.diff(first[rows.start: rows.stop + 1]))
            at = flat[first[rows.start]: first[rows.stop]] + words.first[owner - rows.start]
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
            gone = np.cumsum(change[:-1]) > 0
            total = np.concatenate(([0], np.cumsum(gone)))
            n_words.append(words.counts)
            n_removed.append(np.diff(total[words.first]))
            # A removed word takes along the white space up to the next word or the end.
            ends = np.append(words.starts[1:], len(words.data))
            ends = np.minimum(ends, np.repeat(words.bounds[1:], words.counts))
            edge = np.zeros(len(words.data) + 1, np.int8)
            np.add.at(edge, words.starts[gone], 1)
            np.add.at(edge, ends[gone], -1)
            stays = np.cumsum(edge[:-1], dtype=np.int8) == 0
            bounds = np.concatenate(([0], np.cumsum(stays)))[words.bounds]
            kept.append(pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [
                None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(words.data[stays])]).cast(pa.string()))
        kept = pa.concat_arrays(kept) if kept else pa.array([], pa.string())
        count = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (n_words, n_removed)]
        return pa.StructArray.from_arrays([pc.if_else(texts.is_null(), None, kept), *count],
                                          names=["text", "n_words", "n_removed"])
    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW, into: str = "repeats") -> DataFrame:
    """All rows and columns of ``docs`` and a struct column ``into`` (it replaces a column
    of that name): the text without repeated words, its words before, and those removed."""
    found = repeated_windows(docs, id_col, text_col, window)
    rows = docs.drop(into).select(F.struct("*").alias("row"), id_key(id_col).alias("id"),
                                  F.xxhash64(text_col).alias("tag"))
    cut = _cut(window)(F.col("row")[text_col], F.col("starts"))
    return rows.join(found, ["id", "tag"], "left").select("row.*", cut.alias(into))
