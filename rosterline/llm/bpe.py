"""Byte-level byte-pair encoding and decoding of a text column.

Encoding replays the merges over all distinct words of a batch of documents at once: an
inverted index from the token that a pair would form to the positions of that pair gives,
merge after merge in rank order, the places to change, and only their neighbours are
looked up again. Each distinct word is merged once per batch, however often it occurs.

The vocabulary is a rank file: per line a base64 token and its rank, which is its id.

Defined cases: a null text has no tokens, as has an empty one; null ids decode to null.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterline.llm.words import lists

# How the vocabulary's authors split text before merging.
PRETOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A space after a visible character always begins a new pretoken, so text can be cut there
# without looking further. Unicode white space, as the pattern above has it.
_SPACE = r"\s\x0B\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
UNIT_EDGE = f"(?= )(?<=[^{_SPACE}])"

NO_RANK = np.int32(-1)
MAX_BATCH_SYMBOLS = 1 << 20
ROWS_AT_ONCE = 3072
UNITS_AT_ONCE = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class Merges:
    """For each pair of token ids, the token that both form together."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.fence = max(ranks.values()) + 1  # stands between words and joins with nothing
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[(left << 32) | right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.values = np.array([pairs[k] for k in self.keys.tolist()], np.int32)
        if not len(self.keys):
            self.keys, self.values = np.array([-1]), np.array([NO_RANK], np.int32)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.values[at], NO_RANK)

    def merge_one(self, word: bytes) -> list[int]:
        """Merge a single word, always the lowest rank first and the leftmost of equals."""
        token = [int(self.byte_ids[b]) for b in word]
        text = [bytes([b]) for b in word]
        before, after = list(range(-1, len(word) - 1)), [*range(1, len(word)), -1]
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0 and (rank := self.ranks.get(text[i] + text[after[i]])) is not None:
                heapq.heappush(heap, (rank, i, text[i] + text[after[i]]))

        for i in range(len(word)):
            offer(i)
        while heap:
            rank, i, formed = heapq.heappop(heap)
            if not text[i] or after[i] < 0 or text[i] + text[after[i]] != formed:
                continue
            gone = after[i]
            token[i], text[i], text[gone], after[i] = rank, formed, b"", after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return [t for t, piece in zip(token, text) if piece]

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge all words together; flat token ids and the number of each word's tokens."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        token = self.byte_ids[data]
        fences = np.cumsum(sizes + 1) - 1
        token[fences] = self.fence
        n = len(token)
        before, after = np.arange(-1, n - 1, dtype=np.int32), np.arange(1, n + 1, dtype=np.int32)
        after[-1] = n - 1
        rank = np.full(n, NO_RANK, np.int32)
        rank[:-1] = self.rank_of(token[:-1], token[1:])

        index: dict[int, list[np.ndarray]] = {}
        todo: list[int] = []

        def add(places: np.ndarray) -> None:
            """Enter positions under the rank that their pair has now."""
            ranks = rank[places]
            order = np.argsort(ranks, kind="stable")
            ranks, places = ranks[order], places[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            edges = [0, *cuts.tolist(), len(places)]
            for r, lo, hi in zip(ranks[edges[:-1]].tolist(), edges, edges[1:]):
                if r not in index:
                    index[r] = []
                    heapq.heappush(todo, r)
                index[r].append(places[lo:hi])

        first = np.flatnonzero(rank != NO_RANK)
        if len(first):
            add(first)
        odd: list[np.ndarray] = []
        while todo:
            merged = heapq.heappop(todo)
            left = np.sort(np.concatenate(index.pop(merged)))
            left = left[(rank[left] == merged) & np.concatenate(([True], left[1:] != left[:-1]))]
            if len(left) > 1:
                left = left[_alternate(after[left[:-1]] == left[1:])]
            if not len(left):
                continue
            right = after[left]
            beyond = after[right]
            token[left], token[right], rank[right] = merged, -1, NO_RANK
            after[left], before[beyond] = beyond, left
            ahead = before[left]
            near = np.concatenate((left, ahead[ahead >= 0]))
            rank[near] = now = self.rank_of(token[near], token[after[near]])
            near = near[now != NO_RANK]
            if len(near):
                add(near)
                if (late := near[rank[near] < merged]).size:
                    odd.append(late)
        keep = token >= 0
        keep[fences] = False
        word_of = np.repeat(np.arange(len(words)), sizes + 1)[keep]
        counts, ids = np.bincount(word_of, minlength=len(words)), token[keep].astype(np.int32)
        if odd:  # a lower rank turned up late: such words are merged again on their own
            return self._again(words, ids, counts, np.unique(np.searchsorted(fences, np.concatenate(odd))))
        return ids, counts

    def _again(self, words, ids, counts, which):
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for w in which.tolist():
            parts[w] = np.array(self.merge_one(words[w]), np.int32)
        return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))


def _alternate(overlaps: np.ndarray) -> np.ndarray:
    """Of pairs that each overlap the next one, keep the first, third and so on."""
    at = np.arange(len(overlaps) + 1)
    begins = np.concatenate(([True], ~overlaps))
    return (at - np.maximum.accumulate(np.where(begins, at, 0))) % 2 == 0


def _gather(values: np.ndarray, counts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists named by ``which``, one after another, from lists stored flat."""
    starts = np.cumsum(counts) - counts
    sizes = counts[which]
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[which] - (ends - sizes), sizes)
    return values[at], sizes


def _encode_distinct(units: pa.Array, merges: Merges, pattern) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and their number for each distinct unit of text."""
    pieces = [pattern.findall(u) for u in units.to_pylist()]
    n_pieces = np.fromiter(map(len, pieces), np.int64, len(pieces))
    known: dict[str, int] = {}
    which = np.fromiter((known.setdefault(p, len(known)) for ps in pieces for p in ps), np.int64, int(n_pieces.sum()))
    del pieces
    ids, counts, group, size = [], [], [], 0
    for word in known:
        group.append(word.encode())
        size += len(group[-1])
        if size > MAX_BATCH_SYMBOLS:
            done = merges.replay(group)
            ids.append(done[0]), counts.append(done[1])
            group, size = [], 0
    if group:
        done = merges.replay(group)
        ids.append(done[0]), counts.append(done[1])
    if not ids:
        return np.zeros(0, np.int32), np.zeros(len(units), np.int64)
    flat, sizes = _gather(np.concatenate(ids), np.concatenate(counts), which)
    total = np.concatenate(([0], np.cumsum(sizes)))
    edges = np.concatenate(([0], np.cumsum(n_pieces)))
    return flat, np.diff(total[edges])


def encode_units(units: pa.Array, merges: Merges, pattern) -> pa.Array:
    """Token ids of texts that are given as lists of units."""
    flat = units.flatten().dictionary_encode()
    ids, counts = _encode_distinct(flat.dictionary, merges, pattern)
    which = flat.indices.to_numpy(zero_copy_only=False)
    edges = np.concatenate(([0], np.cumsum(units.value_lengths().to_numpy(zero_copy_only=False))))
    values, sizes = _gather(ids, counts, which)
    total = np.concatenate(([0], np.cumsum(sizes)))
    return lists(values, np.diff(total[edges]), pa.int32())


def _slices(units: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts of about UNITS_AT_ONCE units together, or one longer text."""
    ends = np.cumsum(units.value_lengths().to_numpy(zero_copy_only=False))
    row = done = 0
    while row < len(units):
        end = max(row + 1, int(np.searchsorted(ends, done + UNITS_AT_ONCE, "right")))
        yield units.slice(row, end - row)
        row, done = end, ends[end - 1]


def encode(text: str | Column, ranks: dict[bytes, int], pattern: str = PRETOKEN) -> Column:
    """Token ids (array of int) of a text column, without special tokens."""

    @F.arrow_udf("array<int>")
    def merge_units(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merges, split = Merges(ranks), regex.compile(pattern)
        for batch in batches:
            yield pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(
                encode_units(part, merges, split) for part in _slices(batch))])

    text = F.col(text) if isinstance(text, str) else text
    return merge_units(F.split(F.coalesce(text, F.lit("")), UNIT_EDGE, -1))


def decode(ids: str | Column, ranks: dict[bytes, int]) -> Column:
    """The bytes (binary) that a column of token ids stands for."""

    @F.arrow_udf("binary")
    def join_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros(max(ranks.values()) + 1, object)
        for token, rank in ranks.items():
            table[rank] = token
        sizes = np.fromiter((len(t) if t else 0 for t in table), np.int64, len(table))
        data = np.frombuffer(b"".join(t for t in table if t), np.uint8)
        for batch in batches:
            out = [pa.array([], pa.binary())]
            for row in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(row, ROWS_AT_ONCE)
                text, lengths = _gather(data, sizes, part.flatten().to_numpy(zero_copy_only=False))
                per_row = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                total = np.concatenate(([0], np.cumsum(lengths)))
                bounds = total[np.concatenate(([0], np.cumsum(per_row)))]
                rows = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(bounds), pa.py_buffer(text)])
                out.append(pc.if_else(part.is_null(), None, rows.cast(pa.binary())))
            yield pa.concat_arrays(out)

    return join_tokens(F.col(ids) if isinstance(ids, str) else ids)
