"""Vectorised word hashing over Arrow text columns, for use inside Spark tasks.

A text column is handled as its UTF-8 bytes. Words are runs of bytes that are not
separators; each gets a 64-bit polynomial hash of its bytes, and n consecutive words a
rolling (Rabin-Karp) hash of their word hashes. Both sums are taken from one running
total, so the cost per byte or word does not depend on their length. Two different
sequences share a hash with a chance of about one in 2**60.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95
SECOND_BASE = 0xAF251AF3B0F025B5  # for a second, independent hash of the same words

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# Everything in ASCII but letters and digits.
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())

# Just below a power of two, as tables of powers are as long as the next one.
CHUNK_BYTES = (1 << 19) - 4096


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> np.ndarray:
    """The first powers of a base, modulo 2**64."""
    powers = np.full(length, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can pick a bucket."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _windows(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for each pair of bounds."""
    length = 1 << max(12, len(values).bit_length())
    powers = _powers(base, length)
    total = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers[: len(values)], out=total[1:])
    np.cumsum(total, out=total)
    # Dividing by a power is multiplying by the one that is missing to the last, and by the inverse of that.
    last = np.uint64(pow(base, 1 - length, 1 << 64))
    return mix((total[ends] - total[starts]) * powers[length - 1 - starts] * last)


@dataclass
class Words:
    """Words of some consecutive texts. ``first`` has one entry more than there are
    texts: text i has the words first[i] to first[i + 1]."""

    rows: slice
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def grams(self, n: int, base: int = WORD_BASE) -> tuple[np.ndarray, np.ndarray]:
        """Rolling hashes of every n consecutive words of one text, with the index of
        their first word."""
        at = np.arange(len(self.hashes))
        at = at[at + n <= np.repeat(self.first[1:], self.counts)]
        return _windows(self.hashes, at, at + n, base), at


def release_memory() -> None:
    """Give what earlier batches took back to the system. A Python worker outlives many of them, and idle ones stay."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # where the C library has it
        trim(0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the bounds of each text; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), bounds


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Consecutive texts of about ``size`` bytes together, or one longer text: their rows,
    bytes and bounds. Keeps temporary arrays small whatever the size of a batch."""
    data, bounds = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield slice(row, end), data[bounds[row]: bounds[end]], bounds[row: end + 1] - bounds[row]
        row = end
    release_memory()


def _edges(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of some texts start and end."""
    inside = in_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # a word never spans two texts
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def _in_word(separators: bytes) -> np.ndarray:
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    return in_word


def count_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> np.ndarray:
    """The number of words of each text."""
    in_word, counts = _in_word(separators), [np.zeros(0, np.int64)]
    for _, data, bounds in chunks(texts):
        counts.append(np.diff(np.searchsorted(_edges(data, bounds, in_word)[0], bounds)))
    return np.concatenate(counts)


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False, size: int = CHUNK_BYTES) -> Iterator[Words]:
    """Find and hash the words of each text, in chunks of ``size`` bytes. ``fold_case`` treats A-Z as a-z."""
    in_word = _in_word(separators)
    value = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        value[65:91] += np.uint64(32)
    for rows, data, bounds in chunks(texts, size):
        starts, ends = _edges(data, bounds, in_word)
        yield Words(rows, data, bounds, starts, ends, np.searchsorted(starts, bounds),
                    _windows(value[data], starts, ends, BYTE_BASE))


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list column from flat values and the length of each list."""
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
