"""Whole numbers as bytes, in as few as the largest needs, so that blocks of vectors travel light."""

from __future__ import annotations

import numpy as np

KINDS = {np.dtype(kind).itemsize: kind for kind in (np.int8, np.int16, np.int32, np.int64)}


def pack(values: np.ndarray) -> bytes:
    """The first byte tells how many bytes each number has."""
    low, high = (int(f(initial=0)) for f in (values.min, values.max))
    size = next(size for size, kind in KINDS.items() if np.iinfo(kind).min <= low and high <= np.iinfo(kind).max)
    return bytes([size]) + values.astype(KINDS[size]).tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, KINDS[data[0]], offset=1).astype(np.int64)
