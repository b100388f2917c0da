"""Digests of long lists, computed as streams."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One piece of text for each run of items of a group in a batch."""
    for batch in batches:
        if not len(batch):
            continue
        group = batch["group"].to_numpy()
        starts = np.append(0, np.flatnonzero(np.diff(group)) + 1).astype(np.int32)
        items = pa.ListArray.from_arrays(pa.array(np.append(starts, len(batch)).astype(np.int32)), batch["item"].cast(pa.string()))
        yield pa.RecordBatch.from_arrays([pa.array(group[starts]), batch["item"].take(pa.array(starts)), pc.binary_join(items, ",")],
                                         names=["group", "first", "piece"])


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feed the pieces of each group, which follow each other, to one digest."""
    current, digest = None, None
    for batch in batches:
        done = []
        for group, piece in zip(batch["group"].to_pylist(), batch["piece"].to_pylist()):
            if digest is None or group != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = group, hashlib.sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([g for g, _ in done], pa.int64()), pa.array([h for _, h in done], pa.string())],
                                         names=["group", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], names=["group", "sha256"])


def joined_sha256(items: DataFrame) -> DataFrame:
    """``group`` and ``sha256`` (lowercase hex) of its items in rising order, joined by commas. ``items`` has ``group`` and ``item``,
    both long and never null. A large group is joined in many tasks and then hashed piece by piece."""
    pieces = (items.repartitionByRange("group", "item").sortWithinPartitions("group", "item")
              .mapInArrow(_join, "group long, first long, piece string"))
    return (pieces.repartition("group").sortWithinPartitions("group", "first")
            .mapInArrow(_hash, "group long, sha256 string"))
