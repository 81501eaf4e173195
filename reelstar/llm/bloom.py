"""Distributed construction of Bloom filters for key membership and duplicate detection.

Each key sets a few bits in one 64-bit cell. A cell tracks the bits set at least once and at least
twice, so partial filters merge in any order and duplicates are detected across partitions. Tasks
shuffle only the cells they updated, and each shard (a range of cells) is merged by its own task.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from reelstar.llm.arrays import binary_slices, run_starts

BITS_PER_KEY = 32
MAX_FILTER_BYTES = 128 << 20

_MIN_SHARDS = 16
_MAX_SHARD_CELLS = 1 << 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BIT_SHIFTS = (58, 52, 46, 40, 34)
_CELL_DTYPE = np.dtype(
    [("cell", np.int64), ("seen", np.uint64), ("repeated", np.uint64)]
)


def build_bloom_filter(
    keys_df: DataFrame, *, repeated: bool, max_bytes: int = MAX_FILTER_BYTES
) -> Callable[[Column], Column]:
    """Return a predicate for values that may occur in ``keys_df`` (more than once if ``repeated``).

    ``keys_df`` has one column and is scanned twice. There are no false negatives. A filter larger
    than ``max_bytes`` is folded with bitwise OR before collection, which only adds false positives.
    """
    num_cells = max(1, math.ceil(keys_df.count() * BITS_PER_KEY / 64))
    num_shards = max(_MIN_SHARDS, math.ceil(num_cells / _MAX_SHARD_CELLS))
    width = math.ceil(num_cells / num_shards)
    folded_width = max(1, min(width, max_bytes // 8 // num_shards))

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.zeros(len(batch), _CELL_DTYPE)
            cells["cell"], cells["seen"] = _get_cells_and_masks(
                batch["hash"], num_shards * width
            )
            cells = _merge_cells(cells)
            shard_ids = cells["cell"] // width
            starts = run_starts(shard_ids)
            offsets = np.append(starts, len(cells)) * _CELL_DTYPE.itemsize
            shard_bytes = binary_slices(cells.view(np.uint8), offsets)
            yield pa.record_batch({"shard": shard_ids[starts], "cells": shard_bytes})

    def merge_shard(partials: pa.Table) -> pa.Table:
        merged = _merge_cells(
            np.frombuffer(b"".join(partials["cells"].to_pylist()), _CELL_DTYPE)
        )
        bits = np.zeros(folded_width, np.uint64)
        masks = merged["repeated" if repeated else "seen"]
        np.bitwise_or.at(bits, merged["cell"] % width % folded_width, masks)
        return pa.table({"shard": partials["shard"][:1], "cells": [bits.tobytes()]})

    schema = "shard long, cells binary"
    partials_df = keys_df.select(xxhash64(keys_df[0]).alias("hash")).mapInArrow(
        build_partial_filters, schema
    )
    bitmap = np.zeros((num_shards, folded_width), np.uint64)
    for shard, bits in (
        partials_df.groupBy("shard").applyInArrow(merge_shard, schema).collect()
    ):
        bitmap[shard] = np.frombuffer(bits, np.uint64)
    bitmap_bc = keys_df.sparkSession.sparkContext.broadcast(bitmap)

    @arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        cell, mask = _get_cells_and_masks(hashes, num_shards * width)
        return pa.array(
            bitmap_bc.value[cell // width, cell % width % folded_width] & mask == mask
        )

    return lambda key: might_contain(xxhash64(key))


def _get_cells_and_masks(
    hashes: pa.Array, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bit mask for each hash."""
    unsigned = hashes.to_numpy().view(np.uint64)
    mixed = unsigned * _GOLDEN_RATIO
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (mixed >> shift & 63) for shift in _BIT_SHIFTS]
    )
    return (unsigned % num_cells).astype(np.int64), masks


def _merge_cells(entries: np.ndarray) -> np.ndarray:
    """Merge and sort entries by cell, marking bits set in more than one entry as repeated."""
    entries = entries[np.argsort(entries["cell"])]
    starts = run_starts(entries["cell"])
    merged = entries[starts]
    for field in ("seen", "repeated"):
        merged[field] = np.bitwise_or.reduceat(entries[field], starts)
    for bit in range(64):
        is_repeated = np.add.reduceat(entries["seen"] >> bit & 1, starts) > 1
        merged["repeated"] |= is_repeated.astype(np.uint64) << bit
    return merged
