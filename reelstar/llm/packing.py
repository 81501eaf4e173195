"""Pack many small integer rows into one binary value to reduce shuffle cost.

Integers are varint-encoded, seven bits per byte. The first column is delta-encoded and must be
sorted within each group. Processing is vectorized across groups, so small groups add no overhead.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelstar.llm.arrays import binary_slices, sizes_to_offsets, run_starts


def pack(columns: Sequence[np.ndarray], starts: Sequence[int] = (0,)) -> pa.BinaryArray:
    """Pack non-negative integer rows into one binary value per group, split at ``starts``."""
    rows = np.column_stack(columns).astype(np.int64, copy=False)
    is_delta = np.ones(len(rows) + 1, bool)
    is_delta[np.asarray(starts, int)] = False
    rows[1:, 0] -= columns[0][:-1] * is_delta[1:-1]
    values = rows.ravel()
    multibyte_idx = np.flatnonzero(values > 127)
    high_bits = values[multibyte_idx] >> 7
    sizes = np.ones(len(values), np.uint8)
    sizes[multibyte_idx] += sum(
        (high_bits >= 1 << bits).view(np.uint8) for bits in range(0, 56, 7)
    )
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    pos = offsets[multibyte_idx]
    data[offsets[:-1]] = values.astype(np.uint8)
    while len(high_bits):
        data[pos] |= 128
        data[pos + 1] = high_bits.astype(np.uint8)
        pending = np.flatnonzero(high_bits > 127)
        high_bits, pos = high_bits[pending] >> 7, pos[pending] + 1
    return binary_slices(
        data, offsets[np.append(starts, len(rows)).astype(int) * len(columns)]
    )


def pack_by_key(
    keys: np.ndarray, columns: Sequence[np.ndarray]
) -> tuple[np.ndarray, pa.BinaryArray]:
    """Return the distinct keys and one packed value per key, preserving row order within a key."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts = run_starts(keys[order])
    return keys[order[starts]], pack([column[order] for column in columns], starts)


def unpack(groups: pa.Array | pa.ChunkedArray, num_cols: int) -> np.ndarray:
    """Decode packed groups into ``num_cols`` columns, concatenating the groups in order."""
    return unpack_groups(groups, num_cols)[1]


def unpack_groups(
    groups: pa.Array | pa.ChunkedArray, num_cols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed groups, returning each row's group index and the columns."""
    data = np.frombuffer(b"".join(groups.to_numpy(zero_copy_only=False)), np.uint8)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] > 127)
    step = 1
    while len(pending):
        pos = ends[pending] - step
        values[pending] = values[pending] << 7 | data[pos] & 127
        pending = pending.compress(data[pos - 1] > 127)
        step = step + 1

    bounds = (
        np.searchsorted(ends, sizes_to_offsets(pc.binary_length(groups).to_numpy()))
        // num_cols
    )
    group_idx = np.repeat(np.arange(len(groups)), np.diff(bounds))
    columns = values.reshape(-1, num_cols).T
    # The prefix sums may overflow, but the wraparound cancels out in the subtraction.
    prefix_sums = sizes_to_offsets(columns[0])
    columns[0] = prefix_sums[1:] - prefix_sums[bounds[:-1]][group_idx]
    return group_idx, columns
