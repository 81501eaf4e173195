"""FM-index (Ferragina and Manzini, 2000) over a single shard, with batched phrase search."""

import numpy as np

from reelstar.llm.arrays import sizes_to_offsets

SAMPLE_EVERY = 16


class BitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<i8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words.view(np.uint64)))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self._words[at >> 6] >> (at & 63) & 1 == 1

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        lower_bits = self._words[at >> 6] & ~(-1 << (at & 63))
        return self._before[at >> 6] + np.bitwise_count(lower_bits.view(np.uint64))


class WaveletTree:
    """Wavelet tree for symbol rank queries, with each level's nodes stored in one bit vector.

    Levels split on the least significant bit first, so the leaves are in symbol order. Descending
    from a position yields the number of smaller symbols plus the rank: the FM-index LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            left = symbols.compress(~is_set)
            right = symbols.compress(is_set)
            self._levels.append((BitVector(is_set), len(left)))
            symbols = np.concatenate([left, right])

    def descend(self, at: np.ndarray, symbols: np.ndarray | None = None) -> np.ndarray:
        """Map each position to its leaf position for the given symbol (default: the stored one)."""
        for level, (bits, num_zeros) in enumerate(self._levels):
            go_right = bits[at] if symbols is None else symbols >> level & 1 == 1
            ones_before = bits.rank(at)
            at = np.where(go_right, num_zeros + ones_before, at - ones_before)
        return at


class FMIndex:
    """Self-index over non-negative ``symbols``, which must end with a unique sentinel."""

    def __init__(self, symbols: np.ndarray, sample_every: int = SAMPLE_EVERY):
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_every == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase ``symbols[end - length : end]``.

        Returns the first matching row and match count per phrase. Negative symbols never match.
        """
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), self._size)
        for step in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero((lengths >= step) & (low < high))
            targets = symbols[ends[active] - step]
            low[active] = self._preceding.descend(low[active], targets)
            high[active] = np.where(
                targets < 0, 0, self._preceding.descend(high[active], targets)
            )
        return low, np.maximum(high - low, 0)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by stepping back to a sampled suffix."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = self._preceding.descend(rows[~is_sampled])
            positions[pending] += 1
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes on each pass."""
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    rank = symbols.astype(np.int64)
    prefix_len = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_len, mode="clip")
        sort_idx = np.argsort(keys)
        suffixes = suffixes[sort_idx]
        keys = keys[sort_idx]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied.compress(~(is_boundary[:-1] & is_boundary[1:]))
        prefix_len *= 2
    return order
