"""Word bigram extraction, compact integer encoding and balanced sharding.

A word's id is its hash, except that the most frequent words use their frequency rank, which takes
fewer bytes. The vocabulary is not pruned. An empty boundary token marks each text's start and end.

A bigram is encoded as ``rare``, the larger of its two ids, and ``other``: twice the smaller id,
plus one if that word comes first. Bigrams are partitioned by their rare word, so most words are
needed by only one shard. Bigrams of two very frequent words are partitioned by both to avoid skew.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelstar.llm.arrays import lookup_indices, run_starts, sum_by_key
from reelstar.llm.blocks import block_slices, split_words

MAX_RANKED_WORDS = 1 << 20
BIGRAM_BLOCK_BYTES = 4 << 20

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# A word ranked beyond this value times the shard count fills at most an eighth of a shard.
_COMMON_WORDS_PER_SHARD = 8

Ranking = tuple[np.ndarray, np.ndarray]
"""The sorted hashes of the most frequent words and their frequency ranks."""


class Bigrams(NamedTuple):
    """One bigram per token of a block, encoded as indices into the block's sorted word ``ids``."""

    ids: np.ndarray
    rare: np.ndarray
    other: np.ndarray
    tokens_per_text: np.ndarray


def count_words(texts: DataFrame) -> DataFrame:
    """Count ``uses`` per word ``hash`` in the binary ``text``, including the boundary token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = block_slices(batch["text"], BIGRAM_BLOCK_BYTES)
            tokenized = (_tokenize_block(batch["text"][block]) for block in blocks)
            block_counts = [
                (hashes, np.bincount(tokens)) for hashes, tokens, _ in tokenized
            ]
            hashes, counts = sum_by_key(*map(np.concatenate, zip(*block_counts)))
            yield pa.record_batch({"hash": hashes, "uses": counts})

    partial_counts = texts.mapInArrow(count_partition, "hash long, uses long")
    return partial_counts.groupBy("hash").agg(F.sum("uses").alias("uses"))


def rank_words(counts: DataFrame, limit: int = MAX_RANKED_WORDS) -> Ranking:
    """Rank at most ``limit`` words by descending frequency.

    The collected histogram is small, since *n* tokens have at most sqrt(2n) distinct counts.
    """
    cumulative_words = 0
    for frequency, num_words in sorted(
        counts.groupBy("uses").count().collect(), reverse=True
    ):
        cumulative_words += num_words
        if cumulative_words > limit:
            counts = counts.filter(col("uses") > frequency)
            break
    top_words = counts.toArrow().sort_by(
        [("uses", "descending"), ("hash", "ascending")]
    )
    hashes = top_words["hash"].to_numpy()
    ranks = np.argsort(hashes)
    return hashes[ranks], ranks.astype(np.int32)


def extract_bigrams(texts: pa.BinaryArray, ranking: Ranking) -> Bigrams:
    """Lowercase A-Z, split on ASCII whitespace, and pair each token with the previous one."""
    hashes, tokens, tokens_per_text = _tokenize_block(texts)
    order = np.argsort(hashes)
    ranking_indices = lookup_indices(ranking[0], hashes[order])
    is_ranked = ranking_indices < len(ranking[0])
    hashes[order[is_ranked]] = ranking[1][ranking_indices[is_ranked]]
    ids, positions = np.unique(hashes, return_inverse=True)
    second = positions[tokens]
    first = np.roll(second, 1)
    other = np.minimum(first, second) << 1 | (first < second)
    return Bigrams(ids, np.maximum(first, second), other, tokens_per_text)


def to_text_order(rare: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode each bigram into its first and second word."""
    other_is_first = other & 1 == 1
    return np.where(other_is_first, other >> 1, rare), np.where(
        other_is_first, rare, other >> 1
    )


def assign_shards(rare: np.ndarray, other: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard index of each bigram."""
    is_common = rare < _COMMON_WORDS_PER_SHARD * num_shards
    return assign_buckets(rare + (other << 27) * is_common, num_shards)


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash integer keys, such as word ids, evenly into buckets."""
    return (keys.view(np.uint64) * _GOLDEN_RATIO >> 32).view(
        np.int64
    ) * num_buckets >> 32


def distinct_words(*id_arrays: np.ndarray) -> np.ndarray:
    """Return the sorted distinct ids. Most are ranks, which a mask deduplicates without sorting."""
    present = np.zeros(MAX_RANKED_WORDS + 1, bool)
    for ids in id_arrays:
        present[np.minimum(ids, MAX_RANKED_WORDS)] = True
    hashes = np.sort(
        np.concatenate([ids[ids >= MAX_RANKED_WORDS] for ids in id_arrays])
    )
    return np.concatenate([np.flatnonzero(present[:-1]), hashes[run_starts(hashes)]])


class WordIndex:
    """Maps ids to their indices in sorted ``word_ids``; unknown ids map to ``len(word_ids)``."""

    def __init__(self, word_ids: np.ndarray):
        ranks = word_ids[word_ids < MAX_RANKED_WORDS]
        self._words = word_ids
        self._by_rank = np.full(MAX_RANKED_WORDS, len(word_ids), np.int32)
        self._by_rank[ranks] = np.arange(len(ranks))

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        indices = self._by_rank.take(ids, mode="clip").astype(np.int64)
        hashed_positions = np.flatnonzero(ids >= MAX_RANKED_WORDS)
        indices[hashed_positions] = lookup_indices(self._words, ids[hashed_positions])
        return indices

    def numbered(self, rare: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Pack each bigram into an order-preserving key. Unpack with ``split_high_low_bits``."""
        return self[rare] << 32 | self[other >> 1] << 1 | other & 1


def split_high_low_bits(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each integer into its high and low 32 bits."""
    return packed >> 32, packed & 0xFFFFFFFF


def positions_to_ids(
    ids: np.ndarray, rare: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert bigrams from indices into ``ids`` to word ids."""
    return ids[rare], ids[other >> 1] << 1 | other & 1


def _tokenize_block(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's 62-bit word hashes, its tokens as indices into them, and tokens per text."""
    words = split_words(texts, _WHITE_SPACE)
    vocabulary = [*words.vocabulary.to_numpy(zero_copy_only=False), b""]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64) >> 2
    tokens = np.insert(words.ids, np.cumsum(words.counts), len(vocabulary) - 1)
    return hashes.view(np.int64), tokens, words.counts + 1
