"""Near-duplicate detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated before the similarity search, so a text with millions of copies is a
single node in the match graph. Duplicate groups are the connected components of that graph.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lower,
    lpad,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from reelstar.llm.blocks import map_blocks, encode_utf8
from reelstar.llm.bloom import build_bloom_filter
from reelstar.llm.components import connected_components
from reelstar.llm.hamming import find_hamming_pairs
from reelstar.llm.tables import read_corpus_table
from reelstar.operators.joins import lookup_join
from reelstar.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_HASH_BATCH_SIZE = 1 << 15


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return a text's SimHash as a long: the bitwise majority of its shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace, and repeated shingles count each time. A
    text shorter than a shingle forms a single shingle, and a text with no words hashes to zero.
    """

    def compute_fingerprints(blocks: Iterator[pa.BinaryArray]) -> Iterator[pa.Array]:
        for texts in blocks:
            packed = b"".join(
                _simhash(text, shingle_words) for text in texts.to_pylist()
            )
            yield pa.array(np.frombuffer(packed, np.int64))

    return map_blocks(compute_fingerprints, text, "long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``group``, ``component_id`` and ``group_size``.

    Fingerprints match if their Hamming distance is at most ``max_distance``. ``group`` is the
    smallest fingerprint in the connected component. ``component_id`` is its smallest ``doc_id``, or
    null if all its ids are null.
    """
    fingerprints = docs.select(
        "doc_id", simhash_fingerprint("text", shingle_words).alias("fingerprint")
    )
    return _with_groups(materialize(fingerprints), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, with all its columns, choosing the smallest id (nulls last).

    ``docs`` is scanned three times. A Bloom filter keeps rows without duplicates out of the shuffle.
    """
    digest = unhex(sha2(encode_utf8("text"), 256))
    fingerprint = simhash_fingerprint("text", shingle_words)
    fingerprints = docs.select(
        "doc_id", digest.alias("digest"), fingerprint.alias("fingerprint")
    )
    duplicates = _with_groups(materialize(fingerprints), max_distance).filter(
        col("group_size") > 1
    )
    digest_groups = materialize(duplicates.select("digest", "group").distinct())
    is_candidate = build_bloom_filter(digest_groups.select("digest"), repeated=False)(
        digest
    )

    candidates = docs.filter(is_candidate).select(
        struct("*").alias("row"), digest.alias("digest")
    )
    false_positive_key = when(col("group").isNull(), col("digest"))
    sort_key = struct(isnull("row.doc_id"), "row.doc_id", "digest")
    deduplicated = (
        lookup_join(candidates, digest_groups, "digest", "left")
        .groupBy("group", false_positive_key)
        .agg(min_by("row", sort_key).alias("row"))
    )
    return docs.filter(~is_candidate).union(deduplicated.select("row.*"))


def report_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint along with its group's smallest id and size."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    groups = find_near_duplicates(read_corpus_table(spark, data_dir))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "group_size"
    )


def _with_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add the duplicate group columns to a materialized table of ``doc_id`` and ``fingerprint``."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("rows")
        )
    )
    components = connected_components(find_hamming_pairs(nodes, max_distance))
    group_ids = components.select(
        col("node").alias("fingerprint"), col("root").alias("group")
    )
    matched_nodes = materialize(nodes.join(group_ids, "fingerprint"))
    group_stats = matched_nodes.groupBy("group").agg(
        F.min("first").alias("component_id"), F.sum("rows").alias("group_size")
    )
    matched_groups = lookup_join(
        matched_nodes.select("fingerprint", "group"), group_stats, "group"
    )
    group_lookup = nodes.join(matched_groups, "fingerprint", "left").select(
        "fingerprint",
        coalesce("group", "fingerprint").alias("group"),
        coalesce("component_id", "first").alias("component_id"),
        coalesce("group_size", "rows").alias("group_size"),
    )
    return lookup_join(fingerprints, group_lookup, "fingerprint")


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
