"""Two-pass exact deduplication that shuffles only candidate duplicates.

The first pass builds a Bloom filter that flags repeated text digests. In the second, unflagged rows
go straight to the output and the remaining candidates are grouped by their full digest, so a false
positive adds a little work but never drops a row.

Texts are duplicates if they are equal after removing ASCII whitespace. Each group keeps the longest
text, breaking ties by smallest ``doc_id`` (nulls last). If rows still tie, exactly one is kept.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from reelstar.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter
from reelstar.llm.tables import read_corpus_table
from reelstar.operators.joins import lookup_join
from reelstar.sources.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"


def find_exact_duplicates(
    docs: DataFrame, filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row."""
    digests = materialize(
        docs.select(
            "doc_id",
            _normalized_text_hash().alias("digest"),
            _dedup_sort_key(monotonically_increasing_id()).alias("precedence"),
        )
    )
    bloom_filter = build_bloom_filter(
        digests.select("digest"), repeated=True, max_bytes=filter_bytes
    )
    is_candidate = bloom_filter(col("digest"))
    unique_docs = digests.filter(~is_candidate).withColumns(
        {"first": col("precedence"), "group_size": lit(1).cast("long")}
    )
    candidates = digests.filter(is_candidate)
    groups = candidates.groupBy("digest").agg(
        F.min("precedence").alias("first"), count("*").alias("group_size")
    )
    return unique_docs.unionByName(lookup_join(candidates, groups, "digest")).select(
        "doc_id",
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("first.tie_break") == col("precedence.tie_break")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Keep one row per group of duplicate texts, preserving all columns.

    ``docs`` is scanned three times. Partial aggregation means each task shuffles only its
    top-ranked row for each digest.
    """
    digests = materialize(docs.select(_normalized_text_hash().alias("digest")))
    is_candidate = build_bloom_filter(digests, repeated=True, max_bytes=filter_bytes)(
        _normalized_text_hash()
    )
    best_row = min_by(
        struct("*"), _dedup_sort_key(xxhash64(_text_or_empty(), isnull("text")))
    )
    deduplicated = (
        docs.filter(is_candidate)
        .groupBy(_normalized_text_hash().alias("digest"))
        .agg(best_row.alias("row"))
    )
    return docs.filter(~is_candidate).union(deduplicated.select("row.*"))


def report_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate group size and the ID of the document to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _normalized_text_hash() -> Column:
    normalized = _text_or_empty()
    for character in WHITE_SPACE:
        normalized = replace(normalized, lit(character), lit(""))
    return unhex(sha2(normalized, 256))


def _dedup_sort_key(tie_break: Column) -> Column:
    """Build a sort key that orders the row to keep first."""
    return struct(
        (-length(_text_or_empty())).alias("shortness"),
        isnull("doc_id").alias("anonymous"),
        "doc_id",
        tie_break.alias("tie_break"),
    )
