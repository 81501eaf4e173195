"""Benchmark decontamination: find corpus passages that also appear in a benchmark.

Each task processes its documents shard by shard. It builds a word-level FM-index, searches it for
every benchmark window (word n-gram), and merges the matches into spans. The corpus is not shuffled.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    pmod,
    sha2,
    size,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from reelstar.llm.arrays import (
    group_into_lists,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from reelstar.llm.blocks import TokenizedBlock, block_slices, split_words, encode_utf8
from reelstar.llm.fm_index import FMIndex
from reelstar.llm.tables import read_corpus_table
from reelstar.sources.scratch import materialize

WINDOW_WORDS = 10

# Target size of each broadcast benchmark block; larger benchmarks require multiple passes.
BENCHMARK_BLOCK_BYTES = 16 << 20

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

_SPAN_FIELDS = ["first_word", "end_word", "start", "end"]
_MATCHES_TYPE = (
    "struct<n_words:long,item_ids:array<string>,"
    "spans:array<struct<first_word:long,end_word:long,start:long,end:long>>>"
)


class _BenchmarkWindows(NamedTuple):
    """Sliding windows of one benchmark block, each ``words[end - length : end]`` within an item."""

    item_ids: pa.StringArray
    vocabulary: pa.BinaryArray
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return each document as a ``row`` struct, with ``n_words``, ``item_ids`` and ``spans``.

    A window is ``window`` consecutive words of an item's ``text``, or the whole item if shorter.
    Matching ignores ASCII case and punctuation. Overlapping or adjacent matches are merged into one
    span, with word offsets ``first_word`` to ``end_word`` and code point offsets ``start`` to
    ``end`` (end-exclusive). ``item_ids`` are deduplicated and sorted as strings. Items with a null
    ID are matched but not listed, and items with no words match nothing.
    """
    items = benchmark.select(
        col("item_id").cast("string"), encode_utf8("text").alias("text")
    ).distinct()
    item_size = length("text") + coalesce(length("item_id"), lit(0))
    num_blocks = max(
        1, math.ceil((items.agg(F.sum(item_size)).first()[0] or 0) / block_bytes)
    )
    sc = docs.sparkSession.sparkContext
    null_matches = lit(None).cast(_MATCHES_TYPE)
    result = docs.select(struct("*").alias("row"), null_matches.alias("findings"))
    for block_id in range(num_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        windows = sc.broadcast(tuple(_build_windows(block.toArrow(), window)))
        result = materialize(result) if block_id else result
        result = result.withColumn(
            "findings", _find_matches(windows, "row.text", "findings")
        )
    return result.select("row", "findings.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that contain any benchmark window, leaving the rest unchanged."""
    matches = find_contamination(docs, benchmark, window)
    return matches.filter(size("spans") == 0).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated spans from ``text``, keeping all rows. Null text stays null."""
    text = col("row.text")
    starts = array_prepend("spans.end", lit(0).cast("long"))
    ends = array_append("spans.start", length(text).cast("long"))
    segments = zip_with(
        starts, ends, lambda start, end: substr(text, start + 1, end - start)
    )
    cleaned = when(text.isNotNull(), array_join(segments, ""))
    matches = find_contamination(docs, benchmark, window)
    return matches.select(col("row").withField("text", cleaned).alias("row")).select(
        "row.*"
    )


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of contaminated words and matched benchmark items per document."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    zero = lit(0).cast("long")
    hits = aggregate(
        "spans", zero, lambda acc, span: acc + span["end_word"] - span["first_word"]
    )
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "row.doc_id",
        "n_words",
        hits.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def _build_windows(items: pa.Table, window: int) -> _BenchmarkWindows:
    words = split_words(items["text"].combine_chunks(), _SEPARATORS)
    lengths = np.minimum(words.counts, window)
    num_windows = (words.counts - lengths + 1) * (lengths > 0)
    return _BenchmarkWindows(
        items["item_id"].combine_chunks().cast(pa.string()),
        words.vocabulary,
        words.ids,
        concat_ranges(
            sizes_to_offsets(words.counts)[:-1] + lengths, num_windows
        ).astype(np.int32),
        np.repeat(lengths, num_windows).astype(np.int32),
        np.repeat(np.arange(len(items), dtype=np.int32), num_windows),
    )


def _find_matches(windows: Broadcast, text_col: str, prev_matches_col: str) -> Column:
    """Match texts against one benchmark block and merge the results with ``prev_matches_col``."""

    @arrow_udf(_MATCHES_TYPE)
    def search_shards(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, prev_matches in batches:
            for shard in block_slices(texts):
                yield _find_matches_in_shard(
                    texts[shard], prev_matches[shard], _BenchmarkWindows(*windows.value)
                )

    return search_shards.asNondeterministic()(encode_utf8(text_col), prev_matches_col)


def _find_matches_in_shard(
    texts: pa.BinaryArray, prev_matches: pa.StructArray, windows: _BenchmarkWindows
) -> pa.Array:
    words = split_words(texts, _SEPARATORS)
    # End each document with a unique sentinel so matches cannot cross document boundaries.
    num_docs = len(texts)
    index = FMIndex(
        np.insert(words.ids + num_docs, np.cumsum(words.counts), np.arange(num_docs))
    )
    text_starts = sizes_to_offsets(words.counts + 1)
    symbols = pc.add(
        pc.index_in(windows.vocabulary, words.vocabulary), num_docs
    ).fill_null(-1)
    rows, match_counts = index.search(
        symbols.to_numpy()[windows.words], windows.ends, windows.lengths
    )

    # Identical windows match the same index rows, so locate each distinct phrase only once.
    matched = np.flatnonzero(match_counts)
    matched = matched[np.lexsort((windows.lengths[matched], rows[matched]))]
    bounds = np.append(
        run_starts(rows[matched], windows.lengths[matched]), len(matched)
    )
    unique_windows = matched[bounds[:-1]]
    phrase_ids = np.repeat(np.arange(len(unique_windows)), match_counts[unique_windows])
    starts = index.locate(
        concat_ranges(rows[unique_windows], match_counts[unique_windows])
    )
    doc_idx = np.searchsorted(text_starts, starts, "right") - 1

    matched_docs, matched_phrases = np.divmod(
        np.unique(doc_idx << 32 | phrase_ids), 1 << 32
    )
    window_counts = np.diff(bounds)[matched_phrases]
    item_idx = windows.items[
        matched[concat_ranges(bounds[matched_phrases], window_counts)]
    ]
    _, prev_ids, prev_spans = prev_matches.flatten()
    item_ids = _merge_item_ids(
        np.repeat(matched_docs, window_counts),
        windows.item_ids.take(item_idx),
        prev_ids,
    )
    spans = _merge_spans(
        starts, starts + windows.lengths[unique_windows][phrase_ids], prev_spans, words
    )
    return pa.StructArray.from_arrays(
        [pa.array(words.counts), item_ids, spans], ["n_words", "item_ids", "spans"]
    )


def _merge_item_ids(
    doc_idx: np.ndarray, item_ids: pa.StringArray, prev_ids: pa.ListArray
) -> pa.ListArray:
    """Merge new and previous item IDs into a sorted, deduplicated list per document."""
    doc_idx = np.concatenate([doc_idx, pc.list_parent_indices(prev_ids)])
    item_ids = pa.concat_arrays([item_ids, prev_ids.flatten().cast(pa.string())])
    pairs = pa.table({"owner": doc_idx, "id": item_ids}).drop_null()
    pairs = pairs.group_by(["owner", "id"], use_threads=False).aggregate([])
    pairs = pairs.sort_by([("owner", "ascending"), ("id", "ascending")])
    return group_into_lists(
        pairs["owner"].to_numpy(), pairs["id"].combine_chunks(), len(prev_ids)
    )


def _merge_spans(
    starts: np.ndarray,
    ends: np.ndarray,
    prev_spans: pa.ListArray,
    words: TokenizedBlock,
) -> pa.ListArray:
    """Merge new intervals, given as index positions, with each document's previous spans."""
    text_starts = sizes_to_offsets(words.counts + 1)
    doc_offsets = text_starts[pc.list_parent_indices(prev_spans).to_numpy()]
    first_words, end_words, _, _ = (
        field.to_numpy() for field in prev_spans.flatten().flatten()
    )
    starts = np.sort(np.concatenate([starts, doc_offsets + first_words]))
    ends = np.sort(np.concatenate([ends, doc_offsets + end_words]))
    merge_idx = np.flatnonzero(starts[1:] <= ends[:-1])
    starts = np.delete(starts, merge_idx + 1)
    ends = np.delete(ends, merge_idx)

    doc_idx = np.searchsorted(text_starts, starts, "right") - 1
    first, last = starts - doc_idx, ends - doc_idx - 1
    byte_offsets = [words.text_starts[doc_idx], words.starts[first], words.ends[last]]
    continuation_bytes = np.flatnonzero(words.data >> 6 == 2)
    base, start, end = (
        pos - np.searchsorted(continuation_bytes, pos) for pos in byte_offsets
    )
    fields = [
        starts - text_starts[doc_idx],
        ends - text_starts[doc_idx],
        start - base,
        end - base,
    ]
    return group_into_lists(
        doc_idx, pa.StructArray.from_arrays(fields, _SPAN_FIELDS), len(prev_spans)
    )
