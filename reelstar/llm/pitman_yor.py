"""Train a hierarchical Pitman-Yor bigram model (Teh, 2006) with distributed Gibbs sampling.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
tokens that follow it and whose dishes are the target words. Each table is in turn a customer of a
parent restaurant shared by all contexts. The parent's base distribution is uniform over the
vocabulary plus one unknown word.

Each sweep has two steps, each materialized before the next. First, bigram shards resample their
table counts, given each context's rate and each target's weight in the parent. Word buckets then
aggregate the new table counts, resample the parent, and sample new rates and weights. Only the
parent's customer and table totals are collected to the driver. Singleton bigrams always have
exactly one table, so the sweeps skip them.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline, lit

from reelstar.llm.arrays import binary_slices, run_starts, sum_by_key
from reelstar.llm.blocks import block_slices, encode_utf8
from reelstar.llm.packing import pack, pack_by_key, unpack, unpack_groups
from reelstar.llm.seating import sample_rates, sample_table_counts
from reelstar.llm.word_pairs import (
    MAX_RANKED_WORDS,
    BIGRAM_BLOCK_BYTES,
    WordIndex,
    assign_buckets,
    count_words,
    distinct_words,
    split_high_low_bits,
    to_text_order,
    positions_to_ids,
    extract_bigrams,
    rank_words,
    assign_shards,
)
from reelstar.operators.frames import union_all
from reelstar.sources.scratch import materialize, scratch_scope, shuffles_released

_MIN_SHARDS = 8
_ENTRY_SCHEMA = "key long, packed binary"
_BUCKET_SCHEMA = (
    "bucket long, packed binary, customers long, tables long,"
    " offers array<struct<shard:long,values:binary>>"
)


@dataclass(frozen=True)
class PitmanYorSettings:
    """Hyperparameters for both model levels, Markov chain length and task sizing."""

    discount: float = 0.8
    strength: float = 50.0
    parent_discount: float = 0.6
    parent_strength: float = 50.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    shard_tokens: int = 3_000_000
    ranked_words: int = MAX_RANKED_WORDS


@dataclass(frozen=True)
class LanguageModel:
    """The retained Gibbs samples. ``entries`` is a materialized table of ``key`` and ``packed`` rows.

    A word id maps to the row (id, count, then per sample: context tables, parent customers, parent
    tables). The two ``bigram_keys(shard)`` map to a shard's singleton bigrams (rare, other) and its
    repeated bigrams (rare, other, count, tables summed over the samples).
    ``parent_totals`` holds the parent's customer and table totals for each sample.
    """

    entries: DataFrame
    ranking: Broadcast
    shards: int
    tokens: int
    vocabulary: int
    parent_totals: list[tuple[int, int]]
    settings: PitmanYorSettings


def bigram_keys(shard: int | Column) -> tuple:
    """Return the singleton and repeated bigram entry keys for a shard number or column."""
    return -1 - 2 * shard, -2 - 2 * shard


def fit_language_model(
    docs: DataFrame, settings: PitmanYorSettings = PitmanYorSettings()
) -> LanguageModel:
    """Fit the model on the ``text`` column.

    An empty text contributes only its end-of-text token, and duplicate rows count each time. The
    result is deterministic for the same texts and settings, regardless of partitioning.
    """
    spark = docs.sparkSession
    texts = docs.select(encode_utf8("text").alias("text"))
    with shuffles_released(spark), scratch_scope() as materialize_result:
        word_counts = materialize(count_words(texts))
        vocab_size, num_tokens = word_counts.agg(
            count("*"), _sum_or_zero("uses")
        ).first()
        ranking = spark.sparkContext.broadcast(
            rank_words(word_counts, settings.ranked_words)
        )
        num_shards = max(_MIN_SHARDS, math.ceil(num_tokens / settings.shard_tokens))
        bigrams = materialize(_count_bigrams(texts, ranking, num_shards))
        shard_state, bucket_state, parent_totals = _run_gibbs_sampler(
            bigrams, num_shards, vocab_size, settings
        )
        singleton_key, repeated_key = bigram_keys(col("shard"))
        entry_dfs = [
            bigrams.select(singleton_key.alias("key"), col("lone").alias("packed")),
            shard_state.select(repeated_key.alias("key"), col("kept").alias("packed")),
            _map_rows(
                bucket_state.select("packed"),
                partial(_build_word_entries, settings.samples),
                _ENTRY_SCHEMA,
            ),
        ]
        entries = materialize_result(union_all(entry_dfs))
    return LanguageModel(
        entries, ranking, num_shards, num_tokens, vocab_size, parent_totals, settings
    )


def _count_bigrams(texts: DataFrame, ranking: Broadcast, num_shards: int) -> DataFrame:
    """Return each shard's singleton (``lone``) and ``repeated`` bigrams, initially one table each."""

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(batch["text"], BIGRAM_BLOCK_BYTES):
                bigrams = extract_bigrams(batch["text"][block], ranking.value)
                distinct, counts = np.unique(
                    bigrams.rare << 32 | bigrams.other, return_counts=True
                )
                rare, other = positions_to_ids(
                    bigrams.ids, *split_high_low_bits(distinct)
                )
                shard_ids, packed = pack_by_key(
                    assign_shards(rare, other, num_shards), [rare, other, counts]
                )
                yield pa.record_batch({"shard": shard_ids, "packed": packed})

    def aggregate_shard(partials: pa.Table) -> pa.Table:
        rare, other, counts = _merge_bigram_counts(partials["packed"].combine_chunks())
        is_singleton = counts == 1
        is_repeated = counts > 1
        initial_state = [
            rare[is_repeated],
            other[is_repeated],
            counts[is_repeated],
            np.ones(is_repeated.sum(), int),
        ]
        packed = {
            "lone": pack([rare[is_singleton], other[is_singleton]]),
            "repeated": pack(initial_state),
        }
        return pa.table({"shard": partials["shard"][:1], **packed})

    partial_counts = texts.mapInArrow(emit_partial_counts, "shard long, packed binary")
    return partial_counts.groupBy("shard").applyInArrow(
        aggregate_shard, "shard long, lone binary, repeated binary"
    )


def _merge_bigram_counts(
    partials: pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge packed (rare, other, count) rows into sorted distinct bigrams and their total counts."""
    rare, other, counts = np.hstack(
        [unpack(partials[block], 3) for block in block_slices(partials)]
    )
    words = distinct_words(rare, other >> 1)
    distinct, totals = sum_by_key(WordIndex(words).numbered(rare, other), counts)
    return *positions_to_ids(words, *split_high_low_bits(distinct)), totals


def _run_gibbs_sampler(
    bigrams: DataFrame, num_shards: int, vocab_size: int, settings: PitmanYorSettings
) -> tuple[DataFrame, DataFrame, list[tuple[int, int]]]:
    """Run all sweeps and return the bigram shards, word buckets and per-sample parent totals."""
    message_schema = "shard long, bucket long, packed binary"
    shard_state = bigrams.select("shard", "repeated", lit(b"").alias("kept"))
    bucket_state = _map_rows(
        bigrams, partial(_emit_word_counts, num_shards), message_schema
    )
    totals = [(vocab_size, vocab_size)]
    for sweep in range(1 + settings.burn_in + settings.samples):
        if sweep:
            word_params = bucket_state.select("bucket", inline("offers"))
            total_weight = settings.parent_strength + totals[-1][0]
            resample_fn = partial(
                _resample_bigram_tables, settings, sweep, num_shards, total_weight
            )
            cogrouped = shard_state.groupBy("shard").cogroup(
                word_params.groupBy("shard")
            )
            shard_state = materialize(
                cogrouped.applyInArrow(resample_fn, shard_state.schema)
            )
        rng = np.random.default_rng([settings.seed, sweep])
        parent_rate = sample_rates(
            totals[-1][1], settings.parent_discount, settings.parent_strength, rng
        )
        resample_fn = partial(
            _resample_parent, settings, sweep, parent_rate / (vocab_size + 1)
        )
        table_counts = _map_rows(
            shard_state.drop("kept"),
            partial(_emit_table_counts, num_shards),
            message_schema,
        )
        word_stats = bucket_state.select("bucket", "packed")
        cogrouped = word_stats.groupBy("bucket").cogroup(table_counts.groupBy("bucket"))
        bucket_state = materialize(cogrouped.applyInArrow(resample_fn, _BUCKET_SCHEMA))
        totals.append(
            tuple(
                bucket_state.agg(
                    _sum_or_zero("customers"), _sum_or_zero("tables")
                ).first()
            )
        )
    return shard_state, bucket_state, totals[-settings.samples :]


def _emit_word_counts(num_buckets: int, shard: pa.RecordBatch) -> pa.RecordBatch:
    """Emit static counts per bucket: (word, count, singletons as context, singletons as target)."""
    singletons = to_text_order(*unpack(shard["lone"], 2))
    rare, other, counts, _ = unpack(shard["repeated"], 4)
    targets = to_text_order(rare, other)[1]
    words = distinct_words(*singletons, targets)
    index = WordIndex(words)
    as_context, as_target = (
        np.bincount(index[ids], minlength=len(words)) for ids in singletons
    )
    word_counts = as_target + _sum_by_index(index[targets], counts, len(words))
    return _emit_to_buckets(
        shard, num_buckets, [words, word_counts, as_context, as_target]
    )


def _emit_table_counts(num_buckets: int, shard: pa.RecordBatch) -> pa.RecordBatch:
    """Emit (word, tables as context, tables as target) per bucket for the repeated bigrams."""
    rare, other, _, tables = unpack(shard["repeated"], 4)
    words, *indices = _index_bigram_words(rare, other)
    return _emit_to_buckets(
        shard,
        num_buckets,
        [words, *[_sum_by_index(idx, tables, len(words)) for idx in indices]],
    )


def _emit_to_buckets(
    shard: pa.RecordBatch, num_buckets: int, columns: list[np.ndarray]
) -> pa.RecordBatch:
    bucket_ids, packed = pack_by_key(assign_buckets(columns[0], num_buckets), columns)
    source_shard = pa.repeat(shard["shard"][0], len(bucket_ids))
    return pa.record_batch(
        {"shard": source_shard, "bucket": bucket_ids, "packed": packed}
    )


def _resample_bigram_tables(
    settings: PitmanYorSettings,
    sweep: int,
    num_buckets: int,
    total_weight: float,
    shard: pa.Table,
    offers: pa.Table,
) -> pa.Table:
    """Resample the table counts of a shard's repeated bigrams.

    ``offers`` holds the per-word rates and weights from each bucket. After burn-in, the sampled
    counts are accumulated in ``kept``.
    """
    rare, other, counts, _ = unpack(shard["repeated"], 4)
    words, contexts, targets = _index_bigram_words(rare, other)
    word_params = np.frombuffer(
        b"".join(offers.sort_by("bucket")["values"].to_pylist()), np.float32
    )
    bucket_order = np.argsort(assign_buckets(words, num_buckets), kind="stable")
    rates, weights = word_params.reshape(-1, 2)[np.argsort(bucket_order)].T.astype(
        float
    )
    dish_rates = rates[contexts] * weights[targets] / total_weight
    rng = np.random.default_rng([settings.seed, sweep, 1, shard["shard"][0].as_py()])
    tables = sample_table_counts(counts, dish_rates, settings.discount, rng)
    accumulated = shard["kept"]
    if sweep > settings.burn_in:
        previous_sums = unpack(accumulated, 4)[3] if sweep > settings.burn_in + 1 else 0
        accumulated = pack([rare, other, counts, previous_sums + tables])
    repeated = pack([rare, other, counts, tables])
    return pa.table(
        {"shard": shard["shard"], "repeated": repeated, "kept": accumulated}
    )


def _resample_parent(
    settings: PitmanYorSettings,
    sweep: int,
    appeal: float,
    bucket: pa.Table,
    table_counts: pa.Table,
) -> pa.Table:
    """Sum a bucket's table counts per word, then sample parent table counts, rates and weights.

    ``appeal`` is the parent's rate times the uniform base probability. A weight is one unnormalised
    component of the parent's Dirichlet posterior. The ``offers`` column gives each shard the rates
    and weights of the words it sent, in the same order. After burn-in, each word's sample (context
    tables, parent customers, parent tables) is appended to its packed row.
    """
    ids, *columns = unpack(
        bucket["packed"], 4 + 3 * max(sweep - settings.burn_in - 1, 0)
    )
    words, word_indices = np.unique(ids, return_inverse=True)
    columns = [_sum_by_index(word_indices, column, len(words)) for column in columns]
    shard_indices, (ids, as_context, as_target) = unpack_groups(
        table_counts["packed"], 3
    )
    word_indices = np.searchsorted(words, ids)
    context_tables = columns[1] + _sum_by_index(word_indices, as_context, len(words))
    customers = columns[2] + _sum_by_index(word_indices, as_target, len(words))

    rng = np.random.default_rng([settings.seed, sweep, 2, bucket["bucket"][0].as_py()])
    tables = sample_table_counts(
        customers, np.full(len(words), appeal), settings.parent_discount, rng
    )
    rates = sample_rates(context_tables, settings.discount, settings.strength, rng)
    weights = rng.gamma(customers - settings.parent_discount * tables + appeal)
    values = np.column_stack([rates, weights]).astype(np.float32)[word_indices]
    offsets = (
        np.append(run_starts(shard_indices), len(shard_indices)) * 2 * values.itemsize
    )
    word_params = [
        table_counts["shard"].combine_chunks(),
        binary_slices(values.ravel(), offsets),
    ]
    word_params = pa.StructArray.from_arrays(word_params, ["shard", "values"])
    sample = [context_tables, customers, tables] if sweep > settings.burn_in else []
    return pa.table(
        {
            "bucket": bucket["bucket"][:1],
            "packed": pack([words, *columns, *sample]),
            "customers": [customers.sum()],
            "tables": [tables.sum()],
            "offers": pa.ListArray.from_arrays([0, len(word_params)], word_params),
        }
    )


def _index_bigram_words(
    rare: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct words and the indices of each bigram's context and target."""
    words = distinct_words(rare, other >> 1)
    return words, *to_text_order(
        *split_high_low_bits(WordIndex(words).numbered(rare, other))
    )


def _build_word_entries(samples: int, bucket: pa.RecordBatch) -> pa.RecordBatch:
    words, counts, _, _, *sample_columns = unpack(bucket["packed"], 4 + 3 * samples)
    packed = pack([words, counts, *sample_columns], np.arange(len(words)))
    return pa.record_batch({"key": words, "packed": packed})


def _map_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each row, where a row holds a whole shard or bucket."""

    def apply_per_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (func(batch.slice(i, 1)) for batch in batches for i in range(len(batch)))

    return df.mapInArrow(apply_per_row, schema)


def _sum_by_index(indices: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    return np.bincount(indices, values, length).astype(np.int64)


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0))
