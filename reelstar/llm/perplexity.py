"""Score texts with a Pitman-Yor model that is too large to broadcast.

Each block of documents sends its bigrams as requests to the model's shards. Each shard looks up the
word entries it needs and returns partial sums per document. A hot shard, caused by a very frequent
bigram or a corpus much larger than the training corpus, is salted across several replicas.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, length, lit, spark_partition_id

from reelstar.llm.arrays import sizes_to_offsets, lookup_indices, run_starts
from reelstar.llm.blocks import block_slices, encode_utf8
from reelstar.llm.packing import pack, pack_by_key, unpack, unpack_groups
from reelstar.llm.pitman_yor import (
    LanguageModel,
    PitmanYorSettings,
    fit_language_model,
    bigram_keys,
)
from reelstar.llm.tables import held_out, read_corpus_table
from reelstar.llm.word_pairs import (
    BIGRAM_BLOCK_BYTES,
    WordIndex,
    distinct_words,
    split_high_low_bits,
    to_text_order,
    positions_to_ids,
    extract_bigrams,
    assign_shards,
)
from reelstar.operators.joins import lookup_join

HELD_OUT_FOLDS = 7

# Log-probability sums are shuffled as fixed-point integers in this unit.
_FIXED_POINT_UNIT = -(2.0**-32)

_REQUEST_BATCH_BYTES = 1 << 18

_SHARD_REPLICA_KEYS = ["shard", "copy"]
_REQUEST_SCHEMA = (
    "shard long, copy long, block long, doc_ids array<long>, packed binary"
)
_RESPONSE_SCHEMA = "block long, doc_ids array<long>, packed binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    A text's tokens are its words plus an end-of-text token, so a null or empty text has one token.
    ``score`` is the log10 probability of the text, with each token's probability averaged over the
    model's samples. ``base_score`` is the log10 probability under a unigram model with add-one
    smoothing, and ``n_known`` counts in-vocabulary tokens. A model trained on an empty corpus
    contains only the unknown word and scores every text as 0.

    ``docs`` should be materialized, since a retried task must read its rows in the same order.
    """
    texts = docs.select(col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    partition_sizes = texts.groupBy(spark_partition_id()).agg(
        F.sum(length("text") + 1).alias("bytes")
    )
    num_blocks = (
        partition_sizes.agg(F.sum(ceil(col("bytes") / BIGRAM_BLOCK_BYTES))).first()[0]
        or 1
    )
    token_quota = max(1, 3 * model.settings.shard_tokens // num_blocks)
    request_fn = partial(_build_requests, model.ranking, model.shards, token_quota)
    requests = texts.mapInArrow(request_fn, _REQUEST_SCHEMA).groupBy(
        _SHARD_REPLICA_KEYS
    )

    lookup_keys = requests.applyInArrow(
        _get_lookup_keys, "shard long, copy long, key long"
    )
    entries = lookup_join(lookup_keys, model.entries, "key").groupBy(
        _SHARD_REPLICA_KEYS
    )
    score_fn = partial(
        _score_requests,
        model.settings,
        model.tokens,
        model.vocabulary,
        model.parent_totals,
    )
    responses = requests.cogroup(entries).applyInArrow(score_fn, _RESPONSE_SCHEMA)
    scores = responses.groupBy("block").applyInArrow(
        _aggregate_responses, _SCORE_SCHEMA
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on six of seven folds and score all documents."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = held_out(HELD_OUT_FOLDS)
    model = fit_language_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _build_requests(
    ranking: Broadcast, shards: int, token_quota: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one request per block and shard, with a packed (rare, other, document) row per token.

    A block with up to n times its ``token_quota`` for a shard picks one of n replicas at random.
    Only the block's first request carries its ``doc_ids``.
    """
    block_ids = count(TaskContext.get().partitionId() << 32)
    for docs in (
        b[block]
        for b in batches
        for block in block_slices(b["text"], BIGRAM_BLOCK_BYTES)
    ):
        block_id = next(block_ids)
        bigrams = extract_bigrams(docs["text"], ranking.value)
        rare, order = split_high_low_bits(
            np.sort(bigrams.rare << 32 | np.arange(len(bigrams.rare)))
        )
        rare, other = positions_to_ids(bigrams.ids, rare, bigrams.other[order])
        doc_indices = np.repeat(np.arange(len(docs)), bigrams.tokens_per_text)[order]
        shard_ids = assign_shards(rare, other, shards)
        target_shards, packed = pack_by_key(shard_ids, [rare, other, doc_indices])
        replica_counts = -(-np.bincount(shard_ids)[target_shards] // token_quota)
        id_offsets = np.minimum(
            np.arange(len(target_shards) + 1, dtype=np.int32), 1
        ) * len(docs)
        yield pa.record_batch(
            {
                "shard": target_shards,
                "copy": np.random.default_rng(block_id).integers(replica_counts),
                "block": np.full(len(target_shards), block_id),
                "doc_ids": pa.ListArray.from_arrays(id_offsets, docs["doc_id"]),
                "packed": packed,
            }
        )


def _get_lookup_keys(requests: pa.Table) -> pa.Table:
    """Return the model entry keys for the shard's bigrams and for every requested word."""
    words = np.empty(0, np.int64)
    for chunk in block_slices(requests["packed"]):
        rare, other, _ = unpack(requests["packed"][chunk], 3)
        words = distinct_words(words, rare, other >> 1)
    keys = np.append(words, bigram_keys(requests["shard"][0].as_py()))
    replica_columns = {
        name: pa.repeat(requests[name][0], len(keys)) for name in _SHARD_REPLICA_KEYS
    }
    return pa.table(replica_columns | {"key": keys})


def _score_requests(
    settings: PitmanYorSettings,
    tokens: int,
    vocabulary: int,
    parent_totals: list[tuple[int, int]],
    requests: pa.Table,
    entries: pa.Table,
) -> pa.Table:
    """Return packed (document, tokens, known tokens, base score, score) rows for each block."""

    def unpack_entries(predicate: pc.Expression, num_columns: int) -> np.ndarray:
        return unpack(entries.filter(predicate).sort_by("key")["packed"], num_columns)

    # Append a column of zeros to represent all out-of-vocabulary words.
    word_stats = np.pad(
        unpack_entries(pc.field("key") >= 0, 2 + 3 * settings.samples), ((0, 0), (0, 1))
    )
    words = word_stats[0, :-1].copy()
    word_counts = word_stats[1].copy()
    context_tables, parent_customers, parent_tables = (
        word_stats[start::3] for start in (2, 3, 4)
    )
    total_customers, total_tables = np.array(parent_totals).T[:, :, None]
    uniform_mass = (
        settings.parent_strength + settings.parent_discount * total_tables
    ) / (vocabulary + 1)
    parent_probs = (
        parent_customers - settings.parent_discount * parent_tables + uniform_mass
    )
    parent_probs /= settings.parent_strength + total_customers
    backoff_weights = (
        settings.strength + settings.discount * context_tables
    ) / settings.samples
    base_scores = np.log10((word_counts + 1) / (tokens + vocabulary + 1))

    index = WordIndex(words)
    singleton_key, repeated_key = bigram_keys(requests["shard"][0].as_py())
    singletons = index.numbered(*unpack_entries(pc.field("key") == singleton_key, 2))
    rare, other, bigram_counts, table_sums = unpack_entries(
        pc.field("key") == repeated_key, 4
    )
    bigrams = np.append(singletons, index.numbered(rare, other))
    discounted_counts = (
        bigram_counts - settings.discount * table_sums / settings.samples
    )
    discounted_counts = np.append(
        np.full(len(singletons), 1 - settings.discount), discounted_counts
    )
    # Drop bigrams with an unrequested word, which would be mistaken for the unknown word.
    valid_indices = np.flatnonzero(
        np.maximum(*to_text_order(*split_high_low_bits(bigrams))) < len(words)
    )
    valid_indices = valid_indices[np.argsort(bigrams[valid_indices], kind="stable")]
    bigrams = bigrams[valid_indices]
    discounted_counts = np.append(discounted_counts[valid_indices], 0)

    responses = []
    for chunk in block_slices(requests["packed"], _REQUEST_BATCH_BYTES):
        block_indices, (rare, other, doc_indices) = unpack_groups(
            requests["packed"][chunk], 3
        )
        requested_bigrams = index.numbered(rare, other)
        contexts, targets = to_text_order(*split_high_low_bits(requested_bigrams))
        weights = discounted_counts[lookup_indices(bigrams, requested_bigrams)]
        weights += sum(
            backoff[contexts] * probs[targets]
            for backoff, probs in zip(backoff_weights, parent_probs)
        )
        scores = np.log10(
            np.minimum(weights / (settings.strength + word_counts[contexts]), 1)
        )
        metrics = [
            word_counts[targets] > 0,
            base_scores[targets] / _FIXED_POINT_UNIT,
            scores / _FIXED_POINT_UNIT,
        ]
        responses.append(_sum_by_document(block_indices, doc_indices, metrics))
    return requests.select(["block", "doc_ids"]).append_column(
        "packed", pa.chunked_array(responses)
    )


def _sum_by_document(
    block_indices: np.ndarray, doc_indices: np.ndarray, metrics: list[np.ndarray]
) -> pa.BinaryArray:
    """Return packed (document, token count, rounded sum of each metric) rows for each block."""
    block_offsets = sizes_to_offsets(
        np.maximum.reduceat(doc_indices, run_starts(block_indices)) + 1
    )[:-1]
    bins = block_offsets[block_indices] + doc_indices
    sums = [
        np.rint(np.bincount(bins, metric)).astype(np.int64)
        for metric in [None, *metrics]
    ]
    used_bins = np.flatnonzero(sums[0])
    doc_indices = (
        used_bins
        - block_offsets[np.searchsorted(block_offsets, used_bins, "right") - 1]
    )
    return pack(
        [doc_indices, *[total[used_bins] for total in sums]],
        np.searchsorted(used_bins, block_offsets),
    )


def _aggregate_responses(responses: pa.Table) -> pa.Table:
    doc_indices, *metrics = unpack(responses["packed"], 5)
    n_tokens, n_known, base_score, score = (
        np.bincount(doc_indices, metric) for metric in metrics
    )
    return pa.table(
        {
            "doc_id": pc.list_flatten(responses["doc_ids"]),
            "n_tokens": n_tokens.astype(np.int64),
            "n_known": n_known.astype(np.int64),
            "base_score": base_score * _FIXED_POINT_UNIT,
            "score": score * _FIXED_POINT_UNIT,
        }
    )
