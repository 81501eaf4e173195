"""A fastText-style classifier on averaged subword embeddings (Joulin et al., 2017).

Words, bigrams and character n-grams are hashed to rows of an embedding table. A text is represented
by the mean of its embeddings, which a softmax layer maps to class probabilities. Both layers are
trained by stochastic gradient descent (SGD) with model averaging: in each epoch, one task per shard
trains a local replica of the model, and the replicas are then averaged.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from reelstar.llm.arrays import sum_by_key
from reelstar.llm.blocks import map_blocks, encode_utf8
from reelstar.llm.tables import held_out, read_corpus_table
from reelstar.sources.scratch import materialize, scratch_scope, shuffles_released

MAX_EXAMPLES = 20_000
EPOCHS = 8
LEARNING_RATE = 0.3
QUALITY_THRESHOLD = 0.7
HELD_OUT_FOLDS = 4

BUCKET_BITS = 18
DIMENSIONS = 8
CHARACTER_NGRAMS = (3, 4)

_OVERSAMPLE_MARGIN = 100
_EXAMPLES_PER_SHARD = 2_500
_MAX_SHARDS = 64
_MODEL_SLICES = 64
_FNV_PRIME = np.uint32(0x01000193)
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


class Classifier(NamedTuple):
    """Model weights: ``embeddings`` has a row per hash bucket, ``output`` a column per class."""

    embeddings: np.ndarray
    output: np.ndarray


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    classes: int = 2,
    max_examples: int = MAX_EXAMPLES,
    epochs: int = EPOCHS,
    seed: int = 0,
) -> Classifier:
    """Train a classifier on ``labels``, which maps ``doc_id`` to a ``label`` in ``[0, classes)``.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their id. Null or
    out-of-range labels and ids with conflicting labels are ignored, and rows are deduplicated.
    With no training examples, the model predicts a uniform distribution over the classes.
    """
    label = col("label").cast("int")
    valid_labels = materialize(
        labels.filter(col("doc_id").isNotNull() & label.between(0, classes - 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("greatest"))
        .filter(col("label") == col("greatest"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_labels = materialize(sample_examples(valid_labels, max_examples, seed))
    texts = docs.select("doc_id", encode_utf8("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
    num_shards = min(math.ceil(examples.count() / _EXAMPLES_PER_SHARD), _MAX_SHARDS)

    # Zero-initialize the embeddings so that features unseen in training do not favour any class.
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    output = np.random.default_rng(seed).normal(
        0, DIMENSIONS**-0.5, (DIMENSIONS, classes)
    )
    model = Classifier(embeddings, output.astype(np.float32))
    for epoch in range(epochs if num_shards else 0):
        shuffled = examples.withColumn(
            "turn", xxhash64("doc_id", lit(seed), lit(epoch))
        )
        with shuffles_released(docs.sparkSession), scratch_scope():
            model = _train_epoch(
                model, shuffled, num_shards, LEARNING_RATE * (1 - epoch / epochs)
            )
    return model


def sample_examples(labels: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``doc_id`` hashes.

    ``labels`` must be materialized and have distinct ids. Hashes are uniform, so a pre-filter leaves
    about twice ``sample_size`` rows for the single sort task, regardless of the partition count.
    """
    id_hash = xxhash64("doc_id", lit(seed))
    fraction = (2 * sample_size + _OVERSAMPLE_MARGIN) / max(labels.count(), 1)
    return (
        labels.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash)
        .limit(sample_size)
    )


def class_probabilities(
    spark: SparkSession, text: Column | str, model: Classifier
) -> Column:
    """Return an array column of class probabilities. Null, empty and blank texts score the same."""
    # The output layer is linear, so it can be applied to the embeddings before they are averaged.
    logits = spark.sparkContext.broadcast((model.embeddings @ model.output).T.copy())

    def predict_proba(text: bytes) -> np.ndarray:
        means = [
            logits.value.take(indices, axis=1).mean(axis=1)
            for indices in _extract_features(text)
        ]
        return _softmax(np.mean(means, axis=0, dtype=np.float64))

    def classify(blocks: Iterator[pa.BinaryArray]) -> Iterator[pa.Array]:
        for texts in blocks:
            yield pa.array(
                map(predict_proba, texts.to_pylist()), pa.list_(pa.float64())
            )

    return map_blocks(classify, text, "array<double>")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels.quality`` from three of four folds and score all documents."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    is_held_out = held_out(HELD_OUT_FOLDS)
    train_labels = labels.filter(~is_held_out).select(
        "doc_id", col("quality").alias("label")
    )
    score = class_probabilities(spark, "text", train_classifier(docs, train_labels))[1]
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def _train_epoch(
    model: Classifier, examples: DataFrame, num_shards: int, learning_rate: float
) -> Classifier:
    """Train one replica per shard on examples ordered by ``turn`` and return the averaged model.

    Weights are averaged slice by slice on the executors, so the driver collects only one model.
    """
    initial_weights = examples.sparkSession.sparkContext.broadcast(tuple(model))

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            replica = Classifier(*(weights.copy() for weights in initial_weights.value))
            _run_sgd(
                replica, map(itemgetter("text", "label"), shard_rows), learning_rate
            )
            chunks = [
                chunk.tobytes()
                for chunk in np.array_split(np.append(*replica), _MODEL_SLICES)
            ]
            key_columns = {"shard": [shard] * len(chunks), "slice": range(len(chunks))}
            yield pa.record_batch(key_columns | {"weights": chunks})

    slices = materialize(
        examples.withColumn("shard", pmod("turn", lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", "turn")
        .mapInArrow(train_shards, "shard long, slice long, weights binary")
        .groupBy("slice")
        .applyInArrow(_average_weights, "slice long, weights binary")
    ).collect()
    initial_weights.destroy()
    weights = np.frombuffer(b"".join(chunk for _, chunk in sorted(slices)), np.float32)
    layers = np.split(weights, [model.embeddings.size])
    return Classifier(
        *(layer.reshape(previous.shape) for layer, previous in zip(layers, model))
    )


def _average_weights(replicas: pa.Table) -> pa.Table:
    weights = np.frombuffer(
        b"".join(replicas.sort_by("shard")["weights"].to_pylist()), np.float32
    )
    mean = weights.reshape(len(replicas), -1).mean(axis=0)
    return pa.table({"slice": replicas["slice"][:1], "weights": [mean.tobytes()]})


def _run_sgd(
    model: Classifier, examples: Iterable[tuple[bytes, int]], learning_rate: float
) -> None:
    """Update the model in place with one gradient step on each example's cross-entropy loss."""
    embeddings, output = model
    for text, label in examples:
        indices, weights = _embedding_row_weights(text)
        vectors = embeddings.take(indices, axis=0)
        hidden = weights @ vectors
        error = _softmax(hidden @ output)
        error[label] -= 1
        # Normalise each step by its input's squared norm so it does not depend on text length.
        embeddings[indices] = vectors - np.outer(
            weights * (learning_rate / (weights @ weights)), output @ error
        )
        output -= np.outer(hidden * (learning_rate / (1 + hidden @ hidden)), error)


def _embedding_row_weights(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct embedding indices and their weights in the mean embedding."""
    indices, counts = zip(
        *(np.unique(group, return_counts=True) for group in _extract_features(text))
    )
    weights = [count / (count.sum() * len(counts)) for count in counts]
    return sum_by_key(
        np.concatenate(indices), np.concatenate(weights).astype(np.float32)
    )


def _extract_features(text: bytes) -> list[np.ndarray]:
    """Return a text's embedding indices per feature group. Groups have equal weight in the mean."""
    words = [b"", *text.split(), b""]
    hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    # Hashing bigrams by difference maps every bigram of two identical words to the same row.
    feature_groups = [hashes[1:], np.diff(hashes) + 1]
    padded_text = b" ".join(words).decode(errors="replace")
    ngrams = code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    for size in range(2, min(max(CHARACTER_NGRAMS), len(code_points)) + 1):
        ngrams = ngrams[:-1] * _FNV_PRIME + code_points[size - 1 :]
        if size in CHARACTER_NGRAMS:
            feature_groups.append(ngrams)
    return [group * _GOLDEN_RATIO >> (32 - BUCKET_BITS) for group in feature_groups]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
