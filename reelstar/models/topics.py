"""Topic modelling of user tags with latent Dirichlet allocation (LDA), using movies as documents.

The model is a DataFrame with one row per tag, so the vocabulary size is unbounded. Each pass
processes every movie: it joins the movie-tag pairs to the model, infers their topic shares in
batches of movies, and aggregates those shares by tag to update the model.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    lit,
    log1p,
    log2,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from reelstar.functions.text import normal_form
from reelstar.operators.frames import filter_not_null
from reelstar.operators.joins import lookup_join
from reelstar.operators.ranking import top_n_per_group
from reelstar.sources.scratch import materialize, scratch_scope
from reelstar.sources.tables import read_table

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PASSES = 12

_MOVIE_PRIOR = 0.2
_TAG_PRIOR = 0.1
_STEPS_PER_PASS = 20
_USES_PER_BLOCK = 200_000
_MIN_BLOCKS = 8

# Blocks are passed to the Arrow UDF in batches of about this many movie-tag pairs, split by movie.
_USES_PER_BATCH = 25_000

# A movie with more tags than this is split into chunks, and their topic shares are summed.
_TAGS_PER_PIECE = 20_000


def fit_movie_topics(
    tags: DataFrame, topics: int = 16, label_tags: int = 5, passes: int = PASSES
) -> DataFrame:
    """Fit LDA and return each tagged movie's ``weight`` per ``topic``, with the topic's top tags.

    A movie's weights sum to 1. Tags are normalized to merge spelling variants, and tag counts per
    movie are log-scaled.
    """
    with scratch_scope() as materialize_result:
        uses = _batch_tag_weights(tags)
        # Initialize by assigning all of a movie's tags to a single topic.
        seed_topic = pmod(xxhash64("movie_id"), topics)
        shares = [
            when(seed_topic == i, col("strength")).otherwise(0.0) for i in range(topics)
        ]
        assignments = uses.withColumn("shares", array(*shares))
        for _ in range(passes):
            model = materialize(
                assignments.groupBy("tag").agg(_sum_shares_by_topic(topics))
            )
            assignments = _assign_topics(uses, model, topics)
        mixtures = materialize_result(
            assignments.groupBy("movie_id").agg(_sum_shares_by_topic(topics))
        )
        labels = _build_topic_labels(model, topics, label_tags)
    return mixtures.select(
        "movie_id", _sum_shares_across_topics(), posexplode("shares")
    ).select(
        "movie_id",
        (col("pos").cast("long") + 1).alias("topic"),
        ((col("col") + _MOVIE_PRIOR) / (col("sum") + topics * _MOVIE_PRIOR)).alias(
            "weight"
        ),
        lit(labels)[col("pos")].alias("topic_tags"),
    )


def tag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to the tags and return each movie's topic distribution."""
    return fit_movie_topics(read_table(spark, data_dir, "tags"))


def _batch_tag_weights(tags: DataFrame) -> DataFrame:
    """Compute the weight (``strength``) of each movie-tag pair and assign it to a ``batch``."""
    uses = materialize(
        filter_not_null(tags, "movie_id", "tags")
        .groupBy("movie_id", normal_form("tags").alias("tag"))
        .agg((log2(F.count("*")) + 1).alias("strength"))
    ).filter(col("tag") != "")
    row_count = uses.count()
    num_blocks = max(_MIN_BLOCKS, math.ceil(row_count / _USES_PER_BLOCK))
    batches_per_block = max(1, math.ceil(row_count / num_blocks / _USES_PER_BATCH))
    chunk_counts = uses.groupBy("movie_id").agg(
        ceil(F.count("*") / _TAGS_PER_PIECE).alias("pieces")
    )
    block_id = pmod(xxhash64(pmod(xxhash64("tag"), "pieces"), "movie_id"), num_blocks)
    batch_id = block_id * batches_per_block + pmod(
        F.hash("movie_id"), batches_per_block
    )
    joined = lookup_join(uses, chunk_counts, "movie_id")
    return materialize(joined.select(*uses.columns, batch_id.alias("batch")))


def _assign_topics(uses: DataFrame, model: DataFrame, topics: int) -> DataFrame:
    """Distribute each movie-tag pair's ``strength`` across the topics as a ``shares`` array."""
    vocab_size, topic_totals = model.agg(
        F.count("*"), _sum_shares_by_topic(topics)
    ).first()
    topic_sizes = np.array(topic_totals, float) + _TAG_PRIOR * vocab_size
    joined = lookup_join(uses, model, "tag")
    return joined.groupBy("batch").applyInArrow(
        lambda batch: _assign_topics_in_block(batch, topic_sizes), joined.schema
    )


def _assign_topics_in_block(uses: pa.Table, topic_sizes: np.ndarray) -> pa.Table:
    """Replace the tag-level ``shares`` with the topic shares inferred for each movie-tag pair."""
    uses = uses.sort_by("movie_id")
    movie_ids = uses["movie_id"].to_numpy()
    _, starts, movie_idx = np.unique(movie_ids, return_index=True, return_inverse=True)
    strengths = uses["strength"].to_numpy()[:, None]
    tag_shares = (
        uses["shares"].combine_chunks().flatten().to_numpy().reshape(len(uses), -1)
    )
    # Discount the movie's own contribution, so a tag is evidence only if other movies have it too.
    leave_one_out_factor = 1 - strengths / tag_shares.sum(axis=1, keepdims=True)
    scores = likelihood = (tag_shares * leave_one_out_factor + _TAG_PRIOR) / topic_sizes
    for _ in range(_STEPS_PER_PASS):
        shares = strengths * scores / scores.sum(axis=1, keepdims=True)
        scores = (
            likelihood
            * _exp_digamma(np.add.reduceat(shares, starts) + _MOVIE_PRIOR)[movie_idx]
        )
    offsets = np.arange(len(uses) + 1, dtype=np.int32) * len(topic_sizes)
    inferred_shares = pa.ListArray.from_arrays(offsets, shares.ravel())
    return uses.drop_columns("shares").append_column("shares", inferred_shares)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to 1e-3 using two recurrence steps and the asymptotic series."""
    return (x + 1.5 + 1 / (24 * (x + 1.5))) * np.exp(-1 / x - 1 / (x + 1))


def _sum_shares_by_topic(topics: int) -> Column:
    return array(*[F.sum(col("shares")[i]) for i in range(topics)]).alias("shares")


def _sum_shares_across_topics() -> Column:
    return aggregate("shares", lit(0.0), lambda total, share: total + share).alias(
        "sum"
    )


def _build_topic_labels(model: DataFrame, topics: int, count: int) -> list[str]:
    """Label each topic with its top ``count`` tags, scored by frequency and exclusivity."""
    shares = model.select("tag", _sum_shares_across_topics(), posexplode("shares"))
    relevance = log1p("col") * col("col") / col("sum")
    top_tags = (
        top_n_per_group(shares, "pos", [relevance.desc(), "tag"], count)
        .sort("position")
        .collect()
    )
    return [
        ", ".join(row.tag for row in top_tags if row.pos == topic)
        for topic in range(topics)
    ]
