"""Approximate reports that use fixed-size mergeable sketches to avoid full shuffles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    xxhash64,
)

from reelstar.functions.dates import year_of
from reelstar.operators.frames import filter_not_null
from reelstar.operators.joins import lookup_join
from reelstar.plans.dimensions import get_movie_genres
from reelstar.sources.namespace import Namespace
from reelstar.sources.tables import read_table, read_tables

# 2^14 HyperLogLog registers give a standard error of about 0.8% in 8 KB.
_HLL_LOG2_REGISTERS = 14

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# With this many counters, a frequent-items sketch's count error is at most 0.05% of its input rows.
_ITEM_COUNTERS = 6_000


def audience_sketches(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of rater ids for each genre and year."""
    valid_ratings = filter_not_null(ratings, "user_id", "movie_id", "rated_at")
    return (
        lookup_join(valid_ratings, movie_genres, "movie_id")
        .groupBy("genre_name", year_of("rated_at").alias("year"))
        .agg(hll_sketch_agg("user_id", _HLL_LOG2_REGISTERS).alias("sketch"))
    )


def estimate_distinct_raters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct raters per genre and year; a null genre or year marks a rollup row."""
    distinct_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube("genre_name", "year").agg(
        distinct_estimate.alias("approx_users")
    )


def estimate_activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the rating count per active user for each year."""
    fractions = [percentile / 100 for percentile in percentiles]
    yearly_quantiles = (
        filter_not_null(ratings, "user_id", "rated_at")
        .groupBy(year_of("rated_at").alias("year"), "user_id")
        .count()
        .groupBy("year")
        .agg(
            count("*").alias("user_count"),
            percentile_approx("count", fractions, _QUANTILE_ACCURACY).alias("values"),
        )
    )
    return yearly_quantiles.select(
        "*", posexplode("values").alias("at", "approx_ratings")
    ).select(
        "year",
        lit(list(percentiles))[col("at")].cast("long").alias("percentile"),
        "user_count",
        "approx_ratings",
    )


def estimate_frequent_tags(
    tags: DataFrame, min_share: float = 0.0045, shards: int = 32
) -> DataFrame:
    """Return the tags estimated to appear in at least ``min_share`` of the non-null tag rows.

    Tags are hash-partitioned across ``shards`` sketches so that merging also runs in parallel.
    The defaults return every tag with at least 0.5% of the rows and none with under 0.4%.
    """
    max_frequent_tags = int(1 / min_share) + 1
    top_k = expr(f"approx_top_k(tags, {max_frequent_tags}, {_ITEM_COUNTERS})")
    sketches = (
        filter_not_null(tags, "tags")
        .groupBy(pmod(xxhash64("tags"), shards))
        .agg(top_k.alias("top"), count("*").alias("uses"))
        .withColumn("total_uses", F.sum("uses").over(Window.partitionBy()))
    )
    candidates = sketches.select(
        inline("top").alias("tag_name", "approx_uses"), "total_uses"
    )
    return candidates.filter(col("approx_uses") >= min_share * col("total_uses"))


def approx_audience_by_genre(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store rater sketches per genre and year, then estimate all distinct counts from them."""
    movie_genres = get_movie_genres(
        *read_tables(spark, data_dir, "genres_movies", "genres")
    )
    sketches = audience_sketches(read_table(spark, data_dir, "ratings"), movie_genres)
    return estimate_distinct_raters(
        Namespace(spark, target).store("audience_sketches", sketches)
    )


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many ratings typical and very active users give in each year."""
    return estimate_activity_quantiles(read_table(spark, data_dir, "ratings"))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent tags, with estimated counts, in an unbounded tag vocabulary."""
    return estimate_frequent_tags(read_table(spark, data_dir, "tags"))
