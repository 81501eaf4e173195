"""Genre reports. Unlike the fact table, these use all of a movie's genres, not just the main one."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, quarter

from reelstar.functions.dates import year_of
from reelstar.functions.measures import (
    TOTAL_COLUMNS,
    mean_rating,
    rating_totals,
    sum_columns,
)
from reelstar.operators.frames import filter_not_null
from reelstar.operators.joins import lookup_join
from reelstar.plans.dimensions import build_dim_users, get_movie_genres
from reelstar.reports.facts import build_user_profiles
from reelstar.sources.tables import read_table, read_tables


def compute_segment_preferences(
    ratings: DataFrame, dim_users: DataFrame, movie_genres: DataFrame
) -> DataFrame:
    """Compute each genre's rating share by age group and gender, and lift over its overall share."""
    segment_cols = ("age_group", "gender")
    valid_ratings = filter_not_null(ratings, "user_id", "movie_id", "rating")
    movie_totals = (
        lookup_join(
            valid_ratings, build_user_profiles(dim_users, segment_cols), "user_id"
        )
        .groupBy("movie_id", *segment_cols)
        .agg(
            F.sum("user_copies").alias("rating_count"),
            F.sum(col("rating") * col("user_copies")).alias("rating_sum"),
        )
    )
    genre_totals = (
        movie_totals.join(movie_genres, "movie_id")
        .groupBy(*segment_cols, "genre_name")
        .agg(*sum_columns("rating_count", "rating_sum"))
    )
    total_count = F.sum("rating_count")
    share = col("rating_count") / total_count.over(Window.partitionBy(*segment_cols))
    overall_count = total_count.over(Window.partitionBy())
    overall_share = total_count.over(Window.partitionBy("genre_name")) / overall_count
    return genre_totals.select(
        *segment_cols,
        "genre_name",
        "rating_count",
        mean_rating().alias("avg_rating"),
        share.alias("share"),
        (share / overall_share).alias("lift"),
    )


def compute_quarterly_shares(ratings: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Compute each genre's quarterly rating share, weighting a movie with *k* genres by 1/*k*."""
    movie_totals = (
        filter_not_null(ratings, "movie_id", "rated_at")
        .groupBy(
            "movie_id",
            year_of("rated_at").alias("year"),
            quarter("rated_at").cast("long").alias("quarter"),
        )
        .agg(*rating_totals())
    )
    genres_with_count = movie_genres.withColumn(
        "genre_count", count("*").over(Window.partitionBy("movie_id"))
    )
    genre_totals = (
        movie_totals.join(genres_with_count, "movie_id")
        .groupBy("year", "quarter", "genre_name")
        .agg(
            *[
                F.sum(col(name) / col("genre_count")).alias(name)
                for name in TOTAL_COLUMNS
            ]
        )
    )
    quarter_total = F.sum("rating_rows").over(Window.partitionBy("year", "quarter"))
    return genre_totals.select(
        "year",
        "quarter",
        "genre_name",
        col("rating_rows").alias("weighted_ratings"),
        (col("rating_rows") / quarter_total).alias("share"),
        mean_rating().alias("avg_rating"),
    )


def genre_preference_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which genres each age group and gender rates more often than users overall."""
    dim_users = build_dim_users(
        *read_tables(spark, data_dir, "users", "age_group", "occupations")
    )
    movie_genres = get_movie_genres(
        *read_tables(spark, data_dir, "genres_movies", "genres")
    )
    return compute_segment_preferences(
        read_table(spark, data_dir, "ratings"), dim_users, movie_genres
    )


def genre_share_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each genre's quarterly share of ratings without double-counting multi-genre movies."""
    movie_genres = get_movie_genres(
        *read_tables(spark, data_dir, "genres_movies", "genres")
    )
    return compute_quarterly_shares(
        read_table(spark, data_dir, "ratings"), movie_genres
    )
