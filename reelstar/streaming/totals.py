"""Streaming aggregations: dashboard totals, weekly genre windows, and movie and user statistics.

Aggregates that need a lookup join are computed per micro-batch, because Spark disables skew join
handling in stateful queries. Their tables are bounded by the calendar and reference data, so each
batch overwrites them. Movie and user aggregates grow with the data and are kept in the state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_sub, explode, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from reelstar.functions.dates import date_of
from reelstar.functions.measures import (
    TOTAL_COLUMNS,
    exact_totals,
    mean_rating,
    rating_totals,
    rounded_mean,
    sum_columns,
)
from reelstar.operators.frames import filter_not_null
from reelstar.operators.joins import lookup_join
from reelstar.plans.dimensions import get_movie_genres
from reelstar.plans.fact import SUBJECTS
from reelstar.reports.facts import FACT_MEASURES, build_fact_lookups, join_fact_lookups
from reelstar.sources.namespace import Namespace, Transaction
from reelstar.sources.scratch import materialize, materialize_all
from reelstar.sources.tables import Tables, read_sources, read_tables, stream_table
from reelstar.streaming.keyed_table import KeyedTable
from reelstar.streaming.runner import start_stream

DASHBOARD_TOTALS = "dashboard_totals"
GENRE_WEEKS = "genre_weeks"
RATING_STATISTICS = KeyedTable("rating_statistics", ("subject", "subject_id"))

_DASHBOARD_GROUP_KEYS = ("year", "time_period", "gender")
_WEEK_GROUP_KEYS = ("first_day", "genre_name")


def start_dashboard_totals(
    ratings: DataFrame,
    sources: Tables,
    namespace: Namespace,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain fact totals by year, half of the day and gender, joining to static ``sources``."""
    lookups = materialize_all(build_fact_lookups(sources))

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        facts = join_fact_lookups(batch_df, *lookups)
        _merge_totals(
            txn, DASHBOARD_TOTALS, facts, _DASHBOARD_GROUP_KEYS, FACT_MEASURES
        )

    return start_stream(ratings, namespace, "dashboard_totals", write_batch, interval)


def start_genre_weeks(
    ratings: DataFrame,
    movie_genres: DataFrame,
    namespace: Namespace,
    interval: str | None = None,
    window_days: int = 7,
) -> StreamingQuery:
    """Maintain per-genre totals over sliding windows of ``window_days``, starting each midnight.

    Ratings are pre-aggregated by genre and day, so only daily totals are exploded into windows.
    """
    movie_genres = materialize(movie_genres)

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        windowed_df = (
            filter_not_null(batch_df, "movie_id", "rated_at")
            .transform(lookup_join, movie_genres, "movie_id")
            .groupBy("genre_name", date_of("rated_at").alias("day"))
            .agg(*rating_totals())
            .withColumn("days_in", explode(lit(list(range(window_days)))))
            .withColumn("first_day", date_sub("day", "days_in"))
        )
        _merge_totals(txn, GENRE_WEEKS, windowed_df, _WEEK_GROUP_KEYS, TOTAL_COLUMNS)

    return start_stream(ratings, namespace, "genre_weeks", write_batch, interval)


def start_rating_statistics(
    ratings: DataFrame, namespace: Namespace, interval: str | None = None
) -> StreamingQuery:
    """Maintain the rating count and rounded mean per movie and per user, upserting changed rows."""
    subject_keys = [
        struct(lit(subject).alias("subject"), col(f"{subject}_id").alias("subject_id"))
        for subject in SUBJECTS
    ]
    stats = (
        filter_not_null(
            ratings.select(inline(array(*subject_keys)), "rating"), "subject_id"
        )
        .groupBy(*RATING_STATISTICS.key)
        .agg(*exact_totals())
        .select(
            *RATING_STATISTICS.key,
            col("rating_rows").alias("num_of_ratings"),
            rounded_mean().alias("avg_rating"),
        )
    )
    write_batch = RATING_STATISTICS.upsert
    return start_stream(
        stats, namespace, "statistics", write_batch, interval, output_mode="update"
    )


def stream_dashboard_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update and return the totals for the yearly and time-of-day charts."""
    namespace = Namespace(spark, target)
    ratings = stream_table(spark, data_dir, "ratings")
    start_dashboard_totals(
        ratings, read_sources(spark, data_dir), namespace
    ).awaitTermination()
    totals = namespace.table(DASHBOARD_TOTALS)
    return totals.select(
        *_DASHBOARD_GROUP_KEYS, "total_ratings", mean_rating().alias("avg_rating")
    )


def stream_genre_sliding_week(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update and return each genre's rating count and mean over a seven-day sliding window."""
    namespace = Namespace(spark, target)
    ratings = stream_table(spark, data_dir, "ratings")
    movie_genres = get_movie_genres(
        *read_tables(spark, data_dir, "genres_movies", "genres")
    )
    start_genre_weeks(ratings, movie_genres, namespace).awaitTermination()
    totals = namespace.table(GENRE_WEEKS)
    return totals.select(
        *_WEEK_GROUP_KEYS, "rating_rows", mean_rating().alias("avg_rating")
    )


def stream_rating_statistics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update and return the per-movie and per-user rating counts and means."""
    namespace = Namespace(spark, target)
    start_rating_statistics(
        stream_table(spark, data_dir, "ratings"), namespace
    ).awaitTermination()
    return RATING_STATISTICS.read(namespace.snapshot())


def _merge_totals(
    txn: Transaction,
    table: str,
    batch_df: DataFrame,
    group_keys: tuple[str, ...],
    measures: tuple[str, ...],
) -> None:
    df = batch_df.select(*group_keys, *measures)
    if table in txn:
        df = df.unionByName(txn.table(table))
    txn.replace(table, df.groupBy(*group_keys).agg(*sum_columns(*measures)))
