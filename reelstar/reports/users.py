"""User rating reports: rating history, sessions, retention and campaign audiences."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    month,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from reelstar.functions.clock import am_pm, is_before
from reelstar.functions.dates import date_of
from reelstar.functions.measures import (
    TOTAL_COLUMNS,
    is_recommended,
    mean_rating,
    rating_totals,
    row_totals,
    sum_columns,
)
from reelstar.operators.frames import union_all, filter_not_null
from reelstar.operators.hot_keys import HOT_KEY_ROWS
from reelstar.operators.joins import lookup_join
from reelstar.operators.ranking import top_n_per_group
from reelstar.operators.running import with_prior_totals
from reelstar.operators.sessions import summarise_sessions
from reelstar.plans.dimensions import get_movie_genres
from reelstar.plans.fact import SUBJECTS
from reelstar.sizing import materialize_if_large
from reelstar.sources.tables import read_table, read_tables

SESSION_GAP = timedelta(minutes=30)
LAPSED_SINCE = datetime(2024, 7, 1)


def get_latest_and_first_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating, first rating and deduplicated rating count per user and movie.

    Ratings are ordered by timestamp (nulls first), then by value.
    """
    rating_event = struct("rated_at", "rating")
    return (
        filter_not_null(ratings, "user_id", "movie_id", "rating")
        .select("user_id", "movie_id", "rated_at", "rating")
        .distinct()
        .groupBy("user_id", "movie_id")
        .agg(
            F.max(rating_event)["rating"].alias("rating"),
            F.max("rated_at").alias("rated_at"),
            F.min(rating_event)["rating"].alias("first_rating"),
            count("*").alias("times_rated"),
        )
    )


def compare_with_peers(ratings: DataFrame) -> DataFrame:
    """Return each user's rating count and mean, with other users' mean for the same movies.

    Peer totals are the movie's totals minus the user's own, which avoids a ratings self-join.
    """
    user_ratings = filter_not_null(ratings, "user_id")
    movie_totals = user_ratings.groupBy("movie_id").agg(
        count("rating").alias("movie_ratings"), F.sum("rating").alias("movie_sum")
    )
    user_movie_window = Window.partitionBy("user_id", "movie_id")
    totals_by_rating = (
        user_ratings.groupBy("user_id", "movie_id", "rating")
        .agg(*rating_totals())
        .withColumns(
            {
                "own_count": F.sum("rating_count").over(user_movie_window),
                "own_sum": F.sum("rating_sum").over(user_movie_window),
                "opens_pair": col("rating").eqNullSafe(
                    F.min("rating").over(user_movie_window)
                ),
            }
        )
    )
    peer_count = col("movie_ratings") - col("own_count")
    peer_sum = col("movie_sum") - col("own_sum")
    compared_count = when(peer_count > 0, col("rating_count")).otherwise(0)
    above_peers_count = when(
        col("rating") * peer_count > peer_sum, compared_count
    ).otherwise(0)
    return (
        lookup_join(totals_by_rating, movie_totals, "movie_id", "left")
        .groupBy("user_id")
        .agg(
            *sum_columns(*TOTAL_COLUMNS),
            count(when(col("opens_pair"), col("movie_id"))).alias("movie_count"),
            F.sum(compared_count).alias("compared"),
            F.sum(compared_count * try_divide(peer_sum, peer_count)).alias(
                "peer_means"
            ),
            F.sum(above_peers_count).alias("above_peers"),
        )
        .select(
            "user_id",
            col("rating_rows").alias("total_ratings"),
            "movie_count",
            mean_rating().alias("avg_rating"),
            "compared",
            try_divide("peer_means", "compared").alias("peer_avg_rating"),
            "above_peers",
        )
    )


def sessionize_ratings(
    ratings: DataFrame, gap: timedelta = SESSION_GAP, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Aggregate each user's ratings into sessions separated by more than ``gap`` of inactivity."""
    dated_ratings = filter_not_null(ratings, "user_id", "rated_at")
    aggregates = [
        F.min("rated_at").alias("started_at"),
        F.max("rated_at").alias("ended_at"),
        count("*").alias("rating_rows"),
        count_distinct("movie_id").alias("movie_count"),
        avg("rating").alias("avg_rating"),
    ]
    return summarise_sessions(
        dated_ratings, "user_id", "rated_at", gap, aggregates, hot_key_rows
    )


def with_prior_statistics(
    ratings: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Add the count and mean of earlier ratings for each rating's movie and user.

    Ratings with a null user, movie or timestamp are dropped.
    """
    valid_ratings = filter_not_null(ratings, "user_id", "movie_id", "rated_at")
    totals = with_prior_totals(
        valid_ratings, ["movie_id", "user_id"], "rated_at", row_totals(), hot_key_rows
    )
    statistics = []
    for subject in SUBJECTS:
        rows_col, count_col, sum_col = (
            f"{subject}_id_{measure}" for measure in TOTAL_COLUMNS
        )
        statistics.append(col(rows_col).alias(f"prior_{subject}_ratings"))
        statistics.append(mean_rating(sum_col, count_col).alias(f"prior_{subject}_avg"))
    return totals.select(*ratings.columns, *statistics)


def compute_cohort_retention(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute the share of users who rate or tag each month, by their first active month."""
    activity = union_all(
        filter_not_null(events, "user_id", time_col).select(
            "user_id", trunc(date_of(time_col), "month").alias("month")
        )
        for events, time_col in ((ratings, "rated_at"), (tags, "created_at"))
    )
    months_since = (year("month") - year("cohort_month")) * 12
    months_since += month("month") - month("cohort_month")
    return (
        activity.distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", months_since.cast("long").alias("months_since"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_size",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def find_lapsed_users(
    ratings: DataFrame,
    users: DataFrame,
    movie_genres: DataFrame,
    since: datetime = LAPSED_SINCE,
    min_ratings: int = 5,
) -> DataFrame:
    """Find registered users with ``min_ratings`` or more ratings, but none on or after ``since``.

    Only distinct, dated ratings count. ``favourite_genre`` is the genre in which the user
    recommended the most movies, with ties broken by ascending name. ``time_period`` is ``AM`` if
    more than half of their ratings were given before noon, and ``PM`` otherwise.
    """
    dated_ratings = filter_not_null(ratings, "user_id", "rated_at")
    registered_users = users.select(col("id").alias("user_id")).distinct()
    am_count = count_if(am_pm("rated_at") == "AM")
    lapsed_users = (
        dated_ratings.distinct()
        .groupBy("user_id")
        .agg(
            F.max("rated_at").alias("last_rated_at"),
            count("*").alias("rating_rows"),
            when(2 * am_count > count("*"), "AM").otherwise("PM").alias("time_period"),
        )
        .filter(is_before("last_rated_at", since) & (col("rating_rows") >= min_ratings))
        .join(registered_users, "user_id", "semi")
    )
    recommended = dated_ratings.filter(is_recommended() & is_before("rated_at", since))
    genre_counts = (
        lookup_join(
            recommended.select("user_id", "movie_id").distinct(),
            movie_genres,
            "movie_id",
        )
        .groupBy("user_id", col("genre_name").alias("favourite_genre"))
        .count()
    )
    top_genres = top_n_per_group(
        genre_counts, "user_id", [desc("count"), "favourite_genre"], 1
    )
    return lapsed_users.join(top_genres, "user_id", "left").select(
        "user_id", "last_rated_at", "rating_rows", "favourite_genre", "time_period"
    )


def latest_rating_per_user_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated and revised ratings, keeping the latest per user and movie."""
    return get_latest_and_first_ratings(read_table(spark, data_dir, "ratings"))


def user_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's rating count and mean, with other users' mean for the same movies."""
    ratings = read_table(spark, data_dir, "ratings")
    return materialize_if_large(compare_with_peers(ratings), ratings)


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings, splitting at gaps of more than 30 minutes."""
    return sessionize_ratings(read_table(spark, data_dir, "ratings"))


def rating_statistics_at_rating_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add point-in-time movie and user statistics to each rating, using only earlier ratings."""
    return with_prior_statistics(read_table(spark, data_dir, "ratings"))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly user retention, with cohorts based on the month of the first rating or tag."""
    return compute_cohort_retention(*read_tables(spark, data_dir, "ratings", "tags"))


def campaign_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lapsed users with their favourite genre and usual AM/PM period, to target a campaign."""
    movie_genres = get_movie_genres(
        *read_tables(spark, data_dir, "genres_movies", "genres")
    )
    return find_lapsed_users(
        *read_tables(spark, data_dir, "ratings", "users"), movie_genres
    )
