"""The ratings fact table.

Movie-level and user-level attributes are each precomputed into a narrow lookup. Ratings are then
shuffled once by user, while their rows are still narrow. They are shuffled again only for rarely
rated movies in a very large catalogue, or for timestamps with fractional seconds.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull, isnull, lit

from reelstar.functions.clock import MICROS_PER_SECOND, micros_of_day
from reelstar.functions.dates import date_of
from reelstar.functions.measures import exact_totals, recommends_flag, rounded_mean
from reelstar.operators.frames import union_all, filter_not_null
from reelstar.operators.joins import (
    interval_join,
    count_by_key,
    lookup_join,
    popular_join,
)
from reelstar.plans.dimensions import build_time_key_lookup
from reelstar.sources.scratch import materialize, materialize_all
from reelstar.sources.tables import Tables

Subject = Literal["movie", "user"]
SUBJECTS: tuple[Subject, ...] = ("movie", "user")

FACT_COLUMNS = (
    "fact_ratingID",
    "rating_datetime",
    "rating",
    "dim_userID",
    "dim_movieID",
    "dim_dateID",
    "dim_timeID",
    "dim_genreID",
    "dim_tagID",
    "num_of_movie_ratings",
    "avg_movie_rating",
    "avg_user_rating",
    "num_of_user_ratings",
    "user_recommends",
)

# Additional fact columns when the user dimension is versioned.
VERSION_COLUMNS = ("version", "age_group", "occupation", "title", "released")

# Maps ratings column names to fact table column names.
FACT_NAMES = {
    "id": "fact_ratingID",
    "rated_at": "rating_datetime",
    "user_id": "dim_userID",
    "movie_id": "dim_movieID",
}

# Comparing a rating against up to this many user versions is cheaper than another shuffle.
_FEW_VERSIONS = 32


def subject_totals(ratings: DataFrame, subject: Subject) -> DataFrame:
    """Aggregate rating totals per movie or user, including ratings that produce no fact row."""
    source_key = f"{subject}_id"
    keyed_ratings = filter_not_null(ratings, source_key)
    return keyed_ratings.groupBy(col(source_key).alias(FACT_NAMES[source_key])).agg(
        *exact_totals()
    )


def compute_subject_statistics(totals: DataFrame, subject: Subject) -> DataFrame:
    """Compute the per-movie or per-user rating count and rounded mean stored on each fact row."""
    return totals.select(
        FACT_NAMES[f"{subject}_id"],
        col("rating_rows").alias(f"num_of_{subject}_ratings"),
        rounded_mean().alias(f"avg_{subject}_rating"),
    )


def build_movie_key_lookup(
    dim_movies: DataFrame,
    dim_genres: DataFrame,
    dim_tags: DataFrame,
    *extra_cols: Column | str,
) -> DataFrame:
    """Return each movie row with the keys of its main genre and first tag, or null if absent.

    Genres are joined by name, so duplicate genre names produce one row per matching genre.
    """
    join_cols = [
        col("main_genre").alias("genre_name"),
        col("first_tag").alias("tag_name"),
    ]
    movies = dim_movies.select("dim_movieID", *join_cols, *extra_cols)
    with_tag_keys = lookup_join(
        movies, dim_tags.select("tag_name", "dim_tagID"), "tag_name", "left"
    )
    keyed = with_tag_keys.join(dim_genres, "genre_name", "left")
    return keyed.select("dim_movieID", "dim_genreID", "dim_tagID", *movies.columns[3:])


def has_versions(df: DataFrame) -> bool:
    """Return whether a user dimension or fact table has been versioned by applying extracts."""
    return "version" in df.columns


def with_resolution_flag(
    ratings: DataFrame, dim_users: DataFrame, dim_movies: DataFrame
) -> DataFrame:
    """Add ``resolves``, which is true if a rating has a timestamp and a matching user and movie."""
    flagged = ratings
    for subject, dimension in (("user", dim_users), ("movie", dim_movies)):
        key = f"{subject}_id"
        dimension_keys = dimension.select(col(FACT_NAMES[key]).alias(key)).distinct()
        unmatched_keys = lookup_join(
            count_by_key(ratings, key), dimension_keys, key, "anti"
        )
        unmatched_keys = materialize(
            unmatched_keys.withColumn(f"lacks_{subject}", lit(True))
        )
        flagged = popular_join(flagged, unmatched_keys, key, "left")
    is_resolved = isnotnull("rated_at") & isnull("lacks_user") & isnull("lacks_movie")
    return flagged.select(*ratings.columns, is_resolved.alias("resolves"))


def with_calendar_keys(
    ratings: DataFrame, dim_dates: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Add ``dim_timeID`` and ``dim_dateID`` to ratings, dropping rows with a null ``rated_at``."""
    return _with_date_and_second_keys(
        _with_subsecond_time_keys(ratings, dim_time), dim_dates, dim_time
    )


def build_fact(ratings: DataFrame, lookups: Tables) -> DataFrame:
    """Build one fact row per timestamped rating and matching user, movie and main-genre row.

    ``lookups`` holds the six dimensions, ``movie_totals`` and ``user_totals``. Duplicate ids or
    genre names in a dimension cause join fan-out; ratings with no matching user or movie are
    dropped. If users are versioned, a rating matches only the rows valid at its timestamp.
    """

    def with_statistics(dimension: DataFrame, subject: Subject) -> DataFrame:
        statistics = compute_subject_statistics(lookups[f"{subject}_totals"], subject)
        return lookup_join(dimension, statistics, FACT_NAMES[f"{subject}_id"])

    is_versioned = has_versions(lookups["dim_users"])
    users = (
        lookups["dim_users"]
        if is_versioned
        else lookups["dim_users"].select("dim_userID")
    )
    extra_cols = (
        ["title", col("added_at").alias("movie_added_at")] if is_versioned else []
    )
    movies = build_movie_key_lookup(
        lookups["dim_movies"], lookups["dim_genres"], lookups["dim_tags"], *extra_cols
    )
    users, movies = materialize_all(
        [with_statistics(users, "user"), with_statistics(movies, "movie")]
    )
    facts = _with_subsecond_time_keys(ratings, lookups["dim_time"]).withColumnsRenamed(
        FACT_NAMES
    )
    if is_versioned:
        facts = _join_valid_user_versions(facts, users)
    else:
        facts = lookup_join(facts, users, "dim_userID")
    facts = popular_join(facts, movies, "dim_movieID", uses="num_of_movie_ratings")
    facts = _with_date_and_second_keys(
        facts, lookups["dim_dates"], lookups["dim_time"], "rating_datetime"
    )
    facts = facts.withColumn("user_recommends", recommends_flag())
    if not is_versioned:
        return facts.select(*FACT_COLUMNS)
    has_late_dimension = coalesce("added_at", "movie_added_at").isNotNull()
    return facts.withColumn("released", has_late_dimension).select(
        *FACT_COLUMNS, *VERSION_COLUMNS
    )


def _with_subsecond_time_keys(ratings: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Return timestamped ratings, setting ``dim_timeID`` only for those with fractional seconds."""
    timestamped = filter_not_null(ratings, "rated_at")
    with_micros = timestamped.withColumn("micros", micros_of_day(col("rated_at")))
    subsecond_keys = build_time_key_lookup(dim_time.filter(col("time").contains(".")))
    is_whole_second = col("micros") % MICROS_PER_SECOND == 0
    subsecond_ratings = lookup_join(
        with_micros.filter(~is_whole_second), subsecond_keys, "micros"
    )
    return union_all([with_micros.filter(is_whole_second), subsecond_ratings]).drop(
        "micros"
    )


def _with_date_and_second_keys(
    df: DataFrame, dim_dates: DataFrame, dim_time: DataFrame, at: str = "rated_at"
) -> DataFrame:
    """Add date and whole-second keys after ``_with_subsecond_time_keys``, without a shuffle."""
    # Safe to broadcast: a day has 86,400 whole seconds, however many subsecond rows there are.
    second_keys = build_time_key_lookup(
        dim_time.filter(~col("time").contains("."))
    ).toDF("second_key", "micros")
    date_keys = dim_dates.select(col("rated_at").alias("rated_on"), "dim_dateID")
    return (
        df.join(broadcast(second_keys), micros_of_day(col(at)) == col("micros"), "left")
        .withColumn("dim_timeID", coalesce("dim_timeID", "second_key"))
        .filter(isnotnull("dim_timeID"))
        .join(broadcast(date_keys), date_of(at) == col("rated_on"))
        .drop("second_key", "micros", "rated_on")
    )


def _join_valid_user_versions(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Join each fact to the user version valid at its timestamp (point-in-time join).

    Early and open-ended versions are joined by user id and filtered; the rest use an interval join.
    """
    rated_at = col("rating_datetime")
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    needs_interval_join = (
        valid_from.isNotNull() & valid_to.isNotNull() & (col("version") > _FEW_VERSIONS)
    )
    is_valid = (valid_from.isNull() | (valid_from <= rated_at)) & (
        valid_to.isNull() | (rated_at < valid_to)
    )
    joined_by_id = lookup_join(
        facts, users.filter(~needs_interval_join), "dim_userID", where=is_valid
    )
    interval_versions = materialize(users.filter(needs_interval_join))
    interval_facts = popular_join(
        facts, materialize(count_by_key(interval_versions, "dim_userID")), "dim_userID"
    )
    time_cols = ("rating_datetime", "valid_from", "valid_to")
    return joined_by_id.unionByName(
        interval_join(
            interval_facts, interval_versions, "dim_userID", *time_cols, how="inner"
        )
    )
