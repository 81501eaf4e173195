"""Slowly changing dimension (SCD) loads that apply source snapshots to existing dimensions.

Type 0 retains the original record, type 1 overwrites it and type 2 tracks every version. Jobs skip
the initial load if the table already exists, so they can be rerun against the same target.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when, year

from reelstar.functions.clock import is_before, timestamp_ntz_literal
from reelstar.functions.dates import weekday_number
from reelstar.operators import merge
from reelstar.operators.frames import filter_not_null
from reelstar.operators.joins import interval_join, lookup_join
from reelstar.operators.keys import assign_surrogate_keys
from reelstar.operators.ranking import first_per_key, last_per_key
from reelstar.plans.dimensions import (
    build_dim_dates,
    build_dim_tags,
    build_dim_users,
    tag_members,
    with_code_labels,
)
from reelstar.plans.updates import append_unseen
from reelstar.sources.namespace import Namespace
from reelstar.sources.scratch import materialize
from reelstar.sources.tables import read_table, read_tables

USER_HISTORY = "dim_users_history"
USER_TRACKED_COLUMNS = ("age_group", "gender", "zip_code", "occupation")
MOVIE_TRACKED_COLUMNS = ("title", "release_year")

# Default cutoff timestamps for the initial and incremental loads.
FIRST_LOAD_CUTOFF = datetime(2024, 1, 1)
SECOND_LOAD_CUTOFF = datetime(2025, 1, 1)

_ARRIVAL_ORDER = ("snapshot_at", "row_id")


def get_movie_states(movie_snapshots: DataFrame) -> DataFrame:
    """Return snapshot rows with a non-null ``movie_id``, renamed to ``dim_movieID``."""
    return filter_not_null(movie_snapshots, "movie_id").withColumnRenamed(
        "movie_id", "dim_movieID"
    )


def get_first_seen_movies(movie_snapshots: DataFrame) -> DataFrame:
    """Return the earliest snapshot of each movie, with its timestamp as ``added_at``."""
    return first_per_key(
        get_movie_states(movie_snapshots), "dim_movieID", _ARRIVAL_ORDER
    ).select(
        "dim_movieID", *MOVIE_TRACKED_COLUMNS, col("snapshot_at").alias("added_at")
    )


def add_unseen_movies(namespace: Namespace, movie_snapshots: DataFrame) -> DataFrame:
    """Insert the earliest snapshot of each new movie into ``movie_members`` (SCD type 0)."""
    first_seen = get_first_seen_movies(movie_snapshots)
    return _insert_if_absent(namespace, "movie_members", first_seen, "dim_movieID")


def add_unseen_tags(namespace: Namespace, tags: DataFrame, load_no: int) -> DataFrame:
    """Insert new tags into ``tag_members``, assigning the next keys in name order (SCD type 0)."""
    with namespace.transaction() as txn:
        existing = txn.table("tag_members")
        new_tags = assign_surrogate_keys(
            existing, tag_members(tags), "tag_name", "dim_tagID"
        )
        txn.append("tag_members", _with_load_number(new_tags, load_no))
    return namespace.table("tag_members")


def default_day_type() -> Column:
    """Classify ``rated_at`` as ``weekend`` or ``workday``; a null date yields null."""
    weekday = weekday_number("rated_at")
    return when(weekday > 5, "weekend").when(weekday <= 5, "workday")


def apply_calendar_marks(namespace: Namespace, calendar_marks: DataFrame) -> DataFrame:
    """Upsert the latest ``day_type`` override for each date into ``day_types`` (SCD type 1).

    A null override restores the default. Existing surrogate keys are preserved, and new dates get
    the next available keys. ``action`` is ``inserted`` for dates added by this merge, ``updated``
    where the day type now differs from the default, and ``kept`` otherwise.
    """
    valid_marks = filter_not_null(calendar_marks, "calendar_date")
    overrides = (
        last_per_key(valid_marks, "calendar_date", ["announced_at", "mark_id"])
        .withColumnRenamed("calendar_date", "rated_at")
        .select("rated_at", coalesce("day_type", default_day_type()).alias("day_type"))
    )
    with namespace.transaction() as txn:
        existing = txn.table("day_types")
        is_non_default = col("day_type") != default_day_type()
        updated = (
            lookup_join(
                existing,
                overrides.withColumnRenamed("day_type", "marked"),
                "rated_at",
                "left",
            )
            .select(
                "dim_dateID",
                "rated_at",
                coalesce("marked", "day_type").alias("day_type"),
            )
            .withColumn("action", when(is_non_default, "updated").otherwise("kept"))
        )
        inserted = assign_surrogate_keys(
            existing, overrides, "rated_at", "dim_dateID", bucket=year("rated_at")
        )
        inserted = inserted.withColumn("action", lit("inserted"))
        return txn.replace("day_types", updated.unionByName(inserted))


def get_user_states(
    user_snapshots: DataFrame, age_group: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Map age and occupation codes to labels, dropping rows with a null user ID or unknown code."""
    labeled = with_code_labels(
        filter_not_null(user_snapshots, "user_id"), age_group, occupations
    )
    return labeled.select(
        col("user_id").alias("dim_userID"), *USER_TRACKED_COLUMNS, *_ARRIVAL_ORDER
    )


def build_user_versions(states: DataFrame) -> DataFrame:
    """Build SCD type 2 user history, keeping the last row per user within each snapshot."""
    return _build_scd2_versions(states, "dim_userID", USER_TRACKED_COLUMNS)


def apply_user_snapshot(
    namespace: Namespace, states: DataFrame, as_of: datetime
) -> DataFrame:
    """Merge each user's latest state into the SCD type 2 history, effective from ``as_of``."""
    snapshot = last_per_key(states, "dim_userID", _ARRIVAL_ORDER)
    with namespace.transaction() as txn:
        if USER_HISTORY in txn:
            history = txn.table(USER_HISTORY)
            new_versions = merge.build_next_scd2_versions(
                history, snapshot, "dim_userID", USER_TRACKED_COLUMNS, as_of
            )
            history = merge.apply_scd2_versions(
                history, materialize(new_versions), "dim_userID"
            )
        else:
            history = merge.build_initial_scd2_versions(
                snapshot, "dim_userID", USER_TRACKED_COLUMNS, as_of
            )
        return txn.replace(USER_HISTORY, history)


def with_user_version(ratings: DataFrame, history: DataFrame) -> DataFrame:
    """Add the user's version, age group and occupation at rating time, plus current occupation.

    ``history`` is scanned twice, so it should be materialized. Returns exactly one row per rating.
    """
    versions = history.select(
        col("dim_userID").alias("user_id"),
        "valid_from",
        "valid_to",
        struct("version", "age_group", "occupation").alias("_past"),
    )
    is_current = col("valid_to").isNull()
    current = versions.filter(is_current).select(
        "user_id",
        col("valid_from").alias("_current_from"),
        col("_past").alias("_current"),
    )
    expired = versions.filter(~is_current)
    joined = interval_join(
        ratings, expired, "user_id", "rated_at", "valid_from", "valid_to"
    )
    joined = lookup_join(
        joined.drop("valid_from", "valid_to"), current, "user_id", "left"
    )
    matches_current = col("rated_at") >= col("_current_from")
    effective_version = when(matches_current, col("_current")).otherwise(col("_past"))
    return joined.withColumn("_then", effective_version).select(
        *ratings.columns,
        "_then.*",
        col("_current.occupation").alias("current_occupation")
    )


def dim_movies_type0(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the movie catalogue, then insert only new movies from later snapshots."""
    movies, movie_snapshots = read_tables(spark, data_dir, "movies", "movie_snapshots")
    initial_movies = _select_movie_attributes(movies).withColumn(
        "added_at", timestamp_ntz_literal(None)
    )
    namespace = _ensure_initial_load(
        spark, target, "movie_members", lambda: initial_movies
    )
    return add_unseen_movies(namespace, movie_snapshots)


def dim_movies_type1(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the movie catalogue, then upsert each movie's latest title and year from snapshots."""
    movies, movie_snapshots = read_tables(spark, data_dir, "movies", "movie_snapshots")
    namespace = _ensure_initial_load(
        spark, target, "current_movies", lambda: _select_movie_attributes(movies)
    )
    latest = last_per_key(
        get_movie_states(movie_snapshots), "dim_movieID", _ARRIVAL_ORDER
    ).drop(*_ARRIVAL_ORDER)
    with namespace.transaction() as txn:
        existing = txn.table("current_movies")
        return txn.replace(
            "current_movies", merge.upsert(existing, latest, "dim_movieID")
        )


def dim_movies_type2(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write movie history from snapshots, with a version for each title or release year change."""
    states = get_movie_states(read_table(spark, data_dir, "movie_snapshots"))
    versions = _build_scd2_versions(states, "dim_movieID", MOVIE_TRACKED_COLUMNS)
    return Namespace(spark, target).store("dim_movies_history", versions)


def dim_tags_type0(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = FIRST_LOAD_CUTOFF,
) -> DataFrame:
    """Load tags created before ``cutoff``, then insert new tags without updating existing ones."""
    tags = read_table(spark, data_dir, "tags")
    is_before_cutoff = is_before("created_at", cutoff)
    namespace = _ensure_initial_load(
        spark,
        target,
        "tag_members",
        lambda: _with_load_number(build_dim_tags(tags.filter(is_before_cutoff)), 1),
    )
    return add_unseen_tags(namespace, tags.filter(~is_before_cutoff), load_no=2)


def dim_dates_type1(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load rating dates classified as workdays or weekends, then apply calendar overrides."""
    ratings, calendar_marks = read_tables(spark, data_dir, "ratings", "calendar_marks")
    dates = build_dim_dates(ratings).select(
        "dim_dateID", "rated_at", default_day_type().alias("day_type")
    )
    namespace = _ensure_initial_load(spark, target, "day_types", lambda: dates)
    return apply_calendar_marks(namespace, calendar_marks)


def dim_users_type0(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load registered users, then insert the earliest snapshot of each new user."""
    registered_users = build_dim_users(
        *read_tables(spark, data_dir, "users", "age_group", "occupations")
    )
    namespace = _ensure_initial_load(
        spark, target, "user_members", lambda: registered_users
    )
    first_seen = first_per_key(
        _read_user_states(spark, data_dir), "dim_userID", _ARRIVAL_ORDER
    )
    return _insert_if_absent(
        namespace, "user_members", first_seen.drop(*_ARRIVAL_ORDER), "dim_userID"
    )


def dim_users_type2_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill the SCD type 2 user dimension from all user snapshots."""
    versions = build_user_versions(_read_user_states(spark, data_dir))
    return Namespace(spark, target).store(USER_HISTORY, versions)


def dim_users_type2_merge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = FIRST_LOAD_CUTOFF,
    as_of: datetime = SECOND_LOAD_CUTOFF,
) -> DataFrame:
    """Load user state as of ``cutoff``, then merge later changes effective from ``as_of``."""
    states = _read_user_states(spark, data_dir)
    is_before_cutoff = is_before("snapshot_at", cutoff)
    namespace = Namespace(spark, target)
    if USER_HISTORY not in namespace.snapshot():
        apply_user_snapshot(namespace, states.filter(is_before_cutoff), cutoff)
    return apply_user_snapshot(namespace, states.filter(~is_before_cutoff), as_of)


def ratings_with_user_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich ratings with user attributes using a point-in-time join on ``rated_at``."""
    history = materialize(build_user_versions(_read_user_states(spark, data_dir)))
    return with_user_version(read_table(spark, data_dir, "ratings"), history)


def _insert_if_absent(
    namespace: Namespace, table_name: str, incoming: DataFrame, key: str
) -> DataFrame:
    with namespace.transaction() as txn:
        append_unseen(txn, table_name, incoming, key)
    return namespace.table(table_name)


def _select_movie_attributes(movies: DataFrame) -> DataFrame:
    return movies.select(col("id").alias("dim_movieID"), *MOVIE_TRACKED_COLUMNS)


def _with_load_number(df: DataFrame, load_no: int) -> DataFrame:
    return df.withColumn("load_no", lit(load_no).cast("long"))


def _build_scd2_versions(
    states: DataFrame, key: str, tracked_columns: tuple[str, ...]
) -> DataFrame:
    deduplicated = last_per_key(states, [key, "snapshot_at"], ["row_id"])
    return merge.build_scd2_history(deduplicated, key, "snapshot_at", tracked_columns)


def _read_user_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_user_states(
        *read_tables(spark, data_dir, "user_snapshots", "age_group", "occupations")
    )


def _ensure_initial_load(
    spark: SparkSession,
    target: str | None,
    table_name: str,
    build_initial_df: Callable[[], DataFrame],
) -> Namespace:
    namespace = Namespace(spark, target)
    if table_name not in namespace.snapshot():
        namespace.store(table_name, build_initial_df())
    return namespace
