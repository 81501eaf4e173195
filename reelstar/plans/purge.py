"""Purge users from a warehouse and recompute the data derived from their rows.

Once the job completes, published tables no longer reference the purged users. The old data files
remain in the namespace's ``superseded_paths``, so erasure is only complete once they are expired.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from reelstar.concurrency import map_concurrently
from reelstar.functions.clock import is_before
from reelstar.functions.measures import TOTAL_COLUMNS
from reelstar.functions.text import concat_distinct_sorted
from reelstar.operators.frames import union_all, filter_not_null
from reelstar.operators.joins import USES, broadcast_if_small, lookup_join, popular_join
from reelstar.operators.merge import overwrite_by_key
from reelstar.plans.build import (
    APPLIED_STATES,
    FACT,
    PARKED,
    read_facts_with_tags,
    ensure_warehouse_with_sources,
)
from reelstar.plans.dimensions import get_movie_tags, tag_members
from reelstar.plans.fact import compute_subject_statistics, subject_totals
from reelstar.plans.updates import add_to_totals, delete_rows, matching
from reelstar.sizing import materialize_if_large, tasks_sized_for
from reelstar.sources.namespace import Namespace, Transaction
from reelstar.sources.scratch import materialize, materialize_all

DORMANT_SINCE = datetime(2020, 1, 1)

# User ID column for each table that references users, excluding the fact table.
_USER_COLUMNS = {
    "users": "id",
    "ratings": "user_id",
    "tags": "user_id",
    PARKED: "user_id",
    "dim_users": "dim_userID",
    "user_totals": "dim_userID",
    APPLIED_STATES: "dim_userID",
}

# These tables have many rows per user, so broadcasting the IDs is cheaper than a shuffle.
_ACTIVITY_TABLES = ("ratings", "tags")


def find_dormant_users(
    ratings: DataFrame, tags: DataFrame, since: datetime
) -> DataFrame:
    """Return each ``user_id`` whose latest timestamped rating or tag is before ``since``."""
    activity = ratings.select("user_id", "rated_at").union(
        tags.select("user_id", "created_at")
    )
    last_activity = (
        filter_not_null(activity, "user_id")
        .groupBy("user_id")
        .agg(F.max("rated_at").alias("at"))
    )
    return last_activity.filter(is_before("at", since)).select("user_id")


def purge_users(namespace: Namespace, user_ids: DataFrame) -> None:
    """Delete the given users from the stored source tables and star schema in one transaction.

    Date and time dimensions are unchanged and surrogate keys are preserved, so removing a tag used
    only by these users leaves a gap in the keys. Only affected movies and tags are recomputed.
    """
    purge_ids = materialize(user_ids.toDF("user_id").dropna().distinct())
    broadcast_ids = broadcast_if_small(purge_ids)
    with namespace.transaction() as txn, tasks_sized_for(txn.table("ratings")):
        activity_dfs = [
            matching(txn.table(table), broadcast_ids) for table in _ACTIVITY_TABLES
        ]
        ratings, tags = materialize_all(activity_dfs)

        def delete_user_rows(table: str) -> None:
            ids = broadcast_ids if table in _ACTIVITY_TABLES else purge_ids
            delete_rows(txn, table, ids.toDF(_USER_COLUMNS[table]))

        map_concurrently(
            txn.spark,
            delete_user_rows,
            [table for table in _USER_COLUMNS if table in txn],
        )
        deltas = subject_totals(ratings, "movie").withColumns(
            {name: -col(name) for name in TOTAL_COLUMNS}
        )
        add_to_totals(txn, "movie_totals", deltas)
        _recount_tags(txn, materialize(tags.select("tags").distinct()))
        affected_movies = union_all(df.select("movie_id") for df in (ratings, tags))
        first_tags = _refresh_movie_tags(
            txn, materialize(affected_movies.dropna().distinct())
        )
        _update_facts_after_purge(txn, broadcast_ids.toDF("dim_userID"), first_tags)


def warehouse_user_purge(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    since: datetime = DORMANT_SINCE,
) -> DataFrame:
    """Purge users last active before ``since`` and return the remaining facts with their tags."""
    namespace = ensure_warehouse_with_sources(spark, data_dir, target)
    dormant_users = find_dormant_users(
        namespace.table("ratings"), namespace.table("tags"), since
    )
    purge_users(
        namespace, materialize_if_large(dormant_users, namespace.table("ratings"))
    )
    return read_facts_with_tags(namespace.snapshot(), "tag_name", "tag_usage_count")


def _recount_tags(txn: Transaction, tag_names: DataFrame) -> None:
    tag_keys = txn.table("dim_tags").select("dim_tagID", "tag_name")
    recomputed_tags = tag_members(matching(txn.table("tags"), tag_names))
    delete_rows(txn, "dim_tags", tag_names.toDF("tag_name"))
    txn.append(
        "dim_tags", lookup_join(tag_keys, recomputed_tags, "tag_name", null_safe=True)
    )


def _refresh_movie_tags(txn: Transaction, movie_ids: DataFrame) -> DataFrame:
    """Recompute the given movies' tag lists in ``dim_movies`` and return each movie's first tag."""
    tag_lists = (
        get_movie_tags(matching(txn.table("tags"), movie_ids))
        .groupBy("movie_id")
        .agg(
            concat_distinct_sorted("tag_name").alias("associated_tags"),
            F.min("tag_name").alias("first_tag"),
        )
    )
    updates = movie_ids.join(tag_lists, "movie_id", "left").withColumnRenamed(
        "movie_id", "dim_movieID"
    )
    updates = materialize(updates)
    txn.update(
        "dim_movies",
        lambda df: matching(df, updates.select("dim_movieID")),
        lambda df: overwrite_by_key(df, updates, "dim_movieID"),
    )
    return updates.select("dim_movieID", col("first_tag").alias("tag_name"))


def _update_facts_after_purge(
    txn: Transaction, user_ids: DataFrame, first_tags: DataFrame
) -> None:
    tag_keys = txn.table("dim_tags").select("tag_name", "dim_tagID")
    movie_tag_keys = lookup_join(first_tags, tag_keys, "tag_name", "left").drop(
        "tag_name"
    )
    statistics = compute_subject_statistics(txn.table("movie_totals"), "movie")
    updates = materialize(movie_tag_keys.join(statistics, "dim_movieID"))
    updates = updates.withColumn(USES, col("num_of_movie_ratings"))
    affected_movies = updates.select("dim_movieID", USES)

    def apply_purge(facts: DataFrame) -> DataFrame:
        # An anti join would be pushed into both overwrite branches and shuffle all facts twice.
        purged_users = user_ids.withColumn("_erased", lit(True))
        flagged = lookup_join(
            overwrite_by_key(facts, updates, "dim_movieID"),
            purged_users,
            "dim_userID",
            "left",
        )
        return flagged.filter(isnull("_erased")).drop("_erased")

    txn.update(
        FACT,
        lambda facts: matching(facts, user_ids).union(
            popular_join(facts, affected_movies, "dim_movieID")
        ),
        apply_purge,
    )
