"""Apply user and movie extracts to the published star schema.

User changes become SCD Type 2 versions, and new movies are appended to the movie dimension.
Unresolved ratings stay in ``parked_ratings`` until an extract supplies the missing dimension rows.
Members that come only from an extract record that extract's timestamp in ``added_at``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from reelstar.operators.frames import union_all
from reelstar.operators.joins import lookup_join
from reelstar.operators.merge import find_new_members
from reelstar.plans.build import (
    APPLIED_STATES,
    FACT,
    LOOKUPS,
    PARKED,
    write_fact,
    read_stored_sources,
    ensure_warehouse_with_sources,
)
from reelstar.plans.dimensions import build_dim_movies
from reelstar.plans.fact import build_fact, has_versions, with_resolution_flag
from reelstar.plans.history import (
    USER_TRACKED_COLUMNS,
    get_first_seen_movies,
    get_user_states,
    build_user_versions,
)
from reelstar.plans.updates import append_unseen, delete_rows, matching
from reelstar.sources.namespace import Namespace, Transaction
from reelstar.sources.scratch import materialize
from reelstar.sources.tables import Tables, read_tables


def apply_extracts(
    namespace: Namespace, user_snapshots: DataFrame, movie_snapshots: DataFrame
) -> DataFrame:
    """Apply extracts idempotently, in any order, to a warehouse that stores its source tables.

    Each fact references the user version that was valid at the time of the rating. The first call
    rewrites the whole fact table; later calls reprocess only users with new extract rows.
    All tables are published atomically, and the stored fact table is returned.
    """
    with namespace.transaction() as txn:
        sources = read_stored_sources(txn)
        resolved, unresolved = _split_by_resolution(txn, sources["ratings"])
        parked = txn.table(PARKED) if PARKED in txn else txn.replace(PARKED, unresolved)

        states = get_user_states(
            user_snapshots, sources["age_group"], sources["occupations"]
        )
        new_states = append_unseen(txn, APPLIED_STATES, states, "row_id")
        versions = materialize(build_user_versions(txn.table(APPLIED_STATES)))
        txn.replace(
            "dim_users", build_versioned_users(txn.table("dim_users"), versions)
        )
        _add_unseen_movies(txn, sources, movie_snapshots)

        lookups = {name: txn.table(name) for name in LOOKUPS}
        if has_versions(txn.table(FACT)):
            affected_users = materialize(new_states.select("dim_userID").distinct())
            delete_rows(txn, FACT, affected_users)
            affected_ratings = matching(resolved, affected_users.toDF("user_id"))
            txn.append(
                FACT,
                build_fact(materialize(affected_ratings.unionByName(parked)), lookups),
            )
        else:
            write_fact(txn, materialize(resolved.unionByName(parked)), lookups)
        txn.replace(PARKED, _split_by_resolution(txn, parked)[1])
        return txn.table(FACT)


def build_versioned_users(dim_users: DataFrame, versions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 user dimension from its original rows (version 0) and ``versions``.

    Each row is valid over [``valid_from``, ``valid_to``), where null means unbounded. A user's
    earliest row has a null ``valid_from``, so exactly one version is valid at any time.
    """
    base_users = (
        dim_users.filter("version = 0") if has_versions(dim_users) else dim_users
    )
    base_version = lit(0).cast("long").alias("version")
    base_users = base_users.select("dim_userID", *USER_TRACKED_COLUMNS, base_version)
    first_versions = versions.filter("version = 1").select("dim_userID", "valid_from")
    new_users = find_new_members(
        base_users, first_versions.toDF("dim_userID", "added_at"), "dim_userID"
    )
    has_predecessor = (col("version") > 1) | isnull("added_at")
    version_dfs = [
        lookup_join(
            base_users,
            first_versions.toDF("dim_userID", "valid_to"),
            "dim_userID",
            "left",
        ),
        lookup_join(versions, new_users, "dim_userID", "left").withColumn(
            "valid_from", when(has_predecessor, col("valid_from"))
        ),
    ]
    return union_all(version_dfs).select(
        *base_users.columns, "valid_from", "valid_to", "added_at"
    )


def warehouse_history_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the star schema if needed, apply all extracts, and load the ratings they resolve."""
    extracts = read_tables(spark, data_dir, "user_snapshots", "movie_snapshots")
    return apply_extracts(
        ensure_warehouse_with_sources(spark, data_dir, target), *extracts
    )


def _split_by_resolution(
    txn: Transaction, ratings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ratings into resolved and unresolved rows against the current dimensions."""
    flagged = with_resolution_flag(
        ratings, txn.table("dim_users"), txn.table("dim_movies")
    )
    is_resolved = col("resolves")
    return flagged.filter(is_resolved).drop("resolves"), flagged.filter(
        ~is_resolved
    ).drop("resolves")


def _add_unseen_movies(
    txn: Transaction, sources: Tables, movie_snapshots: DataFrame
) -> None:
    txn.add_columns("dim_movies", "added_at timestamp_ntz")
    first_seen = get_first_seen_movies(movie_snapshots)
    new_movies = materialize(
        find_new_members(txn.table("dim_movies"), first_seen, "dim_movieID")
    )
    label_sources = [sources[table] for table in ("genres_movies", "genres", "tags")]
    new_dim_rows = build_dim_movies(
        new_movies.withColumnRenamed("dim_movieID", "id"), *label_sources
    )
    added_timestamps = new_movies.select("dim_movieID", "added_at")
    txn.append("dim_movies", new_dim_rows.join(added_timestamps, "dim_movieID"))
