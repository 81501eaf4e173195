"""Incremental rating loads into a published star schema, and handling of early-arriving facts."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from reelstar.concurrency import map_concurrently
from reelstar.functions.clock import is_before
from reelstar.operators.frames import union_all, filter_not_null
from reelstar.operators.joins import USES, lookup_join, popular_join
from reelstar.operators.merge import overwrite_by_key
from reelstar.plans.build import (
    FACT,
    FIRST_LOAD_MARK,
    LOOKUPS,
    PARKED,
    RATING_LOADS_MARK,
    write_star,
)
from reelstar.plans.dimensions import build_dim_dates, build_dim_time
from reelstar.plans.fact import (
    FACT_NAMES,
    SUBJECTS,
    build_fact,
    compute_subject_statistics,
    subject_totals,
    with_resolution_flag,
)
from reelstar.plans.history import FIRST_LOAD_CUTOFF
from reelstar.plans.updates import add_to_totals
from reelstar.schemas import get_column_names
from reelstar.sizing import tasks_sized_for
from reelstar.sources.namespace import Namespace, Transaction
from reelstar.sources.tables import Tables, read_sources, read_tables

RELEASED_RATINGS = "released_ratings"
WAITING_RATINGS = "waiting_ratings"


def add_ratings(namespace: Namespace, ratings: DataFrame, load_id: str) -> DataFrame:
    """Load ``ratings`` into the star schema and return the fact table. Idempotent per ``load_id``.

    Existing surrogate keys are preserved, and new dates and times get the next available keys.
    Movie and user statistics come from stored totals, so earlier ratings are not rescanned. New
    facts are appended, and only files containing facts for an affected movie or user are rewritten.
    """
    ratings = ratings.select(get_column_names("ratings"))
    with namespace.transaction() as txn:
        if _register_load(txn, RATING_LOADS_MARK, load_id):
            with tasks_sized_for(txn.table(FACT)), tasks_sized_for(ratings):
                _load_ratings(txn, ratings)
    return namespace.table(FACT)


def park_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ratings with an unmatched user or movie, with ``missing`` indicating which.

    Ratings with a null ``user_id``, ``movie_id`` or ``rated_at`` are excluded.
    """
    candidates = filter_not_null(ratings, "user_id", "movie_id", "rated_at")
    for subject, lookup_df in (("user", users), ("movie", movies)):
        key = f"{subject}_id"
        ids = lookup_df.select(col("id").alias(key)).distinct()
        candidates = lookup_join(
            candidates, ids.withColumn(f"has_{subject}", lit(True)), key, "left"
        )
    no_user = col("has_user").isNull()
    no_movie = col("has_movie").isNull()
    missing = when(no_user & no_movie, "both").when(no_user, "user").otherwise("movie")
    return candidates.filter(no_user | no_movie).select(
        *get_column_names("ratings"), missing.alias("missing")
    )


def with_release_times(
    parked: DataFrame, user_snapshots: DataFrame, movie_snapshots: DataFrame
) -> DataFrame:
    """Add ``released_at``, the latest of ``rated_at`` and each missing member's first snapshot time.

    The value is null until every missing dimension member has arrived.
    """
    columns, ready_times = parked.columns, []
    for subject, snapshots in (("user", user_snapshots), ("movie", movie_snapshots)):
        key = f"{subject}_id"
        arrival_col = f"{subject}_arrived_at"
        arrivals = snapshots.groupBy(key).agg(F.min("snapshot_at").alias(arrival_col))
        parked = lookup_join(parked, arrivals, key, "left")
        is_missing = col("missing").isin(subject, "both")
        ready_times.append(
            when(is_missing, col(arrival_col)).otherwise(col("rated_at"))
        )
    user_ready_at, movie_ready_at = ready_times
    is_resolved = user_ready_at.isNotNull() & movie_ready_at.isNotNull()
    released_at = when(is_resolved, greatest("rated_at", user_ready_at, movie_ready_at))
    return parked.select(*columns, released_at.alias("released_at"))


def release_parked(
    namespace: Namespace,
    newly_parked: DataFrame,
    user_snapshots: DataFrame,
    movie_snapshots: DataFrame,
    load_id: str,
) -> None:
    """Move parked ratings to ``released_ratings`` once their missing dimension members arrive.

    Unresolved ratings remain in ``waiting_ratings`` and are retried on every call, so pass all
    snapshots received so far. ``newly_parked`` is ingested only once per ``load_id``.
    """
    with namespace.transaction() as txn:
        pending_dfs = (
            [newly_parked] if _register_load(txn, "parking_loads", load_id) else []
        )
        if WAITING_RATINGS in txn:
            pending_dfs.append(txn.table(WAITING_RATINGS).drop("released_at"))
            txn.drop(WAITING_RATINGS)
        ratings = with_release_times(
            union_all(pending_dfs), user_snapshots, movie_snapshots
        )
        destination = when(col("released_at").isNull(), WAITING_RATINGS).otherwise(
            RELEASED_RATINGS
        )
        txn.append_routed(
            ratings,
            destination,
            dict.fromkeys([RELEASED_RATINGS, WAITING_RATINGS], ratings.schema),
        )


def fact_incremental_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = FIRST_LOAD_CUTOFF,
) -> DataFrame:
    """Build the star schema from ratings before ``cutoff``, then load the rest incrementally.

    The initial load is skipped only if the target was built by the same initial load. Any other
    star schema may already contain the later ratings and is overwritten; use ``add_ratings`` to
    extend it instead.
    """
    sources = read_sources(spark, data_dir)
    ratings = sources["ratings"]
    is_before_cutoff = is_before("rated_at", cutoff)
    namespace = Namespace(spark, target)
    initial_load_id = f"{data_dir} before {cutoff}"
    if namespace.snapshot().marks.get(FIRST_LOAD_MARK) != initial_load_id:
        with namespace.transaction() as txn:
            write_star(txn, sources | {"ratings": ratings.filter(is_before_cutoff)})
            txn.marks[FIRST_LOAD_MARK] = initial_load_id
    return add_ratings(
        namespace, ratings.filter(~is_before_cutoff), load_id=f"from {cutoff}"
    )


def late_member_recovery(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Park ratings with a missing user or movie, then release those resolved by snapshots."""
    parked = park_ratings(*read_tables(spark, data_dir, "ratings", "users", "movies"))
    source_snapshots = read_tables(spark, data_dir, "user_snapshots", "movie_snapshots")
    namespace = Namespace(spark, target)
    release_parked(namespace, parked, *source_snapshots, load_id=str(data_dir))
    snapshot = namespace.snapshot()
    return snapshot.table(RELEASED_RATINGS).unionByName(snapshot.table(WAITING_RATINGS))


def _register_load(txn: Transaction, metadata_key: str, load_id: str) -> bool:
    """Record ``load_id`` in the same commit as its rows. Return False if already applied."""
    applied_load_ids = txn.marks.setdefault(metadata_key, [])
    if load_id in applied_load_ids:
        return False
    applied_load_ids.append(load_id)
    return True


def _load_ratings(txn: Transaction, ratings: DataFrame) -> None:
    _update_fact_statistics(txn, _extend_lookups(txn, ratings))
    lookups = {name: txn.table(name) for name in LOOKUPS}
    txn.append(FACT, build_fact(ratings, lookups))
    if "ratings" in txn:
        txn.append("ratings", union_all([txn.table("ratings").limit(0), ratings]))
    if PARKED in txn:
        flagged = with_resolution_flag(
            ratings, lookups["dim_users"], lookups["dim_movies"]
        )
        txn.append(PARKED, flagged.filter(~col("resolves")).drop("resolves"))


def _extend_lookups(txn: Transaction, ratings: DataFrame) -> dict[str, DataFrame]:
    """Insert new dates and times, update the totals, and return the written rows by table name."""
    builders = {"dim_dates": build_dim_dates, "dim_time": build_dim_time}
    subject_by_table = {f"{subject}_totals": subject for subject in SUBJECTS}

    def update_lookup(name: str) -> tuple[str, DataFrame]:
        if name in builders:
            return name, txn.append(
                name, builders[name](ratings, stored=txn.table(name))
            )
        return name, add_to_totals(
            txn, name, subject_totals(ratings, subject_by_table[name])
        )

    return dict(
        map_concurrently(txn.spark, update_lookup, [*builders, *subject_by_table])
    )


def _update_fact_statistics(txn: Transaction, totals: Tables) -> None:
    """Update rating counts and averages on existing fact rows for the affected movies and users."""
    updates = {}
    for subject in SUBJECTS:
        statistics = compute_subject_statistics(totals[f"{subject}_totals"], subject)
        rating_count = col(f"num_of_{subject}_ratings")
        updates[FACT_NAMES[f"{subject}_id"]] = statistics.withColumn(USES, rating_count)
    txn.update(
        FACT,
        lambda facts: union_all(
            popular_join(facts, updates[k].select(k, USES), k) for k in updates
        ),
        lambda facts: reduce(
            lambda df, key: overwrite_by_key(df, updates[key], key), updates, facts
        ),
    )
