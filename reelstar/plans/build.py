"""Full build: stage the sources, write the dimension and fact tables, publish, and clean up."""

from collections.abc import Callable, Iterable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from reelstar.concurrency import map_concurrently
from reelstar.operators.frames import union_all
from reelstar.operators.joins import (
    lookup_join,
    popular_join,
    materialize_referenced_lookup,
)
from reelstar.plans import dimensions
from reelstar.plans.fact import FACT_COLUMNS, build_fact, subject_totals
from reelstar.plans.staging import BUILD_STAGING, stage_csv
from reelstar.schemas import SOURCE_TABLES, get_column_names
from reelstar.sizing import tasks_sized_for
from reelstar.sources.namespace import Namespace, Snapshot, Transaction
from reelstar.sources.tables import Tables, read_sources

DIMENSIONS = (
    "dim_genres",
    "dim_movies",
    "dim_tags",
    "dim_users",
    "dim_dates",
    "dim_time",
)
FACT = "fact_ratings"
STAR_TABLES = (*DIMENSIONS, FACT)

# These dimensions keep accumulating rarely used rows, while most facts reference a small subset.
_GROWING_DIMENSIONS = ("dim_time", "dim_tags")

# Maps each lookup table joined to the fact to its builder and source tables. The two totals tables
# are published with the star schema so that incremental loads can update them.
LOOKUPS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "dim_genres": (dimensions.build_dim_genres, ("genres",)),
    "dim_movies": (
        dimensions.build_dim_movies,
        ("movies", "genres_movies", "genres", "tags"),
    ),
    "dim_tags": (dimensions.build_dim_tags, ("tags",)),
    "dim_users": (dimensions.build_dim_users, ("users", "age_group", "occupations")),
    "dim_dates": (dimensions.build_dim_dates, ("ratings",)),
    "dim_time": (dimensions.build_dim_time, ("ratings",)),
    "movie_totals": (partial(subject_totals, subject="movie"), ("ratings",)),
    "user_totals": (partial(subject_totals, subject="user"), ("ratings",)),
}

# Incremental load state stored alongside the star schema. A full rebuild invalidates all of it.
PARKED = "parked_ratings"
APPLIED_STATES = "applied_user_states"
FIRST_LOAD_MARK = "first_load"
RATING_LOADS_MARK = "rating_loads"

BUILD_STEPS = ("staging", "dimensions", "fact")
_PENDING = "pending_"
_PROGRESS_MARK = "build"

Stager = Callable[[Transaction], None]


def write_lookups(
    txn: Transaction, sources: Tables, names: Iterable[str] = LOOKUPS, prefix: str = ""
) -> dict[str, DataFrame]:
    """Build and write the named dimensions and totals concurrently; return the stored tables."""

    def write_lookup(name: str) -> tuple[str, DataFrame]:
        builder, inputs = LOOKUPS[name]
        return name, txn.replace(
            prefix + name, builder(*[sources[table] for table in inputs])
        )

    return dict(map_concurrently(txn.spark, write_lookup, names))


def write_star(txn: Transaction, sources: Tables | None = None) -> DataFrame:
    """Overwrite the whole star schema in one transaction and return the stored fact table.

    Builds from the stored source tables by default. If ``sources`` is given, it is used instead
    and any stored source tables are dropped.
    """
    if sources is None:
        sources = read_stored_sources(txn)
    else:
        txn.marks.pop(RATING_LOADS_MARK, None)
        for table in SOURCE_TABLES:
            txn.drop(table)
    _drop_history_tables(txn)
    with tasks_sized_for(sources["ratings"]):
        return write_fact(txn, sources["ratings"], write_lookups(txn, sources))


def write_fact(txn: Transaction, ratings: DataFrame, lookups: Tables) -> DataFrame:
    """Overwrite and return the fact table, using tasks small enough to sort without spilling."""
    with tasks_sized_for(ratings):
        return txn.replace(FACT, build_fact(ratings, lookups))


def read_stored_sources(stored: Snapshot) -> dict[str, DataFrame]:
    """Read the eight source tables from a warehouse that stores them, without metadata columns."""
    return {
        table: stored.table(table).select(get_column_names(table))
        for table in SOURCE_TABLES
    }


def write_missing_sources(txn: Transaction, sources: Tables) -> None:
    """Write the tables in ``sources`` that do not yet exist in the warehouse."""
    missing = [table for table in sources if table not in txn]
    if "ratings" in missing:
        txn.marks.pop(RATING_LOADS_MARK, None)
        txn.marks.pop(FIRST_LOAD_MARK, None)
    map_concurrently(
        txn.spark, lambda table: txn.replace(table, sources[table]), missing
    )


def ensure_warehouse_with_sources(
    spark: SparkSession, data_dir: str, target: str | None
) -> Namespace:
    """Return the target namespace, ensuring it contains the source tables and the star schema.

    If the fact table or any source table is absent, missing sources are loaded from ``data_dir``
    and the star schema is rebuilt.
    """
    namespace = Namespace(spark, target)
    if not {FACT, *SOURCE_TABLES} <= set(namespace.snapshot().names()):
        with namespace.transaction() as txn:
            write_missing_sources(txn, read_sources(spark, data_dir))
            write_star(txn)
    return namespace


def rebuild(
    namespace: Namespace,
    stage: Stager,
    build_id: str | None = None,
    through: str = "fact",
) -> Snapshot:
    """Rebuild the star schema in resumable steps from the staging tables written by ``stage``.

    Each of ``BUILD_STEPS`` is committed with a progress marker. Readers see the previous star
    schema until the last step, which atomically swaps in the new tables and drops staging.
    Rerunning with the same ``build_id`` resumes after the last completed step; any other id starts
    over. ``through`` sets the last step to run, for example to inspect the new dimensions.
    """
    build_id = build_id or uuid4().hex
    progress = namespace.snapshot().marks.get(_PROGRESS_MARK, {})
    num_completed = (
        BUILD_STEPS.index(progress["step"]) + 1 if progress.get("id") == build_id else 0
    )
    actions = {"staging": stage, "dimensions": _write_pending_lookups, "fact": _publish}
    for step in BUILD_STEPS[num_completed : BUILD_STEPS.index(through) + 1]:
        with namespace.transaction() as txn:
            actions[step](txn)
            txn.marks[_PROGRESS_MARK] = {"id": build_id, "step": step}
    return namespace.snapshot()


def load_staging(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> Snapshot:
    """Atomically load a directory of eight CSV exports into typed staging tables."""
    namespace = Namespace(spark, target)
    return rebuild(
        namespace, partial(stage_csv, source_dir=source_dir), through="staging"
    )


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    build_id: str | None = None,
    skip_bad_rows: bool = False,
) -> Snapshot:
    """Build and publish the star schema from eight CSV exports, leaving ``source_dir`` unchanged.

    A malformed line fails the build, or with ``skip_bad_rows`` goes to ``rejected_export_lines``.
    If the warehouse stores source tables for refreshes, the exports replace those too.
    """
    stage = partial(stage_csv, source_dir=source_dir, skip_bad_rows=skip_bad_rows)
    return rebuild(Namespace(spark, target), stage, build_id)


def describe_tables(stored: Snapshot, names: Iterable[str]) -> DataFrame:
    """Return each named table's ``row_count`` and the maximum value of its first column."""

    def describe_table(name: str) -> DataFrame:
        df = stored.table(name)
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.max(df.columns[0]).alias("max_key"),
        )

    return union_all(map(describe_table, names))


def read_denormalized_facts(snapshot: Snapshot) -> DataFrame:
    """Read the fact table joined to its date, time, genre name and tag name."""
    attributes_by_key = {
        "dim_dateID": ("dim_dates", col("rated_at").alias("rated_on")),
        "dim_timeID": ("dim_time", "time"),
        "dim_genreID": ("dim_genres", "genre_name"),
        "dim_tagID": ("dim_tags", "tag_name"),
    }
    facts = snapshot.table(FACT).select(*FACT_COLUMNS)
    for key, (dimension, attribute) in attributes_by_key.items():
        lookup = snapshot.table(dimension).select(key, attribute)
        if dimension in _GROWING_DIMENSIONS:
            facts = popular_join(
                facts,
                materialize_referenced_lookup(lookup, snapshot.table(FACT), key),
                key,
                "left",
            )
        else:
            facts = lookup_join(facts, broadcast(lookup), key, "left")
    return facts


def read_facts_with_tags(snapshot: Snapshot, *columns: str) -> DataFrame:
    """Read the fact table joined to the given columns of the tag dimension."""
    facts = snapshot.table(FACT).select(*FACT_COLUMNS)
    tags = materialize_referenced_lookup(
        snapshot.table("dim_tags").select("dim_tagID", *columns), facts, "dim_tagID"
    )
    return popular_join(facts, tags, "dim_tagID", "left")


def publish_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> Snapshot:
    """Build and publish the star schema directly from the Parquet sources in ``data_dir``."""
    namespace = Namespace(spark, target)
    with namespace.transaction() as txn:
        write_star(txn, read_sources(spark, data_dir))
    return namespace.snapshot()


def fact_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and store the six dimensions and then the ratings fact table."""
    return publish_star(spark, data_dir, target).table(FACT)


def _write_pending_lookups(txn: Transaction) -> None:
    staged = BUILD_STAGING.tables(txn)
    with tasks_sized_for(staged["ratings"]):
        write_lookups(txn, staged, prefix=_PENDING)


def _publish(txn: Transaction) -> None:
    for name in LOOKUPS:
        txn.rename(_PENDING + name, name)
    lookups = {name: txn.table(name) for name in LOOKUPS}
    write_fact(txn, txn.table(BUILD_STAGING.name("ratings")), lookups)
    for table in SOURCE_TABLES:
        if table in txn:
            txn.rename(BUILD_STAGING.name(table), table)
    txn.marks.pop(RATING_LOADS_MARK, None)
    _drop_history_tables(txn)
    BUILD_STAGING.drop(txn)


def _drop_history_tables(txn: Transaction) -> None:
    txn.marks.pop(FIRST_LOAD_MARK, None)
    txn.drop(PARKED)
    txn.drop(APPLIED_STATES)
