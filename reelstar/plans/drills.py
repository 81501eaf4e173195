"""Recovery drills that use real data and storage to show what readers see when writes fail.

Run them against an empty ``target`` to validate a new file system before it hosts the warehouse.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from reelstar.functions.clock import is_before
from reelstar.operators.frames import union_all
from reelstar.plans.build import STAR_TABLES, describe_tables, rebuild, write_star
from reelstar.plans.dimensions import build_dim_dates
from reelstar.plans.fact import subject_totals
from reelstar.plans.history import FIRST_LOAD_CUTOFF
from reelstar.plans.staging import stage_frames
from reelstar.sources.namespace import Namespace, TableExistsError, Transaction
from reelstar.sources.tables import read_sources, read_table


def warehouse_rebuild_restart(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = FIRST_LOAD_CUTOFF,
) -> DataFrame:
    """Stop a rebuild after the dimensions step, resume it, and report what readers see throughout.

    The ``first`` snapshot is built from the ratings and tags before ``cutoff``. While the full
    rebuild is ``stopped``, readers must still see those tables; once ``finished``, the new ones.
    """
    sources = read_sources(spark, data_dir)
    pre_cutoff_sources = {
        "ratings": sources["ratings"].filter(is_before("rated_at", cutoff)),
        "tags": sources["tags"].filter(is_before("created_at", cutoff)),
    }
    namespace = Namespace(spark, target)
    with namespace.transaction() as txn:
        write_star(txn, sources | pre_cutoff_sources)
    snapshots = {"first": namespace.snapshot()}

    stage = partial(stage_frames, sources=sources)
    build_id = f"drill-{snapshots['first'].version}"
    snapshots["stopped"] = rebuild(namespace, stage, build_id, through="dimensions")
    snapshots["finished"] = rebuild(
        Namespace(spark, namespace.root.uri), stage, build_id
    )
    return union_all(
        describe_tables(snapshot, STAR_TABLES).select(lit(phase).alias("moment"), "*")
        for phase, snapshot in snapshots.items()
    )


def dim_dates_create_once(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = FIRST_LOAD_CUTOFF,
) -> DataFrame:
    """Create the date dimension, try to create it again, replace it, and report each outcome."""
    ratings = read_table(spark, data_dir, "ratings")
    pre_cutoff_dates = build_dim_dates(ratings.filter(is_before("rated_at", cutoff)))
    all_dates = build_dim_dates(ratings)
    attempts = [
        (Transaction.create, pre_cutoff_dates, "created"),
        (Transaction.create, all_dates, "created"),
        (Transaction.replace, all_dates, "replaced"),
    ]
    namespace, reports = Namespace(spark, target), []
    for attempt, (write_fn, dates, outcome) in enumerate(attempts, start=1):
        try:
            with namespace.transaction() as txn:
                write_fn(txn, "dim_dates", dates)
        except TableExistsError:
            outcome = "refused"
        report = namespace.table("dim_dates").agg(
            lit(attempt).cast("long").alias("attempt"),
            lit(outcome).alias("outcome"),
            count("*").alias("row_count"),
            F.max("rated_at").alias("last_date"),
        )
        reports.append(report)
    return union_all(reports)


def create_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Create the date dimension, failing if it already exists in the target."""
    with Namespace(spark, target).transaction() as txn:
        return txn.create(
            "dim_dates", build_dim_dates(read_table(spark, data_dir, "ratings"))
        )


def replace_table(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = FIRST_LOAD_CUTOFF,
) -> DataFrame:
    """Write movie totals as of ``cutoff``, overwrite with current totals, and return the result."""
    ratings = read_table(spark, data_dir, "ratings")
    namespace = Namespace(spark, target)
    pre_cutoff_ratings = ratings.filter(is_before("rated_at", cutoff))
    namespace.store("drill_movie_totals", subject_totals(pre_cutoff_ratings, "movie"))
    totals = namespace.store("drill_movie_totals", subject_totals(ratings, "movie"))
    return totals.withColumn("rating_sum", col("rating_sum").try_cast("long"))


def tables_after_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run a staged build and describe the tables that remain; none should be a staging table."""
    stage = partial(stage_frames, sources=read_sources(spark, data_dir))
    snapshot = rebuild(Namespace(spark, target), stage)
    return describe_tables(snapshot, snapshot.names())
