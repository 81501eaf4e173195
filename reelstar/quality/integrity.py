"""Integrity checks for a published star schema, to run after builds and incremental loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
    zeroifnull,
)

from reelstar.functions.clock import micros_of_day
from reelstar.functions.dates import date_of
from reelstar.operators.frames import union_all, filter_not_null
from reelstar.operators.joins import lookup_join
from reelstar.plans.build import FACT, publish_star
from reelstar.plans.dimensions import build_time_key_lookup
from reelstar.plans.fact import SUBJECTS, compute_subject_statistics
from reelstar.sources.namespace import Namespace, Snapshot

# Maps each dimension with generated keys to its (surrogate key, natural key) columns.
_SURROGATE_KEYS = {
    "dim_tags": ("dim_tagID", "tag_name"),
    "dim_dates": ("dim_dateID", "rated_at"),
    "dim_time": ("dim_timeID", "time"),
}


def count_star_violations(star: Snapshot) -> DataFrame:
    """Count ``violations`` per ``table_name`` and ``rule``; all are zero for a valid star schema.

    * ``dense_keys``: surrogate keys missing from the sequence 1 to the row count.
    * ``unique_members``: rows that duplicate another row's natural key (tag, date or time).
    * ``facts_agree``: fact rows whose foreign key or denormalized values match no row in the table.
    """
    checks = []
    for name, (key, natural_key) in _SURROGATE_KEYS.items():
        dimension = star.table(name)
        in_range = col(key).between(1, dimension.agg(count("*")).scalar())
        valid_keys = dimension.select(when(in_range, col(key)).alias(key))
        checks.append(
            _summarize_violations(
                valid_keys, name, "dense_keys", _count_duplicates(col(key))
            )
        )
        checks.append(
            _summarize_violations(
                dimension,
                name,
                "unique_members",
                _count_duplicates(struct(natural_key)),
            )
        )

    facts = star.table(FACT).withColumns(
        {
            "rated_at": date_of("rating_datetime"),
            "micros": micros_of_day(col("rating_datetime")),
        }
    )
    for name, expected in _get_fact_references(star).items():
        actual = (
            filter_not_null(facts, expected.columns[0])
            .groupBy(expected.columns)
            .count()
        )
        unmatched = lookup_join(
            actual, expected, expected.columns, "anti", null_safe=True
        )
        checks.append(
            _summarize_violations(
                unmatched, name, "facts_agree", zeroifnull(F.sum("count"))
            )
        )
    return union_all(checks)


def audit_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Audit the star schema in ``target``, first publishing it from ``data_dir`` if missing."""
    star = Namespace(spark, target).snapshot()
    return count_star_violations(
        star if FACT in star else publish_star(spark, data_dir, target)
    )


def _get_fact_references(star: Snapshot) -> dict[str, DataFrame]:
    """Return each referenced table's key, followed by any other columns fact rows must match."""
    return {
        "dim_users": star.table("dim_users").select("dim_userID").distinct(),
        "dim_movies": star.table("dim_movies").select("dim_movieID").distinct(),
        "dim_genres": star.table("dim_genres").select("dim_genreID"),
        "dim_tags": star.table("dim_tags").select("dim_tagID"),
        "dim_dates": star.table("dim_dates").select("dim_dateID", "rated_at"),
        "dim_time": build_time_key_lookup(star.table("dim_time")),
    } | {
        f"{s}_totals": compute_subject_statistics(star.table(f"{s}_totals"), s)
        for s in SUBJECTS
    }


def _count_duplicates(column: Column) -> Column:
    return count("*") - count_distinct(column)


def _summarize_violations(
    df: DataFrame, table: str, rule: str, violations: Column
) -> DataFrame:
    labels = [lit(table).alias("table_name"), lit(rule).alias("rule")]
    return df.agg(*labels, violations.alias("violations"))
