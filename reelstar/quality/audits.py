"""Audits of the eight source tables: key violations, column profiles and rating reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from reelstar.functions.dates import year_of
from reelstar.operators.frames import union_all, filter_not_null
from reelstar.operators.joins import lookup_join
from reelstar.plans.dimensions import with_code_labels
from reelstar.reports.facts import movie_copies
from reelstar.schemas import INTEGER, SOURCE_TABLES, TEXT, TIMESTAMP, get_column_names
from reelstar.sources.tables import Tables, read_sources

# When a table is unpivoted for profiling, each value goes in the column for its data type.
_VALUE_COLUMN_TYPES = {"number": INTEGER, "text": TEXT, "moment": TIMESTAMP}


def find_primary_key_violations(sources: Tables) -> DataFrame:
    """Return each null or duplicate id with its total and distinct row counts (1 if identical)."""
    variants = union_all(
        sources[table]
        .groupBy(get_column_names(table))
        .count()
        .select(lit(table).alias("table_name"), "id", "count")
        for table in SOURCE_TABLES
    )
    return (
        variants.groupBy("table_name", "id")
        .agg(F.sum("count").alias("row_count"), count("*").alias("variant_count"))
        .filter(col("id").isNull() | (col("row_count") > 1))
    )


def find_foreign_key_violations(sources: Tables) -> DataFrame:
    """Return one row per source row and non-null foreign key that matches no parent id."""

    def find_orphans(table: str, column: str, parent_table: str) -> DataFrame:
        foreign_keys = filter_not_null(sources[table], column).select(
            "id", col(column).alias("missing_value")
        )
        parent_ids = (
            sources[parent_table].select(col("id").alias("missing_value")).distinct()
        )
        return lookup_join(foreign_keys, parent_ids, "missing_value", "anti").select(
            lit(table).alias("table_name"), lit(column).alias("column_name"), "*"
        )

    return union_all(
        find_orphans(table, field.name, field.references)
        for table, fields in SOURCE_TABLES.items()
        for field in fields
        if field.references
    )


def reconcile_ratings(sources: Tables) -> DataFrame:
    """Count source ratings and the fact rows they produce, by year and load outcome."""
    users = sources["users"]
    labeled_users = with_code_labels(
        users, sources["age_group"], sources["occupations"]
    )
    user_row_counts = (
        union_all(
            [users.select("id"), labeled_users.select("id", lit(1).alias("listed"))]
        )
        .groupBy(col("id").alias("user_id"))
        .agg(count("listed").alias("user_copies"))
    )
    movie_row_counts = movie_copies(
        sources["movies"], sources["genres_movies"], sources["genres"]
    )
    joined = lookup_join(sources["ratings"], user_row_counts, "user_id", "left")
    joined = lookup_join(joined, movie_row_counts, "movie_id", "left")

    fanout = col("user_copies") * col("movie_copies")
    fact_row_count = coalesce(when(col("rated_at").isNotNull(), fanout), lit(0))
    outcome = (
        when(col("rated_at").isNull(), "no_timestamp")
        .when(col("user_copies").isNull(), "unknown_user")
        .when(col("user_copies") == 0, "unlisted_codes")
        .when(col("movie_copies").isNull(), "unknown_movie")
        .when(fanout == 1, "loaded")
        .otherwise("multiplied")
    )
    return joined.groupBy(
        year_of("rated_at").alias("year"), outcome.alias("outcome")
    ).agg(count("*").alias("rating_rows"), F.sum(fact_row_count).alias("fact_rows"))


def profile_columns(sources: Tables) -> DataFrame:
    """Compute each column's null count, exact distinct count, top value count and max text length.

    Each table is scanned once, and counts are aggregated map-side before the one large shuffle.
    """
    columns = [
        (table, field) for table, fields in SOURCE_TABLES.items() for field in fields
    ]
    null = lit(None)

    def unpivot_table(table: str) -> DataFrame:
        value_structs = [
            struct(
                lit(column_no).alias("column_no"),
                *[
                    (col(field.name) if field.type == dtype else null)
                    .cast(dtype)
                    .alias(name)
                    for name, dtype in _VALUE_COLUMN_TYPES.items()
                ],
            )
            for column_no, (source_table, field) in enumerate(columns)
            if source_table == table
        ]
        return sources[table].select(inline(array(*value_structs)))

    value_counts = (
        union_all(map(unpivot_table, SOURCE_TABLES))
        .groupBy("column_no", *_VALUE_COLUMN_TYPES)
        .count()
    )
    # Zero-count placeholder rows keep the columns of an empty table in the result.
    placeholders = value_counts.sparkSession.range(
        len(columns), numPartitions=1
    ).select(col("id").cast("int").alias("column_no"), lit(0).alias("count"))
    is_null = col("number").isNull() & col("text").isNull() & col("moment").isNull()
    profile = (
        union_all([value_counts, placeholders])
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(when(is_null, 0).otherwise(col("count"))).alias("top_count"),
            F.max(length("text")).cast("long").alias("max_length"),
        )
    )
    return profile.select(
        lit([table for table, _ in columns])[col("column_no")].alias("table_name"),
        lit([field.name for _, field in columns])[col("column_no")].alias(
            "column_name"
        ),
        *profile.columns[1:],
    )


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate ids in the eight source tables."""
    return find_primary_key_violations(read_sources(spark, data_dir))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every source row whose foreign key has no matching parent row."""
    return find_foreign_key_violations(read_sources(spark, data_dir))


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why ratings are excluded from the fact table and how many rows the rest produce."""
    return reconcile_ratings(read_sources(spark, data_dir))


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column for nulls, distinct values, skew and text length."""
    return profile_columns(read_sources(spark, data_dir))
