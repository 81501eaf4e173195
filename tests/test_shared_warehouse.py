"""Test different jobs run in sequence on a shared warehouse. Landing records are synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reelstar.plans import build, extracts, incremental, purge, sql
from reelstar.quality.integrity import count_star_violations
from reelstar.reports import dashboard
from reelstar.reports import sql as reports_sql
from reelstar.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    at,
    create_table_df,
    rows_of,
    run_sql,
    get_sample_dir,
)


def create_landing_line_df(spark, line_id, landing_date, record):
    return create_table_df(
        spark,
        "landing_lines",
        [(line_id, "ratings", "a.csv", at(landing_date), 2, record)],
    )


def get_file_names(df):
    return {name for (name,) in df.select("_metadata.file_name").distinct().collect()}


def violations(namespace):
    return rows_of(
        count_star_violations(namespace.snapshot())
        .filter("violations > 0")
        .drop("violations")
    )


def test_reports_read_from_published_star_schema(spark, awkward, namespace):
    build.publish_star(spark, awkward, namespace.root.uri)
    for report in dashboard.REPORTS:
        report_df = getattr(dashboard, report.name)(spark, "unused", namespace.root.uri)
        assert_matches_sql(
            report_df, awkward, getattr(reports_sql, report.name.upper()), ordered=True
        )
    assert namespace.snapshot().version == 1


def test_apply_extracts_is_order_independent_and_preserves_integrity(
    spark, awkward, namespace
):
    build.ensure_warehouse_with_sources(spark, awkward, namespace.root.uri)
    users_df, movies_df = read_tables(
        spark, awkward, "user_snapshots", "movie_snapshots"
    )
    extracts.apply_extracts(
        namespace, users_df.filter(col("row_id") % 9 > 0), movies_df.limit(0)
    )
    facts_df = extracts.apply_extracts(
        namespace, users_df.filter(col("row_id") % 9 < 2), movies_df
    )
    assert_matches_sql(facts_df, awkward, sql.FACT_WITH_HISTORY)
    assert facts_df.filter("released").count() > 0 and violations(namespace) == []
    yearly_df = dashboard.dashboard(namespace.snapshot()).filter(
        "report = 'ratings_by_year'"
    )
    assert (
        yearly_df.agg(F.sum("total_ratings")).first()
        == facts_df.agg(count("fact_ratingID")).first()
    )


def test_early_arriving_fact_is_loaded_exactly_once(spark, namespace):
    build.ensure_warehouse_with_sources(
        spark, get_sample_dir("sf0.001"), namespace.root.uri
    )
    age_group_id, occupation_id = (
        namespace.table(name).first().id for name in ("age_group", "occupations")
    )
    user_df = create_table_df(
        spark,
        "user_snapshots",
        [(1, -5, age_group_id, "F", "0", occupation_id, at("2025-03-01"))],
    )
    movie_df = create_table_df(
        spark, "movie_snapshots", [(1, -6, "Made Up", "2025", at("2025-04-01"))]
    )
    extracts.apply_extracts(namespace, user_df, movie_df.limit(0))
    rating_df = create_table_df(spark, "ratings", [(-1, -5, -6, 4, at("2025-02-01"))])
    assert (
        incremental.add_ratings(namespace, rating_df, "early")
        .filter("released")
        .isEmpty()
    )
    for _ in range(2):
        released_df = extracts.apply_extracts(namespace, user_df, movie_df).filter(
            "released"
        )
        assert rows_of(released_df.select("fact_ratingID", "version", "title")) == [
            (-1, 1, "Made Up")
        ]
    assert violations(namespace) == []


def test_user_purge_updates_all_derived_tables(spark, namespace):
    data_dir = get_sample_dir("sf0.001")
    assert run_sql(data_dir, sql.DORMANT_USERS)
    facts_df = purge.warehouse_user_purge(spark, data_dir, namespace.root.uri)
    assert_matches_sql(facts_df, data_dir, sql.FACT_AFTER_PURGE)
    reference_queries = {table: f"FROM {table}" for table in sql.PURGED_SOURCES} | {
        "dim_users": sql.DIM_USERS,
        "dim_movies": sql.DIM_MOVIES,
        "dim_tags": sql.TAG_MEMBERS,
    }
    for table, query in reference_queries.items():
        post_purge_query = sql.with_ctes(query, **sql.PURGED_SOURCES)
        assert_matches_sql(
            namespace.table(table).drop("dim_tagID"), data_dir, post_purge_query
        )
    assert violations(namespace) == [("dim_tags", "dense_keys")]
