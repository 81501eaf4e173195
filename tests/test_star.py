"""Test the star schema and dashboard on a small dataset with hand-computed expected results."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, trunc

from reelstar.plans import build
from reelstar.plans.dimensions import assign_age_bands, build_dim_dates
from reelstar.plans.incremental import fact_incremental_load
from reelstar.plans.staging import stage_csv
from reelstar.quality import integrity
from reelstar.reports import dashboard
from reelstar.reports.facts import build_pairs_from_star
from reelstar.sources.namespace import Namespace
from tests.exports import EXPORTS, write_exports
from tests.support import at, create_table_df, rows_of


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    return build.build_warehouse(
        spark, write_exports(tmp_path_factory.mktemp("exports"))
    )


def collect_star_tables(snapshot):
    return {name: rows_of(snapshot.table(name)) for name in build.STAR_TABLES}


def test_dim_movies_lists_genres_and_tags_in_code_point_order(star):
    assert rows_of(star.table("dim_movies")) == [
        (10, "Harbor, The", "1999", "Comedy, Western", "Comedy", "Zany, witty", "Zany"),
        (20, 'Say "Hi"', "2000", "Children's", "Children's", "witty", "witty"),
        (30, "Žltý dom", "1998", None, None, None, None),
        (40, "Unseen", "2002", "Western", "Western", "slow, long", "slow, long"),
    ]


def test_dim_tags_counts_movies_and_sorts_nulls_last(star):
    assert rows_of(star.table("dim_tags")) == [
        (1, "Zany", at("2002-01-01"), 1),
        (2, "slow, long", at("2003-03-01"), 1),
        (3, "witty", at("2000-06-01"), 2),
        (4, None, at("2003-02-01"), 1),
    ]


def test_dim_users_excludes_users_with_unknown_codes(star):
    assert rows_of(star.table("dim_users")) == [
        (1, "18-24", "F", "01234", "Educator"),
        (2, "56+", "M", "99999-1234", "None"),
        (3, "Under 18", "M", "55555", "Unspecified"),
    ]


def test_date_and_time_dimensions_cover_all_ratings(star):
    assert rows_of(star.table("dim_dates")) == [
        (1, date(2000, 2, 29), 29, 2, "Tuesday", 9, 2, "February", 2000, 1),
        (2, date(2000, 12, 31), 31, 7, "Sunday", 52, 12, "December", 2000, 4),
        (3, date(2001, 1, 1), 1, 1, "Monday", 1, 1, "January", 2001, 1),
        (4, date(2005, 1, 1), 1, 6, "Saturday", 53, 1, "January", 2005, 1),
        (5, *[None] * 9),
    ]
    assert rows_of(star.table("dim_time")) == [
        (1, "00:00:00", 0, 0, 0, "AM"),
        (2, "11:59:59", 11, 59, 59, "AM"),
        (3, "12:00:00", 12, 0, 0, "PM"),
        (4, "23:59:59", 23, 59, 59, "PM"),
        (5, None, None, None, None, "PM"),
    ]


def test_fact_statistics_include_ratings_excluded_from_fact_table(star):
    assert rows_of(star.table("fact_ratings")) == [
        (1, at("2000-12-31 11:59:59"), 5, 1, 10, 2, 2, 2, 1, 3, 3.33, 3.67, 3, "Yes"),
        (2, at("2001-01-01 12:00:00"), 4, 2, 10, 3, 3, 2, 1, 3, 3.33, 3.0, 2, "Yes"),
        (4, at("2005-01-01 00:00:00"), 3, 1, 20, 4, 1, 3, 3, 2, 2.5, 3.67, 3, "No"),
        (
            5,
            at("2000-12-31 23:59:59"),
            None,
            3,
            30,
            2,
            4,
            None,
            None,
            1,
            None,
            None,
            1,
            "No",
        ),
    ]


def test_reports_return_rows_in_display_order(star):
    facts = build_pairs_from_star(star)
    assert [
        list(map(tuple, report.run(facts).collect())) for report in dashboard.REPORTS
    ] == [
        [("AM", "F", 2), ("PM", "M", 2)],
        [
            ("18-24", "Educator", 2, 4.0),
            ("56+", "None", 1, 4.0),
            ("Under 18", "Unspecified", 1, None),
        ],
        [(2000, 2, 5.0), (2001, 1, 4.0), (2005, 1, 3.0)],
        [(2000, 5.0), (2001, 4.0), (2005, 3.0)],
        [
            ("Educator", 3, 1, 3.0),
            ("Educator", 5, 1, 5.0),
            ("None", 4, 1, 4.0),
            ("Unspecified", None, 1, None),
        ],
    ]


def test_build_preserves_source_files_and_removes_staging_tables(spark, star, tmp_path):
    source_dir = write_exports(tmp_path / "exports")
    target_dir = tmp_path / "warehouse"
    snapshot = build.build_warehouse(spark, source_dir, str(target_dir))
    assert {
        file.stem: file.read_text("utf-8") for file in Path(source_dir).iterdir()
    } == EXPORTS
    assert snapshot.names() == sorted([*build.LOOKUPS, build.FACT])
    assert Namespace(spark, str(target_dir)).superseded_paths() == []
    assert collect_star_tables(snapshot) == collect_star_tables(star)


def test_rebuild_is_atomic_and_resumes_after_failure(
    star, namespace, tmp_path, monkeypatch
):
    truncated_csv = EXPORTS["ratings"].rsplit("\n", 3)[0] + "\n"
    stage_truncated = partial(
        stage_csv, source_dir=write_exports(tmp_path / "first", ratings=truncated_csv)
    )
    stage_full = partial(stage_csv, source_dir=write_exports(tmp_path / "second"))
    initial_tables = collect_star_tables(build.rebuild(namespace, stage_truncated))

    def fail(*_):
        raise OSError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(build, "build_fact", fail)
        build.rebuild(namespace, stage_full, "nightly")
    assert (
        collect_star_tables(namespace.snapshot())
        == initial_tables
        != collect_star_tables(star)
    )

    reopened_namespace = Namespace(namespace.spark, namespace.root.uri)
    final_snapshot = build.rebuild(reopened_namespace, stage=fail, build_id="nightly")
    assert collect_star_tables(final_snapshot) == collect_star_tables(star)
    assert final_snapshot.names() == star.names()
    dir_names = [path.name for path in Path(namespace.root.uri).glob("data/*")]
    assert not [name for name in dir_names if "staging" in name or "routed" in name]


def test_audit_passes_valid_star_schema_and_counts_violations_by_type(
    spark, namespace, tmp_path
):
    def collect_violations():
        audit_df = integrity.audit_star(spark, "unused", namespace.root.uri)
        return rows_of(audit_df.filter("violations > 0"))

    valid_star = build.build_warehouse(
        spark, write_exports(tmp_path / "exports"), namespace.root.uri
    )
    assert collect_violations() == []
    dates_df = valid_star.table("dim_dates")
    totals_df = valid_star.table("user_totals")
    namespace.store("dim_tags", valid_star.table("dim_tags").filter("dim_tagID > 1"))
    namespace.store(
        "dim_dates", dates_df.withColumn("rated_at", trunc("rated_at", "year"))
    )
    namespace.store("user_totals", totals_df.withColumn("rating_rows", lit(3)))
    assert collect_violations() == [
        ("dim_dates", "facts_agree", 2),
        ("dim_dates", "unique_members", 1),
        ("dim_tags", "dense_keys", 1),
        ("dim_tags", "facts_agree", 2),
        ("user_totals", "facts_agree", 2),
    ]


@pytest.mark.parametrize("incrementally", [False, True])
def test_star_schema_from_dirty_sources_passes_audit(
    spark, awkward, namespace, incrementally
):
    if incrementally:
        fact_incremental_load(spark, awkward, namespace.root.uri)
    audit_rows = integrity.audit_star(spark, awkward, namespace.root.uri).collect()
    assert [row.violations for row in audit_rows] == [0] * 14


def test_reports_match_sql_on_published_tables(spark, star):
    star.create_views()
    from_clause = """
    fact_ratings JOIN dim_users USING (dim_userID) JOIN dim_dates USING (dim_dateID)
    JOIN (SELECT dim_timeID, ampm AS time_period FROM dim_time) USING (dim_timeID)
    """
    for report in dashboard.REPORTS:
        measures = ["count(fact_ratingID)"] * bool(report.count) + [
            "avg(rating)"
        ] * report.has_mean
        columns = ", ".join([*report.groups, *measures])
        expected_df = spark.sql(f"SELECT {columns} FROM {from_clause} GROUP BY ALL")
        assert rows_of(expected_df) == rows_of(report.run(build_pairs_from_star(star)))


def test_sunday_week_start_shifts_day_names(spark):
    ratings_df = create_table_df(spark, "ratings", [(1, 1, 1, 1, at("2000-12-31"))])
    (sunday,) = build_dim_dates(ratings_df, week_start="sunday").collect()
    assert (sunday.day_of_week, sunday.day_of_week_string) == (1, "Monday")


def test_assign_age_bands_uses_highest_matching_lower_bound(spark):
    bands_df = create_table_df(
        spark, "age_group", [(56, "56+"), (1, "young"), (18, None)]
    )
    users_df = spark.createDataFrame(
        [(0,), (17,), (18,), (55,), (90,), (None,)], "age bigint"
    )
    assert rows_of(assign_age_bands(users_df, bands_df)) == [
        (0, None, None),
        (17, 1, "young"),
        (18, 18, None),
        (55, 18, None),
        (90, 56, "56+"),
        (None, None, None),
    ]
