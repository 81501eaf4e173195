"""Shuffle and broadcast behavior of reports on large ratings inputs."""

import pytest

from reelstar import sizing
from reelstar.operators import joins
from reelstar.plans.build import publish_star
from reelstar.reports import dashboard, drilldowns, facts, sql
from reelstar.sources.tables import read_sources
from tests.scaling.conftest import NUM_RATINGS
from tests.scaling.observe import stages_run
from tests.support import assert_matches_sql, get_physical_plan


@pytest.fixture(autouse=True)
def every_input_counts_as_large(monkeypatch):
    monkeypatch.setattr(sizing, "_FEW_TASKS", 0)


def count_full_shuffles(spark, job, data_dir, expected_sql, *job_args):
    """Run the job, verify its output, and count stages that shuffle over half the ratings."""
    with stages_run(spark) as stages:
        assert_matches_sql(job(spark, data_dir, *job_args), data_dir, expected_sql)
    return sum(stage.shuffled_rows > NUM_RATINGS / 2 for stage in stages)


def get_final_join(df):
    return next(line for line in get_physical_plan(df).splitlines() if "Join" in line)


def test_users_are_not_broadcast(spark, awkward):
    sources = read_sources(spark, awkward)
    assert "SortMergeJoin" in get_final_join(facts.build_facts_from_sources(sources))
    assert "SortMergeJoin" in get_final_join(
        facts.build_pairs_from_sources(sources, ["year"])
    )


def test_yearly_change_aggregates_ratings_before_user_join(spark, busy):
    job = drilldowns.rating_change_by_year
    expected_sql = sql.RATING_CHANGE_BY_YEAR
    assert count_full_shuffles(spark, job, busy, expected_sql) == 0


def test_movie_lookup_avoids_full_ratings_shuffle(spark, busy):
    job = dashboard.ratings_by_age_occupation
    expected_sql = sql.RATINGS_BY_AGE_OCCUPATION
    assert count_full_shuffles(spark, job, busy, expected_sql) == 0


@pytest.mark.parametrize("room", [0, 300, 1 << 20])
def test_rating_counts_are_independent_of_broadcast_limit(
    spark, awkward, monkeypatch, room
):
    monkeypatch.setattr(joins, "POPULAR_BYTES", room)
    report = dashboard.ratings_by_age_occupation(spark, awkward)
    assert_matches_sql(report, awkward, sql.RATINGS_BY_AGE_OCCUPATION, ordered=True)


def test_histogram_aggregates_before_user_join_with_or_without_stored_star(
    spark, busy, namespace, configure
):
    job = dashboard.rating_histogram_by_occupation
    expected_sql = sql.RATING_HISTOGRAM_BY_OCCUPATION
    star = publish_star(spark, busy, namespace.root.uri)
    assert count_full_shuffles(spark, job, busy, expected_sql, namespace.root.uri) == 0
    assert count_full_shuffles(spark, job, busy, expected_sql) == 0
    assert_matches_sql(dashboard.dashboard(star), busy, sql.DASHBOARD)
    configure("spark.sql.autoBroadcastJoinThreshold", "10MB")
    assert "SortMergeJoin" in get_final_join(facts.build_pairs_from_star(star))


def test_unused_user_columns_are_pruned_before_shuffle(spark, busy):
    job = dashboard.ratings_by_daypart_gender
    expected_sql = sql.RATINGS_BY_DAYPART_GENDER
    pairs = facts.build_pairs_from_sources(
        read_sources(spark, busy), dashboard.DAYPART_GENDER.groups
    )
    shuffles = "".join(
        line
        for line in get_physical_plan(pairs).splitlines()
        if "hashpartitioning" in line
    )
    assert (
        "gender" in shuffles
        and "age_group" not in shuffles
        and "occupation" not in shuffles
    )
    assert count_full_shuffles(spark, job, busy, expected_sql) == 0
