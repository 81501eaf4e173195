"""Task count scales with input size, regardless of the session's shuffle partition count."""

import pytest

from reelstar import sizing
from reelstar.plans.build import publish_star
from reelstar.reports import dashboard, drilldowns, sql, users
from reelstar.streaming import feeds
from reelstar.streaming import sql as streaming_sql
from tests.scaling.conftest import NUM_RATINGS
from tests.scaling.observe import stages_run
from tests.support import assert_matches_sql

JOBS = [
    (drilldowns.ratings_calendar_rollup, sql.CALENDAR_ROLLUP),
    (dashboard.ratings_by_year, sql.RATINGS_BY_YEAR),
    (users.rating_sessions, sql.RATING_SESSIONS),
    (dashboard.avg_rating_by_year, sql.AVG_RATING_BY_YEAR),
    (drilldowns.rating_change_by_year, sql.RATING_CHANGE_BY_YEAR),
    (dashboard.ratings_by_age_occupation, sql.RATINGS_BY_AGE_OCCUPATION),
    (dashboard.rating_histogram_by_occupation, sql.RATING_HISTOGRAM_BY_OCCUPATION),
    (users.user_rating_summary, sql.USERS_BESIDE_PEERS),
    (feeds.stream_fact_append, streaming_sql.STREAMED_FACTS),
    (dashboard.ratings_by_daypart_gender, sql.RATINGS_BY_DAYPART_GENDER),
]


@pytest.mark.parametrize("job, expected", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_task_count_scales_with_input_size(
    spark, busy, configure, monkeypatch, job, expected
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", NUM_RATINGS // 24)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with stages_run(spark) as stages:
        is_chart = job.__module__ == dashboard.__name__
        assert_matches_sql(job(spark, busy), busy, expected, ordered=is_chart)
    assert max(stage.tasks for stage in stages) >= 24


def test_chart_task_count_scales_with_stored_fact_table(
    spark, busy, namespace, configure, monkeypatch
):
    publish_star(spark, busy, namespace.root.uri)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", NUM_RATINGS // 24)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for job, expected in [
        case for case in JOBS if case[0].__module__ == dashboard.__name__
    ]:
        with stages_run(spark) as stages:
            assert_matches_sql(
                job(spark, busy, namespace.root.uri), busy, expected, ordered=True
            )
        assert max(stage.tasks for stage in stages) >= 24, job.__name__


def test_partition_sizes_only_shrink_and_are_restored_after_overlapping_contexts(
    spark, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1MB")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    original_conf = spark.conf.getAll
    first_context, second_context = (
        sizing.tasks_sized_for(spark.range(2_000_000)) for _ in range(2)
    )
    assert first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(1 << 20)
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == str(
            8 << 20
        )
    assert spark.conf.getAll == original_conf
