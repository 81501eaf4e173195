"""The approximate reports stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, sqrt, when

from reelstar.plans.sql import MOVIE_GENRES
from reelstar.reports import estimates
from tests.support import run_sql, get_sample_dir


@pytest.fixture(params=["awkward", "empty", "large"])
def data_dir(request):
    is_large = request.param == "large"
    return (
        get_sample_dir("sf0.1") if is_large else request.getfixturevalue(request.param)
    )


def test_audience_estimates_are_within_five_percent(spark, data_dir):
    query = f"""
    SELECT genre_name, year(rated_at), count(DISTINCT user_id) AS users
    FROM ratings JOIN ({MOVIE_GENRES}) USING (movie_id)
    WHERE rated_at IS NOT NULL GROUP BY CUBE (1, 2) HAVING users > 0
    """
    exact_counts = {row[:2]: row[2] for row in run_sql(data_dir, query)}
    rows = estimates.approx_audience_by_genre(spark, data_dir).collect()
    approx_counts = {row[:2]: row[2] for row in rows}
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percentile(spark, data_dir):
    query = """
    SELECT year(rated_at), count(*) FROM ratings
    WHERE user_id IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, user_id ORDER BY 2
    """
    counts_by_year = defaultdict(list)
    for year, num_ratings in run_sql(data_dir, query):
        counts_by_year[year].append(num_ratings)
    quantiles = estimates.approx_user_activity_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in quantiles) == [
        (year, percentile)
        for year in sorted(counts_by_year)
        for percentile in (25, 50, 90, 99)
    ]
    for year, percentile, num_users, value in quantiles:
        assert num_users == len(counts_by_year[year]) and value in counts_by_year[year]
        assert (
            100 * bisect_left(counts_by_year[year], value)
            <= (percentile + 0.5) * num_users
        )
        assert (
            100 * bisect_right(counts_by_year[year], value)
            >= (percentile - 0.5) * num_users
        )


def assert_finds_frequent_tags(result, tag_counts):
    rows, total = result.collect(), tag_counts.total()
    assert {tag for tag, n in tag_counts.items() if n >= 0.005 * total} <= {
        row.tag_name for row in rows
    }
    for tag, estimate, reported_total in rows:
        assert tag_counts[tag] >= 0.004 * total and reported_total == total
        assert abs(estimate - tag_counts[tag]) <= 0.001 * total


def test_finds_frequent_tags_in_source_tables(spark, data_dir):
    tag_rows = run_sql(data_dir, "SELECT t.tags FROM tags t WHERE t.tags IS NOT NULL")
    tag_counts = Counter(tag for (tag,) in tag_rows)
    assert_finds_frequent_tags(
        estimates.approx_frequent_tags(spark, data_dir), tag_counts
    )


def test_finds_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark):
    tag_id = when(col("id") % 4 == 0, floor(sqrt("id") / 6)).otherwise(-col("id"))
    tags = spark.range(200_000).select(tag_id.cast("string").alias("tags"))
    tag_counts = Counter(tags.toArrow()["tags"].to_pylist())
    assert_finds_frequent_tags(
        estimates.estimate_frequent_tags(tags, shards=1), tag_counts
    )
