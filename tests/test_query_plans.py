"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    spark_partition_id,
    when,
    xxhash64,
)

from reelstar.operators.joins import lookup_join
from reelstar.operators.ranking import top_n_per_group
from reelstar.plans import build
from reelstar.plans.fact import build_fact
from reelstar.reports import dashboard, users
from reelstar.sources.tables import read_table
from reelstar.streaming.feeds import match_tags_to_ratings
from tests.support import at, create_table_df, get_physical_plan


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with a third of its rows on one key, with AQE set to detect the skew."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 40)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    df = spark.range(60_000, numPartitions=8)
    return df.select(key.alias("key"), xxhash64("id").alias("x"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_splits_hot_key_between_aggregations_on_join_key(skewed, how):
    def uses_skew_join(join_fn):
        joined_df = join_fn(
            skewed, skewed.groupBy("key").count().filter("count > 8"), "key", how
        )
        result_df = joined_df.groupBy("key").agg(*map(F.max, joined_df.columns[1:]))
        result_df.collect()
        return "skew=true" in get_physical_plan(result_df)

    assert uses_skew_join(lookup_join)
    assert not uses_skew_join(lambda df, *args: df.join(*args))


def test_skew_is_detected_with_many_shuffle_partitions(skewed, configure):
    configure("spark.sql.shuffle.partitions", 2500)
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), "key").agg(
        F.max("x")
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_hot_keys_are_salted_without_adaptive_execution(spark, configure, how):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 30)
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 5000 END")
    df = spark.range(2_400_000, numPartitions=8).select(key.alias("key"), "id")
    lookup_df = spark.range(4001).select((col("id") % 4000).cast("int").alias("key"))

    joined_df = lookup_join(df, lookup_df, "key", how)
    checksums = [F.count("*"), F.sum("id")]
    assert joined_df.columns == df.columns
    assert (
        joined_df.agg(*checksums).first()
        == df.join(lookup_df, "key", how).agg(*checksums).first()
    )
    task_counts_df = joined_df.groupBy(spark_partition_id().alias("task")).agg(
        count_distinct("id")
    )
    assert max(count for _, count in task_counts_df.collect()) < 400_000


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_n_per_group(skewed, "key", ["x"], 10))
    assert re.search(r"Exchange.*WindowGroupLimit [^\n]*Partial", plan, re.DOTALL)


def test_report_prunes_columns_and_pushes_down_filters(spark, awkward, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(dashboard.avg_rating_by_year(spark, awkward))
    (scan,) = [line for line in plan.splitlines() if "ratings.parquet" in line]
    assert (
        "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:bigint,rated_at:"
        in scan
    )
    assert all(
        f"IsNotNull({name})" in scan for name in ("rated_at", "user_id", "movie_id")
    )
    assert "tags.parquet" not in plan and "zip_code" not in plan and "title" not in plan


def test_build_fact_avoids_shuffle_with_small_lookups(spark, sample):
    star = build.publish_star(spark, sample)
    lookups = {name: star.table(name) for name in build.LOOKUPS}
    plan = get_physical_plan(build_fact(read_table(spark, sample, "ratings"), lookups))
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_sessionization_uses_one_shuffle_without_hot_keys(spark, awkward):
    assert (
        get_physical_plan(users.rating_sessions(spark, awkward)).count("Exchange") == 1
    )


def test_tag_rating_join_spreads_hot_key_across_tasks(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 40)
    event_time = at("2024-01-01 12:00")
    ratings_df = create_table_df(
        spark, "ratings", [(n, 1, 1, 5, event_time) for n in range(4000)]
    )
    matches_df = match_tags_to_ratings(
        create_table_df(spark, "tags", [(1, 1, 1, "hot", event_time)]), ratings_df
    )
    rows_per_task = [
        count for _, count in matches_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 4000 and max(rows_per_task) < 1400
