"""Join results and shuffle volume when lookup tables are too large to broadcast in full."""

import pytest
from pyspark.sql.functions import col, floor, lit, nullif, sqrt, when
from reelstar.operators import joins
from reelstar.plans import build, extracts, fact, incremental, purge, sql
from tests.scaling.observe import shuffled_rows, stages_run
from tests.support import assert_matches_sql, rows_of


def build_tagged_facts(spark, data_dir):
    return build.read_facts_with_tags(build.publish_star(spark, data_dir), "tag_name")


def build_described_facts(spark, data_dir):
    return build.read_denormalized_facts(build.publish_star(spark, data_dir))


def build_purged_facts(spark, data_dir):
    namespace = build.ensure_warehouse_with_sources(spark, data_dir, None)
    purge.purge_users(namespace, spark.range(20))
    return namespace.table(build.FACT)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("room", [0, 400, 10_000])
def test_popular_join_matches_plain_join_at_any_broadcast_limit(
    spark, monkeypatch, how, room
):
    monkeypatch.setattr(joins, "POPULAR_BYTES", room)
    df = spark.range(300).select("id", nullif(floor(sqrt("id")), lit(3)).alias("key"))
    join_key = nullif(col("id") % 15, lit(5)).alias("key")
    lookup = spark.range(28).select(join_key, col("id").cast("string").alias("label"))
    joined = joins.popular_join(
        df, joins.materialize_referenced_lookup(lookup, df, "key"), "key", how
    )
    assert rows_of(joined) == rows_of(
        df.join(lookup, "key", how).select("id", "key", "label")
    )


def test_history_load_handles_non_broadcast_movies_and_many_versions(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(joins, "POPULAR_BYTES", 300)
    monkeypatch.setattr(fact, "_FEW_VERSIONS", 1)
    facts = extracts.warehouse_history_load(spark, awkward)
    assert_matches_sql(facts, awkward, sql.FACT_WITH_HISTORY)


def test_incremental_load_restates_facts_for_non_broadcast_keys(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(joins, "POPULAR_BYTES", 300)
    facts = incremental.fact_incremental_load(spark, awkward)
    assert_matches_sql(facts, awkward, sql.FACT_AFTER_TWO_LOADS)


def test_purge_is_correct_when_too_large_to_broadcast(spark, awkward, monkeypatch):
    monkeypatch.setattr(joins, "POPULAR_BYTES", 0)
    facts = purge.warehouse_user_purge(spark, awkward)
    assert_matches_sql(facts, awkward, sql.FACT_AFTER_PURGE)


def test_popular_join_does_not_shuffle_null_keys(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "POPULAR_BYTES", 0)
    df = spark.range(1000).select("id", when(col("id") < 10, col("id")).alias("key"))
    lookup = joins.materialize_referenced_lookup(
        spark.range(5).selectExpr("id AS key", "-id AS label"), df, "key"
    )
    with stages_run(spark) as stages:
        joined = rows_of(joins.popular_join(df, lookup, "key", "left"))
    assert joined == [
        (n, n if n < 10 else None, -n if n < 5 else None) for n in range(1000)
    ]
    assert max(stage.shuffled_rows for stage in stages) <= 10
