"""Test generic operators against brute-force results, with low thresholds to force every split."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, expr, floor, lit

from reelstar.functions.measures import exact_totals, rounded_mean
from reelstar.operators import merge
from reelstar.operators.graph import BipartiteGraph, find_roots
from reelstar.operators.hot_keys import find_hot_keys
from reelstar.operators.itemsets import frequent_itemsets
from reelstar.operators.joins import MAX_INLINE_CODES, decode
from reelstar.operators.keys import dense_keys
from reelstar.operators.similarity import find_similar_sets
from reelstar.reports import sql, users
from reelstar.sources.scratch import materialize
from reelstar.sources.tables import read_table
from tests.awkward import HOT_USER
from tests.support import assert_matches_sql, at, in_order, rows_of


def create_memberships_df(spark, groups):
    rows = [(group, item) for group, items in groups.items() for item in items]
    return materialize(spark.createDataFrame(rows, "owner bigint, item bigint"))


@pytest.fixture(scope="module")
def skewed_groups():
    """Return many small groups, most containing two hot items, plus three very large groups."""
    rng = Random(1)
    groups = {
        group: set(rng.sample(range(60), rng.randint(1, 6))) for group in range(200)
    }
    for group in range(150):
        groups[group] |= {0, 1}
    return groups | {-size: set(range(size)) for size in (40, 55, 60)}


@pytest.mark.parametrize("shards", [1, 300])
def test_frequent_itemsets(spark, skewed_groups, shards):
    baskets = {
        group: {item % 9 for item in items} for group, items in skewed_groups.items()
    }
    expected = Counter(
        subset
        for items in baskets.values()
        for size in range(1, 10)
        for subset in combinations(sorted(items), size)
    )
    itemsets_df = frequent_itemsets(
        create_memberships_df(spark, baskets), "owner", "item", 8, shards
    )
    assert rows_of(itemsets_df) == in_order(
        (list(items), n) for items, n in expected.items() if n >= 8
    )


def test_frequent_itemsets_handles_shard_bitmap_overflow(spark):
    memberships_df = spark.range(80_000).select(
        floor(col("id") / 2).alias("owner"), (col("id") % 2).alias("item")
    )
    itemsets_df = frequent_itemsets(memberships_df, "owner", "item", 2, shards=1)
    assert rows_of(itemsets_df) == [([0], 40_000), ([0, 1], 40_000), ([1], 40_000)]


def test_find_similar_sets_includes_pairs_at_threshold(spark):
    """Test the worst case: each pair has Jaccard similarity 9/15, and one item is in every set."""
    sets = {}
    for pair in range(300):
        members = range(100 * pair + 1, 100 * pair + 15)
        sets |= {2 * pair: {0, *members[:11]}, 2 * pair + 1: {0, *members[3:]}}
    sets |= {-1: set(range(9)), -2: set(range(9))}
    actual = rows_of(
        find_similar_sets(
            create_memberships_df(spark, sets), "owner", "item", Fraction(3, 5), 10
        )
    )
    assert set(actual) <= {(2 * pair, 2 * pair + 1, 9, 0.6) for pair in range(300)}
    assert len(set(actual)) == len(actual) >= 285


@pytest.mark.parametrize("list_length", [4, 1000])
def test_bipartite_graph_sums_messages_along_edges(spark, skewed_groups, list_length):
    edges = [(group, item) for group, items in skewed_groups.items() for item in items]
    edges += [(0, 0)] * 30
    node_values = {group: 1 for group, _ in edges}
    for source_side in [0, 1] * 4:
        message_sums = defaultdict(int)
        for edge in edges:
            message_sums[edge[1 - source_side]] += node_values[edge[source_side]] % 1000
        node_values = message_sums

    edges_df = materialize(spark.createDataFrame(edges, "owner bigint, item bigint"))
    graph = BipartiteGraph(edges_df, ("owner", "item"), list_length=list_length)
    messages_df = graph.relay(
        "item", col("received") % 1000, graph.send("owner", lit(1)), steps=7
    )
    assert rows_of(messages_df.select("node", "received")) == in_order(
        node_values.items()
    )


def test_find_roots_resolves_long_chains(spark):
    edges_df = spark.range(600).select(
        col("id").alias("node"), expr("if(id % 300 = 0, id, id - 1)").alias("parent")
    )
    assert rows_of(find_roots(edges_df)) == [
        (node, node - node % 300) for node in range(600)
    ]


@pytest.mark.parametrize("bucketed", [False, True])
def test_dense_keys_follow_sort_order_across_partitions(spark, bucketed):
    values = [*sorted(Random(2).sample(range(-5000, 5000), 999)), None]
    values_df = spark.createDataFrame(
        [(value,) for value in values], "value bigint"
    ).repartition(5)
    bucket = floor(col("value") / 700) if bucketed else None
    keyed_df = dense_keys(values_df, "value", "key", bucket=bucket, after=2**33)
    assert rows_of(keyed_df) == list(enumerate(values, start=2**33 + 1))


@pytest.mark.parametrize(
    "codes",
    [
        [],
        [(1, None)],
        [(1, "a"), (2**40, "b"), (None, "c")],
        [(1, "a"), (1, "b")],
        [(code, str(code)) for code in range(MAX_INLINE_CODES + 1)],
    ],
    ids=["empty", "null label", "short", "repeated", "long"],
)
def test_decode_matches_inner_join(spark, codes):
    df = spark.createDataFrame([(1,), (1,), (2**40,), (-1,), (None,)], "code bigint")
    labels_df = spark.createDataFrame(codes, "code bigint, label string")
    assert rows_of(decode(df, labels_df, "code")) == rows_of(df.join(labels_df, "code"))


def test_hot_key_handling_matches_reference_sql(spark, awkward):
    ratings_df = read_table(spark, awkward, "ratings")
    assert find_hot_keys(ratings_df, "user_id", min_rows=300) == [HOT_USER]
    assert len(find_hot_keys(ratings_df, "user_id", min_rows=0)) == 3
    assert_matches_sql(
        users.sessionize_ratings(ratings_df, hot_key_rows=0),
        awkward,
        sql.RATING_SESSIONS,
    )
    prior_stats_df = users.with_prior_statistics(ratings_df, hot_key_rows=0)
    assert_matches_sql(prior_stats_df, awkward, sql.PRIOR_STATISTICS)


def test_rounded_mean_matches_decimal_half_up_rounding(spark):
    totals = [
        (total, count) for count in (3, 8, 40, 200, 201) for total in range(-250, 250)
    ]
    totals_df = spark.createDataFrame(
        [*totals, (0, 0)], "rating_sum bigint, rating_count bigint"
    )
    expected = [
        (Decimal(total) / n).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for total, n in totals
    ]
    means = [mean for (mean,) in totals_df.select(rounded_mean()).collect()]
    assert means == [*map(float, expected), None]


def test_rounded_mean_does_not_overflow_on_extreme_ratings(spark):
    rows = [(1, 10**17), (2, 2**63 - 1), (2, 2**63 - 1), (3, -(2**63))]
    totals_df = (
        spark.createDataFrame(rows, "id long, rating long")
        .groupBy("id")
        .agg(*exact_totals())
    )
    assert rows_of(totals_df.select(rounded_mean())) == [
        (-(2.0**63),),
        (1e17,),
        (2.0**63,),
    ]


def test_merge_supports_scd_types_0_1_and_2(spark):
    created_at = at("2024-01-01")
    updated_at = at("2024-03-10 02:30")
    members = [(1, "Educator"), (2, "Artist"), (4, None)]
    target_df = spark.createDataFrame(members, "id bigint, job string")
    snapshot_df = spark.createDataFrame(
        [(1, "Writer"), (3, None), (4, None)], target_df.schema
    )
    assert rows_of(merge.find_new_members(target_df, snapshot_df, "id")) == [(3, None)]
    overwritten = [(1, "Writer"), (2, "Artist"), (4, None)]
    assert rows_of(merge.overwrite_by_key(target_df, snapshot_df, "id")) == overwritten
    assert rows_of(merge.upsert(target_df, snapshot_df, "id")) == in_order(
        [*overwritten, (3, None)]
    )
    history_df = merge.build_initial_scd2_versions(target_df, "id", ["job"], created_at)
    new_versions_df = merge.build_next_scd2_versions(
        history_df, snapshot_df, "id", ["job"], updated_at
    )
    assert rows_of(merge.apply_scd2_versions(history_df, new_versions_df, "id")) == [
        (1, 1, "Educator", created_at, updated_at, False),
        (1, 2, "Writer", updated_at, None, True),
        (2, 1, "Artist", created_at, None, True),
        (3, 1, None, updated_at, None, True),
        (4, 1, None, created_at, None, True),
    ]
    with pytest.raises(Exception, match="not newer than the history of 1"):
        merge.build_next_scd2_versions(
            history_df, snapshot_df, "id", ["job"], created_at
        ).collect()
