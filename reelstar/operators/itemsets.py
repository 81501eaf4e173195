"""Bitmap-based mining of frequent itemsets of any size (Eclat: Zaki, 2000).

Baskets are hash-partitioned into shards, each with one bitmap per frequent item. Itemsets grow by
one item per pass: a task intersects one shard's bitmaps for one block of candidates, and Spark sums
the counts across shards. Unlike FP-growth, which sends all baskets containing an item to one task,
task size does not grow with the number of baskets, and no basket is expanded into its subsets.
"""

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    col,
    collect_list,
    dense_rank,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from reelstar.operators.frames import union_all
from reelstar.operators.joins import lookup_join
from reelstar.session import get_shuffle_partitions
from reelstar.sources.scratch import materialize

# Pickle this module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One Spark bitmap (page) holds 32,768 bits. Shards are sized just below that and rarely need two.
_PAGE_WORDS = 32_768 // 64
BASKETS_PER_SHARD = 32_000

_CANDIDATES_PER_TASK = 1_000_000


def frequent_itemsets(
    basket_items: DataFrame, basket_col: str, item_col: str, min_count: int, shards: int
) -> DataFrame:
    """Find all non-empty itemsets in at least ``min_count`` baskets (sorted ``items``, ``count``).

    ``basket_items`` must be materialized, with distinct non-null rows. ``shards`` should be the
    basket count divided by ``BASKETS_PER_SHARD``. If ``min_count`` is a fixed fraction of the
    basket count (the minimum support), the number of frequent items is at most the mean basket
    size divided by that fraction, regardless of the number of baskets.
    """
    singletons = materialize(
        basket_items.groupBy(item_col).count().filter(col("count") >= min_count)
    )
    bitmaps = _build_bitmaps(
        lookup_join(basket_items, singletons, item_col, "semi"),
        basket_col,
        item_col,
        shards,
    )
    item_type = basket_items.schema[item_col].dataType.simpleString()
    itemsets = singletons.select(
        array().cast(f"array<{item_type}>").alias("items"),
        col(item_col).alias("added"),
        "count",
    )
    levels = []
    while True:
        level = materialize(_with_extensions(itemsets))
        levels.append(level.select(sort_array("items").alias("items"), "count"))
        candidate_count = level.agg(F.sum(size("extensions"))).first()[0]
        if not candidate_count:
            return union_all(levels)
        support_counts = _count_extensions(level, candidate_count, bitmaps, shards)
        itemsets = support_counts.filter(col("count") >= min_count)


def _build_bitmaps(
    basket_items: DataFrame, basket_col: str, item_col: str, shards: int
) -> DataFrame:
    basket_number = dense_rank().over(Window.partitionBy("shard").orderBy(basket_col))
    return materialize(
        basket_items.withColumn("shard", pmod(xxhash64(basket_col), shards).cast("int"))
        .withColumn("number", basket_number)
        .groupBy(
            "shard",
            col(item_col).alias("item"),
            bitmap_bucket_number("number").alias("page"),
        )
        .agg(bitmap_construct_agg(bitmap_bit_position("number")).alias("bits"))
    )


def _with_extensions(itemsets: DataFrame) -> DataFrame:
    """Add candidate ``extensions``, taken from more frequent itemsets with the same prefix."""
    siblings = sort_array(collect_list(struct("count", "added")))
    prefix_groups = itemsets.groupBy("items").agg(siblings.alias("siblings"))
    return prefix_groups.select("*", posexplode("siblings").alias("at", "own")).select(
        array_append("items", col("own.added")).alias("items"),
        col("own.count").alias("count"),
        F.slice("siblings.added", col("at") + 2, size("siblings")).alias("extensions"),
    )


def _count_extensions(
    level: DataFrame, candidate_count: int, bitmaps: DataFrame, shards: int
) -> DataFrame:
    spark = level.sparkSession
    cores_per_shard = spark.sparkContext.defaultParallelism / shards
    num_blocks = math.ceil(max(candidate_count / _CANDIDATES_PER_TASK, cores_per_shard))
    if shards > 1:
        # The candidate set is small, but replicating it to every shard needs more parallelism.
        level = level.repartition(min(shards, get_shuffle_partitions(spark)), "items")
    candidates = (
        level.filter(size("extensions") > 0)
        .withColumn("block", pmod(xxhash64("items"), num_blocks).cast("int"))
        .withColumn("shard", _explode_range(shards))
    )
    list_type = level.schema["items"].dataType.simpleString()
    partial_counts = (
        candidates.groupBy("shard", "block")
        .cogroup(
            bitmaps.withColumn("block", _explode_range(num_blocks)).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(
            _count_in_shard, f"items {list_type}, added {list_type}, hits array<bigint>"
        )
    )
    return (
        partial_counts.select("items", inline(arrays_zip("added", "hits")))
        .filter(col("hits") > 0)
        .groupBy("items", "added")
        .agg(F.sum("hits").alias("count"))
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


class _ShardBitmaps:
    """A shard's bitmaps as a matrix of 64-bit words. Missing items map to a final all-zero row."""

    def __init__(self, bitmaps: pa.Table):
        self._items = pc.unique(bitmaps["item"])
        pages = bitmaps["page"].to_numpy()
        words = np.frombuffer(b"".join(bitmaps["bits"].to_pylist()), np.uint64)
        self.matrix = np.zeros(
            (len(self._items) + 1, pages.max(initial=0), _PAGE_WORDS), np.uint64
        )
        self.matrix[self.rows_of(bitmaps["item"]), pages - 1] = words.reshape(
            -1, _PAGE_WORDS
        )

    def rows_of(self, items: pa.Array) -> np.ndarray:
        return pc.index_in(items, self._items).fill_null(len(self._items)).to_numpy()


def _count_in_shard(candidates: pa.Table, bitmaps: pa.Table) -> pa.Table:
    shard = _ShardBitmaps(bitmaps)

    def get_row_indices(item_lists: pa.ChunkedArray) -> list[np.ndarray]:
        end_offsets = np.cumsum(pc.list_value_length(item_lists).to_numpy())
        return np.split(shard.rows_of(pc.list_flatten(item_lists)), end_offsets)[:-1]

    itemsets = candidates["items"]
    extensions = candidates["extensions"]
    support_counts = []
    for item_idx, extension_idx in zip(
        get_row_indices(itemsets), get_row_indices(extensions)
    ):
        intersections = (
            np.bitwise_and.reduce(shard.matrix[item_idx]) & shard.matrix[extension_idx]
        )
        support_counts.append(
            np.bitwise_count(intersections).sum(axis=(1, 2), dtype=np.int64)
        )
    columns = [itemsets, extensions, pa.array(support_counts, pa.list_(pa.int64()))]
    return pa.table(columns, names=["items", "added", "hits"])
