"""Iterative graph operators: message passing along edges and root finding by pointer jumping.

Messages are sent over adjacency lists. A high-degree node has several lists of bounded length,
with its value replicated to each, so its work is distributed across tasks.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from reelstar.concurrency import map_concurrently
from reelstar.operators.joins import lookup_join
from reelstar.sources.scratch import materialize

NEIGHBOURS_PER_LIST = 10_000

# Truncate lineage after this many steps to keep query planning cheap and limit recomputation when
# an executor is lost.
_CHECKPOINT_INTERVAL = 5

# Enough pointer-jumping iterations to reach the root of any tree that can be stored.
_MAX_DOUBLINGS = 64


class BipartiteGraph:
    """A bipartite graph over the two ``node_columns``, stored as adjacency lists for both sides.

    ``edges`` may contain duplicates. It should be materialized, since it is read several times and
    a retried task must read its rows in the same order. Messages can reference each sender's
    ``degree`` and ``node_aggregates``, which are computed over its edges.
    """

    def __init__(
        self,
        edges: DataFrame,
        node_columns: tuple[str, str],
        node_aggregates: Sequence[Column] = (),
        list_length: int = NEIGHBOURS_PER_LIST,
    ):
        self._opposite = dict([node_columns, node_columns[::-1]])
        self._part_count = ceil(col("degree") / list_length)
        build = partial(self._neighbour_lists, edges, node_aggregates)
        self._lists = dict(
            zip(node_columns, map_concurrently(edges.sparkSession, build, node_columns))
        )

    def send(
        self, side: str, message: Column, node_state: DataFrame | None = None
    ) -> DataFrame:
        """Send ``message`` from ``side`` along every edge and return the other side's node state.

        The state holds each ``node``, its ``degree`` and the sum of its messages (``received``). If
        the senders' ``node_state`` is given, ``message`` can also reference their ``received`` sum.
        """
        senders = self._lists[side]
        if node_state is not None:
            parts = explode(sequence(lit(0), self._part_count - 1))
            replicated_state = node_state.select(
                "node", parts.alias("part"), "received"
            )
            senders = senders.join(replicated_state, ["node", "part"])
        return (
            senders.select(message.alias("message"), "neighbours")
            .select("message", explode("neighbours").alias("node"))
            .groupBy("node")
            .agg(count("*").alias("degree"), F.sum("message").alias("received"))
        )

    def relay(
        self, side: str, message: Column, node_state: DataFrame, steps: int
    ) -> DataFrame:
        """Run ``send`` on alternating sides, starting from ``side`` and its ``node_state``."""
        for step in range(steps):
            if step and step % _CHECKPOINT_INTERVAL == 0:
                node_state = materialize(node_state)
            node_state = self.send(side, message, node_state)
            side = self._opposite[side]
        return node_state

    def _neighbour_lists(
        self, edges: DataFrame, node_aggregates: Sequence[Column], side: str
    ) -> DataFrame:
        outgoing = edges.withColumnRenamed(side, "node")
        nodes = outgoing.groupBy("node").agg(
            count("*").alias("degree"), *node_aggregates
        )
        # Salt by row position so that even a heavily duplicated edge is spread across lists.
        salted_edges = outgoing.withColumn(
            "_deal", xxhash64(monotonically_increasing_id())
        )
        return materialize(
            lookup_join(salted_edges, nodes, "node")
            .groupBy(*nodes.columns, pmod("_deal", self._part_count).alias("part"))
            .agg(collect_list(self._opposite[side]).alias("neighbours"))
        )


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``node`` in a forest given by ``parent``; a root is its own parent.

    Each pass replaces a node's parent with its grandparent, so depth *n* takes log *n* passes.
    """
    for _ in range(_MAX_DOUBLINGS):
        ancestors = edges.select(
            col("node").alias("parent"), col("parent").alias("ancestor")
        )
        joined = materialize(lookup_join(edges, ancestors, "parent"))
        edges = joined.select("node", col("ancestor").alias("parent"))
        if joined.filter(col("ancestor") != col("parent")).isEmpty():
            return edges.withColumnRenamed("parent", "root")
    raise ValueError("the links contain a cycle")
