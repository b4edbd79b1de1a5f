"""Connected components of a graph with 64-bit node ids, computed by alternating local union-find and large-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Their small-star step is generalised
here to a union-find over all the edges that a task holds in memory at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.batches import Columns, map_batches, rebatch_by_group
from tapehouse.llm.skew import with_group_total
from tapehouse.session import materialize_to_table

EDGE_SCHEMA = "node long, root long"
EDGES_PER_BATCH = 1 << 20


class UnionFind:
    """Disjoint sets over distinct, sorted nodes. The root of each set is its smallest node."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes
        self._leader = np.arange(len(nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each ``left`` and ``right`` pair, given as indices into the node array."""
        while (is_disjoint := self._leader[left] != self._leader[right]).any():
            left = self._leader[left[is_disjoint]]
            right = self._leader[right[is_disjoint]]
            np.minimum.at(
                self._leader, np.maximum(left, right), np.minimum(left, right)
            )
            while not np.array_equal(
                grandparents := self._leader[self._leader], self._leader
            ):
                self._leader = grandparents

    def links(self) -> Columns:
        """Return one edge from each non-root node to its root: the minimum needed to keep the sets connected."""
        is_non_root = self._leader != np.arange(len(self._nodes))
        return {
            "node": self._nodes[is_non_root],
            "root": self._nodes[self._leader[is_non_root]],
        }


def connect(edges: DataFrame, links_at_once: int = EDGES_PER_BATCH) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    The smallest node has no row of its own. Each iteration is materialised, so losing an executor recomputes at most
    part of one iteration.
    """
    while True:
        edges = materialize_to_table(
            _merge_local_components(edges, links_at_once), "links"
        )
        adjacency = edges.select("node", F.col("root").alias("other")).union(
            edges.select("root", "node")
        )
        node_stats = adjacency.groupBy("node").agg(
            F.count("*").alias("degree"), F.min("other").alias("least")
        )
        if node_stats.where(
            (F.col("least") < F.col("node")) & (F.col("degree") > 1)
        ).isEmpty():
            return edges
        with_min_neighbour = with_group_total(
            adjacency, "node", F.min("other").alias("least"), spread_by="other"
        )
        larger_neighbours = with_min_neighbour.where(F.col("other") > F.col("node"))
        edges = larger_neighbours.select(
            F.col("other").alias("node"), F.least("node", "least").alias("root")
        )


def _merge_local_components(edges: DataFrame, links_at_once: int) -> DataFrame:
    """Deduplicate the edges and run union-find on each batch within a partition.

    Edges are partitioned by their larger endpoint, so edges into a high-degree root do not cause skew.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for table in rebatch_by_group(batches, ["node"], links_at_once):
            nodes, indices = np.unique(
                np.r_[table["node"].to_numpy(), table["root"].to_numpy()],
                return_inverse=True,
            )
            union_find = UnionFind(nodes)
            union_find.unite(*indices.reshape(2, -1))
            yield union_find.links()

    return map_batches(
        edges.distinct().repartition("node").sortWithinPartitions("node"),
        merge_partition,
        EDGE_SCHEMA,
    )
