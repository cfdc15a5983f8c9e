"""Connected components over 64-bit node IDs, using task-local union-find and pointer jumping.

Near-duplicate graphs consist mostly of small, dense clusters. Contracting the edges within each task
converges on those in a few iterations of one shuffle each, and no component has to fit in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_lake.llm.rows import lookup_join
from market_lake.sources.scratch import store

EDGE_SCHEMA = "node long, parent long"


class UnionFind:
    """Union-find over an array of nodes that may contain duplicates. Nodes are referenced by index."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._node_at = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        left = self._node_at[left]
        right = self._node_at[right]
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def edges(self) -> pa.Table:
        """Return one edge from each non-root node to its root, the smallest node in its tree."""
        non_roots = np.flatnonzero(self._roots != np.arange(len(self._nodes)))
        return pa.table(
            {
                "node": self._nodes[non_roots],
                "parent": self._nodes[self._roots[non_roots]],
            }
        )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Input edges must satisfy ``node`` > ``parent``. Root nodes have no row in the output.
    """
    while True:
        adjacency = store(
            edges.groupBy("node").agg(F.collect_set("parent").alias("parents")), "links"
        )
        min_parents = adjacency.select(
            "node", F.array_min("parents").alias("parent"), F.size("parents").alias("n")
        )
        grandparents = min_parents.select(
            F.col("node").alias("parent"), F.col("parent").alias("grandparent")
        )
        if (
            lookup_join(min_parents, grandparents, "parent")
            .filter("n > 1 OR grandparent IS NOT NULL")
            .isEmpty()
        ):
            return min_parents.select("node", F.col("parent").alias("root"))
        contracted = lookup_join(
            adjacency.mapInArrow(_contract_edges, EDGE_SCHEMA), grandparents, "parent"
        )
        edges = contracted.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parents = batch["parents"].flatten().to_numpy()
        union_find = UnionFind(np.concatenate([batch["node"].to_numpy(), parents]))
        child_indices = pc.list_parent_indices(batch["parents"]).to_numpy()
        union_find.link(child_indices, batch.num_rows + np.arange(len(parents)))
        yield from union_find.edges().to_batches()
