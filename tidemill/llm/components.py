"""Local and distributed connected components using union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import ColumnBatch, map_batches
from tidemill.llm.hashing import mix64
from tidemill.scratch import IntermediateResults

EDGES_PER_TASK = 1_000_000


def union_find(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, alternating vectorized hooking with path compression."""
    parent = np.arange(num_nodes)
    while (is_unmerged := parent[src] != parent[dst]).any():
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def _contract_to_stars(edges_df: DataFrame, seed: int | None) -> DataFrame:
    """Contract each partition's components to star graphs, returned as (node, root, rank).

    The root is the node with the lowest rank. A node's rank is its hash, or its ID if ``seed`` is None.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        if edge_arrays := [
            np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]:
            endpoints = np.concatenate(edge_arrays).ravel()
            endpoint_ranks = (
                endpoints if seed is None else mix64(endpoints, seed).view(np.int64)
            )
            ranks, first_indices, node_indices = np.unique(
                endpoint_ranks, return_index=True, return_inverse=True
            )
            roots = union_find(len(ranks), node_indices[::2], node_indices[1::2])
            yield {
                "node": endpoints[first_indices],
                "root": endpoints[first_indices][roots],
                "rank": ranks[roots],
            }

    return map_batches(edges_df, contract_partition, "node long, root long, rank long")


def connected_components(
    edges_df: DataFrame,
    intermediates: IntermediateResults,
    edges_per_task: int = EDGES_PER_TASK,
    depth: int = 0,
) -> DataFrame:
    """Return (key, component) for each non-isolated node in the edge list (a, b).

    ``component`` is the smallest node in the component. Each task contracts its partition of the edges to star graphs.
    Stars that share a node form the edges of a smaller graph, which is solved recursively. Roots are chosen at random,
    so even a long chain shrinks by a constant factor at each level. The edges of a high-degree node are split across
    as many tasks as needed to avoid skew.
    """
    edges_df = intermediates.store(edges_df.filter("a != b"))
    num_partitions = -(-edges_df.count() // edges_per_task)
    if num_partitions <= 1:
        return intermediates.store(
            _contract_to_stars(edges_df.coalesce(1), None).selectExpr(
                "node AS key", "root AS component"
            )
        )
    stars_df = intermediates.store(
        _contract_to_stars(edges_df.repartitionByRange(num_partitions, "a", "b"), depth)
    )
    parents_df = intermediates.store(
        stars_df.groupBy("node").agg(F.min_by("root", "rank").alias("parent"))
    )
    contracted_edges_df = (
        stars_df.join(parents_df, "node")
        .selectExpr("root AS a", "parent AS b")
        .distinct()
    )
    merged_df = connected_components(
        contracted_edges_df, intermediates, edges_per_task, depth + 1
    ).toDF("parent", "merged")
    labels_df = parents_df.join(merged_df, "parent", "left").selectExpr(
        "node AS key", "coalesce(merged, parent) AS label"
    )
    labels_df = intermediates.store(labels_df)
    component_ids_df = intermediates.store(
        labels_df.groupBy("label").agg(F.min("key").alias("component"))
    )
    return intermediates.store(labels_df.join(component_ids_df, "label").drop("label"))
