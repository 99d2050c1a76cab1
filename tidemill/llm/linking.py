"""Similarity linking within groups, without materialising all pairs or collecting a whole group in one task.

Each group is hash-partitioned into blocks of bounded size, and each block is linked independently. A few *pivots* are
replicated to every block, so a large cluster of duplicates ends up under a single root. The largest cluster is the
group's *core* and needs no further internal comparisons. The remaining unmatched members (*strays* in column names) are
then compared with all members, one pair of blocks at a time. As a result no link is missed, a cluster of any size takes
linear work, and each task emits only one edge per member.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import ColumnBatch, map_groups
from tidemill.scratch import IntermediateResults

# Takes a block's payloads and returns a function that tests one row for similarity against an array of other rows.
ComparatorFactory = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_NUM_PIVOTS = 16


def link_groups(
    members: DataFrame,
    payloads: DataFrame,
    compare: ComparatorFactory,
    intermediates: IntermediateResults,
) -> DataFrame:
    """Return edges (a, b) that connect exactly those members of each group that are transitively similar.

    ``members`` has the columns ``group``, ``key``, ``weight`` (the fraction of a block that the member occupies) and
    ``appeal`` (a score for how likely it is to match many others; the top-scoring member becomes a pivot). ``payloads``
    has the columns ``key`` and ``payload``.
    """

    def link_tiles(tiled_df: DataFrame, *sort_columns: str) -> DataFrame:
        tile_columns = ["group", "low", "high"]
        schema = "group long, key long, root long"
        return map_groups(
            tiled_df.join(payloads, "key"),
            tile_columns,
            partial(_link_tile, compare),
            schema,
            *sort_columns,
        )

    size_aggs = F.expr("count(*) AS size"), F.expr("ceil(sum(weight)) AS blocks")
    group_stats = intermediates.store(
        members.groupBy("group").agg(*size_aggs, F.expr("max_by(key, appeal) AS hub"))
    )
    roots = intermediates.store(
        link_tiles(_assign_blocks(members.join(group_stats, "group")), "follows", "key")
    )
    multi_block_groups = group_stats.filter("blocks > 1").select("group")
    if not multi_block_groups.isEmpty():
        min_roots = (
            roots.join(multi_block_groups, "group", "left_semi")
            .groupBy("group", "key")
            .agg(F.min("root").alias("root"))
        )
        tiles = _build_unmatched_tiles(
            intermediates.store(min_roots.join(members, ["group", "key"])),
            intermediates,
        )
        if tiles is not None:
            roots = roots.unionByName(link_tiles(tiles, "block", "key"))
    return roots.filter("root != key").selectExpr("root AS a", "key AS b").distinct()


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash each member to one block of its group, and replicate the pivots to every block."""
    is_pivot_expr = f"key = hub OR pmod(xxhash64(key, group, 1), size) < least({_NUM_PIVOTS}, size DIV blocks DIV 4)"
    block_expr = "explode(if(follows, array(pmod(xxhash64(key, group), blocks)), sequence(0L, blocks - 1))) AS block"
    assigned_df = members.withColumn("follows", ~F.expr(is_pivot_expr)).selectExpr(
        "group", "key", "follows", block_expr
    )
    return assigned_df.selectExpr("*", "block AS low", "block AS high", "key AS root")


def _build_unmatched_tiles(
    members: DataFrame, intermediates: IntermediateResults
) -> DataFrame | None:
    """Assign members to tiles (low, high) that pair each block of unmatched members with itself and all later blocks."""
    clusters = members.groupBy("group", "root").agg(F.sum("weight").alias("weight"))
    block_layouts = clusters.groupBy("group").agg(
        F.expr("max_by(root, weight) AS core"),
        F.expr("ceil(max(weight)) AS core_blocks"),
        F.expr("ceil(sum(weight) - max(weight)) AS stray_blocks"),
    )
    block_layouts = intermediates.store(block_layouts.filter("stray_blocks > 0"))
    if block_layouts.isEmpty():
        return None
    hash_expr = "xxhash64(key, group)"
    block_expr = f"if(root = core, stray_blocks + pmod({hash_expr}, core_blocks), pmod({hash_expr}, stray_blocks)) AS block"
    partner_expr = "explode(sequence(0L, stray_blocks - 1 + if(root = core, 0, core_blocks))) AS partner"
    paired_df = members.join(block_layouts, "group").selectExpr(
        "group", "key", "root", block_expr, partner_expr
    )
    return paired_df.selectExpr(
        "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
    ).drop("partner")


def _link_tile(compare: ComparatorFactory, tile: pa.RecordBatch) -> ColumnBatch:
    """Run union-find within one block or across two, skipping comparisons between rows that are already connected."""
    keys = tile["key"].to_numpy()
    blocks = tile["block"].to_numpy()
    _, first_indices, cluster_ids = np.unique(
        tile["root"].to_numpy(), return_index=True, return_inverse=True
    )
    labels = first_indices[cluster_ids]
    is_similar = compare(tile["payload"])
    first_block_size = np.count_nonzero(blocks == blocks[0])
    for row in range(first_block_size):
        start = first_block_size if first_block_size < len(keys) else row + 1
        candidates = start + np.flatnonzero(labels[start:] != labels[row])
        if len(candidates) and len(
            matched_labels := labels[candidates[is_similar(row, candidates)]]
        ):
            label_map = np.arange(len(keys))
            label_map[matched_labels] = label_map[labels[row]] = min(
                matched_labels.min(), labels[row]
            )
            labels = label_map[labels]
            if not labels.any():
                break
    return {"group": tile["group"], "key": keys, "root": keys[labels]}
