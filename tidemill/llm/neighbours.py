"""Nearest-neighbour search by inner product, using one vantage-point tree per shard."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.batches import ColumnBatch, map_groups
from tidemill.llm.rows import KeyedRows
from tidemill.llm.vantage_tree import VantageTree
from tidemill.llm.vectors import is_valid_vector, to_matrix


@dataclass(frozen=True)
class SearchSettings:
    """Pruning and partitioning settings for the nearest-neighbour search.

    A ``factor`` of 1 gives exact results. With a larger value, a missed vector is at most ``factor`` times closer than
    the farthest neighbour returned, measured on the shard's sphere. Each task searches about ``shard_rows`` vectors for
    about ``query_rows`` queries.
    """

    factor: float = 1.5
    shard_rows: int = 16_384
    query_rows: int = 8_192
    leaf_rows: int = 128


def nearest_neighbours(
    df: DataFrame,
    is_query: Column,
    count: int,
    settings: SearchSettings = SearchSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find up to ``count`` other rows with the largest inner product for each row matching ``is_query``.

    Returns ``query_id``, a 1-based ``rank``, ``neighbour_id`` and ``score``, the exact inner product in double
    precision. Ties are broken by the smaller id, and a duplicate of the query row counts as a regular neighbour. Only
    vectors of the same dimension are compared. Vectors that are null, empty, zero or have a null or non-finite
    component are excluded. Null ids sort last, other columns are ignored, and empty input returns no rows.

    Rows are hash-partitioned by key into shards and query blocks, so the vector distribution cannot cause skew.
    """
    if count < 1 or settings.factor < 1:
        raise ValueError(
            "the number of neighbours and the pruning factor are at least 1"
        )
    keyed = KeyedRows(df, id_column)
    vectors_df = keyed.select(vector=F.col(vector_column), asks=is_query).where(
        is_valid_vector(F.col("vector"))
    )
    num_vectors, num_queries = vectors_df.agg(F.count("*"), F.count_if("asks")).first()
    num_buckets = {
        "shard": num_vectors // settings.shard_rows + 1,
        "block": num_queries // settings.query_rows + 1,
    }

    def assign_tiles(
        side_df: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        bucket_expr = f"pmod(xxhash64(key), {num_buckets[hash_axis]}) AS {hash_axis}"
        replica_expr = (
            f"explode(sequence(0L, {num_buckets[replica_axis] - 1})) AS {replica_axis}"
        )
        return side_df.selectExpr(
            "key",
            "vector",
            "size(vector) AS width",
            f"{hash_axis == 'block'} AS asks",
            bucket_expr,
            replica_expr,
        )

    tiles_df = assign_tiles(vectors_df, "shard", "block").unionByName(
        assign_tiles(vectors_df.where("asks"), "block", "shard")
    )
    search_fn = partial(_search_shard, count, settings)
    schema = "query_id long, neighbour_id long, score double"
    candidates_df = map_groups(
        tiles_df, ["width", "shard", "block"], search_fn, schema, "key"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbour_id")
    )
    top_k_df = candidates_df.select(
        "query_id", rank.alias("rank"), "neighbour_id", "score"
    ).where(F.col("rank") <= count)
    return keyed.keys_to_ids(keyed.keys_to_ids(top_k_df, "query_id"), "neighbour_id")


def _search_shard(
    count: int, settings: SearchSettings, tile: pa.RecordBatch
) -> ColumnBatch:
    shard = tile.filter(pc.invert(tile["asks"]))
    queries = tile.filter(tile["asks"])
    if not len(shard) or not len(queries):
        return {"query_id": [], "neighbour_id": [], "score": []}
    # Fetch one extra neighbour in case a query matches itself. Duplicates beyond the first k can never win a tie-break.
    k, vectors = count + 1, to_matrix(shard["vector"])
    vector_bytes = pd.Series([vector.tobytes() for vector in vectors])
    keep_mask = vector_bytes.groupby(vector_bytes, sort=False).cumcount().to_numpy() < k
    matches = VantageTree(vectors[keep_mask], settings.leaf_rows).search(
        to_matrix(queries["vector"]), k, settings.factor
    )
    query_keys = queries["key"].to_numpy()[matches.queries]
    neighbour_keys = shard["key"].to_numpy()[keep_mask][matches.rows]
    not_self = query_keys != neighbour_keys
    return {
        "query_id": query_keys[not_self],
        "neighbour_id": neighbour_keys[not_self],
        "score": matches.scores[not_self],
    }
