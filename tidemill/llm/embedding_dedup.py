"""Near-duplicate embedding clustering using an inverted file (IVF) index and product quantisation (PQ).

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance ``r``. Each step prunes
candidates without dropping a true match:

1. Each vector is assigned to the inverted list of its nearest centroid. If two matching vectors are in different lists,
   one of them is within ``r / 2`` of the hyperplane between those lists, so a vector probes every list whose hyperplane
   is within that distance.
2. Lookup tables give the asymmetric distance to each PQ-encoded member of a probed list. Members further than ``r``
   plus their own quantisation error are pruned by the triangle inequality.
3. The remaining candidates are verified with exact cosine similarity.

Identical vectors are deduplicated first. Large lists are partitioned into tiles, and each tile returns link counts and
a spanning forest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import (
    ColumnBatch,
    append_columns,
    to_binary_array,
    flatten_with_offsets,
    to_list_array,
    map_groups,
    lengths_to_offsets,
)
from tidemill.llm.components import connected_components, union_find
from tidemill.llm.quantizer import Quantizer
from tidemill.llm.rows import KeyedRows
from tidemill.llm.training import bounded_sample
from tidemill.llm.vectors import is_valid_vector, to_unit_vectors
from tidemill.scratch import IntermediateResults, materialize

# Added to distance bounds so that single-precision rounding cannot prune a true match.
_DISTANCE_TOLERANCE = 2e-3
_VECTORS_PER_CHUNK = 512


@dataclass(frozen=True)
class IndexSettings:
    """IVF-PQ index configuration. Only ``reach`` can affect the result.

    The quantisers are trained on at most ``sample_rows`` vectors. There is one inverted list per ``list_rows`` vectors
    of the most frequent label, capped at a quarter of the sample size. ``reach`` scales the probe radius: 1 guarantees
    full recall, while in high dimensions 0.5 probes far fewer lists with little loss of recall. Each task compares two
    blocks of about ``block_rows`` vectors.
    """

    sample_rows: int = 16_384
    list_rows: int = 256
    subspaces: int = 16
    reach: float = 1.0
    block_rows: int = 1024


def group_similar_vectors(
    df: DataFrame,
    least_cosine: float = 0.98,
    settings: IndexSettings = IndexSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the connected component's smallest id) and ``kept`` (true for that row only).

    Two vectors are linked if they have the same dimension and label, and their double-precision cosine similarity is at
    least ``least_cosine``. If ``label_column`` is None, labels are ignored. A row has no links if its label is null, or
    its vector is null, empty, zero or contains a null or non-finite value. Duplicate rows link to each other. Null ids
    sort last. Empty input gives empty output, and the added columns overwrite existing columns of the same name.
    """
    if not -1 <= least_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    keyed = KeyedRows(df, id_column)
    vectors = keyed.select(
        vector=F.col(vector_column),
        label=F.col(label_column) if label_column else F.lit(0),
    )
    valid_df = vectors.filter(
        is_valid_vector(F.col("vector")) & F.col("label").isNotNull()
    )
    with IntermediateResults(df.sparkSession) as intermediates:
        distinct_df = valid_df.groupBy("label", "vector").agg(
            F.min("key").alias("original"), F.count("*").alias("copies")
        )
        distinct_df = intermediates.store(distinct_df)
        links = intermediates.store(
            _find_similarity_links(
                distinct_df.withColumnRenamed("original", "key"),
                least_cosine,
                settings,
                intermediates,
            )
        )
        components = connected_components(
            links.selectExpr("root AS a", "key AS b").distinct(), intermediates
        )
        link_counts = (
            links.groupBy("key")
            .agg(F.sum("links").alias("links"))
            .join(components, "key")
        )
        by_vector = intermediates.store(
            distinct_df.join(
                link_counts.withColumnRenamed("key", "original"), "original", "left"
            )
        )
        component_id = F.coalesce("component", "original", "key")
        results = vectors.join(
            by_vector.filter("copies > 1 OR links > 0"), ["label", "vector"], "left"
        ).select(
            "key",
            F.expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("key")).alias("kept"),
        )
        return keyed.attach(keyed.keys_to_ids(materialize(results), "component_id"))


def _find_similarity_links(
    vectors: DataFrame,
    least_cosine: float,
    settings: IndexSettings,
    intermediates: IntermediateResults,
) -> DataFrame:
    """Return one (key, links, root) row per vector for each tile in which it has links."""
    vectors = vectors.withColumn("width", F.size("vector"))
    # A scope is a set of comparable vectors (same label and dimension), identified by its smallest key.
    scopes = vectors.groupBy("label", "width").agg(
        F.min("key").alias("scope"), F.count("*").alias("size")
    )
    scopes = intermediates.store(scopes)
    largest_scope = scopes.orderBy(F.desc("size"), "scope").first()
    if largest_scope is None:
        return vectors.selectExpr("key", "0L AS links", "key AS root")
    sample = (
        bounded_sample(vectors, "key", settings.sample_rows)
        .toArrow()["vector"]
        .combine_chunks()
    )
    num_lists = max(
        min(largest_scope["size"] // settings.list_rows, len(sample) // 4), 1
    )
    quantizer = Quantizer.fit(
        to_unit_vectors(sample, largest_scope["width"]), num_lists, settings.subspaces
    )

    radius = math.sqrt(2 - 2 * least_cosine) + _DISTANCE_TOLERANCE
    schema = "home int, codes binary, error double, probes array<int>"
    scoped_df = vectors.join(scopes, ["label", "width"]).select(
        "scope", "key", "copies", "vector"
    )
    encode = partial(_index_vectors, quantizer, radius / 2 * settings.reach)
    index = intermediates.store(
        append_columns(
            scoped_df,
            F.col("vector"),
            encode,
            schema,
            _VECTORS_PER_CHUNK * quantizer.width,
        )
    )
    search = partial(_search_tile, quantizer, radius, least_cosine)
    tile_columns = ["scope", "list", "member_block", "query_block"]
    return map_groups(
        _build_tiles(index, settings.block_rows, intermediates),
        tile_columns,
        search,
        "key long, links long, root long",
    )


def _index_vectors(
    quantizer: Quantizer, reach: float, vectors: pa.Array
) -> ColumnBatch:
    unit_vectors = to_unit_vectors(vectors, quantizer.width)
    list_ids, codes, errors = quantizer.encode(unit_vectors)
    probe_mask = quantizer.lists_within(unit_vectors, list_ids, reach)
    return {
        "home": list_ids,
        "codes": to_binary_array(
            codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
        ),
        "error": errors,
        "probes": to_list_array(
            np.nonzero(probe_mask)[1], lengths_to_offsets(probe_mask.sum(axis=1))
        ),
    }


def _build_tiles(
    index: DataFrame, block_rows: int, intermediates: IntermediateResults
) -> DataFrame:
    """Pair each block of an inverted list's members with each block of the queries that probe that list."""
    probes = index.withColumn("list", F.explode("probes"))
    counts = [F.count_if(F.col("list") == F.col("home")), F.count("*")]
    block_counts = probes.groupBy("scope", "list").agg(
        *[F.ceil(count / block_rows) for count in counts]
    )
    block_counts = intermediates.store(
        block_counts.toDF("scope", "list", "member_blocks", "query_blocks").filter(
            "member_blocks > 0"
        )
    )
    probes = probes.join(block_counts, ["scope", "list"])

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        block_expr = f"pmod(xxhash64(key), {side}_blocks) AS {side}_block"
        replicate_expr = (
            f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block"
        )
        return df.selectExpr(
            *index.columns,
            "list",
            block_expr,
            replicate_expr,
            f"{side == 'member'} AS is_member",
        )

    return assign_tiles(probes.filter("list = home"), "member", "query").unionByName(
        assign_tiles(probes, "query", "member")
    )


def _tile_ownership_mask(
    members: pa.RecordBatch, queries: pa.RecordBatch, list_id: int, num_lists: int
) -> np.ndarray:
    """Return a mask of the pairs this tile owns. A pair that occurs in two lists belongs to the higher-numbered one."""
    probes, offsets = flatten_with_offsets(members["probes"])
    probe_mask = np.zeros((len(members), num_lists), bool)
    probe_mask[np.repeat(np.arange(len(members)), np.diff(offsets)), probes] = True
    query_list_ids = queries["home"].to_numpy()
    is_ordered_pair = queries["key"].to_numpy() < members["key"].to_numpy()[:, None]
    return np.where(
        query_list_ids == list_id,
        is_ordered_pair,
        (query_list_ids < list_id) | ~probe_mask[:, query_list_ids],
    )


def _search_tile(
    quantizer: Quantizer, radius: float, least_cosine: float, tile: pa.RecordBatch
) -> ColumnBatch:
    members, queries = tile.filter(tile["is_member"]), tile.filter(
        pc.invert(tile["is_member"])
    )
    if not len(members) or not len(queries):
        return {"key": [], "links": [], "root": []}
    list_id = tile["list"][0].as_py()
    codes = flatten_with_offsets(members["codes"])[0].reshape(len(members), -1)
    distances = quantizer.asymmetric_distances(
        to_unit_vectors(queries["vector"], quantizer.width), list_id, codes
    )
    is_candidate = distances <= radius + members["error"].to_numpy()[:, None]
    is_candidate &= _tile_ownership_mask(
        members, queries, list_id, len(quantizer.centroids)
    )

    member_mask = is_candidate.any(axis=1)
    query_mask = is_candidate.any(axis=0)
    members, queries = members.filter(member_mask), queries.filter(query_mask)
    cosines = to_unit_vectors(members["vector"]) @ to_unit_vectors(queries["vector"]).T
    left, right = np.nonzero(
        is_candidate[member_mask][:, query_mask] & (cosines >= least_cosine)
    )
    right += len(members)
    keys, copies = (
        np.append(members[name].to_numpy(), queries[name].to_numpy())
        for name in ("key", "copies")
    )
    link_counts = np.bincount(left, copies[right], len(keys)) + np.bincount(
        right, copies[left], len(keys)
    )
    roots = keys[union_find(len(keys), left, right)]
    has_links = link_counts > 0
    return {
        "key": keys[has_links],
        "links": link_counts[has_links].astype(np.int64),
        "root": roots[has_links],
    }
