"""Near-duplicate document clustering by Jaccard similarity of word shingles, using SuperMinHash and LSH.

1. Compute a signature for each text, and deduplicate texts with identical shingle sets.
2. Assign signatures that match on an entire band to the same LSH bucket.
3. Within each bucket, link signatures that match in enough positions to form candidate groups.
4. Within each candidate group, verify links on the full shingle sets and compute clusters with union-find.

Only steps 1 and 4 read the texts. Steps 3 and 4 partition large groups without missing any links; see ``linking``.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import (
    ColumnBatch,
    append_columns,
    to_binary_array,
    flatten_with_offsets,
    to_list_array,
    lengths_to_offsets,
)
from tidemill.llm.components import connected_components
from tidemill.llm.hashing import mix64
from tidemill.llm.linking import link_groups
from tidemill.llm.rows import KeyedRows, hint_shuffle_hash, releasing_shuffles
from tidemill.llm.shingles import build_shingle_sets
from tidemill.scratch import IntermediateResults, materialize

# Pairs whose estimated similarity is this many standard deviations below the threshold are dropped before verification.
_PREFILTER_STD_DEVS = 5


@dataclass(frozen=True)
class MinHashSettings:
    """Near-duplicate criteria and LSH candidate generation settings.

    A pair with similarity ``s`` shares no band with a probability of about ``(1 - s ** band_size) ** bands``. With the
    defaults, this false negative rate is 3 in a million at the threshold. Each task compares two blocks of about
    ``block_rows`` documents, or fewer if their text exceeds ``block_bytes``. Block sizes do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    block_rows: int = 2048
    block_bytes: int = 4 << 20

    @property
    def length(self) -> int:
        return self.bands * self.band_size


def group_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept`` (true for that row only).

    Two documents are linked if the Jaccard similarity of their shingle sets meets the threshold, compared using integer
    arithmetic. Null, empty and blank texts have no shingles or links and are always kept. Duplicate rows are kept once.
    Long texts are not truncated, and null ids sort last. Empty input gives empty output, and the added columns
    overwrite existing columns of the same name.
    """
    keyed = KeyedRows(docs, id_column)
    texts = keyed.select(payload=F.col(text_column))
    with IntermediateResults(docs.sparkSession) as intermediates, releasing_shuffles(
        docs.sparkSession
    ):
        schema = "n_shingles long, digest binary, signature binary, buckets array<long>"
        sketches = append_columns(
            texts, F.col("payload"), partial(_compute_sketches, settings), schema
        )
        sketches = intermediates.store(
            sketches.withColumn("bytes", F.octet_length("payload")).drop("payload")
        )
        canonical_keys = intermediates.store(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("key").alias("original"))
        )
        distinct_df = intermediates.store(
            sketches.join(
                canonical_keys.selectExpr("original AS key"), "key", "left_semi"
            )
        )
        links = _verify_candidates(
            _find_candidate_groups(distinct_df, settings, intermediates),
            texts,
            settings,
            intermediates,
        )
        components = connected_components(links, intermediates).withColumnRenamed(
            "key", "original"
        )
        by_digest = intermediates.store(
            canonical_keys.join(components, "original", "left")
        )
        component_id = F.coalesce("component", "original", "key")
        output_columns = component_id.alias("component_id"), (
            component_id == F.col("key")
        ).alias("kept")
        results = materialize(
            sketches.join(by_digest, "digest", "left").select(
                "key", "n_shingles", *output_columns
            )
        )
    return keyed.attach(keyed.keys_to_ids(results, "component_id"))


def super_minhash(
    hashes: np.ndarray, set_ids: np.ndarray, num_sets: int, signature_length: int
) -> np.ndarray:
    """Compute SuperMinHash signatures (Ertl, 2017) for ``num_sets`` sets, given each element's hash and set id.

    Each element runs its own Fisher-Yates shuffle of the signature positions, and assigns ``j`` plus a random fraction
    to the position drawn in step ``j``. Each position keeps its minimum value. Because an element ranks first in only
    one position, positions are negatively correlated and estimates have lower variance than with independent hashes. A
    set terminates early once all its positions are filled, since later values are always larger. The fraction is stored
    in the lower 32 bits of each value.
    """
    sentinel = np.iinfo(np.int64).max
    signatures = np.full((num_sets, signature_length), sentinel)
    permutations = offsets = None
    for step in range(signature_length):
        random_bits = mix64(hashes, step)
        swap_indices = step + (
            (random_bits >> 32) * (signature_length - step) >> 32
        ).view(np.int64)
        positions = swap_indices
        if step:
            positions = permutations[offsets + swap_indices]
            permutations[offsets + swap_indices] = permutations[offsets + step]
        np.minimum.at(
            signatures.ravel(),
            set_ids * signature_length + positions,
            step << 32 | (random_bits & 0xFFFFFFFF).view(np.int64),
        )
        active_indices = np.flatnonzero((signatures == sentinel).any(axis=1)[set_ids])
        if not len(active_indices):
            break
        hashes = hashes[active_indices]
        set_ids = set_ids[active_indices]
        if step:
            offsets = offsets[active_indices]
        else:
            # Large sets finish after one step, so allocate permutations only for the elements of small sets.
            permutations = np.tile(
                np.arange(signature_length, dtype=np.min_scalar_type(signature_length)),
                len(active_indices),
            )
            offsets = np.arange(len(active_indices)) * signature_length
            permutations[offsets + swap_indices[active_indices]] = 0
    return signatures


def _compute_sketches(settings: MinHashSettings, texts: pa.Array) -> ColumnBatch:
    shingle_sets = build_shingle_sets(texts, settings.shingle_words)
    num_texts = len(texts)
    signatures = super_minhash(
        shingle_sets.hashes, shingle_sets.owners, num_texts, settings.length
    )
    buckets = np.tile(np.arange(settings.bands), num_texts)
    for values in signatures.reshape(-1, settings.band_size).T:
        buckets = mix64(buckets).view(np.int64) ^ values
    sorted_hashes = (
        np.sort(shingle_sets.hashes[start:stop])
        for start, stop in pairwise(lengths_to_offsets(shingle_sets.sizes))
    )
    return {
        "n_shingles": shingle_sets.sizes,
        "digest": [hashlib.sha256(hashes).digest()[:16] for hashes in sorted_hashes],
        # One byte per position is enough for prefiltering, since collisions can only add false positives.
        "signature": to_binary_array(
            signatures.astype(np.uint8).ravel(),
            np.arange(num_texts + 1) * settings.length,
        ),
        "buckets": to_list_array(buckets, np.arange(num_texts + 1) * settings.bands),
    }


def _find_candidate_groups(
    sketches: DataFrame, settings: MinHashSettings, intermediates: IntermediateResults
) -> DataFrame:
    """Return the documents that may have a near duplicate, each assigned to a group containing all its candidates."""
    bucket_entries = sketches.select("key", F.explode("buckets").alias("group"))
    shared_buckets = intermediates.store(
        bucket_entries.groupBy("group")
        .agg(F.count("*").alias("company"))
        .filter("company > 1")
    )
    bucket_entries = intermediates.store(bucket_entries.join(shared_buckets, "group"))
    # Score pivots by total bucket size, since the source text of a duplicate cluster falls in the largest buckets.
    pivot_scores = intermediates.store(
        bucket_entries.groupBy("key").agg(F.sum("company").alias("appeal"))
    )
    members = intermediates.store(
        bucket_entries.join(pivot_scores, "key").withColumn(
            "weight", F.lit(1 / settings.block_rows)
        )
    )
    std_dev = math.sqrt(settings.threshold * (1 - settings.threshold) / settings.length)
    min_matches = math.floor(
        (settings.threshold - _PREFILTER_STD_DEVS * std_dev) * settings.length
    )
    signatures = sketches.selectExpr("key", "signature AS payload")
    candidate_edges = link_groups(
        members,
        signatures,
        partial(_make_signature_comparator, min_matches),
        intermediates,
    )
    weight = F.greatest(
        F.col("bytes") / settings.block_bytes, F.lit(1 / settings.block_rows)
    )
    candidate_groups = connected_components(
        candidate_edges, intermediates
    ).withColumnRenamed("component", "group")
    return intermediates.store(
        candidate_groups.join(pivot_scores, "key").join(
            sketches.select("key", weight.alias("weight")), "key"
        )
    )


def _verify_candidates(
    members: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
    intermediates: IntermediateResults,
) -> DataFrame:
    candidate_texts = intermediates.store(
        texts.join(hint_shuffle_hash(members), "key", "left_semi")
    )
    return link_groups(
        members,
        candidate_texts,
        partial(_make_jaccard_comparator, settings),
        intermediates,
    )


def _make_signature_comparator(
    needed: int, signatures: pa.Array
) -> Callable[[int, np.ndarray], np.ndarray]:
    signature_matrix = flatten_with_offsets(signatures)[0].reshape(len(signatures), -1)
    return (
        lambda row, candidates: (
            signature_matrix[candidates] == signature_matrix[row]
        ).sum(axis=1, dtype=np.uint16)
        >= needed
    )


def _make_jaccard_comparator(
    settings: MinHashSettings, texts: pa.Array
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build an exact Jaccard comparator. Each text is a bitset over the shingles that occur in more than one text."""
    shingle_sets = build_shingle_sets(texts, settings.shingle_words)
    is_shared = np.bincount(shingle_sets.numbers) > 1
    entry_mask = is_shared[shingle_sets.numbers]
    bit_indices = (np.cumsum(is_shared) - 1)[shingle_sets.numbers[entry_mask]]
    bitsets = np.zeros((is_shared.sum() // 64 + 1, len(texts)), np.uint64)
    np.add.at(
        bitsets.ravel(),
        bit_indices // 64 * len(texts) + shingle_sets.owners[entry_mask],
        1 << (bit_indices % 64).view(np.uint64),
    )
    threshold = Fraction(str(settings.threshold)).limit_denominator(1 << 24)

    def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        bitset_words = bitsets[np.flatnonzero(bitsets[:, row])]
        intersection_sizes = np.bitwise_count(
            bitset_words[:, candidates] & bitset_words[:, [row]]
        ).sum(axis=0, dtype=np.int64)
        return (
            intersection_sizes * threshold.denominator
            >= (
                shingle_sets.sizes[row]
                + shingle_sets.sizes[candidates]
                - intersection_sizes
            )
            * threshold.numerator
        )

    return is_similar
