from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    make_documents_df,
    random_text,
    random_words,
)
from tests.support import collect_sorted_rows
from tidemill.llm.components import connected_components
from tidemill.llm.hashing import mix64
from tidemill.llm.linking import link_groups
from tidemill.llm.minhash import MinHashSettings, group_near_duplicates, super_minhash
from tidemill.llm.shingles import build_shingle_sets
from tidemill.operators.frames import create_summary_df
from tidemill.scratch import IntermediateResults


def reference_signature(hashes: np.ndarray, length: int) -> list[int]:
    """Compute a SuperMinHash signature with a full Fisher-Yates shuffle per element and no early termination."""
    signature = [np.iinfo(np.int64).max] * length
    for draws in zip(*(mix64(hashes, step).tolist() for step in range(length))):
        permutation = list(range(length))
        for step, draw in enumerate(draws):
            swap_index = step + ((draw >> 32) * (length - step) >> 32)
            permutation[step], permutation[swap_index] = (
                permutation[swap_index],
                permutation[step],
            )
            signature[permutation[step]] = min(
                signature[permutation[step]], step << 32 | draw & 0xFFFFFFFF
            )
    return signature


def test_early_termination_does_not_change_signatures():
    doc_indices = np.repeat(np.arange(5), [1, 0, 3, 40, 900])
    hashes = mix64(np.arange(len(doc_indices)))
    assert super_minhash(hashes, doc_indices, 5, 32).tolist() == [
        reference_signature(hashes[doc_indices == i], 32) for i in range(5)
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    trials, length = 600, 160
    elements = np.arange(trials)[:, None] * 100 + np.r_[0:45, 5:50]
    signatures = super_minhash(
        mix64(elements.ravel()), np.arange(trials * 90) // 45, 2 * trials, length
    )
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.004)
    assert estimates.var() < 0.65 * 0.8 * 0.2 / length


@pytest.mark.parametrize("width", [1, 2, 5, 9])
def test_shingle_ids_and_hashes_preserve_set_overlaps(width):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "A\vb\fÉ",
        "a b É",
        "a b é",
        "a\xa0b",
        "a a a a a a",
        random_text(rng, 900),
        random_text(rng, 900),
    ]
    actual = build_shingle_sets(pa.array(texts), width)
    expected = [brute_force.shingles(text, width) for text in texts]
    for shingle_keys in (actual.numbers, actual.hashes):
        shingle_sets = [
            set(shingle_keys[actual.owners == i]) for i in range(len(texts))
        ]
        assert [len(a & b) for a in shingle_sets for b in shingle_sets] == [
            len(a & b) for a in expected for b in expected
        ]
    assert actual.sizes.tolist() == list(map(len, expected))


def test_groups_match_brute_force_when_clusters_span_many_blocks(spark):
    rng = random.Random(2)

    def replace_random_words(words: list[str], num_edits: int) -> list[str]:
        replacements = {
            i: f"new{rng.random()}" for i in rng.sample(range(len(words)), num_edits)
        }
        return [replacements.get(i, word) for i, word in enumerate(words)]

    base = random_words(rng, 120)
    chain = [random_words(rng, 100)]
    long_text = random_words(rng, 30_000)
    for _ in range(15):
        chain.append(replace_random_words(chain[-1], 4))
    variants = [
        *chain,
        *[replace_random_words(base, rng.randrange(10)) for _ in range(90)],
        long_text,
        replace_random_words(long_text, 50),
    ]
    texts = [
        *map(" ".join, variants),
        *[random_text(rng, 40) for _ in range(30)],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["One", "ONE ", "a b c d e", "a b c d e f", "u v w x", "u v w x y"]
    texts_by_id = dict(zip(rng.sample(range(-999, 999), len(texts)), texts))
    result_df = group_near_duplicates(
        make_documents_df(spark, texts_by_id.items()),
        MinHashSettings(shingle_words=2, block_rows=12),
    )
    assert collect_and_check_passthrough(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force.near_duplicates(texts_by_id, 2)


def test_keeps_one_copy_of_duplicate_rows(spark):
    rows = [
        (7, "same words"),
        (7, "same words"),
        (None, "Same words"),
        (None, "alone"),
        (9, None),
        (9, None),
    ]
    assert collect_and_check_passthrough(
        group_near_duplicates(make_documents_df(spark, rows)),
        "doc_id",
        "component_id",
        "kept",
    ) == [
        (7, 7, False),
        (7, 7, True),
        (9, 9, True),
        (9, 9, True),
        (None, 7, False),
        (None, None, True),
    ]


def test_links_large_cluster_in_small_blocks_with_linear_comparisons(spark):
    members_df = spark.range(3_000).selectExpr(
        "0L AS group", "id AS key", "1 / 100 AS weight", "id AS appeal"
    )
    payloads_df = members_df.selectExpr("key", "if(key < 3, key + 1, 0) AS payload")
    comparison_count = spark.sparkContext.accumulator(0)

    def make_equality_matcher(block: pa.Array):
        if len(block) > 200:
            raise ValueError("the group was gathered")
        values = block.to_numpy()
        return (
            lambda row, candidates: comparison_count.add(len(candidates))
            or values[candidates] == values[row]
        )

    with IntermediateResults(spark) as intermediates:
        components_df = connected_components(
            link_groups(members_df, payloads_df, make_equality_matcher, intermediates),
            intermediates,
        )
        assert collect_sorted_rows(
            components_df.groupBy("component").agg(F.count("*"))
        ) == [(3, 2_997)]
    assert comparison_count.value < 10 * 3_000


def test_connected_components_of_chain_and_star_exceeding_task_edge_limit(spark):
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(1000, n) for n in range(700, 1000)]
        + [(-5, -6), (-6, -5)]
    )
    with IntermediateResults(spark) as intermediates:
        actual = collect_sorted_rows(
            connected_components(
                create_summary_df(spark, edges, "a long, b long"),
                intermediates,
                edges_per_task=100,
            )
        )
    assert dict(actual) == brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
