from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    make_documents_df,
    random_text,
)
from tidemill.llm.batches import lengths_to_offsets
from tidemill.llm.passage_dedup import remove_repeated_passages
from tidemill.llm.suffix_array import SuffixArray

STRINGS = st.one_of(
    st.binary(max_size=20),
    st.text("ab\0", max_size=200).map(str.encode),
    st.just(b"\xff" * 300),
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(STRINGS, min_size=1, max_size=5), st.integers(1, 150))
def test_suffix_order_and_lcp_match_brute_force(strings, limit):
    suffix_array = SuffixArray(
        np.frombuffer(b"".join(strings), np.uint8),
        lengths_to_offsets([len(string) for string in strings]),
    )
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    assert suffix_array.order.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    sorted_suffixes = sorted(suffixes)
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert suffix_array.common_prefixes(limit).tolist() == expected_lcp


def collect_dedup_results(result_df) -> list[tuple]:
    rows = collect_and_check_passthrough(result_df, "doc_id", "removed", "kept_bytes")
    return [
        (doc_id, [(span["start"], span["stop"]) for span in spans], kept_bytes)
        for doc_id, spans, kept_bytes in rows
    ]


@pytest.mark.parametrize("width, shard_bytes", [(100, 3_000), (12, 2_000)])
def test_removal_matches_brute_force_across_many_shards(spark, width, shard_bytes):
    rng = random.Random(width)
    passage = random_text(rng, 30)
    long_text = random_text(rng, 12_000 if width == 100 else 500)
    texts = [
        f"{random_text(rng, 20)} {passage[rng.randrange(60) :]} {random_text(rng, 20)}"
        for _ in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "short",
        "short",
        "ab" * 300,
        "é雾" * 90,
        "\0" * 250,
        "x" * width,
        "x" * width,
    ]
    texts += [long_text, long_text[len(long_text) // 3 :] + passage, "q" * 70_000]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts_by_id.items()), width, shard_bytes=shard_bytes
    )
    assert collect_dedup_results(result_df) == [
        (doc_id, *expected)
        for doc_id, expected in brute_force.remove_repeated_substrings(
            texts_by_id, width
        ).items()
    ]


def test_duplicate_rows_and_null_ids_count_as_later_occurrences_and_matches_never_span_documents(
    spark,
):
    rows = [
        (1, "abcdef"),
        (1, "abcdef"),
        (None, "xabcd"),
        (2, "gh"),
        (3, "ij"),
        (4, "ghij"),
    ]
    assert collect_dedup_results(
        remove_repeated_passages(make_documents_df(spark, rows), width=4)
    ) == [
        (1, [], b"abcdef"),
        (1, [(0, 6)], b""),
        (2, [], b"gh"),
        (3, [], b"ij"),
        (4, [], b"ghij"),
        (None, [(1, 5)], b"x"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_dedup_results(remove_repeated_passages(make_documents_df(spark, [])))
        == []
    )
