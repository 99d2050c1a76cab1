"""Tests for the built-in plans and the corpus pipeline, using the test dataset and small edge-case inputs."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.support import collect_and_check_passthrough, make_documents_df
from tests.support import collect_sorted_rows
from tidemill.llm import plans
from tidemill.llm.pieces import decode_ids

PLANS = [
    corpus_pipeline.run,
    plans.near_duplicates,
    plans.document_languages,
    plans.repeated_passages,
    plans.shuffled_shards,
    plans.source_mix,
    plans.embedding_duplicates,
    plans.pseudonymized_documents,
    plans.embedding_neighbours,
    plans.document_tokens,
    plans.toxicity_scores,
]
# The email and IP addresses are fictitious.
PII_TEXT = "write to jo.doe@example.org or 10.0.0.1"
EDGE_CASE_ROWS = [
    (1, PII_TEXT),
    (1, PII_TEXT),
    (2, None),
    (3, ""),
    (None, "ta ri " * 50_000),
    (5, "idiot moron scum"),
]


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def given(folder):
    """Return a function that reads one column of an input table into a dict keyed by the table's first column."""

    def read_column(table_name: str, column: str) -> dict:
        table = pq.read_table(f"{folder}/{table_name}.parquet")
        return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))

    return read_column


@pytest.fixture(scope="module")
def result(spark, folder):
    """Yield a function returning a plan's rows. Plans run concurrently because a single one leaves most cores idle."""
    pool = ThreadPoolExecutor(3)
    futures = {
        plan: pool.submit(
            lambda plan=plan: collect_sorted_rows(plan(spark, folder).drop("spans"))
        )
        for plan in PLANS
    }
    yield lambda plan: futures[plan].result()
    pool.shutdown(cancel_futures=True)


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_language_accuracy_on_held_out_documents(result, given):
    languages = given("documents", "lang")
    actual = result(plans.document_languages)
    assert [row[:2] for row in actual] == [
        (doc_id, assign_fold(doc_id, 3) == 1) for doc_id in languages
    ]
    assert np.mean([row[2] == languages[row[0]] for row in actual if row[1]]) > 0.98


def test_toxicity_f1_on_held_out_documents(result, given):
    labels = given("labels", "toxic")
    actual = result(plans.toxicity_scores)
    assert [row[:2] for row in actual] == [
        (doc_id, assign_fold(doc_id, 4) == 2) for doc_id in given("documents", "lang")
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in actual
    )
    confusion_matrix = Counter(
        (labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in actual
        if held_out
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        > 0.9
    )


def test_repeated_passages_match_brute_force(result, given):
    texts = given("documents", "text")
    assert result(plans.repeated_passages) == [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force.remove_repeated_substrings(
            texts, 100
        ).items()
    ]


def test_near_duplicates_match_brute_force(result, given):
    assert result(plans.near_duplicates) == brute_force.near_duplicates(
        given("documents", "text"), 2
    )


def test_shuffled_shards_contain_each_document_once(result, given):
    texts = given("documents", "text")
    actual = result(plans.shuffled_shards)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert [row[:4] for row in actual] == expected
    assert sorted(row[5] * 16 + row[4] for row in actual) == list(range(len(texts)))


def test_source_mix_matches_target_weights(result, given):
    texts = given("documents", "text")
    actual = result(plans.source_mix)
    assert [row[:2] for row in actual] == [
        (doc_id, len(text.encode().split())) for doc_id, text in texts.items()
    ]
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted({row[-1] for row in actual}))
    }
    for source, weight in weights.items():
        _, word_counts, _, targets, sampled_counts, *_ = zip(
            *[row for row in actual if row[-1] == source]
        )
        assert targets[0] == pytest.approx(
            sum(row[1] for row in actual) * weight / sum(weights.values())
        )
        assert abs(sum(sampled_counts) - targets[0]) < max(word_counts)


def test_embedding_plans_match_brute_force(result, given):
    vectors = given("embeddings", "embedding")
    labels = given("embeddings", "label")
    rows = [(vec_id, vector, labels[vec_id]) for vec_id, vector in vectors.items()]
    assert result(plans.embedding_duplicates) == brute_force.find_similar_vectors(
        rows, 0.98
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert result(plans.embedding_neighbours) == brute_force.find_nearest_neighbours(
        vectors, query_ids, 20
    )


def test_pseudonymization_only_changes_documents_with_pii(result, given):
    texts = given("documents", "text")
    actual = result(plans.pseudonymized_documents)
    assert [(doc_id, text != texts[doc_id]) for doc_id, text, *_ in actual] == [
        (row[0], row[2] > 0) for row in actual
    ]
    assert all(
        "email" in pii_types
        for doc_id, _, _, pii_types in actual
        if "@mail" in texts[doc_id]
    )


def test_tokenization_round_trips_all_documents(result, given):
    round_trips = [(row[0], row[-1]) for row in result(plans.document_tokens)]
    assert round_trips == [(doc_id, True) for doc_id in given("documents", "lang")]


def test_pipeline_applies_every_stage(spark, result, given):
    texts = given("documents", "text")
    labels = given("labels", "toxic")
    actual = result(corpus_pipeline.run)
    copy_counts = Counter(row[0] for row in actual)
    assert 1 < max(copy_counts.values()) <= 3 and all(
        round_trip for *_, round_trip, _ in actual
    )
    assert (
        np.mean([labels[doc_id] for doc_id in copy_counts if doc_id in labels])
        < np.mean(list(labels.values())) / 2
    )
    assert all(
        kept
        for *_, kept in brute_force.near_duplicates(
            {doc_id: texts[doc_id] for doc_id in copy_counts}, 5
        )
    )
    ids_df = spark.createDataFrame(
        [(row[0], row[-3]) for row in actual], "doc_id long, ids array<int>"
    )
    pseudonymized_texts = {
        doc_id: text for doc_id, text, *_ in result(plans.pseudonymized_documents)
    }
    assert all(
        pseudonymized_texts[doc_id] == text
        for doc_id, text in collect_sorted_rows(
            decode_ids(ids_df, plans.read_vocabulary()), "doc_id", "decoded"
        )
    )


def test_stages_handle_edge_case_rows_and_empty_input(spark, folder):
    def run_stage(stage, rows: list[tuple]) -> list[tuple]:
        input_rows = [
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in rows
        ]
        input_df = make_documents_df(
            spark, input_rows, ", lang string, source string, n_chars long"
        )
        output_df = stage(spark, input_df, folder)
        if stage is corpus_pipeline.tokenize:
            return collect_and_check_passthrough(output_df, "doc_id", "n_tokens", "ids")
        assert output_df.dtypes == input_df.dtypes
        return collect_and_check_passthrough(output_df, "doc_id", "text", "n_chars")

    with ThreadPoolExecutor(3) as pool:
        edge_case_futures = {
            name: pool.submit(run_stage, stage, EDGE_CASE_ROWS)
            for name, stage in corpus_pipeline.STAGES
        }
        empty_input_futures = {
            name: pool.submit(run_stage, stage, [])
            for name, stage in corpus_pipeline.STAGES
        }
    assert all(future.result() == [] for future in empty_input_futures.values())
    assert {
        name: [row[0] for row in future.result()]
        for name, future in edge_case_futures.items()
    } == {
        "toxicity": [1, 1, 2, 3, None],
        "near_duplicates": [1, 2, 3, 5, None],
        "pseudonyms": [1, 1, 2, 3, 5, None],
        "mixing": [1, 1, 5, None],
        "tokens": [1, 1, 2, 3, 5, None],
    }
    _, text, n_chars = edge_case_futures["pseudonyms"].result()[0]
    assert "jo.doe" not in text and "10.0.0.1" not in text and n_chars == len(text)
