"""The toxic terms in this module are nonsense words used as synthetic test data."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    make_documents_df,
    random_text,
    random_words,
)
from tidemill.llm.crf import forward_backward
from tidemill.llm.toxicity import fit_toxicity_model, score_toxicity


@pytest.mark.parametrize("length", [0, 1, 2, 7, 10])
def test_marginals_match_brute_force_enumeration(length):
    emissions, transitions = np.random.default_rng(length).normal(
        scale=3, size=(2, length)
    )
    transitions[::4] = 0
    tags = np.array(list(itertools.product([0, 1], repeat=length)))
    pairs = tags * np.pad(tags, ((0, 0), (1, 0)))[:, :-1]
    weights = np.exp(tags @ emissions + pairs @ transitions)
    posterior = forward_backward(emissions, transitions)
    assert posterior.marginals == pytest.approx(weights @ tags / weights.sum())
    assert posterior.pair_marginals == pytest.approx(weights @ pairs / weights.sum())
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_forward_backward_is_numerically_stable_on_long_chain_with_extreme_scores():
    emissions = np.repeat([500.0, -500.0], 100_000)
    marginals = forward_backward(emissions, np.full(len(emissions), 9.0)).marginals
    assert np.allclose(marginals, emissions > 0)


def test_spans_and_scores_are_learned_from_document_labels(spark):
    rng = random.Random(6)

    def make_text(is_toxic: bool) -> str:
        words = random_words(rng, rng.randint(10, 80))
        for _ in range(is_toxic * rng.randint(1, 2)):
            toxic_term = rng.choice(["blargh zonk", "grox" + random_words(rng, 1)[0]])
            words.insert(rng.randrange(len(words)), toxic_term)
        return " ".join(words)

    duplicated_text = f"{random_text(rng, 60)} harmless blargh zonk"
    training_rows = [(n, make_text(n % 5 == 0), int(n % 5 == 0)) for n in range(400)]
    training_rows += [(None, f"{duplicated_text} {n}", 1) for n in range(40)] + [
        (1, None, 1),
        (2, make_text(True), None),
    ]
    model = fit_toxicity_model(make_documents_df(spark, training_rows, ", toxic int"))

    filler = random_text(rng, 150_000)
    edge_cases = [
        "雾🚚 ta, BLARGH  zonk! ri Groxunseen",
        filler,
        f"{filler} blargh zonk",
        "harmless ta",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate([*edge_cases, *[make_text(n % 2) for n in range(100)]]),
        (0, edge_cases[0]),
    ]
    first, duplicate, *remaining = collect_and_check_passthrough(
        score_toxicity(make_documents_df(spark, rows), model),
        "doc_id",
        "score",
        "spans",
    )
    assert first == duplicate and first[1] > 0.9
    assert [edge_cases[0][span["start"] : span["stop"]] for span in first[2]] == [
        "BLARGH  zonk",
        "Groxunseen",
    ]
    assert remaining[1][2] == [{"start": len(filler) + 1, "stop": len(edge_cases[2])}]
    assert [score >= 0.3 for _, score, _ in remaining] == [
        False,
        True,
        *[False] * 7,
        *[False, True] * 50,
    ]
    assert [row[1:] for row in remaining[3:6]] == [(0.0, [])] * 3
    assert (
        collect_and_check_passthrough(
            score_toxicity(make_documents_df(spark, []), model), "score"
        )
        == []
    )


@pytest.mark.parametrize("training", [[], [(1, "only clean words", 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, training):
    model = fit_toxicity_model(make_documents_df(spark, training, ", toxic int"))
    ((score, spans),) = collect_and_check_passthrough(
        score_toxicity(make_documents_df(spark, [(1, "any words " * 999)]), model),
        "score",
        "spans",
    )
    assert score < 0.05 and spans == []
