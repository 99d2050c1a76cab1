from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.support import (
    collect_and_check_passthrough,
    make_documents_df,
    random_text,
)
from tidemill.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from tidemill.llm.training import labelled_sample

# Partially overlapping syllable sets for three synthetic languages.
SYLLABLES = {
    "aa": ("ta", "ri", "mo", "ne", "su"),
    "bb": ("ta", "ri", "sch", "ü", "ck"),
    "cc": ("ta", "да", "ни", "ro"),
}


@pytest.mark.parametrize("count", [4, 6, 7, 40])
def test_decoding_corrects_bit_errors(count):
    codewords = build_codewords(count)
    min_distance = min(
        (codewords[a] != codewords[b]).sum() for a in range(count) for b in range(a)
    )
    assert 2 * min_distance > codewords.shape[1]
    margins = 4 * codewords
    margins[:, : (min_distance - 1) // 2] *= -1
    model = LanguageModel(
        tuple(map(str, range(count))),
        codewords,
        np.full(codewords.shape, 1 / codewords.shape[1]),
        np.empty(0),
    )
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(count))


def test_decoding_ignores_zero_weight_bits():
    codewords = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([[1.0, -5.0]])
    for bit_weights, expected_index in (([0.5, 0.5], 1), ([1.0, 0.0], 0)):
        assert (
            LanguageModel(
                ("a", "b"), codewords, np.array([bit_weights] * 2), np.empty(0)
            )
            .decode(margins)
            .argmax()
            == expected_index
        )


def test_identifies_held_out_texts_and_flags_mixed_languages(spark):
    rng = random.Random(5)

    def make_text(language: str, word_count: int) -> str:
        return random_text(rng, word_count, syllables=SYLLABLES[language])

    training_rows = [
        (None, make_text(language, 60), language) for language in [*SYLLABLES] * 25
    ]
    training_rows += [
        (1, None, "zz"),
        (2, "123", "zz"),
        (3, make_text("aa", 9), None),
        training_rows[0],
    ]
    model = fit_language_model(make_documents_df(spark, training_rows, ", lang string"))
    assert model.languages == ("aa", "bb", "cc")

    cases = [
        (make_text(language, rng.randint(6, 40)).upper(), language)
        for language in [*SYLLABLES] * 40
    ]
    cases.append((f"{make_text('aa', 2_000)} {make_text('bb', 100_000)}", "bb"))
    mixed_texts = [
        f"{make_text('aa', aa_count)} {make_text('bb', 200 - aa_count)}"
        for aa_count in range(60, 160, 4)
    ]
    rows = list(
        enumerate([*(text for text, _ in cases), None, "", "12 + 3 🚚", *mixed_texts])
    )
    actual = collect_and_check_passthrough(
        identify_languages(make_documents_df(spark, rows), model),
        "doc_id",
        "lang_pred",
        "score",
        "ambiguous",
    )
    assert [row[1] for row in actual[: len(cases)]] == [
        language for _, language in cases
    ]
    assert (
        np.mean(
            [
                0.5 < score <= 1 and not ambiguous
                for _, _, score, ambiguous in actual[: len(cases)]
            ]
        )
        > 0.95
    )
    assert [row[1:] for row in actual[len(cases) : -len(mixed_texts)]] == [
        ("und", 0.0, True)
    ] * 3
    assert any(ambiguous for *_, ambiguous in actual[-len(mixed_texts) :])
    assert (
        collect_and_check_passthrough(
            identify_languages(make_documents_df(spark, []), model), "score"
        )
        == []
    )


@pytest.mark.parametrize(
    "training, expected", [([], ("und", 0.0)), ([(1, "words", "aa")], ("aa", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, training, expected):
    model = fit_language_model(make_documents_df(spark, training, ", lang string"))
    result_df = identify_languages(
        make_documents_df(spark, [(1, "other"), (1, "other")]), model
    )
    assert (
        collect_and_check_passthrough(
            result_df, "doc_id", "lang_pred", "score", "runner_up"
        )
        == [(1, *expected, None)] * 2
    )


def test_labelled_sample_is_bounded_and_keeps_rare_labels(spark):
    df = spark.range(5_000).selectExpr("concat('text ', id) AS text", "id < 20 AS rare")
    sample = labelled_sample(df, df.text, df.rare, max_rows=200, max_bytes=10**6)
    assert 80 < len(sample) <= 200 and sum(rare for _, rare, _ in sample) == 20
    assert (
        sum(
            len(text)
            for text, _, _ in labelled_sample(df, df.text, df.rare, 200, max_bytes=600)
        )
        < 700
    )
