"""Language identification with error-correcting output codes (ECOC).

Each language has a codeword, and each bit is predicted by a logistic classifier on hashed character n-grams. Codewords
have a large Hamming distance, so predictions tolerate errors in some classifiers. Decoding is loss-weighted (Escalera,
Pujol and Radeva, 2008): for each language, a bit is weighted by its classifier's accuracy on that language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import ColumnBatch, append_columns, find_run_starts
from tidemill.llm.letters import normalize_characters
from tidemill.llm.training import labelled_sample, sigmoid

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_NUM_FEATURES = 1 << 16
_GOLDEN_RATIO_32 = 0x9E3779B1
_MAX_EXHAUSTIVE_CODE_CLASSES = 6
_LEAST_UPDATES = 20_000
_LEAST_EPOCHS = 3
_LEARNING_RATE = 2.0
_EXCERPT_LENGTHS = (16, 160)

SparseFeatures = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """ECOC classifier. ``codes`` holds a -1/+1 codeword per language, and ``trust`` the decoding weight of each bit."""

    languages: tuple[str, ...]
    codes: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each language's probability, based on the weighted logistic loss of ``margins`` for its codeword."""
        losses = np.logaddexp(0, -margins) @ (self.trust * (self.codes > 0)).T
        losses += np.logaddexp(0, margins) @ (self.trust * (self.codes < 0)).T
        # Two codewords differ in about half their bits, so their log odds are twice the difference in loss.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def build_codewords(num_classes: int) -> np.ndarray:
    """Build one codeword per class, using an exhaustive code for few classes or Hadamard matrix rows for many."""
    class_ids = np.arange(num_classes)[:, None]
    if num_classes <= _MAX_EXHAUSTIVE_CODE_CLASSES:
        bits = np.arange(1, 1 << max(num_classes - 1, 0)) >> class_ids & 1
    else:
        bits = (
            np.bitwise_count(
                np.arange(1, 1 << (num_classes - 1).bit_length()) & class_ids
            )
            & 1
        )
    return np.where(bits, 1.0, -1.0)


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    sample_rows: int = 6_000,
    sample_bytes: int = 16 << 20,
) -> LanguageModel:
    """Train on a language-balanced sample of at most ``sample_rows`` full texts and about ``sample_bytes`` bytes.

    Rows with a null language or no letters are ignored, and duplicate rows count once. Each text is augmented with a
    short random excerpt so that the model generalises to short texts.
    """
    language = F.col(language_column).cast("string")
    sample = labelled_sample(
        docs, F.col(text_column), language, sample_rows, sample_bytes
    )
    languages = sorted({label for _, label, _ in sample}) or [UNDETERMINED]
    codes = build_codewords(len(languages))
    rng = np.random.default_rng(0)
    weights = np.zeros((_NUM_FEATURES, codes.shape[1]), np.float32)
    if len(languages) == 1:
        return LanguageModel(tuple(languages), codes, codes, weights)

    examples = []
    for text, _, _ in sample:
        length = rng.integers(*_EXCERPT_LENGTHS)
        start = rng.integers(max(len(text) - length, 0) + 1)
        examples += _extract_features([text, text[start : start + length]])
    class_ids = np.repeat([languages.index(label) for _, label, _ in sample], 2)
    target_bits = codes[class_ids] > 0
    epochs = max(_LEAST_EPOCHS, _LEAST_UPDATES // len(examples))
    for epoch in range(epochs):
        for i in rng.permutation(len(examples)):
            indices, values = examples[i]
            active_weights = weights.take(indices, axis=0)
            scaled_errors = (target_bits[i] - sigmoid(values @ active_weights)) * (
                _LEARNING_RATE * (1 - epoch / epochs)
            )
            weights[indices] = active_weights + np.outer(values, scaled_errors)

    is_correct = (_compute_margins(examples, weights) > 0) == target_bits
    correct_counts = np.array(
        [
            is_correct[class_ids == class_id].sum(axis=0) + 1
            for class_id in range(len(languages))
        ]
    )
    return LanguageModel(
        tuple(languages),
        codes,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
        weights,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_score_gap: float = 0.5,
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score``, the ``runner_up`` and an ``ambiguous`` flag.

    A prediction is ambiguous if the top two probabilities differ by less than ``min_score_gap``. Ties are broken by
    language name. Null texts and texts without letters get ``und`` with score 0 and are flagged as ambiguous, as is
    every text if the model had no training data. Long texts are not truncated, and duplicate rows get identical
    results. Empty input gives empty output, and the added columns overwrite existing columns of the same name.
    """
    labels = np.array([*model.languages, None], object)

    def predict(batch: pa.Array) -> ColumnBatch:
        texts = batch.to_pylist()
        probabilities = np.pad(
            model.decode(
                _compute_margins(list(_extract_features(texts)), model.weights)
            ),
            ((0, 0), (0, 1)),
        )
        top_indices = np.argsort(-probabilities, axis=1, kind="stable")[:, :2]
        top_score, runner_up_score = np.take_along_axis(
            probabilities, top_indices, axis=1
        ).T
        is_classifiable = np.array(
            [any(map(str.isalpha, text or "")) for text in texts]
        ) & (model.languages != (UNDETERMINED,))
        return {
            "lang_pred": np.where(
                is_classifiable, labels[top_indices[:, 0]], UNDETERMINED
            ),
            "score": top_score * is_classifiable,
            "runner_up": np.where(is_classifiable, labels[top_indices[:, 1]], None),
            "ambiguous": ~is_classifiable
            | (top_score - runner_up_score < min_score_gap),
        }

    schema = "lang_pred string, score double, runner_up string, ambiguous boolean"
    return append_columns(docs, F.make_valid_utf8(F.col(text_column)), predict, schema)


def _extract_features(texts: Sequence[str | None]) -> Iterator[SparseFeatures]:
    """Yield each text's hashed n-gram features as (indices, values).

    Values are square roots of relative frequencies, which dampens repetition and normalises for text length.
    """
    code_points, offsets = normalize_characters(texts, "LM")
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    indices_by_length = []
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[shift:] + 1) * _GOLDEN_RATIO_32
        hashes ^= hashes >> 15
        indices_by_length.append((hashes * _GOLDEN_RATIO_32 >> 16).astype(np.uint16))
    for start, stop in pairwise(offsets):
        indices = np.concatenate(
            [
                ngram_indices[start : max(stop + 1 - shift, start)]
                for shift, ngram_indices in enumerate(indices_by_length)
            ]
        )
        indices.sort(kind="stable")
        run_starts = find_run_starts(indices)
        yield indices[run_starts], np.sqrt(
            np.diff(run_starts, append=len(indices)) / len(indices), dtype=np.float32
        )


def _compute_margins(
    examples: Sequence[SparseFeatures], weights: np.ndarray
) -> np.ndarray:
    return np.array(
        [values @ weights.take(indices, axis=0) for indices, values in examples],
        np.float64,
    )
