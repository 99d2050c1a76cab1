"""Document toxicity scoring and toxic span detection with a linear-chain CRF.

The CRF tags each word using hashes of the word and its prefixes, so it generalizes to inflected forms. It is trained on
word-level labels. When only document labels are available, word labels are derived by weak supervision: a word is
tagged if it or one of its prefixes is significantly overrepresented in toxic documents. Word marginals are aggregated
into a document score, which is calibrated on the document labels. Runs of likely toxic words form the toxic spans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, compress, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import ColumnBatch, append_columns, to_list_array
from tidemill.llm.crf import forward_backward
from tidemill.llm.hashing import SpanHasher, ngram_hashes, mix64
from tidemill.llm.letters import normalize_characters
from tidemill.llm.training import labelled_sample, minimize, sigmoid

_SHORTEST_BEGINNING, _LONGEST_BEGINNING = 3, 8
_WORDS_PER_BATCH = 1 << 14
# Cue thresholds: minimum frequency in toxic texts, minimum lift over clean texts, and minimum log-likelihood ratio in
# nats for each pass (first over all toxic texts, then over those that have no cue yet).
_LEAST_SIGHTINGS = 3
_LEAST_LIFT = 25.0
_LEAST_EVIDENCE = (20.0, 10.0)
_FIELD_PENALTY, _SCORE_PENALTY = 0.1, 0.05
_TRAINING_STEPS = 40
_NEGLIGIBLE_WEIGHT = 1e-3


class TokenizedTexts:
    """A batch of texts tokenized into alphanumeric words and flattened into one sequence.

    Word ``i`` spans characters ``starts[i]:stops[i]`` of text ``owners[i]`` and has the hashed features
    ``features[spellings[i]]``.
    """

    def __init__(self, texts: Sequence[str | None]) -> None:
        code_points, offsets = normalize_characters(texts, "LMN")
        starts, stops = (
            (np.flatnonzero(np.diff(code_points != 0)) + 1).reshape(-1, 2).T.copy()
        )
        self.bounds = np.searchsorted(starts, offsets)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.follows = np.diff(self.owners, prepend=-1) == 0
        self.starts, self.stops = (
            starts - offsets[self.owners] - 1,
            stops - offsets[self.owners] - 1,
        )
        self.spellings, self.hashes = pd.factorize(
            _hash_words(code_points, starts, stops)
        )
        representatives = np.empty(len(self.hashes), np.int64)
        representatives[self.spellings] = np.arange(len(starts))
        # Words shorter than the prefix length are padded with their trailing 0 separator.
        chars = (
            code_points[np.minimum(starts[representatives] + i, stops[representatives])]
            for i in range(_LONGEST_BEGINNING)
        )
        prefix_hashes = list(accumulate(chars, lambda acc, char: mix64(acc) ^ char))[
            _SHORTEST_BEGINNING - 1 :
        ]
        self.features = np.column_stack([self.hashes, *prefix_hashes]).view(np.int64)

    def numbered_features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature hashes and ``features`` encoded as indices into them."""
        indices, unique_features = pd.factorize(self.features.ravel())
        return unique_features, indices.reshape(self.features.shape)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.bounds) - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """CRF feature hashes (``slots``), their weights, the bias, transition weight (``coupling``) and calibration."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float
    calibration: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "toxic",
    sample_rows: int = 6_000,
    sample_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Fit on at most ``sample_rows`` full texts and about ``sample_bytes``, class-balanced where possible.

    Labels are 0/1 or booleans. Rows with a null label or no letters are ignored. Exact and near duplicates are counted
    once; otherwise every word of a heavily duplicated toxic text would look like a cue. Without toxic examples, the
    model classifies nothing as toxic.
    """
    sample = labelled_sample(
        docs,
        F.col(text_column),
        F.col(label_column).cast("boolean"),
        sample_rows,
        sample_bytes,
    )
    sample = _drop_near_duplicates(sample)
    words = TokenizedTexts([text for text, _, _ in sample])
    is_toxic = np.array([label for _, label, _ in sample], bool)
    return fit_on_words(
        words,
        _tag_cue_words(words, is_toxic),
        is_toxic,
        np.array([1 / fraction for _, _, fraction in sample]),
    )


def fit_on_words(
    words: TokenizedTexts,
    tags: np.ndarray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
) -> ToxicityModel:
    """Fit the CRF on word-level ``tags``, then calibrate the score on the document labels and ``sample_weights``."""
    feature_hashes, features = words.numbered_features()
    tags = tags.astype(float)
    pair_tags = tags * np.roll(tags, 1) * words.follows

    def infer(params: np.ndarray):
        emissions = (params[2:][features].sum(axis=1) + params[0])[words.spellings]
        return emissions, forward_backward(emissions, params[1] * words.follows)

    def negative_log_likelihood(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions, posterior = infer(params)
        residuals = np.bincount(
            words.spellings, posterior.marginals - tags, len(features)
        )
        feature_gradient = np.bincount(
            features.ravel(),
            np.repeat(residuals, features.shape[1]),
            len(feature_hashes),
        )
        gradient = np.append(
            [
                residuals.sum(),
                posterior.pair_marginals @ words.follows - pair_tags.sum(),
            ],
            feature_gradient,
        )
        loss = posterior.log_partition - emissions @ tags - params[1] * pair_tags.sum()
        deviation = params - prior
        return (
            loss + _FIELD_PENALTY * deviation @ deviation / 2,
            gradient + _FIELD_PENALTY * deviation,
        )

    prior = np.append(-8.0, np.zeros(len(feature_hashes) + 1))
    params = minimize(negative_log_likelihood, prior, _TRAINING_STEPS)
    calibration = _calibrate(
        _calibration_features(words, infer(params)[1].marginals),
        is_toxic,
        sample_weights,
    )
    keep_mask = np.abs(params[2:]) > _NEGLIGIBLE_WEIGHT
    return ToxicityModel(
        feature_hashes[keep_mask],
        params[2:][keep_mask],
        params[0],
        params[1],
        calibration,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``spans``, runs of words with marginals >= 0.5.

    Spans are 0-based (start, stop) character offsets. A toxic passage contributes equally regardless of text length.
    Null, empty and wordless texts score 0 and have no spans. Duplicate rows get identical results. Empty input returns
    no rows, and existing columns with the same names are overwritten.
    """
    weights = pd.Series(model.weights, model.slots)

    def score_batch(texts: pa.Array) -> ColumnBatch:
        words = TokenizedTexts(texts.to_pylist())
        feature_weights = (
            weights.reindex(words.features.ravel(), fill_value=0.0)
            .to_numpy()
            .reshape(words.features.shape)
        )
        emissions = (feature_weights.sum(axis=1) + model.bias)[words.spellings]
        marginals = forward_backward(
            emissions, model.coupling * words.follows
        ).marginals
        scores = sigmoid(
            _calibration_features(words, marginals) @ model.calibration
        ) * (np.diff(words.bounds) > 0)
        return {"score": scores, "spans": _extract_spans(words, marginals >= 0.5)}

    schema = "score double, spans array<struct<start: long, stop: long>>"
    return append_columns(
        docs, F.make_valid_utf8(F.col(text_column)), score_batch, schema
    )


def _hash_words(
    code_points: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _WORDS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WORDS_PER_BATCH)
        base = starts[batch_start]
        hashes[batch] = SpanHasher(code_points[base : stops[batch][-1]])(
            starts[batch] - base, stops[batch] - base
        )
    return hashes


def _drop_near_duplicates(sample: list[tuple]) -> list[tuple]:
    """Drop texts that share most of their bottom-8 word 4-gram hashes with previously kept texts of the same label."""
    deduplicated, seen = [], set()
    for row in sample:
        words = TokenizedTexts([row[0]])
        sketch = {
            (row[1], min_hash)
            for min_hash in np.unique(ngram_hashes(words.hashes[words.spellings], 4))[
                :8
            ].tolist()
        }
        if 2 * len(sketch & seen) <= len(sketch):
            deduplicated.append(row)
            seen |= sketch
    return deduplicated


def _tag_cue_words(words: TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Tag words in toxic texts that have a cue, a feature far more frequent in toxic texts than in clean ones.

    With this many features, some are overrepresented by chance. Weaker cues are therefore mined only from toxic texts
    that have no tagged word yet.
    """
    feature_hashes, features = words.numbered_features()

    def count_features(doc_mask: np.ndarray) -> np.ndarray:
        """Count each feature in the texts selected by ``doc_mask``, counting each distinct word once per text."""
        doc_frequencies = np.zeros(len(features))
        for start, stop in compress(pairwise(words.bounds), doc_mask):
            doc_frequencies[words.spellings[start:stop]] += 1
        return np.bincount(
            features.ravel(),
            np.repeat(doc_frequencies, features.shape[1]),
            len(feature_hashes),
        )

    tags = np.zeros(len(words.owners), bool)
    lengths = np.diff(words.bounds)
    clean_counts = count_features(~is_toxic)
    for min_llr in _LEAST_EVIDENCE:
        untagged_toxic = is_toxic & (words.total(tags) == 0)
        if is_toxic.all() or not untagged_toxic.any():
            break
        toxic_counts = count_features(untagged_toxic)
        candidates = np.flatnonzero(toxic_counts >= _LEAST_SIGHTINGS)
        base_rate = (
            lengths[untagged_toxic].sum() / lengths[untagged_toxic | ~is_toxic].sum()
        )
        n_toxic = toxic_counts[candidates]
        n_clean = clean_counts[candidates]
        llr = n_toxic * np.log(n_toxic / (n_toxic + n_clean) / base_rate)
        llr += n_clean * np.log(
            np.maximum(n_clean, 1) / (n_toxic + n_clean) / (1 - base_rate)
        )
        cues = candidates[
            (n_toxic / base_rate >= _LEAST_LIFT * n_clean / (1 - base_rate))
            & (llr >= min_llr)
        ]
        tags |= (
            np.isin(features, cues).any(axis=1)[words.spellings]
            & is_toxic[words.owners]
        )
    return tags


def _calibration_features(words: TokenizedTexts, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: an intercept, a soft indicator of any toxic word, and the log toxic word count.

    Marginals are squared so that many small probabilities do not add up to a high score.
    """
    soft_count = words.total(marginals**2)
    return np.column_stack(
        [
            np.ones(len(soft_count)),
            np.sqrt(np.minimum(soft_count, 1)),
            np.log1p(soft_count),
        ]
    )


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression.

    With few examples, regularization favors a prior under which one high-confidence toxic word makes a text toxic.
    """
    prior = np.array([-5.0, 6.0, 2.0])
    weights = sample_weights / sample_weights.min(initial=np.inf)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params
        deviation = params - prior
        loss = (
            weights @ (np.logaddexp(0, logits) - is_toxic * logits)
            + _SCORE_PENALTY * deviation @ deviation / 2
        )
        return (
            loss,
            (weights * (sigmoid(logits) - is_toxic)) @ features
            + _SCORE_PENALTY * deviation,
        )

    return minimize(objective, prior, _TRAINING_STEPS)


def _extract_spans(words: TokenizedTexts, is_toxic_word: np.ndarray) -> pa.ListArray:
    continues_span = is_toxic_word & np.roll(is_toxic_word, 1) & words.follows
    first_words = np.flatnonzero(is_toxic_word & ~continues_span)
    last_words = np.flatnonzero(is_toxic_word & ~np.roll(continues_span, -1))
    spans = pa.StructArray.from_arrays(
        [words.starts[first_words], words.stops[last_words]], ["start", "stop"]
    )
    return to_list_array(spans, np.searchsorted(first_words, words.bounds))
