"""Exact inference for a linear-chain conditional random field (CRF) with binary tags.

A tag sequence's score is the sum of the emissions of tokens tagged 1, plus a coupling for each adjacent pair tagged 1.
Any 2x2 transition matrix reduces to this form. Multiple texts are batched as one chain with zero coupling between them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tidemill.llm.batches import find_run_starts

# Log-odds beyond this limit saturate the probability in double precision, and products of the odds would overflow.
_MAX_SCORE = 60.0
_TOKENS_PER_CHUNK = 1 << 15


class Posterior(NamedTuple):
    """The marginals ``P(y[t] = 1)``, pairwise marginals ``P(y[t - 1] = y[t] = 1)`` and log partition function."""

    marginals: np.ndarray
    pair_marginals: np.ndarray
    log_partition: float


def forward_backward(emissions: np.ndarray, couplings: np.ndarray) -> Posterior:
    """Compute the posterior of a chain where ``couplings[t]`` is the pairwise score of tokens ``t - 1`` and ``t``."""
    # The chain factorizes wherever the coupling is zero, so split long chains there into chunks that fit in CPU cache.
    boundaries = np.flatnonzero(couplings == 0)
    split_points = boundaries[find_run_starts(boundaries // _TOKENS_PER_CHUNK)]
    marginals, pair_marginals, log_partitions = zip(
        *map(
            _compute_posterior,
            np.split(emissions, split_points),
            np.split(couplings, split_points),
        )
    )
    return Posterior(
        np.concatenate(marginals), np.concatenate(pair_marginals), sum(log_partitions)
    )


def _compute_posterior(emissions: np.ndarray, couplings: np.ndarray) -> Posterior:
    emission_odds, coupling_factors = (
        np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
        for scores in (emissions, couplings)
    )
    ones = np.ones(len(emission_odds))
    forward = _propagate_messages(emission_odds * coupling_factors, emission_odds, ones)
    backward = _propagate_messages(
        (emission_odds * np.roll(coupling_factors, -1))[::-1], emission_odds[::-1], ones
    )[::-1]
    posterior_odds = forward * backward / emission_odds
    marginals = posterior_odds / (1 + posterior_odds)
    prev_tag_odds = coupling_factors * np.append(0, forward)[:-1]
    return Posterior(
        marginals,
        marginals * prev_tag_odds / (1 + prev_tag_odds),
        np.log1p(forward).sum(),
    )


def _propagate_messages(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the chain's messages as odds, from the recurrence ``x = (a[t] * x + b[t]) / (c[t] * x + 1)``.

    The recurrence starts at ``x = 0``. Two steps compose into one of the same form, so it is evaluated as a parallel
    prefix scan that recursively halves the chain.
    """
    messages = b.copy()
    if len(messages) > 1:
        (a1, b1, c1), (a2, b2, c2) = (
            [coeffs[half] for coeffs in (a, b, c)]
            for half in (np.s_[:-1:2], np.s_[1::2])
        )
        scale = 1 / (c2 * b1 + 1)
        messages[1::2] = _propagate_messages(
            (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
        )
        prev_messages = messages[1:-1:2]
        messages[2::2] = (a[2::2] * prev_messages + b[2::2]) / (
            c[2::2] * prev_messages + 1
        )
    return messages
