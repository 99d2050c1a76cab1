"""Bounded sampling and L-BFGS optimization for training the classifiers."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key_column: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key_column``, filtering first to minimize shuffled data."""
    bucket = F.pmod(F.xxhash64(key_column), F.lit(max(df.count(), 1)))
    return df.filter(bucket < max_rows).orderBy(bucket, key_column).limit(max_rows)


def labelled_sample(
    df: DataFrame, text: Column, label: Column, max_rows: int, max_bytes: int
) -> list[tuple]:
    """Collect a stratified sample of distinct, untruncated texts as (text, label, label's sampling fraction) tuples.

    ``max_rows`` (a hard limit) and ``max_bytes`` (met on average) are split equally between labels. Sampling uses a
    hash of the text, so it is independent of the table layout. Rows with a null label or no letters are excluded.
    """
    valid_df = df.select(F.make_valid_utf8(text).alias("text"), label.alias("label"))
    valid_df = valid_df.filter(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    label_stats = (
        valid_df.groupBy("label")
        .agg(F.count("*"), F.sum(F.octet_length("text")))
        .head(max_rows + 1)
    )
    if len(label_stats) > max_rows:
        raise ValueError(f"a sample of {max_rows} rows cannot hold all the labels")
    if not label_stats:
        return []
    fractions = {
        name: min(1.0, min(max_rows / count, max_bytes / size) / len(label_stats))
        for name, count, size in label_stats
    }
    fraction = F.create_map(
        *[F.lit(value) for pair in fractions.items() for value in pair]
    )[F.col("label")]
    scaled_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / (1 << 53) / fraction
    sample_df = (
        valid_df.filter(scaled_hash < 1)
        .distinct()
        .orderBy(scaled_hash, "label")
        .limit(max_rows)
    )
    return [(row.text, row.label, fractions[row.label]) for row in sample_df.collect()]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize a convex function by L-BFGS with backtracking. ``objective`` returns its value and gradient."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=5)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        for _ in range(30):
            new_value, new_gradient = objective(params + direction)
            if new_value <= value + 1e-4 * (gradient @ direction):
                break
            direction /= 2
        if not value - new_value > 1e-6 * max(abs(value), 1):
            break
        history.append((direction, new_gradient - gradient))
        params = params + direction
        value = new_value
        gradient = new_gradient
    return params
