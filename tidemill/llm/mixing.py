"""Resample whole documents to match target source weights, using pivotal dependent rounding.

A source whose target is 1.4 times its size needs 1.4 copies of each document. Independent Bernoulli sampling would miss
the target because of its variance. Instead, documents with fractional copy counts are rounded in pairs: mass (in words)
moves randomly from one to the other, preserving the sum and each expected value, until one has an integer count. The
other is paired again. Each node of a reduction tree leaves at most one fractional document, and only the one left at
the root is rounded by an independent random draw.

That final draw is the only source of error, and a long document would tend to stay fractional until then. Each node
therefore rounds its heavy documents first, each against all lighter ones together, so the last one is usually short.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import ColumnBatch, map_groups
from tidemill.llm.hashing import uniform
from tidemill.llm.rows import KeyedRows
from tidemill.operators.frames import null_safe_join, union_all
from tidemill.scratch import IntermediateResults, materialize, unique_name

FAN_IN = 8192

# A document is heavy if it exceeds this fraction of its node's total size, so a node has fewer than 200 of them.
_HEAVY_SHARE = 0.005
_ROUNDING_TOLERANCE = 1e-9


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and its ``copies`` in the mix.

    ``weights`` has the columns ``source`` and ``weight``. A fraction ``share`` of the total size is allocated to the
    sources by weight. Each target is capped at ``max_repeats`` times the source's size, and the excess is redistributed
    to the other sources. ``size`` defaults to the word count of ``text``. A source's sampled size differs from its
    target by less than one of its documents, usually a short one. The result is deterministic for a given seed,
    regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and duplicate weight rows
    are summed. Documents with null or empty text have size 0 and no copies. Long documents are never split. Duplicate
    rows and rows with null ids are each rounded separately. Empty input returns no rows, and the added columns
    overwrite existing columns of the same name.
    """
    if fan_in < 2:
        raise ValueError("a node of the tree needs at least two inputs")
    keyed = KeyedRows(docs, id_column)
    size = (
        word_count(F.col("text"))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    with IntermediateResults(docs.sparkSession) as intermediates:
        sizes_df = intermediates.store(
            keyed.select(source=F.col(source_column), size=size)
        )
        sources_df = intermediates.store(
            _compute_target_sizes(
                intermediates.store(_aggregate_sources(sizes_df, weights)),
                share,
                max_repeats,
            )
        )
        rates_df = null_safe_join(sizes_df, sources_df, ["source"])
        fractions_df = rates_df.selectExpr(
            "key",
            "size",
            "tree",
            "documents AS entrants",
            "rate - floor(rate) AS chance",
        )
        rounded_df = union_all(
            _rounding_levels(
                fractions_df.filter("size > 0 AND chance > 0"),
                fan_in,
                seed,
                intermediates,
            )
        )
        rounded_up_df = rounded_df.filter("chance = 1").select(
            "key", F.lit(1).alias("extra")
        )
        copies = F.expr(
            "int(if(size > 0, floor(rate), 0) + coalesce(extra, 0)) AS copies"
        )
        copies_df = rates_df.join(rounded_up_df, "key", "left").select(
            "key", "size", "source_size", "target", copies
        )
        return keyed.attach(materialize(copies_df))


def repeat_rows(df: DataFrame, copies_column: str = "copies") -> DataFrame:
    """Repeat each row ``copies_column`` times, dropping rows where the count is null or zero."""
    temp_column = unique_name("copy")
    return df.withColumn(
        temp_column, F.explode(F.array_repeat(F.lit(0), F.col(copies_column)))
    ).drop(temp_column)


def _aggregate_sources(sizes_df: DataFrame, weights: DataFrame) -> DataFrame:
    """Aggregate sizes and weights to one row per source. A source's minimum key identifies its reduction tree."""
    aggregates = (
        F.sum("size").alias("source_size"),
        F.count("*").alias("documents"),
        F.min("key").alias("tree"),
    )
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    source_weights = valid_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return null_safe_join(
        sizes_df.groupBy("source").agg(*aggregates), source_weights, ["source"], "left"
    ).fillna({"weight": 0.0})


def _compute_target_sizes(
    sources_df: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute targets by water-filling: increase the size per unit of weight until no more sources reach their cap."""
    cap = F.col("source_size") * max_repeats
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        # Decimal sums are order-independent, so reruns give bit-identical results.
        sum_columns = (
            F.col("source_size"),
            F.when(is_capped, cap),
            F.when(~is_capped, weight.cast("decimal(38, 18)")),
        )
        total_size, capped_size, uncapped_weight = sources_df.agg(
            *map(F.sum, sum_columns)
        ).first()
        next_scale = (
            (share * total_size - (capped_size or 0)) / float(uncapped_weight)
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            target = F.least(cap.cast("double"), weight * scale)
            return sources_df.withColumns(
                {
                    "target": target,
                    "rate": F.zeroifnull(F.try_divide(target, "source_size")),
                }
            )
        scale = next_scale


def _rounding_levels(
    pending_df: DataFrame, fan_in: int, seed: int, intermediates: IntermediateResults
) -> Iterator[DataFrame]:
    """Yield the results of each level of the per-source reduction trees, bottom-up. A node has about ``fan_in`` rows."""
    level = 0
    while not level or not pending_df.isEmpty():
        row_hash = F.xxhash64("key", F.lit(seed), F.lit(level))
        num_nodes = F.ceil(F.col("entrants") / fan_in)
        assigned_df = pending_df.withColumns(
            {
                "draw": row_hash,
                "node": F.pmod(row_hash, num_nodes),
                "entrants": num_nodes,
            }
        )
        schema = "key long, size long, tree long, entrants long, chance double"
        level_df = intermediates.store(
            map_groups(
                assigned_df,
                ["tree", "node"],
                partial(_round_tree_node, seed),
                schema,
                "draw",
                "key",
            )
        )
        yield level_df
        pending_df = level_df.filter("chance > 0 AND chance < 1")
        level = level + 1


def _round_tree_node(seed: int, node: pa.RecordBatch) -> ColumnBatch:
    hashes = node["draw"].to_numpy()
    sizes = node["size"].to_numpy()
    random_values = uniform(hashes, seed)
    probs = pivotal_round(
        round_heavy_documents(node["chance"].to_numpy(), sizes, uniform(~hashes, seed)),
        sizes,
        random_values[1:],
    )
    if node["entrants"][0].as_py() == 1:
        probs = (random_values[0] < probs).astype(float)
    return {name: node[name] for name in ("key", "size", "tree", "entrants")} | {
        "chance": probs
    }


def round_heavy_documents(
    probs: np.ndarray, sizes: np.ndarray, random_values: np.ndarray
) -> np.ndarray:
    """Round each heavy document, largest first, spreading the opposite adjustment across all lighter documents.

    Like :func:`pivotal_round`, this preserves ``probs @ sizes`` and each expected value. A document stays fractional
    if the lighter documents cannot absorb the full adjustment.
    """
    probs = probs.copy()
    size_order = np.argsort(-sizes, kind="stable")
    for rank, heavy_idx in enumerate(
        size_order[: np.count_nonzero(sizes > _HEAVY_SHARE * sizes.sum())]
    ):
        variances = probs * (1 - probs)
        lighter_idx = size_order[rank + 1 :]
        fractional_idx = lighter_idx[variances[lighter_idx] > _ROUNDING_TOLERANCE]
        if not len(fractional_idx):
            break
        prob_per_word = (
            variances[fractional_idx]
            / (variances[fractional_idx] * sizes[fractional_idx]).sum()
        )
        max_increase = min(
            (1 - probs[heavy_idx]) * sizes[heavy_idx],
            (probs[fractional_idx] / prob_per_word).min(),
        )
        max_decrease = min(
            probs[heavy_idx] * sizes[heavy_idx],
            ((1 - probs[fractional_idx]) / prob_per_word).min(),
        )
        delta = (
            max_increase
            if random_values[heavy_idx] * (max_increase + max_decrease) < max_decrease
            else -max_decrease
        )
        probs[heavy_idx] += delta / sizes[heavy_idx]
        probs[fractional_idx] -= delta * prob_per_word
    return probs.clip(0, 1)


def pivotal_round(
    probs: np.ndarray, sizes: np.ndarray, random_values: np.ndarray
) -> np.ndarray:
    """Round all but at most one of ``probs`` to 0 or 1, preserving ``probs @ sizes`` and each expected value.

    Each pairwise step consumes one of the uniform ``random_values`` and rounds one document.
    """
    mass = probs * sizes
    pending = np.arange(len(mass))
    while (
        len(pending := pending[(mass[pending] > 0) & (mass[pending] < sizes[pending])])
        > 1
    ):
        first, second = pending[:-1:2], pending[1::2]
        draws = random_values[: len(first)]
        random_values = random_values[len(first) :]
        pair_mass = mass[first] + mass[second]
        lower = np.maximum(pair_mass - sizes[second], 0)
        upper = np.minimum(pair_mass, sizes[first])
        first_receives = draws * (upper - lower) < mass[first] - lower
        receiver = np.where(first_receives, first, second)
        donor = np.where(first_receives, second, first)
        mass[receiver] = np.minimum(pair_mass, sizes[receiver])
        mass[donor] = np.minimum(pair_mass - mass[receiver], sizes[donor])
    return mass / sizes
