"""Deterministic shuffling of a corpus into shards with equal row counts.

Rows are numbered in id order, and a keyed Feistel permutation maps each row number to a position. Positions are
assigned to shards round-robin, so shard and slot can be computed from the row number and vice versa. A training run can
therefore resume, or audit the data it consumed, without an index.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.hashing import mix64
from tidemill.llm.rows import KeyedRows, number_rows

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of ``range(size)`` using a Feistel network with cycle walking.

    The network permutes the smallest enclosing domain with an even bit width. Values outside ``range(size)`` are
    re-encrypted until they are back in range, which takes fewer than four iterations on average.
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, self._encrypt)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers. A position is ``slot * shards + shard``."""
        return self._walk(positions, self._decrypt)

    @property
    def _half(self) -> int:
        return 1 << (max(self.size - 1, 1).bit_length() + 1) // 2

    def _scrambled(self, half_block: np.ndarray, round_index: int) -> np.ndarray:
        return mix64(mix64(half_block, self.seed), round_index) % self._half

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._half)
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ self._scrambled(right, round_index)
        return left * self._half + right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._half)
        for round_index in reversed(range(_FEISTEL_ROUNDS)):
            left, right = right ^ self._scrambled(left, round_index), left
        return left * self._half + right

    def _walk(
        self, values: np.ndarray, network: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only the numbers below {self.size} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = network(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Add a 0-based ``shard`` and a consecutive 0-based ``slot`` within it. Shard sizes differ by at most one row.

    The result depends on the ids, ``shards`` and ``seed``, not on storage layout or partitioning. Every row gets its
    own slot, including duplicates and rows with a null id or no text. Text length is ignored. Empty input returns no
    rows, and existing columns with the same names are overwritten.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_rows = KeyedRows(df, id_column)
    permutation = FeistelPermutation(keyed_rows.count, seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    positions_df = number_rows(keyed_rows.select(), ["key"], "number").select(
        "key", permute("number").alias("position")
    )
    assignments_df = positions_df.selectExpr(
        "key", f"int(position % {shards}) AS shard", f"position DIV {shards} AS slot"
    )
    return keyed_rows.attach(assignments_df)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_block: int = 100_000
) -> None:
    """Write :func:`assign_shards` output to a new directory, one Parquet file per ``shard=<n>/block=<m>`` partition.

    Block ``m`` holds the slots starting at ``m * rows_per_block``, in order. This lets multiple tasks write one shard,
    and reading its blocks in numeric order yields the shuffled order. An existing ``block`` column is overwritten.
    """
    blocks_df = sharded_df.withColumn(
        "block", F.expr(f"slot DIV {rows_per_block}")
    ).repartition("shard", "block")
    blocks_df.sortWithinPartitions("shard", "block", "slot").write.partitionBy(
        "shard", "block"
    ).parquet(path)
