from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    make_documents_df,
)
from tidemill.llm.sharding import FeistelPermutation, assign_shards, write_shards


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=3)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert (
        sorted(positions)
        == permutation.backward(positions).tolist()
        == indices.tolist()
    )


def test_permutation_is_uncorrelated_and_depends_on_seed():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )
    large_permutation = FeistelPermutation(10**15)
    assert large_permutation.backward(
        large_permutation.forward([0, 10**15 - 1])
    ).tolist() == [0, 10**15 - 1]
    with pytest.raises(ValueError):
        large_permutation.forward([10**15])


def test_shards_are_assigned_by_row_number_and_written_in_slot_order(spark, tmp_path):
    rows = [
        (n**3 - 999, [*EDGE_CASE_TEXTS, "same", "long " * 20_000][n % 8])
        for n in range(103)
    ]
    sharded_df = assign_shards(make_documents_df(spark, rows[::-1]), shards=4, seed=5)
    slots, shards = np.divmod(
        FeistelPermutation(len(rows), seed=5).forward(np.arange(len(rows))), 4
    )
    expected = [(*row, shard, slot) for row, shard, slot in zip(rows, shards, slots)]
    assert (
        collect_and_check_passthrough(sharded_df, "doc_id", "text", "shard", "slot")
        == expected
    )

    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_block=10)
    files = sorted((tmp_path / "shards").glob("shard=*/block=*/*.parquet"))
    written_rows = [
        (row["doc_id"], row["text"])
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert len(files) == 12 and written_rows == [
        row[:2] for row in sorted(expected, key=lambda row: row[2:])
    ]


def test_duplicate_rows_and_null_ids_get_distinct_positions(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, None), (None, None)]
    forward_df, reversed_df = (
        assign_shards(make_documents_df(spark, input_rows), shards=16)
        for input_rows in (rows, rows[::-1])
    )
    actual = collect_and_check_passthrough(
        forward_df, "shard", "slot", "doc_id", "text"
    )
    assert [row[:2] for row in actual] == [(shard, 0) for shard in range(5)]
    assert actual == collect_and_check_passthrough(
        reversed_df, "shard", "slot", "doc_id", "text"
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_and_check_passthrough(
            assign_shards(make_documents_df(spark, []), shards=2), "shard"
        )
        == []
    )
