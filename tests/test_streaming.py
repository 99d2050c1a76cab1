"""Tests for the streaming jobs, including restarts from a checkpoint and replayed micro-batches."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.support import time_at, collect_sorted_rows, sample, table
from tidemill.sources.datasets import get_schema
from tidemill.streaming.changes import ChangeFeedMerger


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that appends rows to a source table and runs a job from its checkpoint until caught up."""

    def append_and_run(name: str, rows: list[dict], start_query):
        table(spark, name, rows).write.parquet(str(tmp_path / "feed"), mode="append")
        query = start_query(
            spark.readStream.schema(get_schema(name)).parquet(str(tmp_path / "feed")),
            str(tmp_path / "progress"),
        )
        query.awaitTermination()
        return query

    return append_and_run


def test_stale_changes_do_not_overwrite_rows_or_undo_deletes(spark, store, feed):
    target = store.table("bookings")
    target.replace(
        table(spark, "etl_source", [dict(id=n, note="stored") for n in (1, 2, 3)])
    )

    def make_changes(*entries) -> list[dict]:
        return [
            dict(change_seq=sequence, op=op, id=key, note=str(sequence))
            for sequence, op, key in entries
        ]

    newer = make_changes(
        (10, "update", 1),
        (11, "delete", 2),
        (12, "delete", 4),
        (13, "delete", 5),
        (14, "merge", 3),
    )
    older = make_changes(
        (1, "delete", 1), (2, "update", 2), (3, "insert", 4), (20, "insert", 5)
    )
    for batch, num_buckets in ((newer, 4), (older, 2), (newer, 2), (older, 2)):
        feed(
            "source_changes",
            batch,
            ChangeFeedMerger(target, ["id"], num_buckets).follow,
        )
    expected = [(1, "10", 10), (3, "stored", None), (5, "20", 20)]
    assert (
        collect_sorted_rows(target.read(), "id", "note", "last_change_seq") == expected
    )


def test_single_change_is_visible_immediately_and_rewrites_only_its_bucket(
    spark, store
):
    target = store.table("numbers")
    original_df = target.replace(
        spark.range(100_000).withColumn("note", F.lit("stored"))
    )
    merger = ChangeFeedMerger(target, ["id"], buckets=8, versions_kept=1)
    file_sets = []
    for sequence in (1, 2, 3):
        change = dict(change_seq=sequence, op="update", id=7, note=str(sequence))
        merger.take(table(spark, "source_changes", [change]))
        assert collect_sorted_rows(target.read().filter("id = 7"), "note") == [
            (str(sequence),)
        ]
        file_sets.append(
            set(
                collect_sorted_rows(
                    target.read().select("_metadata.file_path").distinct()
                )
            )
        )
    assert [len(after - before) for before, after in zip(file_sets, file_sets[1:])] == [
        1,
        1,
    ] and len(file_sets[-1]) == 8
    assert original_df.count() == target.count() == 100_000
    assert len(os.listdir(f"{store.location}/numbers.versions")) == 3
