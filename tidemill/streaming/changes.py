"""Merge a change data capture (CDC) feed into a table, handling out-of-order and duplicate changes."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.operators.changes import get_latest_changes
from tidemill.scratch import IntermediateResults, delete_scratch_folder
from tidemill.session import run_concurrently
from tidemill.sources.tables import StagedWrite, Table
from tidemill.streaming.feeds import scheduled

LAST_CHANGE_SEQ_COLUMN = "last_change_seq"


@dataclass
class ChangeFeedMerger:
    """Applies batches of upserts and deletes to a ``target`` table, rewriting only the affected key buckets.

    The first batch partitions the table by a hash of its keys, stored in the :attr:`bucket` column. Choose ``buckets``
    so that each holds about one file's worth of rows. Changing it repartitions the table on the next batch.

    Each row stores its latest change's sequence number in ``last_change_seq``, and :attr:`deleted` holds tombstones
    with the same column. A stale change therefore cannot overwrite a newer one or restore a deleted row, and every step
    is idempotent. Superseded files written by this instance are retained for a few batches for in-flight readers.
    """

    target: Table
    keys: Sequence[str]
    buckets: int = 16
    versions_kept: int = 3
    _folders: dict[tuple[str, int], str] = field(
        default_factory=dict, init=False, repr=False
    )
    _recent: list[set[str]] = field(default_factory=list, init=False, repr=False)

    @property
    def bucket(self) -> str:
        return f"key_bucket_of_{self.buckets}"

    @property
    def deleted(self) -> Table:
        return self.target.namespace.table(f"{self.target.short_name}_deleted")

    def follow(
        self, changes_df: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that merges each micro-batch of changes into the target table."""
        return scheduled(
            changes_df.writeStream.foreachBatch(
                lambda batch_df, _: self.take(batch_df)
            ),
            checkpoint,
            every,
        ).start()

    def take(self, changes_df: DataFrame) -> None:
        """Merge one batch of changes into the target table."""
        keys, target_df = list(self.keys), self.target.read()
        target_df = (
            target_df
            if LAST_CHANGE_SEQ_COLUMN in target_df.columns
            else target_df.withColumn(
                LAST_CHANGE_SEQ_COLUMN, F.lit(None).cast("bigint")
            )
        )
        typed_changes_df = changes_df.withColumns(
            {key: F.col(key).cast(target_df.schema[key].dataType) for key in keys}
        )
        tombstones_df = self._bucketed(
            self.deleted.read_or_empty(target_df.select(*keys, LAST_CHANGE_SEQ_COLUMN))
        )
        target_df = self._bucketed(target_df)
        with IntermediateResults(self.target.spark) as intermediates:
            latest_df = intermediates.store(
                self._bucketed(get_latest_changes(typed_changes_df, keys))
            )
            applied_df = (
                target_df.select(*tombstones_df.columns)
                .filter(F.col(LAST_CHANGE_SEQ_COLUMN).isNotNull())
                .unionByName(tombstones_df)
            )
            applied_df = applied_df.filter(
                F.col(self.bucket).isin(self._buckets_of(latest_df))
            ).alias("known")
            stale_condition = [
                F.col(f"known.{key}") == latest_df[key] for key in keys
            ] + [F.col(LAST_CHANGE_SEQ_COLUMN) >= F.col("change_seq")]
            new_changes_df = intermediates.store(
                latest_df.join(
                    applied_df, stale_condition, "left_anti"
                ).withColumnRenamed("change_seq", LAST_CHANGE_SEQ_COLUMN)
            )
            if not (affected_buckets := self._buckets_of(new_changes_df)):
                return
            is_delete = F.col("op") == "delete"
            merges = [
                (self.target, target_df, ~is_delete),
                (self.deleted, tombstones_df, is_delete),
            ]
            staged_writes = run_concurrently(
                self.target.spark,
                [
                    partial(self._merged, *merge_args, new_changes_df, affected_buckets)
                    for merge_args in merges
                ],
            )
        # Publish the target before the tombstones, so a failure in between causes deletes to be replayed, not lost.
        for table, staged in zip((self.target, self.deleted), staged_writes):
            self._publish(table, staged, affected_buckets)
        self._discard_superseded()

    def _bucketed(self, df: DataFrame) -> DataFrame:
        if self.bucket in df.columns:
            return df
        unbucketed_df = df.drop(
            *[name for name in df.columns if re.fullmatch(r"key_bucket_of_\d+", name)]
        )
        return unbucketed_df.withColumn(
            self.bucket, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        )

    def _buckets_of(self, changes_df: DataFrame) -> list[int]:
        return [
            bucket for (bucket,) in changes_df.select(self.bucket).distinct().collect()
        ]

    def _is_partial(self, table: Table, affected_buckets: list[int]) -> bool:
        return len(affected_buckets) < self.buckets and table.partition_columns() == [
            self.bucket
        ]

    def _merged(
        self,
        table: Table,
        existing_df: DataFrame,
        upsert_condition: Column,
        changes_df: DataFrame,
        affected_buckets: list[int],
    ) -> StagedWrite:
        if self._is_partial(table, affected_buckets):
            existing_df = existing_df.filter(F.col(self.bucket).isin(affected_buckets))
        unchanged_df = existing_df.join(
            changes_df, list(self.keys), "left_anti"
        ).select(*existing_df.columns)
        return table.stage(
            unchanged_df.unionByName(
                changes_df.filter(upsert_condition).select(*existing_df.columns)
            ),
            [self.bucket],
        )

    def _publish(
        self, table: Table, staged: StagedWrite, affected_buckets: list[int]
    ) -> None:
        if self._is_partial(table, affected_buckets):
            table.publish_partitions(staged, affected_buckets)
        else:
            table.publish(staged)
            affected_buckets = list(range(self.buckets))
        self._folders |= {
            (table.name, bucket): staged.folder for bucket in affected_buckets
        }

    def _discard_superseded(self) -> None:
        self._recent.append(set(self._folders.values()))
        if len(self._recent) > max(self.versions_kept, 1):
            for folder in self._recent.pop(0).difference(*self._recent):
                delete_scratch_folder(self.target.spark, folder)
