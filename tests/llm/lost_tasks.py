"""Runs plans twice: undisturbed, and with tasks that die part-way through their first attempt at storing a step."""

from __future__ import annotations

import sys
from functools import partial
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

from tests.support import collect_sorted_rows
from tidemill import scratch
from tidemill.llm import plans
from tidemill.session import create_session, run_concurrently

PLANS = [
    plans.near_duplicates,
    plans.repeated_passages,
    plans.embedding_duplicates,
    plans.source_mix,
    plans.shuffled_shards,
]


def main(data_dir: str) -> None:
    spark = create_session(
        "local[8, 2]", {"spark.log.level": "OFF", "spark.sql.shuffle.partitions": "2"}
    )
    store_reliably = scratch.store_in
    repeats = spark.sparkContext.accumulator(0)

    def die_once(batches):
        attempt = TaskContext.get().attemptNumber()
        repeats.add(attempt)
        for batch in batches:
            if not attempt:
                yield batch.slice(0, len(batch) // 2)
                raise RuntimeError("this attempt was made to fail")
            yield batch

    def store_unreliably(
        folder: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        return store_reliably(
            folder, rows.mapInArrow(die_once, rows.schema), partition_by
        )

    def result_of(plan) -> list[tuple]:
        return collect_sorted_rows(plan(spark, data_dir))

    runs = [partial(result_of, plan) for plan in PLANS]
    expected = run_concurrently(spark, runs)
    scratch.store_in = store_unreliably
    for plan, undisturbed, disturbed in zip(
        PLANS, expected, run_concurrently(spark, runs)
    ):
        assert undisturbed and disturbed == undisturbed, plan.__name__
    assert repeats.value >= len(PLANS)
    print(f"{repeats.value} tasks were repeated")


if __name__ == "__main__":
    main(sys.argv[1])
