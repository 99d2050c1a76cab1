"""Test helpers and small inputs for the corpus operators. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.frames import create_summary_df

# Names that collide with the operators' internal and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "key group size score kept component_id shard copies ids removed replaced payload vector rank a.b".split()
EDGE_CASE_TEXTS = (None, "", " \t\n ", "12 345", "雾🚚", "\x00")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text, ...) rows and add the conflicting columns."""
    return with_conflicting_columns(
        create_summary_df(spark, rows, f"doc_id long, text string{extra_schema}")
    )


def make_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_conflicting_columns(
        create_summary_df(
            spark, rows, "vec_id long, embedding array<double>, label int"
        )
    )


def collect_and_check_passthrough(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as sorted tuples, nulls last, and assert that all other conflicting columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    assert all(
        row[name] == "own"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in columns
    )
    projected_rows = [tuple(row[name] for name in columns) for row in rows]
    return sorted(
        projected_rows,
        key=lambda row: (row[0] is None, row[0] or 0, repr(row[1:])[:200]),
    )


def random_words(
    chance: random.Random,
    count: int,
    syllables: Sequence[str] = ("ta", "ri", "mo", "ne", "su", "ka"),
) -> list:
    return [
        "".join(chance.choices(syllables, k=chance.randint(1, 4))) for _ in range(count)
    ]


def random_text(chance: random.Random, count: int, **kwargs) -> str:
    return " ".join(random_words(chance, count, **kwargs))
