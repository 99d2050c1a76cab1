"""Pipeline that turns raw documents into the token ids of a training mix. Part of ``tidemill.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory containing the ``documents`` and ``labels`` tables. Every stage except the last preserves its input columns,
regardless of their names. Texts are never truncated, and empty input produces empty output. A null source is treated as
a regular source, null ids sort last, and duplicate rows are treated identically until the near-duplicate stage keeps
one of them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm import plans
from tidemill.llm.minhash import group_near_duplicates
from tidemill.llm.mixing import mix_sources, repeat_rows
from tidemill.llm.pieces import encode_texts
from tidemill.llm.pseudonyms import pseudonymize
from tidemill.llm.toxicity import score_toxicity
from tidemill.scratch import delete_scratch_folder, new_scratch_path, store_in
from tidemill.session import create_session, configure_session


def _nest_document(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input ``columns`` and nest the full row in ``document`` so its output can't overwrite it."""
    configure_session(docs.sparkSession)
    return docs.select(*columns, F.struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the labelled documents. Null and empty texts are kept."""
    model = plans.train_toxicity_model(
        *(plans.read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    return (
        score_toxicity(_nest_document(docs, "text"), model)
        .filter(F.col("score") < plans.TOXICITY_THRESHOLD)
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group with 80% five-word shingle overlap. Texts without words are all kept."""
    return (
        group_near_duplicates(_nest_document(docs, "doc_id", "text"))
        .filter("kept")
        .select("document.*")
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and adjust ``n_chars`` by the change in length. Nulls are preserved."""
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length_delta = F.zeroifnull(F.length("text") - F.length("document.text"))
        document = document.withField(
            "n_chars", F.col("document.n_chars") + length_delta
        )
    pseudonymized_df = pseudonymize(
        _nest_document(docs, "text"), plans.get_pseudonym_key(spark)
    )
    return pseudonymized_df.select(document.alias("document")).select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the words. Texts without words are dropped."""
    mixed_df = mix_sources(
        _nest_document(docs, "doc_id", "text", "source"), plans.cyclic_weights(docs)
    )
    return repeat_rows(mixed_df).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, token count and a round-trip check. A null text has null ids."""
    encoded_df = encode_texts(
        docs, plans.read_vocabulary(), decoded_column="round_trip"
    )
    derived_columns = {
        "round_trip": F.col("round_trip").eqNullSafe(F.col("text")),
        "n_tokens": F.array_size("ids"),
    }
    return encoded_df.withColumns(derived_columns).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("pseudonyms", hide_personal_data),
    ("mixing", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is kept as Parquet in shared storage until the next is written."""
    docs = plans.read_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        docs = store_in(stage_path, stage(spark, docs, sf_dir))
        if previous_path:
            delete_scratch_folder(spark, previous_path)
        previous_path = stage_path
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "--data", required=True, help="folder of the tables documents and labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    arguments = parser.parse_args()
    run(create_session(), arguments.data).write.parquet(arguments.output)
