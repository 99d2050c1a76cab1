"""Predefined pipelines that run the operators on a directory of ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.embedding_dedup import group_similar_vectors
from tidemill.llm.language_id import fit_language_model, identify_languages
from tidemill.llm.minhash import MinHashSettings, group_near_duplicates
from tidemill.llm.mixing import mix_sources
from tidemill.llm.neighbours import nearest_neighbours
from tidemill.llm.passage_dedup import remove_repeated_passages
from tidemill.llm.pieces import Vocabulary, encode_texts
from tidemill.llm.pseudonyms import pseudonymize
from tidemill.llm.rows import number_rows
from tidemill.llm.sharding import assign_shards
from tidemill.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tidemill.llm.training import bounded_sample
from tidemill.session import configure_session

TOXICITY_THRESHOLD = 0.3
SECRET_CONF_KEY = "spark.tidemill.pseudonyms.secret"
# Public placeholder so the plans run out of the box. It provides no security: set SECRET_CONF_KEY for real data.
DEMO_SECRET = "tidemill-trial-key"
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the standard vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(SECRET_CONF_KEY, DEMO_SECRET)


def cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in code point order, with nulls last."""
    sources_df = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    return sources_df.selectExpr("source", "place % 3 + 1 AS weight")


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labels: int = 50_000
) -> ToxicityModel:
    """Fit a toxicity model on a sample of at most ``max_labels`` labels, broadcast to avoid shuffling the text."""
    sampled_labels = bounded_sample(
        labels.select("doc_id", "toxic").dropna(), "doc_id", max_labels
    )
    return fit_toxicity_model(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )


def _is_in_fold(num_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are marked ``held_out`` and excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(3, 1)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings and return deduplication statistics for each document."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), width=100
    )
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return deduped_df.select(
        "doc_id",
        (F.octet_length("kept_bytes") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 16 shards of equal row counts, returning each one's position, text size and checksum.

    ``grown_shard`` is null because shard assignments are not stable when a shard is added.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return assign_shards(read_table(spark, data_dir, "documents"), shards=16).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix with at most three copies of each."""
    docs = read_table(spark, data_dir, "documents")
    mixed_df = mix_sources(docs, cyclic_weights(docs), share=1.0, max_repeats=3)
    return mixed_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with the same label into connected components, linked by a cosine similarity of at least 0.98."""
    components_df = group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), least_cosine=0.98
    )
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with pseudonyms and list the types of PII that were replaced."""
    pseudonymized_df = pseudonymize(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized_df.select(
        "doc_id", "text", F.size("replaced").alias("n_replaced"), "replaced"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    neighbours_df = nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, count=20
    )
    return neighbours_df.withColumnRenamed("neighbour_id", "vec_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and check whether its token ids decode back to the original text."""
    tokenized_df = encode_texts(
        read_table(spark, data_dir, "documents"),
        read_vocabulary(),
        decoded_column="decoded",
    )
    return tokenized_df.selectExpr(
        "doc_id", "ids", "array_size(ids) AS n_tokens", "decoded <=> text AS round_trip"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and find its toxic spans. The ``held_out`` quarter is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(4, 2)
    scored_df = score_toxicity(
        docs,
        train_toxicity_model(
            docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
        ),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linked by a word-bigram Jaccard similarity of at least 0.8."""
    components_df = group_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashSettings(shingle_words=2)
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "kept")
