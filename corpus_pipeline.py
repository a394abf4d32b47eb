"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve their input
columns, regardless of name. Every stage processes long texts without truncation and returns no rows
for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from shelftrail.llm.corpus import read_corpus_table, read_or_compute_table
from shelftrail.llm.decontamination import decontaminate
from shelftrail.llm.language_id import fit_language_model, filter_identified_documents
from shelftrail.llm.packing import pack_documents
from shelftrail.llm.secret_scan import MASK, mask_secrets
from shelftrail.llm.simhash import drop_near_duplicates
from shelftrail.operators.skew import repartition_small_scan
from shelftrail.session import resolve_output_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labels and keep documents that are at least 50% one language.

    Null texts and texts with no letters are dropped. Rows with a null ``lang`` are excluded from
    training but still classified. Duplicate rows are all kept or all dropped.
    """
    docs = repartition_small_scan(docs)
    return filter_identified_documents(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the smallest id in each near-duplicate group.

    Null and empty texts form one group. Null ids sort last, ties on id are broken by a hash of the
    text, and only one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``.

    Null and empty texts are kept. Rows with a null or duplicate id are evaluated on their own text.
    Duplicate rows are all kept or all dropped.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for texts that contain a mask.

    All rows are kept, including duplicates and rows with nulls. Null and empty texts are unchanged.
    """
    n_chars = when(col("text").contains(MASK), length("text")).otherwise(col("n_chars"))
    return mask_secrets(docs).withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, with its token ``ids``, to a training sequence.

    A null or empty text yields one chunk containing the end-of-document token. Duplicate rows and
    null ids are packed normally. Chunks of equal length are assigned in order of their ids.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each as Parquet on shared storage.

    If ``output_dir`` is set, checkpoints are kept there and a rerun resumes after the last completed
    stage. Each input dataset therefore needs its own output directory.
    """
    checkpoint_dir = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = read_or_compute_table(
            spark, f"{checkpoint_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
