"""Corpus table schemas, and the readers and transformations shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from shelftrail.session import checkpoint_to_parquet
from shelftrail.sources.commits import commit, list_commits

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Document keys take 16 bytes per row, so this limit keeps the broadcast under 16 MB.
MAX_BROADCAST_DOCUMENTS = 1_000_000

_HASH_RANGE = 2**62


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which must have at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_or_compute_table(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, computing it first unless an earlier run has committed it."""
    if not list_commits(spark, path):
        commit(compute(), path, "rows")
    return spark.read.parquet(list_commits(spark, path)["rows"])


def sanitized_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def text_hash() -> Column:
    """Hash ``text`` to distinguish documents with a null or duplicate ``doc_id``."""
    return xxhash64(col("text").cast("string"))


def is_held_out(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` training rows into a single partition, using a hash of ``keys``.

    Each task prefilters its rows, so the final sort processes only about twice ``max_rows``.
    """
    key_hash = pmod(xxhash64(*keys), lit(_HASH_RANGE))
    fraction = min(1.0, 2 * max_rows / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )


def filter_by_document_keys(
    docs: DataFrame,
    doc_keys: DataFrame,
    how: str,
    max_broadcast: int = MAX_BROADCAST_DOCUMENTS,
) -> DataFrame:
    """Keep (``how="semi"``) or drop (``"anti"``) the documents that match ``doc_keys`` on ``doc_id, text_hash``.

    The distinct keys are counted first. If there are few enough to broadcast, the documents are not shuffled.
    """
    keys = checkpoint_to_parquet(
        doc_keys.select("doc_id", "text_hash").distinct(), "listed"
    )
    keys = broadcast(keys) if keys.count() <= max_broadcast else keys.hint("merge")
    hash_matches = xxhash64(docs["text"].cast("string")) == keys["text_hash"]
    return docs.join(
        keys, docs["doc_id"].eqNullSafe(keys["doc_id"]) & hash_matches, how
    )
