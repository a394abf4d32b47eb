"""Count tokens per document from pre-token frequencies, without materializing the document's token ids."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    posexplode_outer,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelftrail.llm.characters import bounded_slices, lengths_to_offsets
from shelftrail.llm.corpus import sanitized_text
from shelftrail.llm.tokenizer import TokenizerLoader, broadcast_tokenizer
from shelftrail.session import checkpoint_to_parquet

MAX_COMMON_VOCAB_BYTES = 8 * 1024 * 1024

# Overhead per broadcast pre-token, excluding its text: an offset and a token count.
_ENTRY_BYTES = 16
_SLICE_BYTES = 4 * 1024 * 1024


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    common_bytes: int = MAX_COMMON_VOCAB_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``docs`` (``doc_id, text``).

    Each distinct pre-token in the corpus is tokenized once. The resulting token counts are joined to
    each document's pre-token frequencies and summed. The most frequent pre-tokens, up to
    ``common_bytes``, are broadcast and joined map-side; the rest go through a shuffle join.
    Frequent words therefore never become hot keys, and the size limit does not affect the result.

    Null or empty text has zero bytes and tokens, and long texts are not truncated. Rows with null or
    duplicate ids, including exact duplicate rows, each get their own result. Other columns are ignored.
    """
    load_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    vocabulary = checkpoint_to_parquet(
        _build_vocabulary(texts, load_tokenizer), "pre-tokens"
    )
    is_common = _most_frequent_filter(vocabulary, common_bytes)
    common_vocab = docs.sparkSession.sparkContext.broadcast(
        vocabulary.filter(is_common).drop("occurrences").toArrow()
    )

    frequencies = texts.withColumn("variant", _text_variant_key(docs)).mapInArrow(
        partial(_count_document_pre_tokens, load_tokenizer, common_vocab),
        "doc_id bigint, variant bigint, n_bytes bigint, common_tokens bigint,"
        " rare array<struct<pre_token: string, frequency: bigint>>",
    )
    entries = frequencies.select(
        "*", posexplode_outer("rare").alias("place", "entry")
    ).select(
        "doc_id",
        "variant",
        when(coalesce("place", lit(0)) == 0, struct("n_bytes", "common_tokens")).alias(
            "totals"
        ),
        # Documents without rare pre-tokens get a synthetic join key to avoid skew, and a null frequency.
        coalesce(
            "entry.pre_token", concat_ws(" ", "doc_id", "variant", spark_partition_id())
        ).alias("pre_token"),
        "entry.frequency",
    )
    doc_totals = (
        entries.join(
            vocabulary.filter(~is_common).select("pre_token", "pieces"),
            "pre_token",
            "left",
        )
        .groupBy("doc_id", "variant")
        .agg(
            count("totals").alias("copies"),
            F.max("totals.n_bytes").alias("n_bytes"),
            F.sum(
                zeroifnull("totals.common_tokens")
                + zeroifnull(expr("frequency * pieces"))
            ).alias("tokens"),
        )
    )
    with_duplicates = doc_totals.withColumn("copy", explode(sequence(lit(1), "copies")))
    return with_duplicates.select(
        "doc_id", "n_bytes", expr("tokens div copies").alias("n_tokens")
    )


def _text_variant_key(docs: DataFrame) -> Column:
    """Return a key that distinguishes texts sharing an id, or a cheap-to-shuffle constant if ids are unique.

    Duplicate rows are aggregated only within their input partition, so no single task receives them all.
    """
    ids_are_unique = docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return (
        lit(0).cast("bigint")
        if ids_are_unique
        else xxhash64("text", spark_partition_id())
    )


def _build_vocabulary(texts: DataFrame, load_tokenizer: TokenizerLoader) -> DataFrame:
    """Return each distinct ``pre_token`` with its ``occurrences`` and token count (``pieces``)."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer()
        for batch in batches:
            for row_slice in bounded_slices(batch["text"], _SLICE_BYTES):
                pre_tokens, _ = tokenizer.pre_tokens(batch["text"][row_slice])
                counts = np.bincount(pre_tokens.indices.to_numpy())
                yield pa.record_batch(
                    {
                        "pre_token": pre_tokens.dictionary.cast(pa.string()),
                        "occurrences": counts,
                    }
                )

    @arrow_udf("int")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer()
        for pre_tokens in batches:
            yield tokenizer.pieces(pre_tokens).value_lengths().cast(pa.int32())

    return (
        texts.select("text")
        .mapInArrow(count_occurrences, "pre_token string, occurrences bigint")
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("pieces", count_pieces("pre_token"))
    )


def _most_frequent_filter(vocabulary: DataFrame, max_bytes: int) -> Column:
    """Build a predicate that selects the most frequent pre-tokens whose total size fits in ``max_bytes``."""
    frequency_bucket = floor(4 * log2("occurrences"))
    bucket_sizes = (
        vocabulary.groupBy(frequency_bucket)
        .agg(F.sum(octet_length("pre_token") + _ENTRY_BYTES))
        .collect()
    )
    for bucket, bucket_bytes in sorted(bucket_sizes, reverse=True):
        max_bytes -= bucket_bytes
        if max_bytes < 0:
            return frequency_bucket > bucket
    return lit(True)


def _count_document_pre_tokens(
    load_tokenizer: TokenizerLoader,
    common: Broadcast[pa.Table],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token count from common pre-tokens and the frequencies of its rare pre-tokens."""
    tokenizer = load_tokenizer()
    common_pre_tokens = (
        common.value["pre_token"].combine_chunks().cast(pa.large_string())
    )
    common_token_counts = common.value["pieces"].combine_chunks()
    for batch in batches:
        for row_slice in bounded_slices(batch["text"], _SLICE_BYTES):
            docs = batch[row_slice]
            pre_tokens, offsets = tokenizer.pre_tokens(docs["text"])
            dictionary = pre_tokens.dictionary
            codes = pre_tokens.indices.to_numpy()
            token_counts = (
                common_token_counts.take(pc.index_in(dictionary, common_pre_tokens))
                .fill_null(0)
                .to_numpy()[codes]
            )

            rare_positions = np.flatnonzero(token_counts == 0)
            doc_indices = np.searchsorted(offsets, rare_positions, side="right") - 1
            packed_keys, frequencies = np.unique(
                doc_indices << 32 | codes[rare_positions], return_counts=True
            )
            rare_entries = pa.StructArray.from_arrays(
                [
                    dictionary.take(packed_keys & 0xFFFFFFFF).cast(pa.string()),
                    pa.array(frequencies),
                ],
                ["pre_token", "frequency"],
            )
            rare_offsets = np.searchsorted(
                packed_keys >> 32, np.arange(len(docs) + 1)
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "variant": docs["variant"],
                    "n_bytes": pc.binary_length(docs["text"]).cast(pa.int64()),
                    "common_tokens": np.diff(lengths_to_offsets(token_counts)[offsets]),
                    "rare": pa.ListArray.from_arrays(rare_offsets, rare_entries),
                }
            )
