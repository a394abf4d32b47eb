"""Pack documents into training sequences by best fit, splitting only those that are longer than a sequence.

The goal follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Best-fit packing is
inherently sequential, so it runs here in bulk-synchronous steps. Each step range-sorts the pending chunks
together with the gaps (remaining capacity) of the open sequences, assigns each chunk the smallest gap that
fits and that no longer chunk has taken, and shrinks the gaps. Chunks and gaps stay distributed throughout.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
)

from shelftrail.llm.characters import bounded_slices
from shelftrail.llm.corpus import text_hash, sanitized_text
from shelftrail.llm.tokenizer import TokenizerLoader, broadcast_tokenizer
from shelftrail.session import checkpoint, checkpoint_to_parquet

CAPACITY = 1024
END_OF_DOCUMENT = 2

# monotonically_increasing_id stores the partition id above this many low-order bits.
_PARTITION_SHIFT = 33


def split_into_chunks(
    docs: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id, text``), append ``end_id`` to each and split it into chunks of ``capacity`` tokens.

    Only a document's first chunk may be shorter. Output columns: ``doc_id``, ``text_hash``, ``piece`` (zero-based
    chunk index), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32 token ids).
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    load_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(
        col("doc_id").cast("bigint"),
        text_hash().alias("text_hash"),
        sanitized_text().alias("text"),
    )
    return texts.mapInArrow(
        partial(_chunk_batches, load_tokenizer, capacity, end_id),
        "doc_id bigint, text_hash bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
    tokenizer_path: str | None = None,
    keep_ids: bool = True,
) -> DataFrame:
    """Pack the chunks from :func:`split_into_chunks`, adding ``ids_crc32``, ``sequence_id`` and ``offset``.

    Sequences are filled contiguously from offset 0. The packing plan uses only lengths, and token ids are
    shuffled once, to join with it. If ``keep_ids`` is false, only the plan is returned and no token ids are stored.

    Null or empty text produces one chunk containing ``end_id``, and long texts are not truncated. Every row
    is packed, including duplicates and rows with a null id. Chunks of equal length are ranked by id, so
    the result does not depend on row order. Other columns are ignored.
    """
    chunks = split_into_chunks(docs, capacity, end_id, tokenizer_path).withColumn(
        "ids_crc32", crc32("ids")
    )

    def build_plan(chunk_metadata: DataFrame) -> DataFrame:
        return pack_best_fit(
            chunk_metadata, capacity, ["doc_id", "text_hash", "piece"]
        ).drop("text_hash")

    if not keep_ids:
        return build_plan(checkpoint_to_parquet(chunks.drop("ids"), "pieces"))
    indexed = checkpoint_to_parquet(
        chunks.withColumn("number", monotonically_increasing_id()), "pieces"
    )
    packed = build_plan(indexed.drop("ids")).join(
        indexed.select("number", "ids").hint("merge"), "number"
    )
    return packed.select(*chunks.drop("text_hash").columns, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group :func:`pack_documents` output by ``sequence_id`` into concatenated ``ids`` and chunk start ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    ids = aggregate("parts.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def pack_best_fit(
    chunks: DataFrame, capacity: int, tiebreak_cols: Sequence[str]
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each row, whose ``length`` must be between 1 and ``capacity``.

    Each step's state has one row per pending chunk and per open sequence: ``is_piece``, ``id`` and
    ``size``, which is the chunk's length or the sequence's gap. The driver collects only counts per size.
    """
    spark = chunks.sparkSession
    events = chunks.select(
        struct("*").alias("row"),
        col("length").cast("bigint").alias("size"),
        lit(True).alias("is_piece"),
    )
    # With no gaps in the input, a chunk's level is its negated zero-based rank.
    ranked = _sweep_events(
        events, [f"row.{name}" for name in tiebreak_cols]
    ).withColumn("id", -col("level"))

    # No two chunks longer than half the capacity fit together, so each opens a sequence with its rank as the id.
    is_long = 2 * col("size") > capacity
    assignments = [ranked.filter(is_long).select("id", col("id").alias("sequence_id"))]
    size = when(is_long, capacity - col("size")).otherwise(col("size"))
    state = ranked.select(
        (~is_long).alias("is_piece"), "id", size.alias("size")
    ).filter("size > 0")
    num_sequences = ranked.filter(is_long).count()

    while True:
        pending, gaps = _counts_by_size(state)
        if not pending:
            break
        num_additional = min_additional_sequences(pending, gaps, capacity)
        state = state.union(
            _empty_sequences(spark, num_sequences, num_additional, capacity)
        )
        step_result = checkpoint(_run_best_fit_step(_split_gaps(state, max(pending))))
        assignments.append(
            step_result.select(
                explode("placed").alias("id"), col("id").alias("sequence_id")
            )
        )
        state = step_result.filter("size > 0").drop("placed")
        num_sequences = num_sequences + num_additional

    sequence_window = Window.partitionBy("sequence_id").orderBy("id")
    return ranked.join(
        reduce(lambda left, right: left.union(right), assignments), "id"
    ).select(
        *(
            col("row")[name].alias(name)
            for name in chunks.columns
            if name not in ("sequence_id", "offset")
        ),
        "sequence_id",
        (F.sum("size").over(sequence_window) - col("size")).alias("offset"),
    )


def min_additional_sequences(
    pending: Counter[int], gaps: Counter[int], capacity: int
) -> int:
    """Return a lower bound on the additional sequences needed to pack the pending chunks, given counts per size.

    Chunks of at least a given size fit only into gaps of at least that size, which must accommodate both their
    total length and their count. Opening only this many sequences avoids leaving them half full.
    """
    gap_sizes, gap_counts = (
        np.array(list(values), np.int64) for values in (gaps.keys(), gaps.values())
    )
    num_additional = num_tokens = num_chunks = 0
    for size in sorted(pending, reverse=True):
        num_tokens = num_tokens + size * pending[size]
        num_chunks = num_chunks + pending[size]
        spare_tokens = (
            int(gap_counts @ np.where(gap_sizes >= size, gap_sizes, 0)) - num_tokens
        )
        spare_slots = int(gap_counts @ (gap_sizes // size)) - num_chunks
        num_additional = max(
            num_additional,
            -(spare_tokens // capacity),
            -(spare_slots // (capacity // size)),
        )
    return num_additional


def _counts_by_size(state: DataFrame) -> tuple[Counter[int], Counter[int]]:
    pending, gaps = Counter(), Counter()
    for is_chunk, size, count in state.groupBy("is_piece", "size").count().collect():
        (pending if is_chunk else gaps)[size] = count
    return pending, gaps


def _empty_sequences(
    spark: SparkSession, first_id: int, count: int, capacity: int
) -> DataFrame:
    return spark.range(first_id, first_id + count).select(
        lit(False), "id", lit(capacity)
    )


def _split_gaps(state: DataFrame, max_chunk_size: int) -> DataFrame:
    """Split each gap that fits the longest chunk several times into that many gaps, to reduce the number of steps."""
    num_splits = greatest(floor(col("size") / max_chunk_size) - 1, lit(0))
    split_sizes = array_repeat(
        lit(max_chunk_size).cast("bigint"), num_splits.cast("int")
    )
    return state.withColumn(
        "size",
        explode(array_append(split_sizes, col("size") - num_splits * max_chunk_size)),
    )


def _sweep_events(events: DataFrame, tiebreak_cols: Sequence[str]) -> DataFrame:
    """Range-sort gaps and chunks by descending size, and add each row's sort position (``place``) and ``level``.

    The sweep models a stack in which each gap is a push and each chunk is a pop; the level is the stack height
    of that operation. Each partition counts its runs of rows with the same size and type. The driver takes a
    prefix sum of these counts (at most one per partition plus two per size) and broadcasts each run's start height.
    """
    sort_cols = [desc("size"), col("is_piece"), *map(col, tiebreak_cols)]
    sorted_events = events.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_events = checkpoint(
        sorted_events.withColumn("place", monotonically_increasing_id())
    )
    sorted_events = sorted_events.withColumn(
        "range", shiftright("place", _PARTITION_SHIFT)
    )

    run_keys = ["range", "size", "is_piece"]
    delta = when(col("is_piece"), -1).otherwise(1)
    runs = sorted_events.groupBy(*run_keys).agg(
        F.min("place").alias("first"), F.sum(delta).alias("rise")
    )
    runs = runs.toArrow().sort_by("first")
    runs = runs.append_column(
        "height", pc.subtract(pc.cumulative_sum(runs["rise"]), runs["rise"])
    )
    level = (
        col("height") + delta * (col("place") - col("first")) + greatest(delta, lit(0))
    )
    run_offsets = broadcast(events.sparkSession.createDataFrame(runs))
    return sorted_events.join(run_offsets, run_keys).select(
        *events.columns, "place", level.alias("level")
    )


def _run_best_fit_step(events: DataFrame) -> DataFrame:
    """Run one best-fit step and return the next state, with the ids of the chunks ``placed`` in each sequence.

    The top of the stack is always the smallest free gap that fits, so each chunk is matched to the previous
    row on its level. Chunks competing for the same gap are thus assigned in rank order, with later ones taking
    the next best gaps. A chunk that is first on its level found the stack empty and remains pending.
    Each level has at most two rows per size.
    """
    previous_id = lag("id").over(Window.partitionBy("level").orderBy("place"))
    matched = _sweep_events(events, ["id"]).withColumn(
        "into", when(col("is_piece"), previous_id)
    )
    is_placed = col("into").isNotNull()
    is_pending = col("is_piece") & ~is_placed
    return matched.groupBy(
        is_pending.alias("is_piece"), coalesce("into", "id").alias("id")
    ).agg(
        F.sum(when(is_placed, -col("size")).otherwise(col("size"))).alias("size"),
        collect_list(when(is_placed, col("id"))).alias("placed"),
    )


def _chunk_batches(
    load_tokenizer: TokenizerLoader,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer()
    end_token = np.array([end_id], "<u4")
    for batch in batches:
        encoded = tokenizer.encode(batch["text"])
        for batch_slice in bounded_slices(batch["text"]):
            rows = []
            for doc_index, text_ids in zip(
                range(batch_slice.stop - batch_slice.start), encoded
            ):
                ids = np.concatenate([text_ids, end_token])
                for chunk_index, end in enumerate(
                    range(len(text_ids) % capacity + 1, len(ids) + 1, capacity)
                ):
                    start = max(0, end - capacity)
                    rows.append(
                        (
                            doc_index,
                            chunk_index,
                            start,
                            end - start,
                            ids[start:end].tobytes(),
                        )
                    )
            doc_indices, chunk_indices, starts, lengths, token_bytes = map(
                list, zip(*rows)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][batch_slice].take(doc_indices),
                    "text_hash": batch["text_hash"][batch_slice].take(doc_indices),
                    "piece": pa.array(chunk_indices, pa.int32()),
                    "start": pa.array(starts, pa.int64()),
                    "length": pa.array(lengths, pa.int64()),
                    "ids": pa.array(token_bytes, pa.binary()),
                }
            )
