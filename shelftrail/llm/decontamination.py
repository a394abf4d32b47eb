"""Detect benchmark passages in training documents, allowing for word substitutions.

Spaced seeds (Ma, Tromp and Li, "PatternHunter", 2002) hash a few words at fixed offsets and ignore
the words in between. A seed shared by a document and a benchmark item marks a candidate overlap, which
is verified by comparing the words around the hit. Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    broadcast,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    pmod,
    posexplode_outer,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from shelftrail.llm.corpus import filter_by_document_keys, text_hash, sanitized_text
from shelftrail.llm.seed_filter import apply_bloom_filter
from shelftrail.operators.skew import HotKeys
from shelftrail.session import checkpoint_to_parquet

# Each benchmark word, with its three seeds, takes about 200 bytes in the broadcast hash table.
MAX_BROADCAST_WORDS = 500_000
# The largest Bloom filter has a false positive rate below 1% when it holds the seeds of this many words.
WORDS_PER_BLOCK = 10_000_000
WORDS_PER_PASSAGE = 2_000

_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as a span of ``window`` words with at most ``substitutions`` mismatches.

    Positions past the end of either text count as mismatches. An item too short for this rule must match
    in full, and items with fewer than ``min_item_words`` words are ignored because they would match by chance.
    In a mask, 1 marks a hashed word and 0 an ignored word. Masks that could miss an overlap
    are rejected, so the choice of masks only affects performance.
    """

    window: int = 13
    substitutions: int = 3
    min_item_words: int = 8
    masks: tuple[str, ...] = ("111011", "110111", "1101000011")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "a window has at most 32 words, and more words than substitutions"
            )
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError(
                f"no mask fits into an item of {self.min_item_words} words"
            )
        placements = [
            {start + offset for offset in _mask_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    broadcast_words: int = MAX_BROADCAST_WORDS,
    words_per_block: int = WORDS_PER_BLOCK,
) -> DataFrame:
    """Return one row per overlapping pair of document (``doc_id, text``) and benchmark item (``item_id, text``).

    Columns: ``doc_id``, ``item_id``, ``first_word`` and ``end_word`` (the zero-based, end-exclusive range of
    document words covering the overlaps), ``matched_words`` in the best window, and ``text_hash``.
    Words are runs of letters and digits; case and punctuation are ignored.

    Null and empty texts never match. Null ids are preserved, duplicate rows are reported once, and other
    columns are ignored. Long texts are not truncated.

    Benchmark words are counted first. Up to ``broadcast_words``, the benchmark is broadcast and hits are
    verified during the scan, so only confirmed pairs are shuffled. A larger benchmark uses a salted shuffle join,
    prefiltered by a size-bounded Bloom filter, with one document scan per ``words_per_block`` benchmark words.
    """
    passages = checkpoint_to_parquet(_split_into_passages(benchmark, rule), "benchmark")
    n_words = passages.agg(F.sum(size("words"))).first()[0] or 0
    doc_seeds = _with_seeds(
        docs.select(
            "doc_id", text_hash().alias("text_hash"), _word_hashes().alias("words")
        ),
        rule,
    )
    if n_words <= broadcast_words:
        return _aggregate_by_pair(
            _verify_windows(_broadcast_join_seeds(doc_seeds, passages, rule), rule)
        )
    n_blocks = math.ceil(n_words / words_per_block)
    blocks = (
        passages.filter(pmod("passage", lit(n_blocks)) == block_id)
        for block_id in range(n_blocks)
    )
    hits = reduce(
        lambda acc, df: acc.union(df),
        (_shuffle_join_seeds(doc_seeds, block, rule) for block in blocks),
    )
    return _aggregate_by_pair(_verify_windows(hits, rule))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents flagged by :func:`find_overlaps`, preserving all columns of ``docs``."""
    return filter_by_document_keys(docs, find_overlaps(docs, benchmark, rule), "anti")


def _word_hashes() -> Column:
    words = array_remove(split(lower(sanitized_text()), _SEPARATORS), "")
    return transform(words, lambda word: xxhash64(word))


def _split_into_passages(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Split benchmark items into overlapping passages so that a long item cannot overflow a block."""
    items = benchmark.select("item_id", _word_hashes().alias("words")).filter(
        size("words") >= rule.min_item_words
    )
    starts = sequence(lit(1), size("words"), lit(WORDS_PER_PASSAGE))
    return (
        items.withColumn("start", explode(starts))
        .select(
            "item_id",
            least(size("words"), lit(rule.window - rule.substitutions)).alias(
                "required"
            ),
            F.slice("words", col("start"), WORDS_PER_PASSAGE + rule.window - 1).alias(
                "words"
            ),
        )
        .distinct()
        .withColumn("passage", xxhash64("item_id", "required", "words"))
    )


def _with_seeds(df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode to one row per word position (``place``) and mask; ``seed`` is null if the mask runs past the end."""
    pos = col("place")

    def hash_seed(mask_index: int, mask: str) -> Column:
        seed_words = [get("words", pos + offset) for offset in _mask_positions(mask)]
        return when(
            pos + mask.rindex("1") < size("words"),
            xxhash64(lit(mask_index), *seed_words),
        )

    exploded = df.select("*", posexplode_outer("words").alias("place", "word"))
    return exploded.withColumn(
        "seed",
        explode(
            array(*(hash_seed(*indexed_mask) for indexed_mask in enumerate(rule.masks)))
        ),
    )


def _broadcast_join_seeds(
    doc_seeds: DataFrame, passages: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Find seed hits with a broadcast join, keeping the full word arrays of the document and the passage."""
    item_seeds = _with_seeds(passages, rule).select(
        "seed", "passage", col("place").alias("item_place")
    )
    return (
        doc_seeds.join(broadcast(item_seeds), "seed")
        .join(broadcast(passages.withColumnRenamed("words", "item_words")), "passage")
        .withColumn("skipped", lit(0))
    )


def _shuffle_join_seeds(
    doc_seeds: DataFrame, passages: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Find seed hits with a salted shuffle join, slicing both sides to the words a window around the hit can cover."""
    slice_start = greatest(col("place") - rule.lead, lit(0))
    relative_pos = col("place") - slice_start
    words = F.slice("words", slice_start + 1, relative_pos + rule.window)

    item_seeds = _with_seeds(passages, rule).filter("seed is not null")
    doc_candidates = apply_bloom_filter(doc_seeds, item_seeds, "seed").select(
        "seed",
        "doc_id",
        "text_hash",
        words.alias("words"),
        relative_pos.alias("place"),
        slice_start.alias("skipped"),
    )
    doc_candidates = checkpoint_to_parquet(doc_candidates, "suspects")
    seed_counts = checkpoint_to_parquet(
        doc_candidates.groupBy("seed").count(), "suspect-counts"
    )
    item_candidates = item_seeds.select(
        "seed",
        "item_id",
        "required",
        words.alias("item_words"),
        relative_pos.alias("item_place"),
    )
    item_candidates = item_candidates.join(seed_counts.hint("merge"), "seed")
    return HotKeys(seed_counts, ["seed"], "count").join(
        doc_candidates, item_candidates.hint("merge")
    )


def _verify_windows(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return every window around a seed hit that has enough matching words.

    A hit is at ``place`` in ``words``, which omits the first ``skipped`` words of the document,
    and at ``item_place`` in ``item_words``. No Spark lambda is used after word hashing, so whole-stage
    codegen runs these steps in one loop that never copies a document's words per seed or hit.
    """

    def bit_if_equal(offset: int) -> Column:
        is_equal = get("words", col("place") + offset) == get(
            "item_words", col("item_place") + offset
        )
        return when(is_equal, lit(1 << (offset + rule.lead)).cast("bigint")).otherwise(
            0
        )

    match_bits = reduce(operator.add, map(bit_if_equal, range(-rule.lead, rule.window)))
    window_bits = col("equal")
    window_start = col("skipped") + col("place") - rule.lead + col("shift")
    # Wrapping the comparison in explode gives it its own generated method, keeping the loop small enough for the JIT.
    return (
        hits.withColumn("around", explode(array(match_bits)))
        .withColumn("shift", explode(lit(list(range(rule.lead + 1)))))
        .withColumn(
            "equal",
            expr("shiftright(around, shift)").bitwiseAND((1 << rule.window) - 1),
        )
        .filter(bit_count(window_bits) >= col("required"))
        .select(
            "doc_id",
            "item_id",
            (
                window_start + bit_count(window_bits.bitwiseXOR(window_bits - 1)) - 1
            ).alias("first_word"),
            (window_start + length(F.bin(window_bits))).alias("end_word"),
            bit_count(window_bits).alias("matched_words"),
            "text_hash",
        )
    )


def _aggregate_by_pair(windows: DataFrame) -> DataFrame:
    pairs = windows.groupBy("doc_id", "text_hash", "item_id").agg(
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
        F.max("matched_words").alias("matched_words"),
    )
    return pairs.select(windows.columns)
