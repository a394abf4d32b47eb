"""Exact similarity joins that run as equi-joins on derived keys."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    array_min,
    arrays_overlap,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    floor,
    least,
    length,
    lit,
    overlay,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shelftrail.operators.skew import join_summary
from shelftrail.session import checkpoint, get_shuffle_partitions

# Sets of up to this many words are matched by enumerating subsets. At a threshold of 0.8,
# a 14-word set generates 106 subsets; a 15-word set would generate 576.
MAX_SMALL_SET_SIZE = 14

# Large sets that share a prefix word are compared in tiles of roughly this size.
SETS_PER_TILE = 1000


def jaccard_similarity_join(
    left: DataFrame,
    right: DataFrame,
    threshold: Fraction,
    max_small_set_size: int = MAX_SMALL_SET_SIZE,
    tile_size: int = SETS_PER_TILE,
) -> DataFrame:
    """Return ``left_id, right_id, similarity`` for all pairs with a Jaccard similarity of at least ``threshold``.

    Each input has one row per ``id`` with its distinct ``words``, which must not contain spaces. There are
    no false negatives. Both inputs are read several times, so they should be cheap to compute.
    """
    size = F.size("words")
    pairs = _pairs_by_common_subset(
        left.filter(size <= max_small_set_size),
        right.filter(size <= max_small_set_size),
        threshold,
    )

    # Length filter: the threshold sets a minimum size for any set that can match a large one.
    large_sets = [
        side.filter(size >= math.ceil((max_small_set_size + 1) * threshold))
        for side in (left, right)
    ]
    if not any(side.isEmpty() for side in large_sets):
        pairs = pairs.unionByName(
            _pairs_by_prefix_filter(*large_sets, threshold, tile_size)
        )
    return pairs.groupBy("left_id", "right_id").agg(
        F.max("similarity").alias("similarity")
    )


def _max_missing_words(size: Column, threshold: Fraction) -> Column:
    """Return how many of a set's words another set can lack and still meet ``threshold``."""
    return floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    ).cast("int")


def _subsets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Enumerate each set's subsets that meet ``threshold``, as a ``subset`` string with ``kept`` and ``dropped`` counts."""
    size = F.size("words")

    def extend_deletions(deletions: Column, word: Column) -> Column:
        extendable = F.filter(
            deletions, lambda deletion: F.size(deletion) < col("spare")
        )
        return concat(
            deletions,
            transform(extendable, lambda deletion: concat(deletion, array(word))),
        )

    deletions = aggregate(
        "words", array(array()).cast("array<array<string>>"), extend_deletions
    )
    sorted_sets = sets.select(
        "id",
        sort_array("words").alias("words"),
        _max_missing_words(size, threshold).alias("spare"),
    )
    # Repartition first: Spark sizes tasks by their input, and the explode multiplies the row count.
    repartitioned = sorted_sets.repartition(
        get_shuffle_partitions(sets.sparkSession), "id"
    )
    return repartitioned.withColumn("choice", explode(deletions)).select(
        "id",
        array_join(array_except("words", "choice"), " ").alias("subset"),
        (size - F.size("choice")).alias("kept"),
        F.size("choice").alias("dropped"),
    )


def _pairs_by_common_subset(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join sets on a common subset and the number of extra words allowed in the right set.

    Every joined pair meets the threshold, so the cost scales with the output size regardless of
    word frequency. A pair can appear more than once; its maximum ``similarity`` is the exact value.
    """
    max_union_size = floor(
        col("kept") * threshold.denominator / threshold.numerator
    ).cast("int")
    left_size = col("kept") + col("dropped")
    left_subsets = _subsets(left, threshold).withColumn(
        "extra", explode(sequence(lit(0), max_union_size - left_size))
    )
    right_subsets = _subsets(right, threshold).select(
        col("id").alias("right_id"), "subset", col("dropped").alias("extra")
    )
    return left_subsets.join(right_subsets.hint("merge"), ["subset", "extra"]).select(
        col("id").alias("left_id"),
        "right_id",
        (col("kept") / (left_size + col("extra"))).alias("similarity"),
    )


def _pairs_by_prefix_filter(
    left: DataFrame, right: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Find pairs by prefix filtering (Chaudhuri et al., 2006): similar sets share one of their rarest words.

    Sets sharing a frequent word are hashed into buckets, and each pair of buckets forms a tile. Within a
    tile, a pair is verified only at its first shared word, and only if enough words remain on both
    sides (positional filtering, Xiao et al., 2008). Candidate pairs are never shuffled.
    """
    combined = left.withColumn("side", lit("left")).unionByName(
        right.withColumn("side", lit("right"))
    )
    tokens = combined.select("id", "side", explode("words").alias("word"))
    tokens_with_counts = join_summary(
        tokens, tokens.groupBy("word").count(), ["word"], "count"
    )
    words_by_frequency = sort_array(collect_list(struct("count", "word")))["word"]
    sets = checkpoint(
        tokens_with_counts.groupBy("id", "side").agg(words_by_frequency.alias("words"))
    )

    prefix = F.slice("words", 1, _max_missing_words(F.size("words"), threshold) + 1)
    prefixes = sets.select("*", posexplode(prefix).alias("place", "word"))
    prefixes = join_summary(
        prefixes, prefixes.groupBy("word").count(), ["word"], "count"
    )
    num_buckets = ceil(col("count") / tile_size)
    tile_keys = ["word", "left_part", "right_part"]

    def partition_by_tile(side: str, other_side: str) -> DataFrame:
        entries = prefixes.filter(col("side") == side).select(
            "word",
            *(col(name).alias(f"{side}_{name}") for name in ("id", "words", "place")),
            F.slice("words", 1, col("place")).alias(f"{side}_earlier"),
            pmod(xxhash64("id"), num_buckets).alias(f"{side}_part"),
            explode(sequence(lit(0), num_buckets - 1)).alias(f"{other_side}_part"),
        )
        return entries.repartition(
            get_shuffle_partitions(sets.sparkSession), *tile_keys
        ).hint("merge")

    def meets_threshold(overlap: Column) -> Column:
        total_size = F.size("left_words") + F.size("right_words")
        return (
            overlap * (threshold.denominator + threshold.numerator)
            >= total_size * threshold.numerator
        )

    max_overlap = least(
        F.size("left_words") - col("left_place"),
        F.size("right_words") - col("right_place"),
    )
    overlap = F.size(array_intersect("left_words", "right_words"))
    similarity = overlap / (F.size("left_words") + F.size("right_words") - overlap)
    return (
        partition_by_tile("left", "right")
        .join(partition_by_tile("right", "left"), tile_keys)
        .filter(
            meets_threshold(max_overlap)
            & ~arrays_overlap("left_earlier", "right_earlier")
            & meets_threshold(overlap)
        )
        .select("left_id", "right_id", similarity.alias("similarity"))
    )


def single_edit_edges(spellings: DataFrame) -> DataFrame:
    """Return edges between distinct spellings with the same connectivity as all pairs at edit distance 1.

    Insertions are found where deleting one character yields another spelling. Spellings that match
    after a deletion at the same position differ by a substitution; each is linked only to the
    smallest in its group, which keeps the edge count linear in the total text length.
    """
    vocabulary = spellings.toDF("spelling")
    deletions = vocabulary.withColumn(
        "position", explode(sequence(lit(1), length("spelling")))
    )
    deletions = deletions.withColumn(
        "rest", overlay("spelling", lit(""), "position", 1)
    )
    insertions = deletions.join(vocabulary.toDF("rest"), "rest", "left_semi").select(
        "spelling", col("rest").alias("linked")
    )

    # Members differ in a single character, so group size is bounded by the alphabet size.
    variant_groups = deletions.groupBy("rest", "position").agg(
        collect_list("spelling").alias("members")
    )
    substitutions = variant_groups.filter(F.size("members") > 1).withColumn(
        "linked", array_min("members")
    )
    return insertions.unionByName(
        substitutions.select(explode("members").alias("spelling"), "linked")
    )
