"""Fuzzy-match each product name to the best brand in a dictionary.

Most names contain a brand and are resolved by an equi-join. The rest need their best match however
low it scores, so no index can prune candidates. They are scored against the dictionary inside an
expression that returns only the best match, so name-brand pairs are never materialized as rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    broadcast,
    call_function,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    greatest,
    isnull,
    levenshtein,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shelftrail.functions.reuse import evaluate_once
from shelftrail.functions.text import split_words
from shelftrail.functions.weighted_ratio import RANKED_NAME_SCHEMA, best_weighted
from shelftrail.operators.skew import join_summary
from shelftrail.session import checkpoint, map_concurrently, get_shuffle_partitions

# Approximate size of a dictionary block. A typical dictionary fits in a single block.
BLOCK_BYTES = 256 * 1024
NAMES_PER_SHARD = 100_000

_TILE_KEYS = ("_block", "_shard")


def closest_brand(
    names: DataFrame, brands: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``name, brand, score`` for each distinct name, matching by edit distance and ignoring case and spacing.

    A brand of n words is scored against the name's closest word n-gram. The score is
    ``100 * (1 - edit distance / longer length)``, rounded down. Ties go to the longest brand, then
    the first in sort order. If there are no brands, brand and score are null.
    """
    words = split_words("brand")
    entries = brands.select(
        "brand", array_join(words, " ").alias("form"), size(words).alias("width")
    )
    # Key n-grams by the name's hash to avoid copying a long name once per word.
    names, entries = map_concurrently(
        names.sparkSession,
        checkpoint,
        [
            names.select("name").distinct().withColumn("name_id", md5("name")),
            entries.filter("form != ''").distinct(),
        ],
    )
    ngram_sizes, total_bytes = entries.agg(
        collect_set("width"), F.sum(octet_length("brand"))
    ).first()
    if not ngram_sizes:
        return _with_null_match(names)
    n_blocks = total_bytes // block_bytes + 1

    dictionary = broadcast(entries) if n_blocks == 1 else entries
    matched_ngrams = _extract_ngrams(names, ngram_sizes).join(
        dictionary, col("piece") == col("form")
    )
    exact_matches = matched_ngrams.select(
        "name_id",
        _match_sort_key(lit(100), F.length("form"), col("brand")).alias("best"),
    )
    with_exact_matches = checkpoint(_with_best_match(names, exact_matches))

    # Names share most of their words, so score each distinct n-gram only once.
    ngrams = _extract_ngrams(with_exact_matches.filter(isnull("best")), ngram_sizes)
    scores = _score_ngrams(ngrams.groupBy("piece", "width").count(), entries, n_blocks)
    fuzzy_matches = join_summary(
        ngrams, checkpoint(scores), ["piece", "width"], "count"
    ).select("name_id", "best")
    return _matches(_with_best_match(with_exact_matches, fuzzy_matches))


def best_weighted_brand(
    names: DataFrame, brands: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Match like :func:`closest_brand`, but score with :mod:`shelftrail.functions.weighted_ratio`."""
    names, entries = map_concurrently(
        names.sparkSession,
        checkpoint,
        [
            names.select("name").distinct(),
            brands.select(col("brand").alias("entry")).dropna().distinct(),
        ],
    )
    total_bytes = entries.agg(F.sum(octet_length("entry"))).first()[0]
    if total_bytes is None:
        return _with_null_match(names)

    # Each task scores a shard of names against a block of brands and receives that block only once.
    n_partitions = get_shuffle_partitions(names.sparkSession)
    n_blocks = total_bytes // block_bytes + 1
    n_shards = max(
        math.ceil(4 * n_partitions / n_blocks), names.count() // NAMES_PER_SHARD
    )
    tiled_names = names.withColumns(
        {"_shard": _hash_bucket("name", n_shards), "_block": _explode_buckets(n_blocks)}
    )
    tiled_brands = entries.withColumns(
        {
            "_block": _hash_bucket("entry", n_blocks),
            "_shard": _explode_buckets(n_shards),
        }
    )
    left, right = (
        df.repartition(n_partitions, *_TILE_KEYS).groupBy(*_TILE_KEYS)
        for df in (tiled_names, tiled_brands)
    )
    scored = left.cogroup(right).applyInArrow(best_weighted, RANKED_NAME_SCHEMA)
    return _matches(
        scored.groupBy("name").agg(
            F.min(struct("minus_score", "minus_length", "brand")).alias("best")
        )
    )


def _extract_ngrams(names: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Return each name's distinct word n-grams of each size. Names with fewer than n words are kept whole."""
    tokenized = names.select("name_id", split_words("name").alias("words"))
    starts = sequence(lit(1), greatest(size("words") - col("width") + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: array_join(F.slice("words", start, col("width")), " ")
    )
    by_width = tokenized.withColumn("width", explode(lit(sorted(ngram_sizes))))
    return by_width.select(
        "name_id", "width", explode(array_distinct(ngrams)).alias("piece")
    )


def _score_ngrams(ngrams: DataFrame, entries: DataFrame, n_blocks: int) -> DataFrame:
    """Add each n-gram's ``best`` match among the brands with the same word count."""

    def score_entry(entry: Column) -> Column:
        max_length = greatest(F.length("piece"), -entry["minus_length"])
        return call_function(
            "div", 100 * (max_length - levenshtein("piece", entry["form"])), max_length
        )

    def select_best_match(scores: Column) -> Column:
        # Entries are sorted longest first, so taking the first top score also applies the tie-break.
        entry = element_at(
            "entries", array_position(scores, array_max(scores)).cast("int")
        )
        return _match_sort_key(
            array_max(scores).cast("int"), -entry["minus_length"], entry["brand"]
        )

    sortable_entry = struct((-F.length("form")).alias("minus_length"), "brand", "form")
    entry_structs = entries.select("width", sortable_entry.alias("entry"))
    return (
        _join_dictionary_blocks(ngrams, "piece", entry_structs, n_blocks, ["width"])
        .groupBy(ngrams.columns)
        .agg(
            F.min(
                evaluate_once(transform("entries", score_entry), select_best_match)
            ).alias("best")
        )
    )


def _join_dictionary_blocks(
    items: DataFrame,
    item_col: str,
    entries: DataFrame,
    n_blocks: int,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return one row per item and dictionary block, with the block as the sorted array ``entries``.

    A single-block dictionary is broadcast. Otherwise the items are hashed into shards and each
    shard-block pair goes to one task, so the dictionary can be arbitrarily large.
    """
    # Scoring is far more expensive than the input size suggests, so set the partition count explicitly.
    n_partitions = get_shuffle_partitions(items.sparkSession)
    blocks = entries.groupBy(*on, _hash_bucket("entry", n_blocks).alias("_block")).agg(
        sort_array(collect_list("entry")).alias("entries")
    )
    replicated_items = items.withColumn("_block", _explode_buckets(n_blocks))
    if n_blocks == 1:
        return replicated_items.repartition(n_partitions, item_col).join(
            broadcast(blocks), [*on, "_block"]
        )

    n_shards = math.ceil(4 * n_partitions / n_blocks)
    join_keys = [*on, *_TILE_KEYS]
    replicated_blocks = blocks.withColumn("_shard", _explode_buckets(n_shards)).hint(
        "shuffle_hash"
    )
    return (
        replicated_items.withColumn("_shard", _hash_bucket(item_col, n_shards))
        .repartition(n_partitions, *join_keys)
        .join(replicated_blocks, join_keys)
    )


def _hash_bucket(col_name: str, n_buckets: int) -> Column:
    return pmod(xxhash64(col_name), lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(n_buckets - 1)))


def _match_sort_key(score: Column, length: Column, brand: Column) -> Column:
    """Build a struct that sorts the best match first in ascending order."""
    return struct(
        (-score).alias("minus_score"),
        (-length).alias("minus_length"),
        brand.alias("brand"),
    )


def _with_best_match(names: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each name with the ``best`` of its existing match, if any, and its new ``matches``."""
    combined = names.unionByName(matches, allowMissingColumns=True)
    return combined.groupBy("name_id").agg(
        F.max("name").alias("name"), F.min("best").alias("best")
    )


def _matches(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        "name", "best.brand", (-col("best.minus_score")).alias("score")
    )


def _with_null_match(names: DataFrame) -> DataFrame:
    return names.select(
        "name",
        lit(None).cast("string").alias("brand"),
        lit(None).cast("int").alias("score"),
    )
