"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are split into blocks. Two that differ in at most k bits differ in at most k blocks, so they
share a bucket for at least one combination of blocks (Manku, Jain and Das Sarma, "Detecting Near-Duplicates
for Web Crawling", 2007). Distances are verified within each bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from shelftrail.llm.corpus import filter_by_document_keys, text_hash
from shelftrail.operators.graphs import connected_components, union_components
from shelftrail.operators.skew import join_summary
from shelftrail.session import checkpoint_to_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
CELL_SIZE = 1024

_SEED = 42
# Up to about this many unrelated fingerprints per bucket, comparing them is cheaper than adding hash tables.
_MAX_EXPECTED_COLLISIONS = 128
_MAX_TABLES = 500


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A to Z lowercased. Every occurrence of a shingle counts.
    Text shorter than a shingle forms a single shingle. Null text or text without words hashes to 0.
    """

    def compute_simhash(content: bytes | None) -> bytes:
        words = (content or b"").lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(compute_simhash(content.as_py()) for content in texts), "<i8"
            )
        )

    return simhash(text.cast("string").cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs`` (``doc_id, text``).

    Fingerprints that differ in at most ``max_distance`` bits are linked, and ``component_id`` is the
    smallest id in the connected component. ``text_hash`` identifies the text, and ``is_first`` marks
    each group's representative: the document with the smallest id, breaking ties by smallest hash.

    Null and empty texts have fingerprint 0 and are linked like any other. Long text is not truncated.
    Duplicate rows are preserved, null ids sort last, and other columns are ignored.
    Fingerprints are deduplicated before comparison, and results are attached with a salted join.
    """
    fingerprints = docs.select(
        "doc_id",
        fingerprint(col("text"), shingle_words).alias("fingerprint"),
        text_hash().alias("text_hash"),
    )
    fingerprints = checkpoint_to_parquet(fingerprints, "fingerprints")
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    distinct = checkpoint_to_parquet(distinct, "distinct-fingerprints")

    members = _with_roots(
        distinct,
        link_fingerprints(distinct.select("fingerprint"), max_distance, cell_size),
    )
    members = checkpoint_to_parquet(members, "members")
    groups = members.groupBy("root").agg(
        F.min("first").alias("first"), F.count("*").alias("size")
    )
    labels = join_summary(members.drop("first"), groups, ["root"], "size").select(
        "fingerprint", "copies", "first"
    )
    return join_summary(
        fingerprints, checkpoint_to_parquet(labels, "labels"), ["fingerprint"], "copies"
    ).select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "text_hash",
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`."""
    groups = checkpoint_to_parquet(
        near_duplicate_groups(docs, shingle_words, max_distance), "groups"
    )
    duplicate_keys = (
        groups.filter("is_first")
        .groupBy("doc_id", "text_hash")
        .count()
        .filter("count > 1")
        .drop("count")
    )
    keys_to_drop = groups.filter("not is_first").select("doc_id", "text_hash")
    if duplicate_keys.isEmpty():
        return filter_by_document_keys(docs, keys_to_drop, "anti")
    deduplicated = filter_by_document_keys(docs, duplicate_keys, "semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return filter_by_document_keys(
        docs, keys_to_drop.union(duplicate_keys), "anti"
    ).union(deduplicated)


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return one bit mask per hash table, such that fingerprints within ``max_distance`` match under at least one.

    Larger inputs use more blocks, and therefore longer keys, to keep bucket sizes from growing.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("the distance must be between 0 and 16 bits")
    for n_blocks in count(max_distance + 1):
        blocks = [
            sum(1 << bit for bit in range(64) if bit * n_blocks // 64 == block)
            for block in range(n_blocks)
        ]
        masks = [
            sum(subset) for subset in combinations(blocks, n_blocks - max_distance)
        ]
        is_selective = n_fingerprints <= _MAX_EXPECTED_COLLISIONS << min(
            mask.bit_count() for mask in masks
        )
        if is_selective or math.comb(n_blocks + 1, max_distance) > _MAX_TABLES:
            return np.array(masks, np.uint64).view(np.int64).tolist()


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return the connected components (``node, root``) of a table of distinct ``fingerprint`` values.

    Each bucket is split into cells of about ``cell_size`` rows, and pairs are compared within each cell. This
    connects most of a large near-duplicate group. Oversized buckets are then compared across cells,
    skipping pairs within the largest component because they are already connected.
    Buckets skewed by unrelated fingerprints are first split again on additional blocks.
    """
    masks = block_masks(fingerprints.count(), max_distance)
    keys = [
        _bucket_key(lit(table_id), mask=mask) for table_id, mask in enumerate(masks)
    ]
    entries = fingerprints.select("fingerprint", explode(array(*keys)).alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size"))
    entries = checkpoint_to_parquet(
        join_summary(entries, sizes, ["bucket"], "size").filter("size > 1"), "buckets"
    )

    intra_cell_edges = _spanning_edges(
        entries.withColumn("cell", _assign_cell("size", cell_size)), max_distance
    )
    components = checkpoint_to_parquet(
        connected_components(intra_cell_edges), "components"
    )
    skewed_entries = entries.filter(col("size") > cell_size)
    if skewed_entries.isEmpty():
        return components
    rebucketed = _split_skewed_buckets(
        _with_roots(skewed_entries, components), max_distance, cell_size
    )
    cross_cell_edges = _spanning_edges(
        _assign_outlier_cells(rebucketed, cell_size), max_distance
    )
    return connected_components(components.union(cross_cell_edges))


def _with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _assign_cell(size_col: str, cell_size: int) -> Column:
    return pmod(xxhash64("bucket", "fingerprint"), ceil(col(size_col) / cell_size))


def _count_outliers(members: DataFrame, *keys: str) -> DataFrame:
    """Return each group's ``size``, largest component (``main_root``) and count of outliers outside it (``strays``)."""
    component_sizes = members.groupBy(*keys, "root").count()
    return component_sizes.groupBy(*keys).agg(
        F.sum("count").alias("size"),
        F.max(struct("count", "root"))["root"].alias("main_root"),
        (F.sum("count") - F.max("count")).alias("strays"),
    )


def _split_skewed_buckets(
    entries: DataFrame, max_distance: int, cell_size: int, level: int = 0
) -> DataFrame:
    """Split outlier-heavy buckets; return members of buckets with outliers, joined to :func:`_count_outliers` stats.

    The pigeonhole principle also applies within a bucket, for any other partition of the bits into blocks.
    A bucket is split only if that more than halves the pairs to compare, which keeps the recursion shallow.
    """
    entries = checkpoint_to_parquet(
        entries.select("bucket", "fingerprint", "root"), "crowded-buckets"
    )
    bucket_stats = checkpoint_to_parquet(_count_outliers(entries, "bucket"), "strays")
    members = join_summary(entries, bucket_stats, ["bucket"], "size").filter(
        "strays > 0"
    )
    has_many_outliers = col("strays") > cell_size
    if bucket_stats.filter(has_many_outliers).isEmpty():
        return members

    masks = _interleaved_masks(max_distance + 1, level)
    sub_bucket = explode(
        array(*(_bucket_key(col("bucket"), lit(mask), mask=mask) for mask in masks))
    )
    n_pairs = col("size").cast("double") * col("strays")
    split_stats = _count_outliers(
        members.filter(has_many_outliers).withColumn("part", sub_bucket),
        "bucket",
        "part",
    )
    costs = bucket_stats.join(
        split_stats.groupBy("bucket").agg(F.sum(n_pairs).alias("pairs_if_cut")),
        "bucket",
        "left",
    )
    split_plan = costs.select(
        *bucket_stats.columns,
        (2 * col("pairs_if_cut") < n_pairs).eqNullSafe(True).alias("is_cut"),
    )
    flagged = join_summary(
        entries, checkpoint_to_parquet(split_plan, "cuts"), ["bucket"], "size"
    )
    rebucketed = _split_skewed_buckets(
        flagged.filter("is_cut").withColumn("bucket", sub_bucket),
        max_distance,
        cell_size,
        level + 1,
    )
    return (
        flagged.filter("strays > 0 and not is_cut")
        .drop("is_cut")
        .unionByName(rebucketed)
    )


def _bucket_key(*prefix_cols: Column, mask: int) -> Column:
    return xxhash64(*prefix_cols, col("fingerprint").bitwiseAND(mask))


def _interleaved_masks(n_blocks: int, level: int) -> list[int]:
    """Assign bits to block masks round-robin, with a per-level shift so each level splits the earlier blocks."""
    block_by_bit = [(bit + level * (bit // n_blocks)) % n_blocks for bit in range(64)]
    masks = [
        sum(1 << bit for bit in range(64) if block_by_bit[bit] == block)
        for block in range(n_blocks)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_outlier_cells(members: DataFrame, cell_size: int) -> DataFrame:
    """Replicate rows so each outlier (outside its bucket's largest component) shares a cell with every other member."""

    def all_cells(size_col: str) -> Column:
        return sequence(lit(0), ceil(col(size_col) / cell_size) - 1)

    member_cells = transform(
        all_cells("strays"), lambda cell: array(cell, _assign_cell("size", cell_size))
    )
    outlier_cells = transform(
        all_cells("size"), lambda cell: array(_assign_cell("strays", cell_size), cell)
    )
    needs_outlier_cells = (col("root") != col("main_root")) & (col("size") > cell_size)
    cells = when(needs_outlier_cells, concat(member_cells, outlier_cells)).otherwise(
        member_cells
    )
    return members.withColumn("cell", explode(cells))


def _spanning_edges(entries: DataFrame, max_distance: int) -> DataFrame:
    """Return edges connecting all near-duplicate pairs per ``bucket`` and ``cell``, at most one per fingerprint."""
    cells = entries.groupBy("bucket", "cell").agg(
        collect_list("fingerprint").alias("members")
    )
    candidate_cells = cells.filter(size("members") > 1).select("members")
    return candidate_cells.mapInArrow(
        partial(_link_cells, max_distance), "node bigint, root bigint"
    )


def _link_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each cell by increasing index offset, vectorized across the cells of a batch."""
    for batch in batches:
        fingerprints = batch["members"].flatten().to_numpy()
        bits = fingerprints.view(np.uint64)
        sizes = batch["members"].value_lengths().to_numpy()
        cell_end = np.repeat(np.cumsum(sizes), sizes)
        root = np.arange(len(fingerprints))
        active = np.arange(len(fingerprints))
        for offset in range(1, sizes.max(initial=0)):
            active = active[active + offset < cell_end[active]]
            matches = active[
                np.bitwise_count(bits[active] ^ bits[active + offset]) <= max_distance
            ]
            root = union_components(root, matches, matches + offset)
        is_non_root = fingerprints != fingerprints[root]
        yield pa.record_batch(
            {"node": fingerprints[is_non_root], "root": fingerprints[root[is_non_root]]}
        )
