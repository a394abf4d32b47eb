"""Exact top-k search by inner product over sharded vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from shelftrail.llm.ball_tree import NO_SCORE, BallTreeNode, TopKSearch
from shelftrail.session import checkpoint_to_parquet, get_shuffle_partitions

SHARD_COMPONENTS = 2**21
QUERIES_PER_BLOCK = 4096
LEAF_SIZE = 256

_MIN_SHARDS = 4
_WAVE_GROWTH = 8
# Below this squared norm, all inner products fit in 64 bits.
_MAX_SQUARED_LENGTH = 2.0**62


def quantize(embedding: Column, scale: float) -> Column:
    """Quantize each component x to ``floor(scale * x)``, or null if x is null, non-finite or out of range."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < _MAX_SQUARED_LENGTH, floor(scaled))

    return transform(embedding, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    shard_components: int = SHARD_COMPONENTS,
    queries_per_block: int = QUERIES_PER_BLOCK,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id, rank, vec_id, score``, breaking ties by smaller id.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. ``skip_own`` excludes
    candidates with the query's id. Rows are dropped if their id, vector or any component is null, or if
    their scores could overflow 64 bits. Shorter vectors are zero-padded. Duplicate rows count once, and
    queries with the same id share one result.

    Candidates are hash-partitioned into shards of about ``shard_components`` values, and each task searches
    one shard's ball tree for one block of queries. Shards are searched in waves of increasing size. A
    query's kth score after each wave is the lower bound used to prune trees and output in the next.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _filter_valid_vectors(queries, "queries")
    candidates = _filter_valid_vectors(candidates, "candidates")
    n_queries = queries.count()
    n_components = candidates.agg(F.sum(size("vector") + 1)).first()[0] or 0
    n_shards = max(_MIN_SHARDS, math.ceil(n_components / shard_components))
    row_hash = xxhash64("vec_id", "vector")

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k, skip_own, leaf_size)

    top_k = None
    bounded_queries = queries.withColumn("floor", lit(int(NO_SCORE)))
    wave_start = 0
    while True:
        wave_end = min(n_shards, max(1, wave_start * _WAVE_GROWTH))
        n_blocks = max(
            1,
            math.ceil(
                n_queries * (wave_end - wave_start) / n_shards / queries_per_block
            ),
        )
        probes = bounded_queries.withColumn(
            "step", explode(sequence(lit(wave_start), lit(wave_end - 1)))
        ).select(
            pmod(pmod(row_hash, n_shards) + col("step"), n_shards).alias("shard"),
            pmod(F.hash("vec_id", "vector"), n_blocks).alias("block"),
            *bounded_queries.columns,
        )
        sharded_candidates = candidates.select(
            pmod(row_hash, n_shards).alias("shard"),
            explode(sequence(lit(0), lit(n_blocks - 1))).alias("block"),
            *candidates.columns,
        )
        cells = _group_by_cell(probes).cogroup(_group_by_cell(sharded_candidates))
        matches = cells.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score bigint"
        )
        top_k = _rank_top_k(
            matches if top_k is None else matches.union(top_k.drop("rank")), k
        )
        if wave_end == n_shards:
            return top_k
        top_k = checkpoint_to_parquet(top_k, "best")
        wave_start = wave_end
        bounds = top_k.filter(col("rank") == k).select(
            col("query_id").alias("vec_id"), col("score").alias("floor")
        )
        bounded_queries = queries.join(bounds, "vec_id", "left").withColumn(
            "floor", coalesce("floor", lit(int(NO_SCORE)))
        )


def _filter_valid_vectors(vectors: DataFrame, checkpoint_name: str) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_vectors = typed_vectors.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    return checkpoint_to_parquet(valid_vectors.distinct(), checkpoint_name)


def _group_by_cell(df: DataFrame) -> GroupedData:
    """Group by shard and block, fixing the partition count so AQE cannot coalesce small but CPU-heavy cells."""
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), "shard", "block"
    ).groupBy("shard", "block")


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, skip_own: bool, leaf_size: int
) -> pa.Table:
    if not (len(query_block) and len(shard)):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, np.int64))
        )
    n_dims = min(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (query_block, shard)
    )
    query_ids = query_block["vec_id"].to_numpy()
    search = TopKSearch(
        query_ids,
        _to_matrix(query_block["vector"], n_dims),
        query_block["floor"].to_numpy(),
        k,
        skip_own,
    )
    search.run(
        BallTreeNode(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], n_dims), leaf_size
        )
    )
    is_hit = search.scores > NO_SCORE
    return pa.table(
        {
            "query_id": query_ids.repeat(is_hit.sum(axis=1)),
            "vec_id": search.ids[is_hit],
            "score": search.scores[is_hit],
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to ``n_dims``; query-candidate products are unaffected."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), n_dims))
    if n_dims:
        matrix[np.arange(n_dims) < lengths[:, None]] = pc.list_flatten(
            pc.list_slice(vectors, 0, n_dims)
        ).to_numpy()
    return matrix
