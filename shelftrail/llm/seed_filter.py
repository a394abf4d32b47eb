"""A blocked Bloom filter over 64-bit hashes, built and probed with built-in Spark functions only.

Each hash sets four bits within one 64-bit cell, so a probe is a single array access (Putze, Sanders and
Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The cells are broadcast as a table of pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    get,
    isnotnull,
    lit,
    pmod,
    sort_array,
    struct,
)

MAX_FILTER_BYTES = 64 * 1024 * 1024

_CELLS_PER_PAGE = 1024
_PAGE_BYTES = 8 * _CELLS_PER_PAGE
# The hash modulo the cell count selects a cell; the six hash bits at each offset select a bit within it.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


def apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, hash_col: str, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return rows of ``df`` whose ``hash_col`` is in ``build_df``, plus some false positives. Nulls never match.

    The filter has one cell per build-side hash, up to ``max_bytes``. Beyond that the false positive
    rate rises, but there are never false negatives. ``df`` is not shuffled.
    """
    n_pages = max(
        1, min(build_df.count() // _CELLS_PER_PAGE + 1, max_bytes // _PAGE_BYTES)
    )
    cell = pmod(col(hash_col), lit(n_pages * _CELLS_PER_PAGE))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(`{hash_col}`, {offset}) & 63))"
            for offset in _HASH_BIT_OFFSETS
        )
    )

    empty_cells = df.sparkSession.range(n_pages * _CELLS_PER_PAGE).select("id", lit(0))
    cell_masks = (
        build_df.filter(isnotnull(hash_col))
        .select(cell.alias("cell"), mask.alias("bits"))
        .union(empty_cells)
    )
    pages = (
        cell_masks.groupBy("cell")
        .agg(bit_or("bits").alias("bits"))
        .groupBy((col("cell") % n_pages).alias("_page"))
        .agg(sort_array(collect_list(struct("cell", "bits")))["bits"].alias("_cells"))
    )
    might_contain = get("_cells", (cell / n_pages).cast("int")).bitwiseAND(mask) == mask
    return df.join(
        broadcast(pages), (cell % n_pages == col("_page")) & might_contain
    ).drop("_page", "_cells")
