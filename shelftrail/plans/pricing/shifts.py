"""Detect level shifts (change points) in each product's price history.

Levels are medians and costs are absolute deviations, so promotions and misparsed prices aren't mistaken for shifts.
"""

from __future__ import annotations

from collections.abc import Iterable
from heapq import heappush, heappushpop

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    get,
    inline,
    size,
    sort_array,
    struct,
)

from shelftrail.plans.observations import daily_prices
from shelftrail.session import register_module_by_value
from shelftrail.sources.tables import read_prices

register_module_by_value(__name__)

MIN_DAYS = 5

_SPLIT_FIELDS = (
    "split_cost",
    "days_before",
    "price_before",
    "price_after",
    "flat_cost",
)


def running_medians_and_costs(prices: Iterable[int]) -> list[tuple[int, int]]:
    """Return the lower median and the sum of absolute deviations from it for each prefix of ``prices``."""
    lower_heap = []
    upper_heap = []
    sum_diff = 0
    prefix_stats = []
    for price in prices:
        # ``lower_heap`` is negated to act as a max-heap; ``sum_diff`` is the upper half's sum minus the lower half's.
        if len(lower_heap) == len(upper_heap):
            popped = heappushpop(upper_heap, price)
            heappush(lower_heap, -popped)
            sum_diff += price - 2 * popped
        else:
            popped = -heappushpop(lower_heap, -price)
            heappush(upper_heap, popped)
            sum_diff += 2 * popped - price
        prefix_stats.append(
            (
                -lower_heap[0],
                sum_diff - lower_heap[0] * (len(lower_heap) - len(upper_heap)),
            )
        )
    return prefix_stats


def _best_split(prices: Column, min_days: int) -> Column:
    """Return an array with the lowest-cost split (earliest on ties), or empty if no split lowers the cost."""

    def find_split(values: list[int]) -> list[tuple]:
        prefix_stats = running_medians_and_costs(values)
        suffix_stats = running_medians_and_costs(reversed(values))[::-1]
        split_indices = range(min_days, len(values) - min_days + 1)
        cost, split_index = min(
            (prefix_stats[i - 1][1] + suffix_stats[i][1], i) for i in split_indices
        )
        flat_cost = prefix_stats[-1][1]
        return (
            [
                (
                    cost,
                    split_index,
                    prefix_stats[split_index - 1][0],
                    suffix_stats[split_index][0],
                    flat_cost,
                )
            ]
            if cost < flat_cost
            else []
        )

    @arrow_udf(
        "array<struct<" + ", ".join(f"{name}: bigint" for name in _SPLIT_FIELDS) + ">>"
    )
    def best_split(histories: pa.Array) -> pa.Array:
        arrow_type = pa.list_(pa.struct(dict.fromkeys(_SPLIT_FIELDS, pa.int64())))
        return pa.array(
            [find_split(history.values.to_numpy().tolist()) for history in histories],
            arrow_type,
        )

    return best_split(prices)


def level_shifts(observations: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Return products whose daily prices fit two levels, of at least ``min_days`` each, better than one.

    ``shift_day`` starts the second level. There is one price per day, so the date range bounds each history array.
    """
    history = sort_array(collect_list(struct("day", "price"))).alias("history")
    products = daily_prices(observations).repartition("url").groupBy("url").agg(history)
    eligible_products = products.filter(size("history") >= 2 * min_days)
    return eligible_products.select(
        "*", inline(_best_split(col("history.price"), min_days))
    ).select(
        "url",
        get("history.day", col("days_before").cast("int")).alias("shift_day"),
        col("price_before").cast("int"),
        col("price_after").cast("int"),
        "days_before",
        (size("history") - col("days_before")).alias("days_after"),
        "split_cost",
        "flat_cost",
    )


def price_level_shifts(
    spark: SparkSession, data_dir: str, min_days: int = MIN_DAYS
) -> DataFrame:
    """Find the day on which each marketplace product's price moved to a new level; see :func:`level_shifts`."""
    return level_shifts(read_prices(spark, data_dir), min_days)
