"""Tests for the skew-handling operators, with thresholds low enough to exercise every code path."""

import datetime
import itertools
import random
import statistics
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from shelftrail.operators.asof import join_as_of
from shelftrail.operators.dedup import filter_to_max_date, first_per_key
from shelftrail.operators.graphs import connected_components, follow_links
from shelftrail.operators.incremental import filter_new_rows
from shelftrail.operators.medians import median_by_key
from shelftrail.operators.similarity import single_edit_edges, jaccard_similarity_join
from shelftrail.operators.skew import (
    HotKeys,
    join_lookup,
    join_summary,
    repartition_small_scan,
    with_running_total,
)
from shelftrail.plans.marts.unified import product_price_ranges
from shelftrail.plans.observations import daily_prices
from shelftrail.sources.tables import read_prices
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    parse_timestamp,
    create_df,
    measured_work,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)


def test_salted_join_matches_unsalted_join(spark):
    df = spark.range(300).selectExpr("id", "if(id < 100, -1, id % 40) AS key")
    summary_df = df.groupBy("key").agg(
        count("*").alias("size"), F.min("id").alias("first")
    )
    assert_rows_equal(
        join_summary(df, summary_df, ["key"], "size", rows_per_task=7),
        df.join(summary_df, "key"),
    )


@pytest.mark.parametrize(("value", "partitions"), [("id", 8), ("'a copy'", 60)])
def test_salted_join_distributes_hot_key_across_partitions(spark, value, partitions):
    df = spark.range(3000, numPartitions=partitions).selectExpr(
        f"{value} AS value", "if(id < 2000, -1, id) AS key"
    )
    summary_df = df.groupBy("key").agg(count("*").alias("size")).hint("merge")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = join_summary(df, summary_df, ["key"], "size", rows_per_task=50)
        rows_per_partition = Counter(
            collect_sorted_rows(joined_df.select(spark_partition_id()))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(rows_per_partition.values()) < 1000


@pytest.mark.parametrize(
    ("max_bytes", "strategy"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, max_bytes, strategy):
    lookup_df = spark.range(40).selectExpr("id AS key", "repeat('x', 20) AS text")
    joined_df = join_lookup(
        spark.range(300).selectExpr("id % 50 AS key"),
        lookup_df,
        ["key"],
        max_bytes,
        rows_per_task=2,
    )
    assert strategy in get_physical_plan(joined_df)
    assert joined_df.count() == 240


@pytest.mark.parametrize("broadcast_keys", [2, 100])
def test_only_hot_key_rows_are_salted_and_enriched_with_summary(spark, broadcast_keys):
    df = spark.range(300).selectExpr("id", "if(id < 250, id % 5, id) AS key")
    summary_df = df.groupBy("key").agg(
        count("*").alias("size"), F.max("id").alias("last")
    )
    salted_rows = collect_sorted_rows(
        HotKeys(summary_df, ["key"], "size", ["last"], 20, broadcast_keys).salted(df)[
            "id", "last", "_salt"
        ]
    )
    assert {row_id: last_id for row_id, last_id, _ in salted_rows} == {
        n: 245 + n % 5 if n < 250 else None for n in range(300)
    }
    assert {(last_id is not None, salt) for _, last_id, salt in salted_rows} == {
        (False, 0),
        (True, 0),
        (True, 1),
        (True, 2),
    }


def test_superseded_rows_are_dropped_before_the_shuffle(spark):
    df = spark.range(6000, numPartitions=4).selectExpr(
        "id % 10 AS key", "id div 20 AS day", "id"
    )
    with measured_work(spark) as metrics:
        assert_rows_equal(
            filter_to_max_date(df, ["key"], "day"),
            [(row_id % 10, 299, row_id) for row_id in range(5980, 6000)],
        )
    assert metrics["shuffled"] < 200


def test_tied_hot_key_rows_are_distributed_across_partitions(spark):
    df = spark.range(4000, numPartitions=8).selectExpr(
        "if(id < 3900, null, id) AS key", "int(id >= 1000) AS day", "id"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        latest_rows = collect_sorted_rows(
            filter_to_max_date(df, ["key"], "day", rows_per_task=50).select(
                "id", spark_partition_id()
            )
        )
    assert sorted(row_id for row_id, _ in latest_rows) == list(range(1000, 4000))
    assert max(Counter(partition_id for _, partition_id in latest_rows).values()) < 1000


def test_scan_is_repartitioned_only_when_it_has_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert "Exchange" in get_physical_plan(
        repartition_small_scan(spark.range(1000, numPartitions=1))
    )
    assert "Exchange" not in get_physical_plan(
        repartition_small_scan(spark.range(1000, numPartitions=parallelism + 1))
    )


def test_existing_keys_are_filtered_after_deduplication(spark):
    candidates_df = first_per_key(
        spark.range(300).selectExpr("id % 3 AS key", "id"), ["key"], ["id"]
    )
    new_df = filter_new_rows(candidates_df, spark.range(2).toDF("key"), "key")
    assert "Join" not in get_physical_plan(new_df).partition("WindowGroupLimit")[2]
    assert_rows_equal(new_df, [(2, 2)])


def test_running_total_numbers_rows_consecutively_per_key(spark):
    df = spark.range(200).selectExpr("id", "if(id < 150, 'hot', 'cold') AS key")
    numbered_df = with_running_total(df, ["key"], col("id") % 9, ["id"], lit(1))
    expected = [
        (key, row_number, size)
        for key, size in (("hot", 150), ("cold", 50))
        for row_number in range(1, size + 1)
    ]
    assert_rows_equal(
        numbered_df.select("key", "running_total", "group_total"), expected
    )


def test_median_is_exact_across_buckets(spark):
    rng = random.Random(1)
    sample_values = [-(2**31), -70_000, -1, 0, 1, 65_535, 65_536, 900_000, 2**31 - 1]
    values_by_key = {key: rng.choices(sample_values, k=key + 1) for key in range(30)}
    rows_with_nulls = [
        (key, value)
        for key, values in values_by_key.items()
        for value in [*values, None]
    ]
    df = create_df(spark, "key int, value int", rows_with_nulls)
    expected = [
        (key, statistics.median_low(values), len(values))
        for key, values in values_by_key.items()
    ]
    assert_rows_equal(median_by_key(df, ["key"], "value"), expected)


@pytest.mark.parametrize("period", [slice(0, 60), slice(30, 45)])
def test_as_of_join_finds_the_latest_fact_in_any_bucket(spark, period):
    rng = random.Random(2)
    timestamps = [
        parse_timestamp("2024-01-01") + datetime.timedelta(minutes=20 * step)
        for step in range(60)
    ]
    facts = [
        (key, ts, rng.randrange(99)) for key in "ab" for ts in rng.sample(timestamps, 9)
    ]
    probes = [
        (key, ts)
        for key in "abc"
        for ts in timestamps[period][::2] + timestamps[period][:4]
    ]
    probe_df = create_df(spark, "k string, t timestamp_ntz", probes)
    tied_facts = [(key, ts, value + 1) for key, ts, value in facts]
    joined_df = join_as_of(
        probe_df,
        create_df(spark, "k string, t timestamp_ntz, v int", tied_facts + facts),
        ["k"],
        "t",
    )
    expected = [
        (
            key,
            ts,
            *max(
                (fact[1:] for fact in facts if fact[0] == key and fact[1] <= ts),
                default=(None, None),
            ),
        )
        for key, ts in probes
    ]
    assert_rows_equal(
        joined_df.select("k", "t", col("known.t").alias("known_at"), "known.v"),
        expected,
    )


@pytest.mark.parametrize("edges_per_task", [30, 1000])
def test_connected_components_of_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((399, leaf) for leaf in range(300, 399)),
        (7, 7),
        (900, 900),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    components = brute_force.find_connected_components(itertools.chain(*edges), edges)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a int, b int", edges), edges_per_task),
        expected,
    )


def test_follow_links_traverses_short_and_long_chains(spark):
    rng = random.Random(4)
    groups = {
        group: {node: rng.choice([None, *range(8)]) for node in range(1 + group % 7)}
        for group in range(30)
    }
    groups[98] = {node: node + 1 for node in range(21)}
    groups[99] = {**groups[98], 20: 5, 50: 0}
    link_rows = [(group, *link) for group in groups for link in groups[group].items()]
    links_df = create_df(spark, "group int, node int, next int", link_rows)
    start_nodes_df = create_df(
        spark,
        "group int, start int, nodes int",
        [(group, 0, len(groups[group])) for group in groups],
    )
    expected = [
        (group, step, node)
        for group in groups
        for step, node in enumerate(brute_force.walk(groups[group], 0))
    ]
    assert_rows_equal(
        follow_links(links_df, start_nodes_df, short_chain=4).select(
            "group", "step", "node"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("threshold", "short_set"),
    [(Fraction(4, 5), 14), (Fraction(4, 5), 8), (Fraction(1, 2), 5), (Fraction(1), 3)],
)
def test_jaccard_join_finds_all_pairs_meeting_threshold(spark, threshold, short_set):
    rng = random.Random(5)

    def generate_word_sets():
        return [
            (set_id, rng.sample("abcdefghijklm", rng.randint(1, 13)))
            for set_id in range(150)
        ]

    left = generate_word_sets()
    right = generate_word_sets()
    scores = {
        (i, j): Fraction(len({*a} & {*b}), len({*a, *b}))
        for i, a in left
        for j, b in right
    }
    input_dfs = [
        create_df(spark, "id int, words array<string>", rows) for rows in (left, right)
    ]
    matches_df = jaccard_similarity_join(*input_dfs, threshold, short_set)
    assert_rows_equal(
        matches_df,
        [(*pair, float(score)) for pair, score in scores.items() if score >= threshold],
    )


def test_single_edit_edges_yield_same_components_as_brute_force(spark):
    rng = random.Random(6)
    words = {"".join(rng.choices("aé🌟b", k=rng.randint(3, 6))) for _ in range(250)}
    pairs = [
        pair
        for pair in itertools.combinations(words, 2)
        if brute_force.edit_distance(*pair) == 1
    ]
    edges = collect_sorted_rows(
        single_edit_edges(create_df(spark, "word string", zip(words)))
    )
    assert brute_force.find_connected_components(
        words, edges
    ) == brute_force.find_connected_components(words, pairs)


def test_daily_prices_prune_filter_and_reduce_before_the_shuffle(spark, sample_dir):
    pre_shuffle_plan = get_physical_plan(
        daily_prices(read_prices(spark, sample_dir))
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Exchange" not in pre_shuffle_plan
    assert (
        "ReadSchema: struct<created_at:timestamp_ntz,price:int,item_url:string>"
        in pre_shuffle_plan
    )
    assert (
        "GreaterThanOrEqual(created_at"
        in pre_shuffle_plan.partition("PushedFilters")[2]
    )


def test_clustered_table_is_grouped_without_a_shuffle(spark, messy_dir):
    assert "Exchange" not in get_physical_plan(product_price_ranges(spark, messy_dir))


def test_hot_keys_beyond_broadcast_limit_are_salted(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 2900, id % 6, id) AS key")
    summary_df = df.groupBy("key").agg(count("*").alias("size")).hint("merge")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = join_summary(
            df, summary_df, ["key"], "size", rows_per_task=20, broadcast_keys=2
        )
        rows_with_partition = collect_sorted_rows(
            joined_df.withColumn("task", spark_partition_id())
        )
    assert_rows_equal(
        [row[:3] for row in rows_with_partition], df.join(summary_df, "key")
    )
    assert all(
        len(
            {
                partition_id
                for key, *_, partition_id in rows_with_partition
                if key == hot_key
            }
        )
        > 3
        for hot_key in range(6)
    )


def test_jaccard_join_matches_large_sets_with_small_vocabulary_across_tiles(spark):
    rng = random.Random(3)
    left, right = (
        [(set_id, rng.sample("abcdefghijklmnopqrstuv", 17)) for set_id in range(150)]
        for _ in range(2)
    )
    scores = (
        (i, j, len({*a} & {*b}) / len({*a} | {*b})) for i, a in left for j, b in right
    )
    input_dfs = (
        create_df(spark, "id int, words array<string>", rows) for rows in (left, right)
    )
    assert_rows_equal(
        jaccard_similarity_join(*input_dfs, Fraction(4, 5), tile_size=40),
        [pair for pair in scores if pair[2] >= 0.8],
    )
