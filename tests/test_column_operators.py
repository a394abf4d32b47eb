"""Test column transformation and row filtering operators with parameters the jobs do not use."""

import hashlib
import json
import math
from collections import Counter

import pytest

from shelftrail.operators import casting, columns, days
from shelftrail.operators.chunks import assign_chunks
from shelftrail.operators.data_tests import (
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    DataTestsFailed,
    Rule,
    assert_tests_passed,
    run_rules,
)
from shelftrail.operators.dedup import latest_records
from shelftrail.operators.incremental import filter_new_rows_by_null_rule
from shelftrail.plans.cleaning.reshaping import nested_to_json
from shelftrail.plans.cleaning.rows import chunk_assign
from shelftrail.plans.cleaning.sql import ROWS_TO_CHUNK
from tests.support import (
    assert_rows_equal,
    parse_timestamp,
    create_df,
    parse_date,
    get_physical_plan,
    read_records,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def test_snake_case_conversion():
    expected = {
        "itemUrl": "item_url",
        "SKU": "s_k_u",
        "already_ok": "already_ok",
        "": "",
    }
    assert {name: columns.snake_case(name) for name in expected} == expected
    assert columns.snake_case("productSKU", ("SKU", "Code")) == "product_code"


@pytest.mark.parametrize(
    "replacement", [("a",), ("a", "b", "c"), "ab", [("a", "b"), ("c", "d")]]
)
def test_snake_case_requires_single_replacement_pair(replacement):
    with pytest.raises(ValueError, match="pair"):
        columns.snake_case("name", replacement)


def test_lineage_adds_file_path_and_single_timestamp(spark, messy_dir):
    lineage_df = columns.with_lineage(
        spark.read.parquet(f"{messy_dir}/brand_list.parquet")
    )
    [(path, last_updated)] = set(
        collect_sorted_rows(lineage_df.select("file_path", "last_updated"))
    )
    assert path.endswith("/brand_list.parquet") and last_updated is not None


def test_hash_keys_distinguish_column_boundaries(spark):
    df = create_df(
        spark, "a string, b string", [("ab", "c"), ("a", "bc"), (None, None)]
    )
    expected_keys = [
        (hashlib.md5(hash_input.encode()).hexdigest(),)
        for hash_input in ("ab-c", "a-bc", "-")
    ]
    assert_rows_equal(
        columns.add_hash_keys(df, {"key": ["a", "b"]}).select("key"), expected_keys
    )


def test_fill_from_skips_missing_source_columns(spark):
    df = create_df(
        spark,
        "a double, b double",
        [(math.nan, 2.0), (None, math.nan), (math.nan, None)],
    )
    filled_df = columns.fill_from(
        df, {"c": ["missing", "a", "a.deeper", "b"], "d": ["missing"]}
    )
    assert filled_df.columns == ["a", "b", "c"]
    assert_rows_equal(filled_df.select("c"), [(2.0,), (math.nan,), (None,)])


def test_casting_accepts_typed_input_and_custom_date_formats(spark):
    row = (1e10, "31.12.2024", 1.7e9, parse_timestamp("2024-01-01 00:00:00.5"))
    df = create_df(spark, "n double, d string, e double, t timestamp_ntz", [row])
    cast_df = casting.cast_columns(
        df,
        {"int": ["n"], "date": ["d"], "epoch": ["e"], "timestamp": ["t"]},
        "dd.MM.yyyy",
    )
    assert_rows_equal(
        cast_df,
        [
            (
                None,
                parse_date("2024-12-31"),
                "2023-11-14 22:13:20",
                parse_timestamp("2024-01-01 00:00:00.5"),
                parse_date("2023-11-14"),
            )
        ],
    )


def test_nested_columns_are_serialized_to_compact_json(spark, data_dir):
    def normalize_value(value):
        if isinstance(value, dict):
            return {
                name: normalize_value(field)
                for name, field in value.items()
                if field is not None
            }
        if isinstance(value, list):
            return [normalize_value(element) for element in value]
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    def serialize_nested(value):
        is_nested = isinstance(value, (dict, list))
        return (
            json.dumps(
                normalize_value(value), separators=(",", ":"), ensure_ascii=False
            )
            if is_nested
            else value
        )

    expected = [
        tuple(map(serialize_nested, row.values()))
        for row in read_records(data_dir, "grocer_catalog")
    ]
    assert_rows_equal(nested_to_json(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("phrase", "day"),
    [
        ("today", "2024-03-31"),
        ("yesterday", "2024-03-30"),
        ("2_weeks_ago", "2024-03-17"),
        ("1_month_ago", "2024-02-29"),
        ("13_months_ago", "2023-02-28"),
        ("4_years_ago", "2020-03-31"),
    ],
)
def test_relative_dates_resolve_against_anchor_date(phrase, day):
    assert days.resolve_relative_date(phrase, parse_date("2024-03-31")) == parse_date(
        day
    )


@pytest.mark.parametrize(
    "phrase", ["tomorrow", "3_hours_ago", "3_days", "-1_days_ago", ""]
)
def test_rejects_unknown_date_phrases(phrase):
    with pytest.raises(ValueError, match="unknown date phrase"):
        days.resolve_relative_date(phrase)


def test_relative_range_bounds_are_inclusive(spark):
    timestamps = [
        (parse_timestamp(text),)
        for text in (
            "2024-03-28 23:59:59",
            "2024-03-29",
            "2024-03-30 23:59:59.9",
            "2024-03-31",
        )
    ]
    df = create_df(spark, "t timestamp_ntz", timestamps)
    filtered_df = days.select_relative_range(
        df, "t", "2_days_ago", "yesterday", parse_date("2024-03-31")
    )
    assert_rows_equal(filtered_df, timestamps[1:3])
    assert days.resolve_relative_date("today") == days.today()


def test_latest_records_is_idempotent(spark):
    records = [
        (None, 2, "a"),
        ("", 2, "a"),
        ("", 2, "a"),
        ("", 1, "b"),
        ("x", None, "c"),
    ]
    latest_df = latest_records(
        create_df(spark, "k string, t int, v string", records), ["k"], "t"
    )
    assert_rows_equal(latest_df, [(None, 2, "a"), ("", 2, "a")])
    assert_rows_equal(latest_records(latest_df, ["k"], "t"), latest_df)


@pytest.mark.parametrize(
    ("loaded", "passing"), [([], [None, "a", "b"]), (["a"], ["b"]), (["a", None], [])]
)
def test_strict_rule_follows_three_valued_logic(spark, loaded, passing):
    incoming_df = create_df(spark, "k string", zip([None, "a", "b"]))
    existing_df = create_df(spark, "k string", zip(loaded))
    assert_rows_equal(
        filter_new_rows_by_null_rule(incoming_df, existing_df, "k", ["strict"]).select(
            "k"
        ),
        zip(passing),
    )


def test_chunks_preserve_all_rows_and_are_balanced(spark, data_dir):
    chunked_table = chunk_assign(spark, data_dir).toArrow()
    assert_rows_equal(
        chunked_table.drop_columns("chunk_id"), run_sql(data_dir, ROWS_TO_CHUNK)
    )
    assert_rows_equal(chunk_assign(spark, data_dir), chunked_table)
    sizes = Counter(chunked_table["chunk_id"].to_pylist())
    num_chunks = max(len(chunked_table) // 1000, 1)
    assert set(sizes) <= set(range(num_chunks))
    assert all(
        sizes[chunk_id] == pytest.approx(len(chunked_table) / num_chunks, rel=0.25)
        for chunk_id in range(num_chunks)
    )


def test_chunks_distribute_duplicate_rows_regardless_of_partitioning(spark):
    df = spark.range(6000).selectExpr("if(id < 4000, 0, id) AS value")
    chunked_rows = collect_sorted_rows(assign_chunks(df, 1000, copies_per_task=300))
    assert_rows_equal(assign_chunks(df.repartition(3), 1000), chunked_rows)
    assert all(
        750 <= size <= 1250
        for size in Counter(chunk_id for _, chunk_id in chunked_rows).values()
    )


def test_duplicate_rows_in_file_are_chunked_without_shuffle(spark, tmp_path):
    chunked_df = chunk_assign(
        spark, write_tables(tmp_path, market_prices=4000 * [{"price": 1}])
    )
    assert "Exchange" not in get_physical_plan(chunked_df)
    sizes = Counter(chunk_id for *_, chunk_id in collect_sorted_rows(chunked_df))
    assert all(750 <= sizes[chunk_id] <= 1250 for chunk_id in range(4))


def test_rule_on_missing_column_fails_without_affecting_other_rules(spark):
    tables = {
        "child": create_df(spark, "k int", zip([1, 1, 2, 2, 2, None])),
        "parent": create_df(spark, "k int", zip([1, 1, None])),
    }
    rules = [
        Rule("child", "gone", UNIQUE),
        Rule("child", "k", NOT_NULL),
        Rule("child", "k", UNIQUE),
        Rule("child", "k", RELATIONSHIPS, ("parent", "k")),
        Rule("parent", "k", RELATIONSHIPS, ("child", "k")),
    ]
    report_df = run_rules(tables, rules)
    assert_rows_equal(
        report_df,
        [
            (*rule[:3], failures, failures == 0)
            for rule, failures in zip(rules, [None, 1, 2, 3, 0])
        ],
    )
    assert_tests_passed(report_df.filter("table_name = 'parent'"))
    with pytest.raises(DataTestsFailed, match="child.k relationships: 3"):
        assert_tests_passed(report_df)
