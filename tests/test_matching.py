"""Tests for brand matching and alias clustering against brute-force pairwise comparisons."""

import itertools
from collections import Counter

import pytest

from shelftrail.operators.brand_match import best_weighted_brand, closest_brand
from shelftrail.plans.matching.brands import brand_alias_clusters, fuzzy_brand_match
from tests import brute_force, messy
from tests.support import assert_rows_equal, create_df, read_records


def expected_matches(data_dir):
    names, brands = (
        {
            brute_force.normalize_text(row[column])
            for row in read_records(data_dir, table)
        }
        - {""}
        for table, column in (("market_feed", "name"), ("brand_list", "brand"))
    )
    return [(name, *brute_force.find_closest_brand(name, brands)) for name in names]


def test_fuzzy_match_finds_the_best_brand(spark, data_root, messy_dir, empty_dir):
    for data_dir in (f"{data_root}/sf0.001", messy_dir, empty_dir):
        assert_rows_equal(
            fuzzy_brand_match(spark, data_dir), expected_matches(data_dir)
        )


@pytest.mark.parametrize("match", [closest_brand, best_weighted_brand])
def test_matches_are_independent_of_dictionary_block_size(spark, match):
    names_df = create_df(spark, "name string", zip(messy.NAMES[1:]))
    brands_df = create_df(spark, "brand string", zip(messy.BRANDS))
    assert_rows_equal(
        match(names_df, brands_df, block_bytes=12), match(names_df, brands_df)
    )


def test_alias_clusters_are_connected_components_at_edit_distance_one(spark, data_dir):
    observations = read_records(data_dir, "market_prices") + read_records(
        data_dir, "grocer_prices"
    )
    counts = Counter(
        filter(None, ((row["brand"] or "").strip(" ").lower() for row in observations))
    )
    pairs = itertools.combinations(
        [spelling for spelling in counts if len(spelling) >= 6], 2
    )
    components = brute_force.find_connected_components(
        counts, [pair for pair in pairs if brute_force.edit_distance(*pair) == 1]
    )
    expected = [
        (
            spelling,
            counts[spelling],
            min(component, key=lambda member: (-counts[member], member)),
            len(component),
        )
        for spelling, component in components.items()
    ]
    assert_rows_equal(brand_alias_clusters(spark, data_dir), expected)
