"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from shelftrail.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, create_df, measured_work

UINT64_MASK = 2**64 - 1


def signed(bits):
    return bits - 2**64 if bits >> 63 else bits


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_components(fingerprints):
    components = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(components, 2):
        if ((left ^ right) & UINT64_MASK).bit_count() <= 4 and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_groups_match_brute_force_reference(spark):
    docs = [
        (i, generate_text(i % 9, 400) + " " + generate_text(i, i % 20))
        for i in range(90)
    ]
    docs += [
        (100, "ONE two"),
        (101, "one\x0btwo"),
        (102, "É a b c"),
        (103, "é a b c"),
        (104, "a\xa0b"),
    ]
    docs += make_edge_case_documents()
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    components = reference_components(fp for _, fp in fingerprints)

    def get_min_doc_id(fp):
        return min(
            {doc_id for doc_id, other_fp in fingerprints if other_fp in components[fp]}
            - {None},
            default=None,
        )

    actual_df = near_duplicate_groups(create_documents_df(spark, docs)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert max(map(len, components.values())) > 2
    assert_rows_equal(
        actual_df, [(doc_id, fp, get_min_doc_id(fp)) for doc_id, fp in fingerprints]
    )


@pytest.mark.parametrize("cell_size", [8, 1024])
def test_skewed_buckets_preserve_all_links(spark, cell_size):
    rng = random.Random(4)
    base_fp = rng.getrandbits(64)
    cluster = {
        base_fp ^ sum(1 << bit for bit in rng.sample(range(34), rng.randint(0, 9)))
        for _ in range(500)
    }
    fingerprints = list(
        map(signed, cluster | {rng.getrandbits(64) for _ in range(100)})
    )
    expected = [
        (fp, min(group))
        for fp, group in reference_components(fingerprints).items()
        if fp != min(group)
    ]
    assert_rows_equal(
        link_fingerprints(
            create_df(spark, "fingerprint bigint", zip(fingerprints)), 4, cell_size
        ),
        expected,
    )


def test_oversized_bucket_of_unrelated_fingerprints_is_subdivided(spark):
    rng = random.Random(6)
    # These fingerprints share their upper 13 bits, so they all fall into the same bucket.
    unrelated = [rng.getrandbits(51) for _ in range(20_000)]
    pairs = [
        (fp, fp ^ sum(1 << bit for bit in rng.sample(range(51), 4)))
        for fp in unrelated[:500]
    ]
    fingerprints_df = create_df(
        spark,
        "fingerprint bigint",
        zip([*unrelated, *(near_duplicate for _, near_duplicate in pairs)]),
    )
    with measured_work(spark) as metrics:
        assert_rows_equal(
            link_fingerprints(fingerprints_df, 4, cell_size=64),
            [(max(pair), min(pair)) for pair in pairs],
        )
    # A cell-by-cell comparison of all pairs would replicate each fingerprint to over 600 cells.
    assert metrics["shuffled"] < 60 * len(unrelated)


@pytest.mark.parametrize("fingerprints", [1, 10**7, 10**11])
def test_near_duplicates_share_blocking_key_at_any_scale(fingerprints):
    rng = random.Random(5)
    masks = block_masks(fingerprints, 4)
    assert all(
        fingerprints >> (mask & UINT64_MASK).bit_count() <= 128 for mask in masks
    )
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 300)
    text_b = generate_text(2, 300)
    docs_df = create_documents_df(
        spark,
        [
            (5, text_a),
            (3, text_a.upper()),
            (3, text_a.upper()),
            (None, text_a),
            (5, text_b),
            (7, ""),
            (6, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(3, text_a.upper()), (5, text_b), (6, None)],
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
