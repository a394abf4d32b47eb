"""Tests for benchmark decontamination against a brute-force comparison of all windows."""

import random
import re

import pytest

from shelftrail.llm.decontamination import (
    WORDS_PER_PASSAGE,
    OverlapRule,
    decontaminate,
    find_overlaps,
)
from shelftrail.llm.seed_filter import apply_bloom_filter
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, measured_work, get_physical_plan

REPORT_COLUMNS = ["doc_id", "item_id", "first_word", "end_word", "matched_words"]
BROADCAST, SHUFFLED = {}, {"broadcast_words": 0}


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id bigint, text string", items)
    )


def brute_force_overlaps(docs, items, rule=OverlapRule()):
    for doc_id, doc_text in docs:
        for item_id, item_text in items:
            doc_words, item_words = (
                re.findall(r"\w+", text.lower()) for text in (doc_text, item_text)
            )
            min_matches, windows = (
                min(len(item_words), rule.window - rule.substitutions),
                [],
            )
            for shift in range(-len(item_words), len(doc_words)):
                matches = [
                    pos
                    for pos, word in enumerate(item_words, start=shift)
                    if 0 <= pos < len(doc_words) and doc_words[pos] == word
                ]
                windows += [
                    [pos for pos in matches if start <= pos < start + rule.window]
                    for start in matches
                ]
            windows = [
                window
                for window in windows
                if len(window) >= min_matches >= rule.min_item_words
            ]
            if windows:
                yield doc_id, item_id, min(map(min, windows)), max(
                    map(max, windows)
                ) + 1, max(map(len, windows))


@pytest.mark.parametrize(
    "limits", [BROADCAST, SHUFFLED, SHUFFLED | {"words_per_block": 100}]
)
def test_overlaps_match_brute_force(spark, limits):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(100 + item_id, length))
        for item_id, length in enumerate([5, 8, 9, 11, 13, 14, 30, 45, 60])
    ]
    docs = []
    for doc_id in range(120):
        words = rng.choice(items)[1].split()[rng.choice([0, 0, 3]) :][
            : rng.choice([9, 10, 13, 60])
        ]
        substitution_rate = rng.choice([0, 0.1, 0.25, 0.4])
        passage = " ".join(
            "other" if rng.random() < substitution_rate else word.upper()
            for word in words
        )
        docs.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.choice([0, 1, 20]))}\n{passage}, {generate_text(-doc_id, doc_id % 3)}",
            )
        )
    expected = list(brute_force_overlaps(docs, items))
    overlaps_df = find_overlaps(
        create_documents_df(spark, docs), create_benchmark_df(spark, items), **limits
    )
    assert 20 < len(expected) < 100
    assert_rows_equal(overlaps_df.select(REPORT_COLUMNS), expected)


@pytest.mark.parametrize("limits", [BROADCAST, SHUFFLED])
def test_finds_overlap_across_passage_boundaries(spark, limits):
    item_text = generate_text(1, 2 * WORDS_PER_PASSAGE + 50)
    docs = [
        (1, " ".join(item_text.split()[WORDS_PER_PASSAGE - 5 : WORDS_PER_PASSAGE + 5])),
        (2, item_text),
    ]
    overlaps_df = find_overlaps(
        create_documents_df(spark, docs),
        create_benchmark_df(spark, [(7, item_text)]),
        **limits,
    )
    assert_rows_equal(
        overlaps_df.select(REPORT_COLUMNS),
        [(1, 7, 0, 10, 10), (2, 7, 0, 2 * WORDS_PER_PASSAGE + 50, 13)],
    )


def test_drops_only_contaminated_rows_despite_null_and_duplicate_ids(spark):
    item_text = generate_text(5, 20)
    contaminated_docs = [
        (906, item_text),
        (906, item_text),
        (None, f"{generate_text(6, 50_000)} {item_text}"),
    ]
    docs_df = create_documents_df(
        spark, [*make_edge_case_documents(), *contaminated_docs]
    )
    benchmark_df = create_benchmark_df(
        spark, [(None, item_text), (None, item_text), (2, None), (3, "")]
    )
    for limits in (BROADCAST, SHUFFLED):
        overlaps_df = find_overlaps(docs_df, benchmark_df, **limits)
        assert_rows_equal(
            overlaps_df.select(REPORT_COLUMNS),
            [(906, None, 0, 20, 13), (None, None, 50_000, 50_020, 13)],
        )
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), make_edge_case_documents())


def test_empty_inputs_have_no_overlaps(spark):
    assert find_overlaps(
        create_documents_df(spark, []),
        create_benchmark_df(spark, [(1, generate_text(1, 20))]),
    ).isEmpty()
    assert find_overlaps(
        create_documents_df(spark, []),
        create_benchmark_df(spark, [(1, generate_text(1, 20))]),
        **SHUFFLED,
    ).isEmpty()
    assert (
        decontaminate(
            create_documents_df(spark, [(1, generate_text(1, 20))]),
            create_benchmark_df(spark, []),
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("11111",))


@pytest.mark.parametrize("limits", [BROADCAST, SHUFFLED])
def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, limits):
    plan = get_physical_plan(
        find_overlaps(
            create_documents_df(spark, [(1, "a")]),
            create_benchmark_df(spark, [(1, generate_text(1, 20))]),
            **limits,
        )
    )
    assert not re.search("Python|Arrow|Pandas|NestedLoop", plan)


def test_seeds_of_clean_documents_are_not_shuffled(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id, 1000)) for doc_id in range(100)]
    )
    with measured_work(spark) as metrics:
        overlaps_df = find_overlaps(
            docs_df, create_benchmark_df(spark, [(1, generate_text(7, 30))]), **SHUFFLED
        )
        assert_rows_equal(overlaps_df.select(REPORT_COLUMNS), [(7, 1, 0, 30, 13)])
    assert metrics["shuffled"] < 5000


@pytest.mark.parametrize(
    ("max_bytes", "most_others"), [(10**6, 100), (40_960, 1000), (0, 50_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_bytes, most_others):
    hashes_df = spark.range(120_000).selectExpr(
        "id", "if(id = 0, null, xxhash64(id)) AS hash"
    )
    filtered_df = apply_bloom_filter(
        hashes_df, hashes_df.where("id < 20000"), "hash", max_bytes
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 19_999 and false_positives < most_others
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop", get_physical_plan(filtered_df)
    )
