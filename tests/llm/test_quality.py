"""Tests for quality rules: extraction from decision trees, compilation and model fitting."""

import math

import pytest
from pyspark.sql.functions import lit

from shelftrail.llm.quality import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
    tree_paths,
)
from shelftrail.llm.text_statistics import text_statistics
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

# Transformations that corrupt synthetic prose to produce low-quality examples.
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "$$ "),
    lambda text: text.replace(" ", "\n"),
    lambda text: 80 * text[:6],
)


def labels(spark, records):
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, quality int", records)
    )


def test_computes_statistics_for_short_text(spark):
    [(stats,)] = (
        spark.range(1).select(text_statistics(lit("Ab ab 12 #.\nab\n\nab"))).collect()
    )
    assert stats[:8] == pytest.approx((6, 2, 4 / 6, 3 / 6, 2, 2 / 3, 1 / 3, 1 / 3))
    assert stats[8:] == pytest.approx((8 / 18, 1 / 8, 2 / 18, 1 / 18, 1 / 18))


def test_extracts_a_rule_for_every_tree_path():
    tree = """DecisionTreeClassificationModel
  If (feature 0 <= 9.5)
   If (feature 0 <= 1.0E-4)
    Predict: 0.0
   Else (feature 0 > 1.0E-4)
    Predict: 1.0
  Else (feature 0 > 9.5)
   Predict: 0.0"""
    rules = [" and ".join(map(str, rule)) for rule in tree_paths(tree)]
    assert rules == [
        "words <= 9.5",
        "words <= 0.0001",
        "words <= 9.5 and words > 0.0001",
        "words > 9.5",
    ]


def test_scoring_sums_weights_of_matching_rules(spark):
    uppercase_rule = (
        Condition("upper_case_share", True, 0.5),
        Condition("words", False, 2.0),
    )
    model = RuleEnsemble(
        1.0, {uppercase_rule: -3.0, (Condition("words", True, 1e-05),): 0.5}
    )
    scored_df = score_quality(
        create_documents_df(spark, enumerate([None, "A B", "A B C"])), model
    ).select("doc_id", "score")
    assert_rows_equal(
        scored_df,
        enumerate(1 / (1 + math.exp(-log_odds)) for log_odds in (1.0, -1.5, 1.5)),
    )


def test_separates_corrupted_text_from_prose_despite_label_noise(spark):
    docs = [(doc_id, generate_text(doc_id, 60 + doc_id % 50)) for doc_id in range(900)]
    docs = [
        (doc_id, text if doc_id % 3 else TEXT_CORRUPTIONS[doc_id % 4](text))
        for doc_id, text in docs
    ]
    noisy_labels = [
        (doc_id, int(bool(doc_id % 3) != (doc_id % 23 == 0))) for doc_id in range(600)
    ]
    noisy_labels += [
        (1, 1),
        (1, 0),
        (None, 1),
        (2, None),
        (4, 7),
        (906, 1),
        (901, 0),
        (5000, 1),
    ]
    docs_df = create_documents_df(spark, [*docs, *make_edge_case_documents()])
    model = fit_rule_ensemble(
        docs_df, labels(spark, noisy_labels), max_training_rows=500
    )
    scored_rows = score_quality(docs_df, model).select("doc_id", "score").collect()
    assert len(scored_rows) == len(docs) + len(make_edge_case_documents()) and all(
        0 < score < 1 for _, score in scored_rows
    )
    assert (
        sum(
            (score >= 0.5) == bool(doc_id % 3)
            for doc_id, score in scored_rows
            if doc_id in range(600, 900)
        )
        >= 290
    )
    assert 0 < len(model.weights) < 80


@pytest.mark.parametrize(
    "judged, share", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 1), (2, 0)], 0.5)]
)
def test_falls_back_to_smoothed_positive_rate_with_too_few_labels(spark, judged, share):
    docs_df = create_documents_df(spark, [(1, "a"), (2, "b")])
    assert_rows_equal(
        score_quality(
            docs_df, fit_rule_ensemble(docs_df, labels(spark, judged))
        ).select("score"),
        2 * [(share,)],
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        score_quality(
            docs_df, fit_rule_ensemble(docs_df, labels(spark, [(1, 1)]))
        ).collect()
        == []
    )
