"""Tests for language identification on mixtures of synthetic languages."""

import numpy as np
import pytest

from shelftrail.llm.language_id import (
    MAX_LANGUAGES,
    estimate_shares,
    fit_language_model,
    identify_languages,
    filter_identified_documents,
)
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to vu ze",
    "bb": "sch ung ein ach ber ö ß",
    "cc": "eau oi qué ç èr aux ill",
}


def create_labelled_df(spark, records):
    return with_conflicting_columns(
        create_df(spark, "lang string, text string", records)
    )


def generate_mixed_language_text(**word_counts):
    return " ".join(
        generate_text(7, 10 * count, SYLLABLES[lang])[: 7 * count]
        for lang, count in word_counts.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (lang, generate_text(seed, 200, SYLLABLES[lang]))
        for lang in SYLLABLES
        for seed in range(100, 110)
    ]
    return fit_language_model(
        create_labelled_df(
            spark, [*examples, (None, "unlabelled"), ("aa", None), ("dd", "123")]
        )
    )


def test_expectation_maximisation_finds_maximum_likelihood_shares():
    likelihoods = np.array([[0.7, 0.1], [0.2, 0.2], [0.1, 0.7]])
    counts = np.array([55.0, 20.0, 25.0])
    assert estimate_shares(likelihoods, counts, np.array([0.5, 0.5])) == pytest.approx(
        [0.75, 0.25], abs=0.005
    )


def test_detects_only_languages_present_in_text(spark, model):
    unknown_text = generate_text(1, 100, "ка ло ми ну пе ра")[:210]
    texts = [
        generate_mixed_language_text(bb=5),
        generate_mixed_language_text(cc=400),
        generate_mixed_language_text(aa=100, cc=300),
        generate_mixed_language_text(aa=50, bb=30, cc=20),
        f"{generate_mixed_language_text(aa=10)} {unknown_text}",
    ]
    expected = [
        {"bb": 1},
        {"cc": 1},
        {"cc": 0.75, "aa": 0.25},
        {"aa": 0.5, "bb": 0.3, "cc": 0.2},
    ]
    expected.append({"und": 0.75, "aa": 0.25})
    predictions = (
        identify_languages(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [dict(row.mixture) for row in predictions] == [
        pytest.approx(shares, abs=0.05) for shares in expected
    ]
    assert [row.lang_pred for row in predictions] == ["bb", "cc", "cc", "aa", "aa"]
    assert [row.score for row in predictions] == pytest.approx(
        [1, 1, 0.75, 0.5, 0.25], abs=0.05
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs = [*make_edge_case_documents(), (1, "12 ... ́"), (2, "a")]
    predictions = identify_languages(create_documents_df(spark, docs), model).collect()
    assert model.languages == ("aa", "bb", "cc") and len(predictions) == len(docs)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (model.languages if has_letter else ["und"])
            and 0 <= row.score <= has_letter
        )


def test_drops_documents_without_a_dominant_language(spark, model):
    texts = [
        generate_mixed_language_text(aa=80, bb=20),
        generate_mixed_language_text(aa=30, bb=30, cc=30),
        20 * "язык ",
        "1 2 3",
        None,
    ]
    filtered_df = filter_identified_documents(
        create_documents_df(spark, enumerate(texts)), model
    )
    assert_rows_equal(filtered_df.select("doc_id", "score"), [(0, "clash")])


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(create_labelled_df(spark, []))
    docs_df = create_documents_df(spark, [(1, "word"), (2, "1")])
    assert_rows_equal(
        identify_languages(docs_df, empty_model).select("lang_pred", "score"),
        2 * [("und", 0.0)],
    )
    assert_rows_equal(
        filter_identified_documents(docs_df, empty_model).select("doc_id"), [(1,)]
    )
    assert (
        identify_languages(create_documents_df(spark, []), empty_model).collect() == []
    )


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="at most"):
        fit_language_model(
            create_labelled_df(
                spark, [(str(index), "word") for index in range(MAX_LANGUAGES + 1)]
            )
        )
