"""Identify the languages in multilingual documents.

Each language is a distribution over character n-grams, and a document is a mixture of some of them
(Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents", 2014).
Expectation-maximisation estimates the proportions, and a language is added to a document's mixture only if it
raises the log-likelihood by more than a penalty.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from shelftrail.llm.characters import CharacterTable, bounded_slices, code_points
from shelftrail.llm.corpus import sanitized_text

UNDETERMINED = "und"
MIN_SHARE = 0.5

# The model stores one float32 per language and bucket, so this limit caps it at about 64 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS

_NGRAM_LENGTHS = (2, 4)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLANK = ord(" ")

# Overlapping n-grams count each character this many times, inflating the log-likelihood by the same factor.
_NGRAM_OVERLAP = sum(_NGRAM_LENGTHS)
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-3

_PREDICTION_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "mixture": pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()})),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram model with a bucket-by-language ``likelihoods`` matrix, whose last column is for unknown languages."""

    languages: tuple[str, ...]
    likelihoods: np.ndarray

    def verdict(self, ngrams: np.ndarray) -> tuple[str, float, list[tuple[str, float]]]:
        """Return the primary language of a text's n-grams, its share, and the mixture sorted by descending share."""
        buckets, counts = np.unique(ngrams, return_counts=True)
        likelihoods = self.likelihoods.take(buckets, axis=0).astype(np.float64)
        counts = counts.astype(np.float64)
        log_likelihoods = counts @ np.log(likelihoods)
        shares = _select_mixture(likelihoods, counts, log_likelihoods)
        primary = max(
            range(len(self.languages)), key=lambda i: (shares[i], log_likelihoods[i])
        )
        mixture = [
            (name, float(share))
            for name, share in zip([*self.languages, UNDETERMINED], shares)
            if share > 0
        ]
        return (
            self.languages[primary],
            min(float(shares[primary]), 1.0),
            sorted(mixture, key=lambda item: -item[1]),
        )


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of ``text, lang`` rows, skipping rows with a null label or no letters.

    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    examples = labelled.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).filter("lang is not null")
    if examples.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    totals = (
        examples.mapInArrow(_count_ngrams, "lang string, bucket bigint, count bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((_NUM_BUCKETS, len(languages) + 1))
    counts[
        totals["bucket"].to_numpy(), pc.index_in(totals["lang"], languages).to_numpy()
    ] = totals["count"].to_numpy()
    # Witten-Bell smoothing: the weight reserved for unseen n-grams is the language's number of distinct n-grams.
    counts += np.maximum(np.count_nonzero(counts, axis=0), 1) / _NUM_BUCKETS
    return LanguageModel(
        tuple(languages.to_pylist()), (counts / counts.sum(axis=0)).astype(np.float32)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the primary language of each row's ``text`` as ``lang_pred``, its share as ``score``, and ``mixture``.

    ``mixture`` lists the selected languages with their shares; text that matches none of the model's
    languages appears there as 'und' and lowers the score. Ties are broken by language name.

    Text that is null or has no letters is labelled 'und' with score 0, as is all text if the model is
    empty. Long texts are not truncated. Rows are scored independently, using only ``text``.
    Existing columns with the three output names are overwritten. No shuffle is required.
    """
    pred = _predict_language(docs, model)
    return docs.withColumns(
        {"lang_pred": pred["lang"], "score": pred["score"], "mixture": pred["mixture"]}
    )


def filter_identified_documents(
    docs: DataFrame, model: LanguageModel, min_share: float = MIN_SHARE
) -> DataFrame:
    """Keep the rows in which one of the model's languages has a share of at least ``min_share``.

    An empty model cannot classify text, so it drops only the rows with no letters.
    """
    if not model.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    return docs.filter(_predict_language(docs, model)["score"] >= min_share)


def estimate_shares(
    likelihoods: np.ndarray, counts: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Estimate mixture proportions by expectation-maximisation, starting from ``shares``."""
    frequencies = counts / counts.sum()
    for _ in range(_MAX_ITERATIONS):
        previous = shares
        shares = shares * ((frequencies / (likelihoods @ shares)) @ likelihoods)
        if abs(shares - previous).max() < _TOLERANCE:
            break
    return shares


def _select_mixture(
    likelihoods: np.ndarray, counts: np.ndarray, log_likelihoods: np.ndarray
) -> np.ndarray:
    """Start from the most likely single language and greedily add others while the information criterion improves.

    Candidates are tried in descending order of their shares in a mixture of all languages.
    """
    full_shares = estimate_shares(
        likelihoods, counts, np.full(len(log_likelihoods), 1 / len(log_likelihoods))
    )
    penalty = _NGRAM_OVERLAP * math.log(1 + counts.sum()) / 2
    selected = [int(log_likelihoods.argmax())]
    best_shares = np.ones(1)
    best_log_likelihood = log_likelihoods.max()
    for candidate in np.argsort(-full_shares, kind="stable").tolist():
        if candidate == selected[0]:
            continue
        subset = [*selected, candidate]
        subset_likelihoods = likelihoods.take(subset, axis=1)
        shares = estimate_shares(
            subset_likelihoods, counts, full_shares[subset] + _TOLERANCE
        )
        subset_log_likelihood = counts @ np.log(subset_likelihoods @ shares)
        if subset_log_likelihood - best_log_likelihood <= penalty:
            break
        selected = subset
        best_shares = shares
        best_log_likelihood = subset_log_likelihood
    return np.bincount(selected, best_shares, minlength=len(log_likelihoods))


def _letter_or_blank(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _BLANK
    )


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _hash_ngrams(text: str, char_table: CharacterTable) -> np.ndarray:
    """Hash a text's n-grams into buckets, after lowercasing it and delimiting each word with single spaces."""
    codes = char_table(code_points(f" {text} ")).view(np.uint32)
    is_letter = codes != _BLANK
    codes = codes[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]
    hashes, ngrams = codes * _HASH_MULTIPLIER, []
    for length in range(2, max(_NGRAM_LENGTHS) + 1):
        hashes = (hashes[:-1] + codes[length - 1 :]) * _HASH_MULTIPLIER
        if length in _NGRAM_LENGTHS:
            ngrams.append(hashes)
    return np.concatenate(ngrams) >> (32 - _BUCKET_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    char_table = CharacterTable(_letter_or_blank, np.int32)
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in bounded_slices(texts):
                if ngrams := [
                    _hash_ngrams(text, char_table)
                    for text in texts[rows].to_pylist()
                    if _has_letter(text)
                ]:
                    totals[language] = totals.get(language, 0) + np.bincount(
                        np.concatenate(ngrams), minlength=_NUM_BUCKETS
                    )
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "count": counts[buckets],
            }
        )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.languages, model.likelihoods)
    )

    @arrow_udf(
        "struct<lang: string, score: double, mixture: array<struct<lang: string, share: double>>>"
    )
    def language_mixture(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        char_table = CharacterTable(_letter_or_blank, np.int32)
        local_model = LanguageModel(*broadcast_model.value)

        def predict(text: str) -> tuple:
            if local_model.languages and _has_letter(text):
                return local_model.verdict(_hash_ngrams(text, char_table))
            return UNDETERMINED, 0.0, []

        for texts in batches:
            yield pa.array([predict(text.as_py()) for text in texts], _PREDICTION_TYPE)

    return language_mixture(sanitized_text())
