"""Detect licences by the digests of their canonical text, using only built-in Spark functions.

The canonical form follows the SPDX matching guidelines: differences in case, whitespace, punctuation,
list numbering, copyright lines and equivalent spellings are ignored.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    left,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    substring,
    when,
)

from shelftrail.llm.corpus import text_hash, sanitized_text
from shelftrail.llm.license_texts import known_texts, published_digests
from shelftrail.session import checkpoint_to_parquet

# Far more than all published licences need: a digest with its id and prefix takes about 100 bytes.
MAX_CATALOGUE_BYTES = 64 * 1024 * 1024

# Known texts of at least _LONG_TEXT canonical characters are also matched from any line that shares their prefix.
_LONG_TEXT, _OPENING = 120, 16

# Maps spelling variants in licence texts to their canonical form, with spaces and hyphens removed.
_EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# These patterns expect lowercase text. A line like "copyright notice and ..." continues a sentence, so it is kept.
_LINE_PREFIX = r"^[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_LINE = (
    r"(?:©|\(c\)\h*+(?:\d{4}|copyright)"
    r"|copyright\b(?!\h*+(?:$|[,.;]|(?:notice|holder|owner|law|licen[cs]e|statement|interest|and|or|in|of|on|to)s?\b)))"
    r".*?(?=all rights reserved|$)"
)
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-h]|i{1,3}|iv)[.)]\h"
_IGNORED_LINE_STARTS = f"(?md){_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return common licence texts, headers and notices as ``license, text``; union with more rows to extend it."""
    ids, texts = zip(*known_texts())
    return spark.createDataFrame(pa.table({"license": ids, "text": texts}))


def catalogue_digests(catalogue: DataFrame) -> DataFrame:
    """Return the ``digest``, ``license``, ``opening`` (prefix) and ``length`` of each non-empty canonical text."""
    texts = catalogue.filter("license is not null").select(
        "license", _normalize_lines(sanitized_text()).alias("lines")
    )
    canonical = col("canonical")
    digests = texts.withColumn("canonical", _canonicalize(col("lines"))).select(
        sha2(canonical, 256).alias("digest"),
        "license",
        substring(canonical, 1, _OPENING).alias("opening"),
        F.length(canonical).alias("length"),
    )
    return digests.filter("length > 0")


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each document (``doc_id, text``) against a catalogue (``license, text``), by default the built-in one.

    Output columns: ``doc_id``; ``digest``, the SHA-256 of the entire canonical text; ``is_license_text``, whether
    that digest is known; and ``licenses``, the sorted ids whose digest matches the entire text or, failing
    that, an entire paragraph or line. A complete long licence text is also detected when embedded
    among other lines, as in a source file header. A passing mention within a sentence is not detected.
    The digests of the full GNU, Apache, Mozilla and CC0 texts are always included, regardless of the catalogue.

    Null text is treated as empty and has no licence. Long texts are not truncated. Duplicate rows produce one
    result, null ids are kept, and other columns are ignored. Only one row per document is shuffled.
    """
    known_digests = _known_digests(
        built_in_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    passage_digests = _passage_digests(
        docs, known_digests.filter(col("length") >= _LONG_TEXT)
    )
    # Only the full-text digest and the matching passages are needed downstream.
    matches = passage_digests.join(
        broadcast(known_digests.select("digest", "license")), "digest", "left"
    )
    matches = matches.filter("is_entire or license is not null")
    full_matches = collect_set(when(col("is_entire"), col("license")))
    is_license_text = size(full_matches) > 0
    return (
        matches.groupBy("doc_id", "text_hash")
        .agg(
            F.max(when(col("is_entire"), col("digest"))).alias("digest"),
            is_license_text.alias("is_license_text"),
            sort_array(
                when(is_license_text, full_matches).otherwise(collect_set("license"))
            ).alias("licenses"),
        )
        .drop("text_hash")
    )


def _passage_digests(docs: DataFrame, long_texts: DataFrame) -> DataFrame:
    """Compute the ``digest`` of each text, paragraph and line, and of each span that may match one of ``long_texts``.

    A candidate span starts at a line with the text's ``opening`` and has its ``length``. Avoiding higher-order
    functions keeps this in one whole-stage codegen loop, which does not copy the document for each passage.
    """
    normalized, passage, pos, length = map(col, ("bare", "passage", "place", "length"))
    # The extra null-length row ensures that a line matching a prefix is still hashed on its own.
    prefixes = long_texts.select(
        "opening", explode(array(length, lit(None))).alias("length")
    ).distinct()
    multiline_passages = array_except(
        concat(array(normalized), split(normalized, r"\n\n+")), "lines"
    )
    # Include the next line, since a title may be shorter than the prefix.
    two_lines = concat_ws(
        "",
        *(left(line, lit(2 * _OPENING)) for line in (passage, get("lines", pos + 1))),
    )
    passages = (
        docs.select(
            "doc_id",
            text_hash().alias("text_hash"),
            _normalize_lines(sanitized_text()).alias("bare"),
        )
        .withColumn("lines", split(normalized, r"\n+"))
        .select(
            "*",
            posexplode(concat("lines", multiline_passages)).alias("place", "passage"),
        )
        .withColumn(
            "opening",
            when(pos < size("lines"), _canonical_prefix(two_lines, lit(_OPENING))),
        )
        .join(broadcast(prefixes), "opening", "left")
    )
    span = _canonical_prefix(array_join(F.slice("lines", pos + 1, length), ""), length)
    return passages.select(
        "doc_id",
        "text_hash",
        (length.isNull() & (octet_length(passage) == octet_length(normalized))).alias(
            "is_entire"
        ),
        sha2(when(length.isNull(), _canonicalize(passage)).otherwise(span), 256).alias(
            "digest"
        ),
    )


def _normalize_lines(text: Column) -> Column:
    """Lowercase the text, strip copyright lines and list numbers, and keep only letters, digits and newlines."""
    lines = replace(replace(lower(text), lit("\r\n"), lit("\n")), lit("&"), lit("and"))
    return regexp_replace(
        regexp_replace(lines, _IGNORED_LINE_STARTS, ""), r"[^\p{L}\p{N}\n]+", ""
    )


def _canonicalize(normalized_lines: Column) -> Column:
    canonical = replace(normalized_lines, lit("\n"))
    for variant, replacement in _EQUIVALENT_SPELLINGS.items():
        canonical = replace(canonical, lit(variant), lit(replacement))
    return canonical


def _canonical_prefix(normalized: Column, length: Column) -> Column:
    """Return the first ``length`` canonical characters of a text without line breaks.

    Reading ``2 * length`` characters is enough because no spelling replacement shortens a word by half.
    """
    return left(_canonicalize(left(normalized, 2 * length)), length)


def _known_digests(catalogue: DataFrame) -> DataFrame:
    digests = catalogue_digests(catalogue)
    published = pa.table(
        list(zip(*published_digests())),
        names=["license", "length", "opening", "digest"],
    )
    published = catalogue.sparkSession.createDataFrame(published).withColumn(
        "length", col("length").cast("int")
    )
    known_digests = checkpoint_to_parquet(
        digests.unionByName(published).distinct(), "licenses"
    )
    size_bytes = (
        known_digests.agg(
            F.sum(octet_length(concat("digest", "license", "opening")))
        ).first()[0]
        or 0
    )
    if size_bytes > MAX_CATALOGUE_BYTES:
        raise ValueError(
            f"the catalogue's digests take more than {MAX_CATALOGUE_BYTES} bytes"
        )
    return known_digests
