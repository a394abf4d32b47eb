"""Queries that run each operator with its production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from shelftrail.llm.corpus import is_held_out, read_corpus_table
from shelftrail.llm.decontamination import find_overlaps
from shelftrail.llm.html_extraction import extract_main_text, fit_block_classifier
from shelftrail.llm.language_id import fit_language_model, identify_languages
from shelftrail.llm.licenses import scan_licenses
from shelftrail.llm.packing import pack_documents
from shelftrail.llm.quality import fit_rule_ensemble, score_quality
from shelftrail.llm.search import quantize, top_inner_products
from shelftrail.llm.secret_scan import KINDS, PATTERN_KINDS, find_secrets
from shelftrail.llm.simhash import near_duplicate_groups
from shelftrail.llm.token_counts import count_tokens
from shelftrail.operators.skew import repartition_small_scan

TOKEN_LIMIT = 512


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List documents that contain a passage from a benchmark item, with the item and match position."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_overlaps(docs, benchmark).drop("text_hash")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts, offsets and pattern-match digest without exposing the secrets.

    Pattern offsets cover the full match, so an 'assign' span includes the keyword before the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_full_match(span: Column) -> Column:
        rank = array_position(lit(list(KINDS)), span["kind"]).alias("rank")
        return struct(
            span["match_start"].alias("start"),
            rank,
            span["end"].alias("end"),
            span["kind"].alias("kind"),
        )

    def format_spans(spans: Column) -> Column:
        matches = sort_array(transform(spans, to_full_match))
        locations = transform(
            matches,
            lambda match: concat_ws(":", match["kind"], match["start"], match["end"]),
        )
        return array_join(locations, ",")

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed ``limit`` tokens."""
    return count_tokens(_read_documents(spark, data_dir)).withColumn(
        "over_limit", col("n_tokens") > limit
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(_read_documents(spark, data_dir), keep_ids=False)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit quality rules on the labels of two thirds of the documents, then score every document."""
    held_out = is_held_out(folds=3, fold=1)
    docs = _read_documents(spark, data_dir)
    model = fit_rule_ensemble(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbors by inner product for each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), scale=64).alias("vector")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        repartition_small_scan(pages), fit_block_classifier(pages)
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identifier on four fifths of the documents, then predict languages for every document."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", is_held_out(folds=5, fold=0)
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("not held_out"))
    )
    languages = array_join("mixture.lang", ",").alias("languages")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", languages)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and a comma-separated list of its declared licenses."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn("licenses", array_join("licenses", ","))
