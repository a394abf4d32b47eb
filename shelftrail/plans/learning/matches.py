"""Train a classifier on labelled pairs to predict whether two names refer to the same product and pack size."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_union,
    avg,
    coalesce,
    col,
    exists,
    greatest,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    log1p,
    regexp_replace,
    size,
)

from shelftrail.functions.numbers import SIZE_IN_NAME, parse_pack_size, size_in_name
from shelftrail.functions.text import word_set
from shelftrail.operators.skew import repartition_small_scan
from shelftrail.session import checkpoint
from shelftrail.sources.tables import read_table

# One in every FOLDS pairs is held out for evaluation.
FOLDS = 5


def _count_unmatched_words(words: str, other_words: str) -> Column:
    """Count the words that have no match in ``other_words`` within Levenshtein distance 1."""

    def is_unmatched(word: Column) -> Column:
        return ~exists(
            other_words, lambda other: levenshtein(word, other, threshold=1) >= 0
        )

    return size(F.filter(array_except(words, other_words), is_unmatched))


def with_pair_features(pairs: DataFrame) -> DataFrame:
    """Add a ``features`` vector comparing the words and pack sizes of the two product names."""
    parsed_columns = {}
    for shop in ("market", "grocer"):
        name = coalesce(f"{shop}_name", lit(""))
        parsed_columns[f"{shop}_words"] = word_set(
            regexp_replace(name, SIZE_IN_NAME, " ")
        )
        parsed_columns[f"{shop}_size"] = parse_pack_size(size_in_name(name))
    comparison_df = pairs.withColumns(parsed_columns).withColumns(
        {
            "market_only": _count_unmatched_words("market_words", "grocer_words"),
            "grocer_only": _count_unmatched_words("grocer_words", "market_words"),
        }
    )
    intersection_size = size(array_intersect("market_words", "grocer_words"))
    union_size = size(array_union("market_words", "grocer_words"))
    has_both_sizes = isnotnull("market_size") & isnotnull("grocer_size")
    feature_exprs = [
        intersection_size / greatest(union_size, lit(1)),
        log1p("market_only"),
        log1p("grocer_only"),
        least("market_only", "grocer_only") > 0,
        has_both_sizes,
        has_both_sizes & (col("market_size") != col("grocer_size")),
        least(size("market_words"), size("grocer_words")) == 0,
    ]
    features = array_to_vector(array(*(expr.cast("double") for expr in feature_exprs)))
    return comparison_df.select(*pairs.columns, features.alias("features"))


def match_scores(labelled_pairs: DataFrame) -> DataFrame:
    """Score held-out and unlabelled pairs from 0 to 1 using logistic regression trained on the remaining pairs."""
    pairs = checkpoint(
        with_pair_features(labelled_pairs).select("pair_id", "is_match", "features")
    )
    should_score = (col("pair_id") % FOLDS == 0) | isnull("is_match")
    train_df = pairs.filter(~should_score).withColumn(
        "label", col("is_match").cast("double")
    )

    match_rate = train_df.agg(avg("label")).first()[0]
    if match_rate in (None, 0, 1):
        scored_df = pairs.filter(should_score).withColumn(
            "score", lit(match_rate or 0.0)
        )
    else:
        # With so few features, iteratively reweighted least squares needs far fewer passes than gradient methods.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=0.03, tol=0.01, predictionCol="score"
        )
        scored_df = estimator.fit(train_df).transform(pairs.filter(should_score))
    return scored_df.select(
        "pair_id", "is_match", "score", (col("score") >= 0.5).alias("predicted")
    )


def learn_product_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled pairs and predict product matches between two shops; see :func:`match_scores`."""
    return match_scores(
        repartition_small_scan(read_table(spark, data_dir, "match_labels"))
    )
