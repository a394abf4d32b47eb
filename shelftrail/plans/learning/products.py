"""Predict a product's category and expected price from its listing attributes."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    lower,
    max_by,
    md5,
    struct,
    substring,
    transform,
    trim,
    when,
)

from shelftrail.functions.numbers import PACK_UNITS, parse_pack_size, size_in_name
from shelftrail.functions.text import (
    category_pieces,
    empty_to_null,
    product_url,
    top_category,
    word_set,
)
from shelftrail.operators.dedup import latest_state_per_key
from shelftrail.operators.medians import median_by_key
from shelftrail.operators.skew import join_summary
from shelftrail.plans.observations import priced_observations
from shelftrail.session import checkpoint
from shelftrail.sources.tables import read_prices

# Smooths a word's reliability by assuming this many extra products in other categories.
_WORD_PRIOR = 1

# Terms are hashed into this many features, so the model size doesn't grow with the data.
_NUM_TERM_FEATURES = 2**16

# Shrinks a brand's premium by assuming this many extra products with zero premium.
_BRAND_PRIOR = 3


def is_held_out(url: Column | str) -> Column:
    """Return whether a product is in the deterministic 3/16 holdout set, which is excluded from training."""
    return substring(md5(url), 1, 1).isin("0", "1", "2")


def word_category_stats(products: DataFrame) -> DataFrame:
    """Return each ``word``'s most frequent training category, its reliability and the number of names containing it.

    ``products`` must have each name's ``words`` and a ``training_label`` that is null outside the training set.
    """
    counts = (
        products.withColumn("word", explode("words"))
        .groupBy("word", "training_label")
        .count()
    )
    training_count = when(isnotnull("training_label"), col("count"))
    return counts.groupBy("word").agg(
        max_by("training_label", struct(training_count, "training_label")).alias(
            "predicted"
        ),
        (F.max(training_count) / (F.sum(training_count) + _WORD_PRIOR)).alias(
            "reliability"
        ),
        F.sum("count").alias("names"),
    )


def predict_categories(observations: DataFrame) -> DataFrame:
    """Predict the top-level category of held-out and unlabelled products from the most reliable word in the name.

    This is a decision list (Yarowsky, 1994). The model is a table, so it scales to any number of words
    and categories. Each product's latest record is used; ``label`` is its listed category.
    """
    listings = observations.filter(
        isnotnull("item_url") & isnotnull("name")
    ).withColumns(
        {
            "url": product_url("item_url"),
            "label": empty_to_null(top_category("category")),
        }
    )
    # Append an empty token to every name, so names with no known words fall back to the majority category.
    products = checkpoint(
        latest_state_per_key(listings, ["url"], ["name", "label"]).select(
            "url",
            "label",
            when(~is_held_out("url"), col("label")).alias("training_label"),
            array_append(word_set("name"), "").alias("words"),
        )
    )
    to_score = products.filter(isnull("training_label")).select(
        "url", "label", explode("words").alias("word")
    )
    candidates = join_summary(
        to_score, word_category_stats(products), ["word"], "names"
    )
    best_prediction = max_by("predicted", struct("reliability", "predicted"))
    return candidates.groupBy("url", "label").agg(best_prediction.alias("predicted"))


def _priced_products(observations: DataFrame) -> DataFrame:
    """Return each product's median ``price`` over all its rows, with its latest non-null name, brand and category."""
    attributes = ["name", "brand", "category"]
    states = checkpoint(
        priced_observations(observations)
        .groupBy("url", "price", *attributes)
        .agg(count("*").alias("rows"), F.max("created_at").alias("created_at"))
    )
    latest_non_null = [
        F.max(when(isnotnull(name), struct("created_at", name)))[name].alias(name)
        for name in attributes
    ]
    prices = median_by_key(states, ["url"], "price", weight="rows").select(
        "url", col("median").alias("price")
    )
    return states.groupBy("url").agg(*latest_non_null).join(prices, "url")


def _described(products: DataFrame) -> DataFrame:
    """Extract features: name tokens, category nodes and the unit as ``terms``, plus a log pack size column per unit."""
    parsed = products.withColumns(
        {
            "size": parse_pack_size(size_in_name("name")),
            "pieces": category_pieces("category"),
        }
    )
    nodes = transform(
        "pieces",
        lambda _, depth: concat_ws("/", lit(""), F.slice("pieces", 1, depth + 1)),
    )
    tags = array_append(coalesce(nodes, array()), concat(lit("unit:"), "size.unit"))
    log_sizes = [
        when(col("size.unit") == unit, log1p("size.quantity"))
        .otherwise(0.0)
        .alias(unit)
        for unit in PACK_UNITS
    ]
    return parsed.select(
        "url",
        "price",
        coalesce(lower(trim("brand")), lit("")).alias("brand"),
        concat(word_set(coalesce("name", lit(""))), array_compact(tags)).alias("terms"),
        *log_sizes,
    )


def predict_prices(observations: DataFrame) -> DataFrame:
    """Return each held-out product's predicted price alongside its actual median ``price``.

    Ridge regression fits log price on the name tokens, all category levels and the pack size.
    Each brand's premium is then estimated from the residuals.
    """
    label = when(~is_held_out("url"), log("price"))
    products = checkpoint(
        _described(_priced_products(observations)).withColumn("label", label)
    )
    training = products.filter(isnotnull("label"))
    training_count, min_label, max_label = training.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return products.filter(isnull("label")).select(
            "url", "price", exp(lit(min_label)).alias("predicted_price")
        )

    encoder = HashingTF(
        inputCol="terms",
        outputCol="indicators",
        numFeatures=_NUM_TERM_FEATURES,
        binary=True,
    )
    encoded = encoder.transform(products)
    assembled = VectorAssembler(
        inputCols=["indicators", *PACK_UNITS], outputCol="features"
    ).transform(encoded)
    ridge = LinearRegression(
        regParam=1 / training_count, standardization=False, solver="l-bfgs", maxIter=60
    )
    predictions = ridge.fit(assembled.filter(isnotnull("label"))).transform(assembled)
    predictions = checkpoint(
        predictions.select("url", "price", "brand", "label", "prediction")
    )

    residual_sum = coalesce(F.sum(col("label") - col("prediction")), lit(0.0))
    brand_premiums = predictions.groupBy("brand").agg(
        (residual_sum / (count("label") + _BRAND_PRIOR)).alias("premium"),
        count("*").alias("products"),
    )
    holdout = join_summary(
        predictions.filter(isnull("label")), brand_premiums, ["brand"], "products"
    )
    clipped_log_price = least(
        greatest(col("prediction") + col("premium"), lit(min_label)), lit(max_label)
    )
    return holdout.select(
        "url", "price", exp(clipped_log_price).alias("predicted_price")
    )


def learn_category_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify marketplace products into top-level categories by name; see :func:`predict_categories`."""
    return predict_categories(read_prices(spark, data_dir))


def learn_price_from_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict marketplace prices to help detect overpriced products; see :func:`predict_prices`."""
    return predict_prices(read_prices(spark, data_dir))
