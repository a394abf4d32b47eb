"""Product matching across URLs and shops."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    md5,
    split,
    struct,
    trim,
    when,
)

from shelftrail.functions.text import empty_to_null, product_url, word_set
from shelftrail.operators.graphs import connected_components
from shelftrail.operators.similarity import jaccard_similarity_join
from shelftrail.operators.skew import join_lookup, join_summary
from shelftrail.plans.observations import priced_observations
from shelftrail.session import checkpoint
from shelftrail.sources.tables import read_all_prices, read_prices, union_all

SIMILARITY_THRESHOLD = Fraction(4, 5)


def identity_clusters(observations: DataFrame) -> DataFrame:
    """Assign each URL to a cluster of URLs linked by shared SKUs, directly or transitively.

    Relisted products change their URL and SKU at different times, so clustering keeps their history
    together. Each cluster is identified by its smallest URL.
    """
    pairs = observations.select(
        product_url("item_url").alias("url"), empty_to_null(trim("sku")).alias("sku")
    )
    listings = checkpoint(pairs.distinct()).filter(col("url") != "")

    # Represent each SKU by its smallest URL, so its URLs need one edge each instead of all pairwise edges.
    sku_listings = listings.filter(isnotnull("sku"))
    skus = sku_listings.groupBy("sku").agg(
        F.min("url").alias("anchor"), count("*").alias("urls")
    )
    roots = connected_components(
        join_summary(sku_listings, skus, ["sku"], "urls").select("url", "anchor")
    )

    url_attribute_dfs = [
        listings.select("url"),
        skus.select(col("anchor").alias("url"), "sku"),
        roots.withColumnRenamed("node", "url"),
    ]
    members = checkpoint(
        union_all(url_attribute_dfs)
        .groupBy("url")
        .agg(
            count("sku").alias("skus"),
            coalesce(F.min("root"), "url").alias("cluster_url"),
        )
    )
    clusters = members.groupBy("cluster_url").agg(
        count("*").alias("cluster_urls"), F.sum("skus").alias("cluster_skus")
    )
    return join_summary(members, clusters, ["cluster_url"], "cluster_urls").select(
        "url", *clusters.columns
    )


def _name_signatures(observations: DataFrame) -> DataFrame:
    """Return distinct names per source with a ``signature`` of their sorted tokens, dropping empty signatures."""
    names = observations.select("source", "name").distinct()
    return checkpoint(
        names.withColumn("signature", array_join(word_set("name"), " "))
    ).filter("signature != ''")


def price_gaps(observations: DataFrame) -> DataFrame:
    """Compare the latest marketplace and grocer prices per day for names with the same token set.

    Matching ignores word order, case and punctuation. ``price_ratio`` is ``grocer_price / market_price``.
    """
    names = _name_signatures(observations)
    counts = names.groupBy("signature").agg(
        count("*").alias("names"), count_distinct("source").alias("shops")
    )
    shared_names = (
        join_summary(names, counts, ["signature"], "names")
        .filter("shops > 1")
        .select(names.columns)
    )

    def get_latest_price(source: str) -> Column:
        sort_key = struct("created_at", (-col("price")).alias("minus_price"))
        return -F.max(when(col("source") == source, sort_key))["minus_price"]

    priced = priced_observations(observations).select(
        "source", "name", "day", "created_at", "price"
    )
    prices = (
        join_lookup(priced, shared_names, ["source", "name"])
        .groupBy("signature", "day")
        .agg(
            get_latest_price("market").alias("market_price"),
            get_latest_price("grocer").alias("grocer_price"),
        )
    )
    market = col("market_price")
    grocer = col("grocer_price")
    cheaper_shop = (
        when(market < grocer, "market")
        .when(grocer < market, "grocer")
        .otherwise("same")
    )
    return prices.dropna().withColumns(
        {"price_ratio": grocer / market, "cheaper": cheaper_shop}
    )


def similar_names(
    observations: DataFrame, threshold: Fraction = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return marketplace and grocer name pairs whose tokens have a Jaccard similarity of at least ``threshold``."""
    names = _name_signatures(observations)

    def get_names(source: str, id_column: str) -> DataFrame:
        source_names = names.filter(col("source") == source)
        return source_names.select(
            md5("signature").alias(id_column), col("name").alias(f"{source}_name")
        )

    def get_token_sets(source: str) -> DataFrame:
        signatures = (
            names.filter(col("source") == source).select("signature").distinct()
        )
        return signatures.select(
            md5("signature").alias("id"), split("signature", " ").alias("words")
        )

    return (
        jaccard_similarity_join(
            get_token_sets("market"), get_token_sets("grocer"), threshold
        )
        .join(get_names("market", "left_id"), "left_id")
        .join(get_names("grocer", "right_id"), "right_id")
        .select("market_name", "grocer_name", "similarity")
    )


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match marketplace products across relistings; see :func:`identity_clusters`."""
    return identity_clusters(read_prices(spark, data_dir))


def cross_shop_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both shops' prices for the same product on the same day; see :func:`price_gaps`."""
    return price_gaps(read_all_prices(spark, data_dir))


def similar_names_across_shops(
    spark: SparkSession, data_dir: str, threshold: Fraction = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Fuzzy-match product names across the two shops; see :func:`similar_names`."""
    return similar_names(read_all_prices(spark, data_dir), threshold)
