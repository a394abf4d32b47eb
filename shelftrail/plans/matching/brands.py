"""Fuzzy brand matching and clustering of spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    length,
    lower,
    min_by,
    struct,
    trim,
)

from shelftrail.functions.text import split_words
from shelftrail.operators.brand_match import closest_brand
from shelftrail.operators.graphs import connected_components
from shelftrail.operators.similarity import single_edit_edges
from shelftrail.operators.skew import join_summary
from shelftrail.session import checkpoint
from shelftrail.sources.tables import read_all_prices, read_table

# Below this length, a one-character difference is more likely a different brand than a typo.
MIN_LINKED_LENGTH = 6


def match_brands(products: DataFrame, brands: DataFrame) -> DataFrame:
    """Match each distinct ``name`` to its :func:`closest_brand`, lowercasing both and collapsing whitespace."""

    def normalise_column(df: DataFrame, col_name: str) -> DataFrame:
        distinct_values = df.select(col_name).filter(trim(col_name) != "").distinct()
        return distinct_values.select(
            array_join(split_words(col_name), " ").alias(col_name)
        )

    return closest_brand(
        normalise_column(products, "name"), normalise_column(brands, "brand")
    )


def spelling_clusters(observations: DataFrame) -> DataFrame:
    """Map each lowercased brand ``spelling`` to its ``canonical`` form, the most frequent one in its cluster.

    A cluster is a connected component of spellings linked by an edit distance of 1; ``spellings`` is its size.
    """
    branded = observations.filter(trim("brand") != "")
    counts = branded.groupBy(lower(trim("brand")).alias("spelling")).agg(
        count("*").alias("row_count")
    )
    spellings = checkpoint(counts)
    candidates = spellings.filter(length("spelling") >= MIN_LINKED_LENGTH).select(
        "spelling"
    )
    roots = connected_components(single_edit_edges(candidates)).withColumnRenamed(
        "node", "spelling"
    )

    members = checkpoint(
        spellings.join(roots, "spelling", "left").withColumn(
            "root", coalesce("root", "spelling")
        )
    )
    most_frequent = min_by("spelling", struct(-col("row_count"), "spelling"))
    clusters = members.groupBy("root").agg(
        most_frequent.alias("canonical"), count("*").alias("spellings")
    )
    return join_summary(members, clusters, ["root"], "spellings").drop("root")


def fuzzy_brand_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each product name in the marketplace feed to the most similar known brand; see :func:`match_brands`."""
    return match_brands(
        read_table(spark, data_dir, "market_feed"),
        read_table(spark, data_dir, "brand_list"),
    )


def brand_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map both shops' brand variants and misspellings to a canonical spelling; see :func:`spelling_clusters`."""
    return spelling_clusters(read_all_prices(spark, data_dir))
