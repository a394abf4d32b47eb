"""Cluster products by price behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lag, lit

from shelftrail.plans.observations import daily_window, daily_offers
from shelftrail.plans.pricing.promotions import is_promoted
from shelftrail.session import checkpoint, map_concurrently
from shelftrail.sources.tables import read_prices

SHARE_COLUMNS = ["rise_share", "fall_share", "promo_share"]
MIN_DAYS = 10

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)


def price_behaviour(observations: DataFrame) -> DataFrame:
    """Compute daily price rise, fall and promotion rates for products observed on at least ``MIN_DAYS`` days."""
    counts = (
        daily_offers(observations)
        .withColumn("step", col("price") - lag("price").over(daily_window()))
        .groupBy("url")
        .agg(
            count("*").alias("days"),
            count_if(col("step") > 0).alias("rises"),
            count_if(col("step") < 0).alias("falls"),
            count_if(is_promoted()).alias("promotions"),
        )
    )
    return counts.filter(col("days") >= MIN_DAYS).select(
        "url",
        (col("rises") / (col("days") - 1)).alias("rise_share"),
        (col("falls") / (col("days") - 1)).alias("fall_share"),
        (col("promotions") / col("days")).alias("promo_share"),
    )


def behaviour_segments(observations: DataFrame, segments: int = 4) -> DataFrame:
    """Return each product's :func:`price_behaviour` features with its k-means cluster ID as ``segment``."""
    behaviour = checkpoint(price_behaviour(observations))
    assembler = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features")

    # Fit on weighted distinct points: shares are ratios of day counts, so there are far fewer points than products.
    points = checkpoint(
        assembler.transform(
            behaviour.groupBy(SHARE_COLUMNS).count().sortWithinPartitions(SHARE_COLUMNS)
        )
    )
    segments = min(segments, points.count())
    if segments < 2:
        return behaviour.withColumn("segment", lit(0))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=segments,
            weightCol="count",
            predictionCol="segment",
            seed=seed,
            maxIter=100,
            tol=1e-5,
        )
        return kmeans.fit(points)

    best_model = min(
        map_concurrently(observations.sparkSession, fit, SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(assembler.transform(behaviour)).drop("features")


def price_behaviour_segments(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster marketplace products into segments such as stable or often promoted; see :func:`behaviour_segments`."""
    return behaviour_segments(read_prices(spark, data_dir), segments)
