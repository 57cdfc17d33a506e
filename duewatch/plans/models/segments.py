"""Customer segmentation by payment mix, using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.behaviour import (
    is_atm,
    is_discretionary,
    is_failed_autodebit,
    is_lending,
)
from duewatch.operators.lineage import checkpoint_to_scratch
from duewatch.plans.transactions.enrichment import read_enriched

NUM_SEGMENTS = 5
MAX_ITERATIONS = 100
SHARE_COLUMNS = ("discretionary_share", "atm_share", "lending_share", "failed_share")


def payment_shares(enriched: DataFrame) -> DataFrame:
    """Compute `SHARE_COLUMNS` as fractions of each customer's total transaction count."""
    flags = (is_discretionary(), is_atm(), is_lending(), is_failed_autodebit())
    shares = [
        (F.count_if(flag) / F.count("*")).alias(name)
        for name, flag in zip(SHARE_COLUMNS, flags, strict=True)
    ]
    return (
        enriched.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*shares)
    )


def with_segments(shares: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add the k-means `segment`. Segments are numbered by their share of lending and failed payments, lowest first."""

    def squared_distance(centroid: dict[str, float]) -> Column:
        return sum((F.col(name) - value) ** 2 for name, value in centroid.items())

    distances = F.array(*map(squared_distance, _fit_centroids(shares, segments)))
    return shares.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _fit_centroids(shares: DataFrame, segments: int) -> list[dict[str, float]]:
    if shares.isEmpty():
        return [dict.fromkeys(SHARE_COLUMNS, 0.0)]
    vectors = VectorAssembler(
        inputCols=list(SHARE_COLUMNS), outputCol="features"
    ).transform(shares)
    model = KMeans(k=segments, maxIter=MAX_ITERATIONS, seed=1).fit(
        vectors.select("features")
    )
    centroids = [
        dict(zip(SHARE_COLUMNS, centroid.tolist(), strict=True))
        for centroid in model.clusterCenters()
    ]
    return sorted(
        centroids,
        key=lambda centroid: centroid["lending_share"] + centroid["failed_share"],
    )


def customer_behaviour_segments(
    spark: SparkSession, data_dir: str, *, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster customers by their mix of discretionary, cash, lending and failed payments, to tailor outreach."""
    return with_segments(
        checkpoint_to_scratch(
            payment_shares(read_enriched(spark, data_dir)), "payment-shares"
        ),
        segments,
    )
