"""Product segmentation by movement pattern, based on cleaned feed movements."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.trends import daily_profile
from tallyhouse.session import checkpoint

SEGMENT_FEATURES = ("active_days", "avg_daily", "peak_daily")
_PRODUCTS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 8


def product_segments(
    movements: DataFrame, n_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster products with k-means on log-transformed, standardized movement frequency and volume."""
    profiles = checkpoint(daily_profile(movements))
    log_exprs = [f"log1p(greatest(double({name}), 0))" for name in SEGMENT_FEATURES]
    # Floating-point sums vary slightly with row order, so round to keep the features deterministic.
    stat_exprs = (
        f"struct(round(avg({expr}), 8), round(stddev_pop({expr}), 8))"
        for expr in log_exprs
    )
    n_products, *stats = profiles.selectExpr("count(*)", *stat_exprs).first()
    scaled_features = [
        (F.expr(expr) - mean) / stddev
        for expr, (mean, stddev) in zip(log_exprs, stats)
        if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    # K-means initialization samples each partition in row order, so fix partitioning and order for reproducibility.
    n_partitions = max(_MIN_PARTITIONS, n_products // _PRODUCTS_PER_PARTITION)
    training_df = features_df.repartition(
        n_partitions, "product_id"
    ).sortWithinPartitions("product_id")
    model = KMeans(
        k=n_segments, seed=seed, maxIter=50, tol=0.02, predictionCol="segment"
    ).fit(training_df)
    return model.transform(features_df).drop("features")
