"""Segment customers by order frequency, volume and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    count,
    datediff,
    get,
    lit,
    log1p,
    stddev_pop,
    to_date,
    try_divide,
    zeroifnull,
)

from orderloom.plans.models.features import feature_array, with_feature_vector
from orderloom.session import materialize
from orderloom.sources.datasets import read_dataset

_BEHAVIOR_FEATURES = ("orders", "units", "idle_days")


def compute_customer_features(archive: DataFrame) -> DataFrame:
    """Compute each customer's order count, units and days inactive as of the archive's last day."""
    last_day = to_date(F.max("received_at"))
    return (
        archive.filter(F.col("customer_name") != "")
        .groupBy("customer_name")
        .agg(
            count("*").alias("orders"),
            zeroifnull(F.sum(array_size("order_items.price"))).alias("units"),
            last_day.alias("last_day"),
        )
        .withColumn("idle_days", datediff(archive.agg(last_day).scalar(), "last_day"))
        .drop("last_day")
    )


def segment_customers(
    archive: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardised features.

    Customers with identical features are clustered as one weighted point. Segments are numbered in
    ascending order of purchase frequency.
    """
    customer_features = materialize(compute_customer_features(archive))
    points = (
        customer_features.groupBy(*_BEHAVIOR_FEATURES)
        .count()
        .sortWithinPartitions(*_BEHAVIOR_FEATURES)
    )
    if len(points.take(2)) < 2:
        return customer_features.withColumn("segment", lit(1))
    features = _standardised_features(customer_features)
    estimator = KMeans(
        k=num_segments, seed=seed, weightCol="count", maxIter=100, tol=2e-3
    )
    model = estimator.fit(with_feature_vector(points, features))

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = [1 + sorted(centroids).index(centroid) for centroid in centroids]
    segment = get(lit(segment_ids), F.col("prediction")).alias("segment")
    return model.transform(with_feature_vector(customer_features, features)).select(
        *customer_features.columns, segment
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customers in the order archive into five segments."""
    return segment_customers(read_dataset(spark, data_dir, "order_archive"))


def _standardised_features(customer_features: DataFrame) -> Column:
    log_cols = [log1p(name) for name in _BEHAVIOR_FEATURES]
    stats = customer_features.agg(
        *(array(F.mean(col), stddev_pop(col)) for col in log_cols)
    ).first()
    return feature_array(
        try_divide(col - mean, lit(stddev))
        for col, (mean, stddev) in zip(log_cols, stats)
    )
