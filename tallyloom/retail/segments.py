"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import days_between
from tallyloom.functions.day_masks import day_mask, day_block_index
from tallyloom.functions.nulls import all_not_null
from tallyloom.functions.numbers import money_sum, money_total
from tallyloom.retail.products import with_price
from tallyloom.sources.scratch import checkpoint_to_shared_dir

FEATURE_COLUMNS = ("recency_days", "visit_days", "total_spent")

# Width of the grid cells used to bin the training data, in standard deviations.
_GRID_CELL_SIZE = 0.05


def customer_segments(
    sales: DataFrame, menu: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's ``FEATURE_COLUMNS`` and k-means ``segment``.

    Features are log-transformed and standardised, and segments are numbered by ascending spend.
    Sales with a null customer ID or order date are ignored, and recency is measured from the latest
    remaining sale.
    """
    totals = checkpoint_to_shared_dir(
        with_price(sales.filter(all_not_null("customer_id", "order_date")), menu)
        .groupBy("customer_id", day_block_index("order_date"))
        .agg(
            F.max("order_date").alias("last_date"),
            day_mask("order_date").alias("days"),
            money_sum("price").alias("spent"),
        )
        .groupBy("customer_id")
        .agg(
            F.max("last_date").alias("last_date"),
            F.sum(F.bit_count("days")).alias("visit_days"),
            money_total("spent").alias("total_spent"),
        )
    )
    latest_date = F.lit(totals.agg(F.max("last_date")).first()[0]).cast("date")
    customers = totals.withColumn(
        "recency_days", days_between("last_date", latest_date)
    )
    features = _standardise_features(customers)
    segment = _find_nearest_centroid(
        features, _fit_centroids(customers, features, num_segments, seed)
    )
    return customers.select("customer_id", *FEATURE_COLUMNS, segment.alias("segment"))


def _standardise_features(customers: DataFrame) -> list[Column]:
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in FEATURE_COLUMNS
    ]
    stats = customers.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in log_features)
    ).first()
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]


def _fit_centroids(
    customers: DataFrame, features: Sequence[Column], num_segments: int, seed: int
) -> list[list[float]]:
    """Fit k-means on count-weighted grid cell means to avoid scanning customers every iteration."""
    cells = checkpoint_to_shared_dir(
        customers.groupBy(*(F.floor(feature / _GRID_CELL_SIZE) for feature in features))
        .agg(
            array_to_vector(F.array(*map(F.avg, features))).alias("features"),
            F.count("*").alias("weight"),
        )
        .select("features", "weight")
    )
    centroids = [cell.features for cell in cells.take(num_segments + 1)]
    if len(centroids) > num_segments:
        kmeans = KMeans(
            k=num_segments, weightCol="weight", maxIter=100, tol=0.005, seed=seed
        )
        centroids = kmeans.fit(cells).clusterCenters()
    return sorted(
        (centroid.tolist() for centroid in centroids),
        key=lambda centroid: centroid[::-1],
    )


def _find_nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    squared_distances = F.array(
        *(
            sum((feature - value) ** 2 for feature, value in zip(features, centroid))
            for centroid in centroids
        )
    ).cast("array<double>")
    return F.array_position(squared_distances, F.array_min(squared_distances)) - 1
