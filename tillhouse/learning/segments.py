"""Customer segmentation with k-means on recency, order count and spend (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, floor, lit

from tillhouse.learning.features import log_scale, standardize_features
from tillhouse.model.shop import open_shop
from tillhouse.reports.customers import lifetime_values
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

RFM_FEATURES = ("recency_days", "order_count", "net_sgd")
CELLS_PER_STDDEV = 10
NUM_RESTARTS = 4


def segment(customers: DataFrame, num_segments: int = 5, seed: int = 42) -> DataFrame:
    """Add a ``segment`` column with at most ``num_segments`` values, numbered from 0 by ascending centroid spend.

    Customers are pre-aggregated in one pass into the weighted centroids of a fine grid, so iteration cost
    is independent of the customer count. The best of several restarts is used, since a single run may
    waste a cluster on an outlier such as the guest account.
    """
    features = standardize_features(
        customers, {name: log_scale(name) for name in RFM_FEATURES}
    ).values()
    grid = customers.groupBy(
        array(*[floor(feature * CELLS_PER_STDDEV) for feature in features]).alias(
            "cell"
        )
    )
    centroid = array_to_vector(array(*map(avg, features)))
    cells = materialize(
        grid.agg(centroid.alias("features"), count("*").alias("customers")).orderBy(
            "cell"
        )
    )
    if cells.count() < 2:
        return customers.withColumn("segment", lit(0))

    def fit_kmeans(restart: int) -> KMeansModel:
        return KMeans(
            k=num_segments,
            seed=seed + restart,
            weightCol="customers",
            initMode="random",
            tol=0.02,
        ).fit(cells)

    models = run_concurrently(customers.sparkSession, fit_kmeans, range(NUM_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    points = customers.withColumn("features", array_to_vector(array(*features)))

    cluster_spend = [
        center[RFM_FEATURES.index("net_sgd")] for center in best_model.clusterCenters()
    ]
    clusters_by_spend = sorted(range(len(cluster_spend)), key=cluster_spend.__getitem__)
    segment_ids = lit(
        [clusters_by_spend.index(cluster) for cluster in range(len(cluster_spend))]
    )
    return best_model.transform(points).select(
        *customers.columns, segment_ids[col("prediction")].alias("segment")
    )


def customer_segments(spark: SparkSession, shop_dir: str) -> DataFrame:
    """Assign each buyer to one of five RFM segments."""
    return segment(
        lifetime_values(open_shop(spark, shop_dir).fact()).select(
            "customer_id", *RFM_FEATURES
        )
    )
