"""Buyer segmentation with k-means, as an alternative to fixed RFM bands."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    log,
    stddev_pop,
    struct,
)

from tillroll.sources.scratch import materialize


def _nearest_centre(
    point: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the index of the centroid closest to ``point``."""

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum((x - c) * (x - c) for x, c in zip(point, centroid, strict=True))

    distances = array([squared_distance(centroid) for centroid in centroids])
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def cluster_buyers(rfm_df: DataFrame, n_clusters: int = 5, seed: int = 0) -> DataFrame:
    """Add ``cluster_no`` to buyers with ``recency_days``, ``orders`` and ``spend``. Cluster 0 has the highest spend.

    The features are recency, log orders and log spend, each standardised. The result has fewer than
    ``n_clusters`` clusters only if there are fewer distinct buyers.
    """
    buyers = materialize(rfm_df)
    features = [col("recency_days").cast("double"), log("orders"), log("spend")]
    stats = buyers.agg(*(struct(avg(x), stddev_pop(x)) for x in features)).first()
    scaled = [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(features, stats, strict=True)
    ]
    if not any(stddev for _, stddev in stats):
        return buyers.withColumn("cluster_no", lit(0))

    train_df = buyers.select(array_to_vector(array(scaled)).alias("features"))
    model = KMeans(k=n_clusters, seed=seed, maxIter=50, tol=5e-3).fit(train_df)
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda centroid: -centroid[-1],
    )
    return buyers.withColumn("cluster_no", _nearest_centre(scaled, centroids))
