"""Cluster hospitals into peer groups by rating, readmissions, spending and size."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    log,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from wardlens.functions.aggregates import varies
from wardlens.plans.models.features import has_valid_metrics
from wardlens.plans.models.scoring import ROUNDING_PRECISION
from wardlens.runtime.small import empty_table
from wardlens.runtime.workspace import materialize
from wardlens.schemas import BIGINT, NUMBER, TEXT, columns

FEATURE_COLUMNS = (
    "star_rating",
    "avg_excess_readmission_ratio",
    "mspb_score",
    "log_discharges",
)
PEER_GROUP_SCHEMA = columns(facility_id=TEXT, peer_group=BIGINT, distance=NUMBER)

# A cluster below this share of hospitals usually means a centroid was initialised on an outlier.
SMALL_GROUP_SHARE = 0.01
MAX_STARTS = 3

_MIN_PARTITIONS = 4
_ROWS_PER_PARTITION = 1_000_000


def assign_peer_groups(
    listed_master: DataFrame,
    num_groups: int = 5,
    max_iterations: int = 30,
    seed: int = 1,
) -> DataFrame:
    """Return each hospital's k-means cluster and its distance to the centroid in standard deviations.

    Hospitals with a missing or out-of-range value for any of the four features are excluded.
    """
    features_df, row_count = _standardize_features(listed_master)
    if not row_count:
        return empty_table(features_df.sparkSession, PEER_GROUP_SCHEMA)
    # Spark's block solver can fail when there are fewer distinct points than clusters.
    kmeans = KMeans(k=num_groups, maxIter=max_iterations, tol=1e-2, solver="row")
    model = _fit_best_kmeans(features_df, row_count, kmeans, seed)

    group_id = col("prediction").cast("long") + 1
    clustered = model.transform(features_df).withColumn("peer_group", group_id)
    centroids = clustered.groupBy("peer_group").agg(
        *[avg(feature).alias(f"mean_{feature}") for feature in FEATURE_COLUMNS]
    )
    distance = sqrt(
        sum((col(feature) - col(f"mean_{feature}")) ** 2 for feature in FEATURE_COLUMNS)
    )
    # Safe to broadcast: there are at most num_groups centroids.
    return clustered.join(broadcast(centroids), "peer_group").select(
        "facility_id", "peer_group", distance.alias("distance")
    )


def _standardize_features(listed_master: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid hospitals with each feature converted to a z-score, and their row count."""
    features_df = materialize(
        listed_master.filter(has_valid_metrics() & (col("total_discharges") > 0))
        .withColumn("log_discharges", log("total_discharges"))
        .select("facility_id", *FEATURE_COLUMNS)
    )
    moments = [
        struct(avg(feature), when(varies(feature), stddev_pop(feature)))
        for feature in FEATURE_COLUMNS
    ]
    row_count, *feature_stats = features_df.agg(count("*"), *moments).first()
    z_scores = {
        feature: (col(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
    }
    feature_vector = array_to_vector(array(*FEATURE_COLUMNS))
    return (
        features_df.withColumns(z_scores).withColumn("features", feature_vector),
        row_count,
    )


def _fit_best_kmeans(
    features_df: DataFrame, row_count: int, kmeans: KMeans, seed: int
) -> KMeansModel:
    """Return the lowest-cost k-means fit, retrying with a new seed if a cluster is nearly empty."""
    # Initialisation samples per partition, so use deterministic partitioning for reproducibility.
    num_partitions = max(math.ceil(row_count / _ROWS_PER_PARTITION), _MIN_PARTITIONS)
    partitioned = features_df.repartition(
        num_partitions, "facility_id"
    ).sortWithinPartitions("facility_id")
    models = []
    for attempt in range(MAX_STARTS):
        models.append(kmeans.setSeed(seed + attempt).fit(partitioned))
        if min(models[-1].summary.clusterSizes) >= SMALL_GROUP_SHARE * row_count:
            break
    return min(
        models,
        key=lambda model: round(
            model.summary.trainingCost / row_count, ROUNDING_PRECISION
        ),
    )
