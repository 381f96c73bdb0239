"""Cluster branches by segment mix into comparable peer groups."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, var_pop

from coverledger.functions.segments import SEGMENTS, upper_segment
from coverledger.operators.filters import filter_sales_not_null
from coverledger.plans.models.features import feature_vector
from coverledger.sources.tables import scan_table
from coverledger.storage import materialize

logger = logging.getLogger(__name__)

_SHARE_COLUMNS = {segment: f"{segment.lower()}_share" for segment in SEGMENTS}
_MAX_KMEANS_RUNS = 8
# Accept a clustering that leaves at most this fraction of the variance unexplained.
_MAX_UNEXPLAINED_VARIANCE = 0.5


def compute_segment_mix(policies: DataFrame) -> DataFrame:
    """Compute each ranked segment's share of a branch's sales across the ranked segments."""
    return (
        filter_sales_not_null(policies, "d_branch")
        .withColumn("segment", upper_segment())
        .filter(col("segment").isin(*SEGMENTS))
        .groupBy("d_branch")
        .agg(
            *(
                (count_if(col("segment") == segment) / count("*")).alias(name)
                for segment, name in _SHARE_COLUMNS.items()
            )
        )
    )


def assign_peer_groups(segment_mix: DataFrame, num_groups: int = 4) -> DataFrame:
    """Add a zero-based ``peer_group`` column using k-means on the segment shares."""
    segment_mix = materialize(segment_mix)
    distinct_count = segment_mix.select(*_SHARE_COLUMNS.values()).distinct().count()
    if distinct_count < 2:
        return segment_mix.withColumn("peer_group", lit(0))

    [total_sum_squares] = segment_mix.agg(
        sum(map(var_pop, _SHARE_COLUMNS.values())) * count("*")
    ).first()
    points = segment_mix.select("*", feature_vector(_SHARE_COLUMNS.values()))
    model = _fit_best_kmeans(
        points,
        min(num_groups, distinct_count),
        total_sum_squares * _MAX_UNEXPLAINED_VARIANCE,
    )
    return model.transform(points).drop("features")


def _fit_best_kmeans(
    points: DataFrame, num_groups: int, max_cost: float
) -> KMeansModel:
    """Fit k-means, restarting on high cost or empty clusters and falling back to the best run."""
    attempts = []
    for seed in range(_MAX_KMEANS_RUNS):
        model = KMeans(
            k=num_groups, seed=seed, maxIter=60, predictionCol="peer_group"
        ).fit(points)
        empty_clusters = num_groups - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        cost = model.summary.trainingCost
        if not empty_clusters and cost <= max_cost:
            return model
        attempts.append((empty_clusters, cost, seed, model))
    empty_clusters, cost, _, model = min(attempts)
    logger.warning(
        "The branches form no clear peer groups: at best %d are empty, at a cost of %.3g for %.3g",
        empty_clusters,
        cost,
        max_cost,
    )
    return model


def branch_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's segment mix and peer group."""
    return assign_peer_groups(
        compute_segment_mix(scan_table(spark, data_dir, "policy_facts"))
    )
