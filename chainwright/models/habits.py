"""Identify the fleet's backup patterns by clustering databases on their backup counts."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.functions.backups import DIFF, FULL, LOG, is_type
from chainwright.operators.joins import lookup_join
from chainwright.plans.backups import DATABASE, filter_completed, deduplicate_commands
from chainwright.sources.workspace import materialize

COUNT_COLUMNS = {"full_count": FULL, "diff_count": DIFF, "log_count": LOG}

_POINTS_PER_PARTITION = 100_000
# A single run can converge to a poor local optimum, so keep the best of several restarts.
_KMEANS_RESTARTS = 4


def cluster_backup_patterns(command_log: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return each database's backup counts by type and cluster_id, using k-means on ln(1 + count).

    Many databases share a schedule, so each distinct count vector is one weighted point.
    """
    database_counts = materialize(
        deduplicate_commands(filter_completed(command_log), "db_key", "backup_type")
        .groupBy(*DATABASE)
        .agg(
            *(
                F.count_if(is_type(backup_type)).alias(name)
                for name, backup_type in COUNT_COLUMNS.items()
            )
        )
    )
    weighted_patterns = database_counts.groupBy(*COUNT_COLUMNS).count()
    pattern_count = weighted_patterns.count()
    if pattern_count < 2:
        return database_counts.withColumn("cluster_id", F.lit(0))
    # K-means initialization samples per partition, so partitioning must depend only on the data.
    features = materialize(
        weighted_patterns.repartition(
            ceil(pattern_count / _POINTS_PER_PARTITION), *COUNT_COLUMNS
        )
        .sortWithinPartitions(*COUNT_COLUMNS)
        .withColumn("features", array_to_vector(F.array(*map(F.log1p, COUNT_COLUMNS))))
    )
    k_means = KMeans(k=num_clusters, weightCol="count", predictionCol="cluster_id")
    models = [k_means.setSeed(seed).fit(features) for seed in range(_KMEANS_RESTARTS)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assignments = best_model.transform(features).select(*COUNT_COLUMNS, "cluster_id")
    return lookup_join(database_counts, assignments, list(COUNT_COLUMNS))


def compute_cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and centroid, converted from log scale back to counts."""
    return clustered.groupBy("cluster_id").agg(
        F.count("*").alias("database_count"),
        *(
            F.expm1(F.avg(F.log1p(name))).alias(f"typical_{name}")
            for name in COUNT_COLUMNS
        ),
    )
