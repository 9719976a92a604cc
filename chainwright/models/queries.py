"""Train and apply the models on the fleet tables in ``data_dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chainwright.defaults import TRAINING_CUT
from chainwright.models.duration import predict_durations
from chainwright.models.failure_risk import predict_failures
from chainwright.models.habits import compute_cluster_centres, cluster_backup_patterns
from chainwright.sources.fleet import Fleet
from chainwright.sources.tables import StoredTable
from chainwright.sources.workspace import resolve_output_folder


def backup_duration_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = TRAINING_CUT,
) -> DataFrame:
    """Train on backups before ``cut`` and return predicted and actual durations for later ones."""
    return predict_durations(
        Fleet(spark, data_dir).command_log, cut, resolve_output_folder(spark, output)
    )


def backup_failure_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = TRAINING_CUT,
) -> DataFrame:
    """Train on attempts before ``cut`` and predict the failure probability of each later one."""
    return predict_failures(
        Fleet(spark, data_dir).command_log, cut, resolve_output_folder(spark, output)
    )


def backup_habit_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, clusters: int = 6
) -> DataFrame:
    """Cluster databases by their backup counts per type and save the cluster centroids."""
    clustered = cluster_backup_patterns(Fleet(spark, data_dir).command_log, clusters)
    centres_table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/habit_centres", ["cluster_id"]
    )
    centres_table.replace(compute_cluster_centres(clustered))
    return clustered
