"""Predict backup durations.

Durations depend mostly on the database and the kind of backup, and vary multiplicatively. The model
is therefore a hierarchy of means of ln(1 + seconds) per kind, at fleet, instance and database
level. Each level is shrunk toward its parent, less so as its sample size grows, which also provides
a fallback for unseen databases and instances. The number of parameters grows with the number of
databases, so the model is stored in tables rather than in memory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainwright.functions.backups import duration_seconds, statement_type
from chainwright.functions.times import timestamp_ntz_literal
from chainwright.monitoring.durations import filter_valid_durations
from chainwright.operators.joins import lookup_join
from chainwright.plans.backups import COMMAND_KEY, deduplicate_commands
from chainwright.sources.tables import StoredTable
from chainwright.sources.workspace import materialize

GROUPING_LEVELS = (("kind",), ("kind", "instance"), ("kind", "instance", "db_key"))

# Weight of the parent level's estimate, as a pseudo-count of backups.
PRIOR_WEIGHT = 0.05


class DurationModel:
    """A model stored in ``folder`` as the count and sum of log durations per database and kind."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(spark, f"{folder}/duration_model", GROUPING_LEVELS[-1])

    def fit(self, backups: DataFrame) -> "DurationModel":
        """Fit on rows of instance, db_key, kind and actual_seconds, and save the model."""
        # Decimal sums are order-independent, which keeps training deterministic.
        log_seconds = F.log1p("actual_seconds").cast("decimal(12,9)")
        self.table.replace(
            backups.groupBy(*GROUPING_LEVELS[-1]).agg(
                F.count("*").alias("backups"), F.sum(log_seconds).alias("total")
            )
        )
        return self

    def predict(self, backups: DataFrame) -> DataFrame:
        """Add predicted_seconds to rows of instance, db_key and kind, using the saved model."""
        model_stats = self.table.read()
        estimates = (
            backups.select(*GROUPING_LEVELS[-1])
            .distinct()
            .withColumn("estimate", F.lit(0.0))
        )
        for keys in GROUPING_LEVELS:
            level_stats = model_stats.groupBy(*keys).agg(
                F.sum("backups").alias("backups"),
                F.sum("total").cast("double").alias("total"),
            )
            prior = F.col("estimate")
            posterior = (F.col("total") + PRIOR_WEIGHT * prior) / (
                F.col("backups") + PRIOR_WEIGHT
            )
            estimates = lookup_join(estimates, level_stats, keys).select(
                *GROUPING_LEVELS[-1], F.coalesce(posterior, prior).alias("estimate")
            )
        predictions = estimates.select(
            *GROUPING_LEVELS[-1], F.expm1("estimate").alias("predicted_seconds")
        )
        return lookup_join(backups, predictions, GROUPING_LEVELS[-1])


def predict_durations(log: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Train on backups that ended before ``cutoff`` and predict those started at or after it."""
    backups = materialize(
        deduplicate_commands(
            filter_valid_durations(log),
            "db_key",
            statement_type().alias("kind"),
            "start_time",
            "end_time",
        )
    ).withColumn("actual_seconds", duration_seconds().cast("double"))
    model = DurationModel(log.sparkSession, folder)
    model.fit(backups.filter(F.col("end_time") < timestamp_ntz_literal(cutoff)))
    predictions = model.predict(
        backups.filter(F.col("start_time") >= timestamp_ntz_literal(cutoff))
    )
    return predictions.select(*COMMAND_KEY, "predicted_seconds", "actual_seconds")
