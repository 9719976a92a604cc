"""Detect id gaps in the collected log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.operators.running import add_running_columns_by_id, agg_preceding
from chainwright.plans.backups import deduplicate_commands


def find_id_gaps(log: DataFrame) -> DataFrame:
    """Return the ranges of ids missing from each instance's log, which may be lost backups."""
    ids = add_running_columns_by_id(
        deduplicate_commands(log),
        ["instance"],
        previous_id=agg_preceding(F.max, F.col("id")),
    )
    first_missing_id = F.col("previous_id") + 1
    return ids.filter(first_missing_id < F.col("id")).select(
        "instance",
        first_missing_id.alias("first_missing_id"),
        (F.col("id") - 1).alias("last_missing_id"),
        F.try_subtract("id", first_missing_id).alias("missing_count"),
    )
