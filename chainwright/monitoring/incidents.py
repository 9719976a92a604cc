"""Group failed backups into incidents, each attributed to the broadest scope that explains it.

A failure is assigned the first matching root cause:

``storage_host``  its host was down, and the same error affected several computers writing to it
``instance``      its instance was down, and the same error affected several of its databases
``database``      neither; the incident lasts until the database's next success of that command type

Successes are considered too: a host on which most concurrent backups succeed is not the cause.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainwright.catalog.runs import RUN_KEY
from chainwright.functions.backups import is_completed, is_failed
from chainwright.functions.devices import extract_first_path, storage_host
from chainwright.functions.times import time_bucket
from chainwright.monitoring.failures import add_next_success
from chainwright.operators.joins import lookup_join
from chainwright.plans.backups import DATABASE, attempts, deduplicate_commands
from chainwright.sources.workspace import materialize

SLOT_DURATION = timedelta(minutes=15)

# Server error numbers for a device that cannot be opened, written to or reached.
DEVICE_ERRORS = (3201, 3202, 3271)
# Server error numbers for corrupt pages, a simple recovery model and a missing base backup.
DATABASE_ERRORS = (3043, 4208, 4214)


def classify_incidents(
    command_log: DataFrame, job_history: DataFrame, instances: DataFrame
) -> DataFrame:
    """Return one row per incident with its cause, impact, most common error and failed job runs.

    Every failed attempt belongs to exactly one incident. storage_host, instance and db_key
    identify the responsible resource and are null where they do not apply to the cause.
    """
    failures = materialize(_attribute_failures(command_log, instances))
    incidents = failures.groupBy("incident_id", "cause", "blamed").agg(
        F.min("start_time").alias("began_at"),
        F.max(F.greatest("start_time", "end_time")).alias("last_failure_at"),
        F.count("*").alias("failure_count"),
        F.count_distinct(*DATABASE).alias("database_count"),
        F.count_distinct("instance").alias("instance_count"),
        F.mode("error_number", deterministic=True).alias("main_error"),
    )

    report = incidents.join(
        _count_failed_job_runs(failures, job_history), "incident_id"
    )
    return report.select(
        *("blamed.*" if name == "blamed" else name for name in report.columns)
    )


def _count_failed_job_runs(failures: DataFrame, job_history: DataFrame) -> DataFrame:
    """Count the failed job runs that started in each incident's affected instances and time slots."""
    failed_runs = (
        job_history.filter(F.col("outcome") == "failed")
        .select(*RUN_KEY)
        .distinct()
        .groupBy(
            "instance", time_bucket(F.col("started_at"), SLOT_DURATION).alias("slot")
        )
        .count()
    )
    affected_slots = failures.select("incident_id", "instance", "slot").distinct()
    return (
        lookup_join(affected_slots, failed_runs, ["instance", "slot"])
        .groupBy("incident_id")
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("failed_job_runs"))
    )


def _attribute_failures(command_log: DataFrame, instances: DataFrame) -> DataFrame:
    """Return each failed attempt with its cause, responsible resource and incident_id."""
    finished_attempts = deduplicate_commands(
        attempts(command_log).filter(is_failed() | is_completed()),
        F.coalesce("db_key", F.lit("")).alias("db_key"),
        "command_type",
        "start_time",
        "end_time",
        "error_number",
        storage_host(extract_first_path()).alias("storage_host"),
    )
    computers = instances.select("instance", F.lower("computer_name").alias("computer"))
    finished_attempts = materialize(
        lookup_join(finished_attempts, computers, ["instance"])
        .withColumn("computer", F.coalesce("computer", "instance"))
        .withColumn("slot", time_bucket(F.col("start_time"), SLOT_DURATION))
    )

    failures = add_next_success(finished_attempts)
    for scope_col, member_col in (("storage_host", "computer"), ("instance", "db_key")):
        outages = _detect_outages(finished_attempts, scope_col, member_col)
        failures = lookup_join(failures, outages, [scope_col, "slot", "error_number"])

    is_host_cause = F.col("storage_host_outage").isNotNull()
    is_database_cause = ~is_host_cause & F.col("instance_outage").isNull()
    cause = (
        F.when(is_host_cause, "storage_host")
        .when(is_database_cause, "database")
        .otherwise("instance")
    )
    responsible_resource = F.struct(
        F.when(is_host_cause, F.col("storage_host")).alias("storage_host"),
        F.when(~is_host_cause, F.col("instance")).alias("instance"),
        F.when(is_database_cause, F.col("db_key")).alias("db_key"),
    )
    outage_start = F.coalesce("storage_host_outage", "instance_outage").cast("string")
    occurrence_key = F.coalesce(
        outage_start, F.concat_ws(" until ", "command_type", "recovered_id")
    )
    incident_id = F.md5(F.concat(F.to_json(responsible_resource), occurrence_key))
    return failures.withColumns(
        {"incident_id": incident_id, "cause": cause, "blamed": responsible_resource}
    )


def _detect_outages(
    finished_attempts: DataFrame, scope_col: str, member_col: str
) -> DataFrame:
    """Return the slots and errors attributed to an outage of ``scope_col``, with its start slot.

    A scope is down in a slot if no attempt succeeded or at least half had a device error. An
    outage is a run of consecutive down slots, ignoring idle ones. An error is attributed to it if
    it affected more than one distinct ``member_col`` value during the outage. The windows operate
    on one row per slot and error rather than one per attempt.
    """
    error_number = F.col("error_number")
    member_name = F.nullif(member_col, F.lit(""))
    outcomes = (
        finished_attempts.filter(
            F.col(scope_col).isNotNull() & ~error_number.isin(*DATABASE_ERRORS)
        )
        .groupBy(scope_col, "slot", error_number)
        .agg(
            F.count("*").alias("attempts"),
            F.min(member_name).alias("first"),
            F.max(member_name).alias("last"),
        )
    )

    scope_window = Window.partitionBy(scope_col).orderBy("slot")

    def count_in_slot(condition: Column) -> Column:
        matching_attempts = F.when(condition, F.col("attempts")).otherwise(0)
        return F.sum(matching_attempts).over(
            scope_window.rangeBetween(Window.currentRow, Window.currentRow)
        )

    is_device_error = error_number.isin(*DEVICE_ERRORS)
    is_down = (count_in_slot(error_number == 0) == 0) | (
        count_in_slot(is_device_error) >= count_in_slot(~is_device_error)
    )
    outage_errors = (
        outcomes.withColumn("is_down", is_down)
        .withColumn("stretch", F.count_if(~F.col("is_down")).over(scope_window))
        .filter(F.col("is_down") & is_failed())
    )
    error_window = Window.partitionBy(scope_col, "stretch", error_number)
    affects_multiple_members = F.min("first").over(error_window) != F.max("last").over(
        error_window
    )
    outage_start = F.when(
        affects_multiple_members,
        F.min("slot").over(Window.partitionBy(scope_col, "stretch")),
    )
    return outage_errors.select(
        scope_col, "slot", error_number, outage_start.alias(f"{scope_col}_outage")
    ).dropna()
