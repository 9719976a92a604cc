"""Render each instance's restore script: a header followed by one section per database."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.functions.backups import db_key
from chainwright.functions.statements import quote_identifier
from chainwright.functions.times import format_header_timestamp, timestamp_ntz_literal
from chainwright.operators.joins import lookup_join
from chainwright.operators.running import add_running_columns, agg_cumulative
from chainwright.plans.backups import DATABASE
from chainwright.sources.workspace import materialize

# Static script text and templates, in order of appearance.
HEADER_TOP = "/" + "*" * 65
TITLE_PREFIX = "Emergency Script Restore for "
GENERATED_PREFIX = "Generated "
WARNING = "Script does not perform a tail log backup. Dataloss may occur, use only for emergency DR."
TAIL_LOG_NOTICE = "Script performs a tail log backup."
HEADER_BOTTOM = "*" * 66 + "/"
BANNER_TEMPLATE = "-" * 8 + "%s" + "-" * 13
NO_DEVICE_TEMPLATE = "-- no device for backup %d"
RECOVERY_TEMPLATE = "RESTORE DATABASE %s WITH RECOVERY;"

# Service name of the default (unnamed) SQL Server instance.
DEFAULT_SERVICE = "MSSQLSERVER"

HEADER_LINE_COUNT = 5
LINES_BEFORE_STEPS = 3
LINES_AFTER_STEPS = 1

_STEPS_PER_SALT = 16_384


def instance_label() -> Column:
    """Return the server name, with the service name appended for non-default instances."""
    service_name = F.col("service_name")
    suffix = F.when(F.upper(service_name) == DEFAULT_SERVICE, "").otherwise(
        F.concat(F.lit("\\"), service_name)
    )
    return F.concat("server_name", suffix)


def build_header_lines(
    instances_df: DataFrame, run_time: datetime, notice: str = WARNING
) -> DataFrame:
    """Build each script's header comment. The title is blank if the instance label is null."""
    lines = [
        F.lit(HEADER_TOP),
        F.coalesce(F.concat(F.lit(TITLE_PREFIX), instance_label()), F.lit("")),
        F.concat(
            F.lit(GENERATED_PREFIX),
            format_header_timestamp(timestamp_ntz_literal(run_time)),
        ),
        F.lit(notice),
        F.lit(HEADER_BOTTOM),
    ]
    return _explode_numbered_lines(instances_df, F.lit(1), lines)


def compute_section_offsets(plan_df: DataFrame, instances_df: DataFrame) -> DataFrame:
    """Compute each database section's line offset for the instances in ``instances_df``.

    Step n is on line banner_line + n. Only the per-database rows are sorted by name. Statement
    line numbers are derived from the offsets, which avoids sorting all of an instance's statements.
    """
    named_step_no = F.when(F.col("database_name").isNotNull(), F.col("step_no"))
    section_sizes_df = (
        _ensure_db_key(plan_df)
        .groupBy(*DATABASE)
        .agg(
            F.count("*").alias("step_count"),
            F.min_by("database_name", named_step_no).alias("first_name"),
            F.max_by("database_name", named_step_no).alias("last_name"),
        )
    )
    section_length = LINES_BEFORE_STEPS + F.col("step_count") + LINES_AFTER_STEPS
    filtered_df = lookup_join(
        section_sizes_df, instances_df.select("instance"), ["instance"], "left_semi"
    )
    cumulative_df = add_running_columns(
        filtered_df,
        ["instance"],
        ["db_key"],
        body_lines=agg_cumulative(F.sum, section_length),
    )
    banner_line = (
        HEADER_LINE_COUNT
        + F.col("body_lines")
        - F.col("step_count")
        - LINES_AFTER_STEPS
    )
    return cumulative_df.withColumn("banner_line", banner_line).drop("body_lines")


def build_banner_lines(sections_df: DataFrame) -> DataFrame:
    """Build two blank lines and a banner for each section from ``compute_section_offsets``."""
    lines = [F.lit(""), F.lit(""), F.format_string(BANNER_TEMPLATE, "first_name")]
    return _explode_numbered_lines(
        sections_df, F.col("banner_line") - LINES_BEFORE_STEPS + 1, lines
    )


def build_recovery_lines(sections_df: DataFrame) -> DataFrame:
    """Build each section's final statement, which brings its database online."""
    line = F.format_string(RECOVERY_TEMPLATE, quote_identifier(F.col("last_name")))
    return _explode_numbered_lines(
        sections_df, F.col("banner_line") + F.col("step_count") + 1, [line]
    )


def restore_script(
    plan_df: DataFrame,
    instances_df: DataFrame,
    run_time: datetime,
    notice: str = WARNING,
) -> DataFrame:
    """Render each instance's script as (instance, line_no, line) rows. Steps must be 1-based.

    An instance with no restore chains gets only the header. Steps are matched to sections with a
    salted join, replicating each section row only as many times as its step count requires.
    """

    def salt_bucket(col_name: str) -> Column:
        return F.floor(F.col(col_name) / _STEPS_PER_SALT)

    required_cols = (*DATABASE, "database_name", "step_no", "restore_command")
    steps_df = materialize(_ensure_db_key(plan_df).select(*required_cols))
    sections_df = materialize(compute_section_offsets(steps_df, instances_df))
    joined_df = steps_df.withColumn("salt", salt_bucket("step_no")).join(
        sections_df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), salt_bucket("step_count")))
        ),
        [*DATABASE, "salt"],
    )
    line_no = F.col("banner_line") + F.col("step_no")
    statements_df = _explode_numbered_lines(
        joined_df, line_no, [F.col("restore_command")]
    )
    return (
        build_header_lines(instances_df, run_time, notice)
        .union(build_banner_lines(sections_df))
        .union(statements_df)
        .union(build_recovery_lines(sections_df))
    )


def _ensure_db_key(plan_df: DataFrame) -> DataFrame:
    return (
        plan_df
        if "db_key" in plan_df.columns
        else plan_df.withColumn("db_key", db_key())
    )


def _explode_numbered_lines(
    df: DataFrame, first_line_no: Column, lines: list[Column]
) -> DataFrame:
    line_structs = (
        F.struct(
            (first_line_no + offset).cast("int").alias("line_no"), line.alias("line")
        )
        for offset, line in enumerate(lines)
    )
    return df.select("instance", F.inline(F.array(*line_structs)))
