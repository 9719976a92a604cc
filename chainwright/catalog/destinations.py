"""Resolve the output path of each backup job's restore script."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.catalog.steps import STEP_KEY, get_backup_steps
from chainwright.functions.arguments import extract_quoted_argument
from chainwright.functions.paths import expand_tokens, collapse_backslashes, token
from chainwright.functions.times import format_file_timestamp, timestamp_ntz_literal
from chainwright.operators.joins import lookup_join

# Built-in location modes. Any other value is treated as a directory path.
BACKUP_DIR_MODE = "Backup_Dir"
ERROR_LOG_MODE = "Error_Log"

# Scheduler tokens for the server name, its error log directory, and a run's start date and time.
SERVER_TOKEN = "SRVR"
ERROR_LOG_DIR_TOKEN = "SQLLOGDIR"
START_DATE_TOKEN = "STRTDT"
START_TIME_TOKEN = "STRTTM"


def build_token_values(started_at: Column) -> dict[str, Column]:
    """Map each scheduler token to its value. Requires the instance settings columns."""
    timestamp = format_file_timestamp(started_at)
    return {
        SERVER_TOKEN: F.col("server_name"),
        ERROR_LOG_DIR_TOKEN: F.col("error_log_dir"),
        START_DATE_TOKEN: F.substring_index(timestamp, "_", 1),
        START_TIME_TOKEN: F.substring_index(timestamp, "_", -1),
    }


def resolve_output_file(started_at: Column) -> Column:
    """Expand the tokens in output_file_name for a run. Requires the instance settings columns."""
    return expand_tokens(
        collapse_backslashes(F.col("output_file_name")), build_token_values(started_at)
    )


def path_scope() -> Column:
    """Return the scope of output_path: its instance, or '' (fleet-wide) for a network share."""
    return F.when(F.col("output_path").startswith("\\\\"), "").otherwise(
        F.col("instance")
    )


@dataclass(frozen=True)
class ScriptLocation:
    """Script output location: ``Backup_Dir``, ``Error_Log``, or a custom directory."""

    mode: str = BACKUP_DIR_MODE

    def __post_init__(self) -> None:
        if not (self.mode or "").strip():
            raise ValueError(
                f"The script location must be {BACKUP_DIR_MODE}, {ERROR_LOG_MODE} or a directory"
            )

    def path(self, started_at: Column) -> Column:
        """Return a run's script path for a ``resolve_backup_dirs`` row; null if any part is null."""
        return self._assemble(build_token_values(started_at))

    def template(self) -> Column:
        """Return the script path with unexpanded tokens, as stored in a job step."""
        token_names = (
            SERVER_TOKEN,
            ERROR_LOG_DIR_TOKEN,
            START_DATE_TOKEN,
            START_TIME_TOKEN,
        )
        return self._assemble({name: F.lit(token(name)) for name in token_names})

    def _assemble(self, token_values: Mapping[str, Column]) -> Column:
        server = token_values[SERVER_TOKEN]
        suffix = [
            "_",
            token_values[START_DATE_TOKEN],
            "_",
            token_values[START_TIME_TOKEN],
            ".txt",
        ]
        if self.mode.lower() == ERROR_LOG_MODE.lower():
            parts = [
                token_values[ERROR_LOG_DIR_TOKEN],
                "\\DatabaseRestore_",
                server,
                *suffix,
            ]
        else:
            is_custom = self.mode.lower() != BACKUP_DIR_MODE.lower()
            directory = F.lit(self.mode) if is_custom else F.col("backup_dir")
            folder = collapse_backslashes(F.concat(directory, F.lit("\\")))
            parts = [folder, server, "\\", server, "_DatabaseRestore", *suffix]
        return F.concat(*map(F.lit, parts))


def resolve_backup_dirs(
    jobs: DataFrame, steps: DataFrame, instances: DataFrame
) -> DataFrame:
    """Join backup steps to their instance's settings and add backup_dir.

    backup_dir is the step's Directory argument, falling back to the instance default.
    """
    steps_with_settings = lookup_join(
        get_backup_steps(jobs, steps), instances, ["instance"]
    )
    backup_dir = F.coalesce(extract_quoted_argument("Directory"), "default_backup_dir")
    return steps_with_settings.withColumn("backup_dir", backup_dir)


def script_destinations(
    backup_steps: DataFrame, location: ScriptLocation, run_time: datetime
) -> DataFrame:
    """Return the script output path for each step from ``resolve_backup_dirs``."""
    return backup_steps.select(
        *STEP_KEY,
        "backup_dir",
        location.path(timestamp_ntz_literal(run_time)).alias("output_path"),
    )


def compare_locations(
    backup_steps: DataFrame, locations: list[ScriptLocation], run_time: datetime
) -> DataFrame:
    """Return one script output path per location for each step from ``resolve_backup_dirs``."""
    location_paths = (
        F.struct(
            F.lit(location.mode).alias("script_dir"),
            location.path(timestamp_ntz_literal(run_time)).alias("output_path"),
        )
        for location in locations
    )
    return backup_steps.select(*STEP_KEY, F.inline(F.array(*location_paths)))


def resolve_step_output_paths(
    steps: DataFrame, instances: DataFrame, run_time: datetime
) -> DataFrame:
    """Resolve each step's output file template to a path, leaving unknown tokens unexpanded."""
    steps_with_settings = lookup_join(
        steps.dropna(subset="output_file_name"), instances, ["instance"]
    )
    return steps_with_settings.select(
        *STEP_KEY,
        resolve_output_file(timestamp_ntz_literal(run_time)).alias("output_path"),
    )
