"""Generate scripts for the non-default restore plans."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.plans import variants
from chainwright.plans.chain import restore_plan
from chainwright.scripts.layout import (
    NO_DEVICE_TEMPLATE,
    TAIL_LOG_NOTICE,
    WARNING,
    restore_script,
)
from chainwright.scripts.publish import LINE_END, script_file
from chainwright.sources.files import write_text_files
from chainwright.sources.fleet import Fleet

TAIL_LOG = "tail_log"


def _build_tail_log_steps(fleet: Fleet, target: datetime) -> DataFrame:
    plan_df = variants.build_tail_log_plan(fleet.command_log, fleet.database_catalog)
    return plan_df.withColumn("step_no", F.col("step_no") + 1)


PLAN_BUILDERS: dict[str, Callable[[Fleet, datetime], DataFrame]] = {
    TAIL_LOG: _build_tail_log_steps,
    "point_in_time": lambda fleet, target: variants.build_point_in_time_plan(
        fleet.command_log, target
    ),
    "strict": lambda fleet, target: variants.build_strict_plan(fleet.command_log),
    "without_copy_only": lambda fleet, target: restore_plan(fleet.command_log, False),
}


def recovery_scripts(
    fleet: Fleet, plan_names: Sequence[str], target: datetime, run_time: datetime
) -> DataFrame:
    """Return (instance, plan, line_no, line) rows for every instance and requested plan.

    ``plan_names`` must be keys of ``PLAN_BUILDERS``. A step with a null restore command is
    rendered as a SQL comment so that the gap is visible in the script.
    """
    if not plan_names or not set(plan_names) <= PLAN_BUILDERS.keys():
        raise ValueError(f"The plans must be some of {', '.join(PLAN_BUILDERS)}")

    def build_script(plan_name: str) -> DataFrame:
        statement = F.coalesce(
            "restore_command", F.format_string(NO_DEVICE_TEMPLATE, "id")
        )
        steps_df = PLAN_BUILDERS[plan_name](fleet, target).withColumn(
            "restore_command", statement
        )
        notice = TAIL_LOG_NOTICE if plan_name == TAIL_LOG else WARNING
        lines_df = restore_script(steps_df, fleet.instances, run_time, notice)
        return lines_df.select(
            "instance", F.lit(plan_name).alias("plan"), "line_no", "line"
        )

    return reduce(DataFrame.union, map(build_script, dict.fromkeys(plan_names)))


def write_recovery_scripts(
    lines_df: DataFrame, root: str, run_time: datetime
) -> DataFrame:
    """Write ``recovery_scripts`` rows to one folder per plan and one file per instance.

    Returns the input rows unchanged.
    """
    relative_path = F.concat_ws("/", "plan", script_file(run_time))
    write_text_files(lines_df.withColumn("file", relative_path), root, LINE_END)
    return lines_df
