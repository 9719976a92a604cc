"""Restore plan variants for scenarios that the default plan does not cover."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.functions.backups import (
    DIFF,
    FULL,
    LOG,
    db_key,
    id_of,
    is_copy_only,
    is_type,
    statement_type,
)
from chainwright.functions.statements import (
    quote_identifier,
    build_restore_command,
    restore_command,
)
from chainwright.functions.times import timestamp_ntz_literal
from chainwright.operators.joins import lookup_join, semi_join, split_by_bloom_filter
from chainwright.operators.running import (
    add_running_columns,
    add_running_columns_by_id,
    position,
    agg_cumulative,
)
from chainwright.plans.backups import (
    COMMAND_KEY,
    DATABASE,
    STATEMENT_INPUT_COLUMNS,
    filter_completed,
    deduplicate_commands,
)
from chainwright.plans.chain import (
    ChainRule,
    chain_steps,
    follows_base,
    build_latest_base_rule,
)
from chainwright.sources.workspace import materialize

STEP_COLUMNS = (
    *DATABASE,
    "database_name",
    "step_no",
    "id",
    "backup_type",
    "restore_command",
)

# Recovery models that support tail-log backups.
LOGGED_RECOVERY_MODELS = ("FULL", "BULK_LOGGED")


def build_strict_plan(log: DataFrame) -> DataFrame:
    """Build a plan that classifies backups by statement, not folder, and restores every stripe.

    A copy-only full is used only if there is no regular full, and never with a differential.
    """
    regular_full = F.col("regular_full")
    last_diff = F.col("last_diff")
    full_id = F.coalesce(regular_full, "any_full")
    rule = ChainRule(
        _build_base_predicates(),
        full_id,
        boundary_id=F.when(last_diff > regular_full, last_diff).otherwise(full_id),
        follows=is_type(LOG) & ~F.col("copy_only"),
    )
    steps = chain_steps(_classify_by_statement(log), rule=rule)
    return steps.withColumn("restore_command", build_restore_command()).select(
        *STEP_COLUMNS
    )


def _classify_by_statement(log: DataFrame) -> DataFrame:
    """Return completed backups, with backup_type and copy_only parsed from their statements."""
    parsed_columns = {"backup_type": statement_type(), "copy_only": is_copy_only()}
    return filter_completed(log).withColumns(parsed_columns)


def _build_base_predicates() -> dict[str, Column]:
    is_regular_full = is_type(FULL) & ~F.col("copy_only")
    return {
        "regular_full": is_regular_full,
        "any_full": is_type(FULL),
        "last_diff": is_type(DIFF),
    }


def build_point_in_time_plan(log: DataFrame, target: datetime) -> DataFrame:
    """Build a plan that restores each database to ``target``.

    The plan uses the latest base finished by ``target``, then log backups up to and including the
    first that ends at or after it.
    """
    end_time = F.col("end_time")
    target_ts = timestamp_ntz_literal(target)
    rule = build_latest_base_rule(
        among=end_time <= target_ts, follows=is_type(LOG), stops=end_time >= target_ts
    )
    steps = chain_steps(filter_completed(log), rule=rule).withColumn(
        "restore_command", restore_command()
    )

    stop_id = F.col("stop_id")
    stop_at = target.isoformat(
        timespec="milliseconds" if target.microsecond else "seconds"
    )
    stop_at_statement = F.regexp_replace(
        "restore_command", r";\z", f", STOPAT = N'{stop_at}';"
    )
    statement = F.when(F.col("id") == stop_id, stop_at_statement).otherwise(
        F.col("restore_command")
    )
    plan = steps.withColumn("restore_command", statement)
    return plan.select(*STEP_COLUMNS, stop_id.isNotNull().alias("reaches_target"))


def build_tail_log_plan(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a plan that takes a tail-log backup, restores the chain, then restores the tail.

    Covers only online databases whose recovery model supports log backups. The tail-log backup is
    step 0. Neither tail step comes from the command log, so their id and database_name are null.
    """
    can_back_up_tail = (F.col("state") == "ONLINE") & F.col("recovery_model").isin(
        *LOGGED_RECOVERY_MODELS
    )
    databases = catalog.filter(can_back_up_tail).select(
        "instance", db_key().alias("db_key")
    )
    steps = semi_join(chain_steps(filter_completed(log)), databases)

    without_replace = F.regexp_replace(restore_command(), r", REPLACE;\z", ";")
    chain_step = F.struct(
        "database_name",
        "step_no",
        "id",
        "backup_type",
        without_replace.alias("restore_command"),
    )
    tail_backup_step = _build_tail_step(F.lit(0), "BACKUP LOG %s TO DISK")
    tail_restore_step = _build_tail_step(
        F.col("step_no") + 1, "RESTORE LOG %s FROM DISK"
    )
    is_last = F.col("step_no") == F.col("step_count")
    output_steps = F.when(
        is_last, F.array(tail_backup_step, chain_step, tail_restore_step)
    ).otherwise(F.array(chain_step))
    return steps.select(*DATABASE, F.inline(output_steps))


def _build_tail_step(step_no: Column, prefix_template: str) -> Column:
    statement = F.format_string(
        f"{prefix_template} = N'tail_%d.trn' WITH NORECOVERY;",
        quote_identifier(F.col("database_name")),
        "id",
    )
    return F.struct(
        F.lit(None).cast("string").alias("database_name"),
        step_no.alias("step_no"),
        F.lit(None).cast("long").alias("id"),
        F.lit("Tail").alias("backup_type"),
        statement.alias("restore_command"),
    )


def build_fallback_plan(log: DataFrame) -> DataFrame:
    """Build a plan that skips the latest full, using the previous base and all later log backups.

    Differentials taken after the latest full depend on it, so they are excluded too.
    """
    backups = filter_completed(log).select(
        *DATABASE, "id", "database_name", *STATEMENT_INPUT_COLUMNS
    )
    bases = materialize(backups.filter(is_type(FULL, DIFF)))
    latest_fulls = bases.groupBy(*DATABASE).agg(F.max(id_of(FULL)).alias("lost_id"))
    older_bases = (
        lookup_join(bases, latest_fulls, DATABASE)
        .filter(F.col("id") < F.col("lost_id"))
        .drop("lost_id")
    )
    steps = chain_steps(
        materialize(older_bases).union(backups.filter(~is_type(FULL, DIFF)))
    )
    return steps.withColumn("restore_command", restore_command()).select(*STEP_COLUMNS)


def build_available_plan(log: DataFrame, unusable: DataFrame) -> DataFrame:
    """Build the most up-to-date plan that excludes the (instance, id) keys in ``unusable``.

    Backup types and statements match ``build_strict_plan``. The plan starts from the latest usable
    base, which may be a copy-only full; a differential requires the preceding regular full.
    Copy-only log backups are never needed. An unusable regular log backup breaks the log chain,
    so the plan ends before the first one.
    """
    backups = _classify_by_statement(log)
    is_unusable = F.col("is_lost").isNotNull()
    unusable_flags = deduplicate_commands(unusable, F.lit(True).alias("is_lost"))
    metadata = backups.select(*DATABASE, "id", "backup_type", "copy_only")
    metadata = materialize(lookup_join(metadata, unusable_flags, COMMAND_KEY))
    regular_full_id = F.when(~F.col("copy_only"), id_of(FULL))
    bases = add_running_columns_by_id(
        metadata.filter(is_type(FULL, DIFF)).distinct(),
        DATABASE,
        own_full_id=agg_cumulative(F.max, regular_full_id),
        usable_full_id=agg_cumulative(F.max, F.when(~is_unusable, regular_full_id)),
    )
    has_required_full = is_type(FULL) | (
        F.col("own_full_id") == F.col("usable_full_id")
    )
    usable_bases = materialize(
        bases.filter(~is_unusable & has_required_full).select(metadata.columns)
    )

    any_full = F.col("any_full")
    last_diff = F.col("last_diff")
    rule = ChainRule(
        _build_base_predicates(),
        full_id=F.when(last_diff > any_full, F.col("regular_full")).otherwise(any_full),
        boundary_id=F.greatest(any_full, last_diff),
        follows=is_type(LOG) & ~F.col("copy_only"),
        stops=is_unusable,
    )
    steps = chain_steps(
        usable_bases.union(metadata.filter(is_type(LOG))), rule=rule
    ).filter(~is_unusable)
    steps = materialize(steps)
    commands, _ = split_by_bloom_filter(
        backups.select(*COMMAND_KEY, "database_name", "command"),
        steps.select(*COMMAND_KEY),
    )
    return (
        steps.join(commands, list(COMMAND_KEY))
        .withColumn("restore_command", build_restore_command())
        .select(*STEP_COLUMNS, F.col("stop_id").isNull().alias("has_all_logs"))
        .distinct()
    )


def build_catch_up_plan(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Build the log restores that update a standby restored at its instance's last run.

    A standby still in the restoring state needs no newer full or differential, only the later log
    backups, regardless of where their files were written. Statements match ``build_strict_plan``.
    Databases with no full at that run are excluded, because they need a complete restore plan.
    """
    last_runs = runs.groupBy("instance").agg(F.max("run_ts").alias("restored_at"))
    backups = lookup_join(_classify_by_statement(log), last_runs, ["instance"], "inner")
    finished_by_last_run = F.col("end_time") <= F.col("restored_at")
    base_predicates = {
        "restored_full": finished_by_last_run & is_type(FULL),
        "restored": finished_by_last_run,
    }
    rule = ChainRule(
        base_predicates, F.col("restored_full"), F.col("restored"), follows=is_type(LOG)
    )
    base_step_count = F.when(F.col("full_id") == F.col("boundary_id"), 1).otherwise(2)
    pending_steps = chain_steps(backups, rule=rule).filter(follows_base())
    return pending_steps.withColumns(
        {
            "step_no": F.col("step_no") - base_step_count,
            "restore_command": build_restore_command(),
        }
    ).select(*STEP_COLUMNS, "restored_at")


def build_replica_plan(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build one chain per replicated database from the backups of all instances hosting a replica.

    Ids are not comparable across instances, so backups are ordered by end time instead.
    """
    group_columns = ["replica_group", "db_key"]
    order_columns = ["end_time", *COMMAND_KEY]
    replicas = catalog.select(
        "replica_group", "instance", db_key().alias("db_key")
    ).dropna()
    replica_backups = lookup_join(
        filter_completed(log), replicas.distinct(), DATABASE, "inner"
    )
    candidates = deduplicate_commands(
        replica_backups, *group_columns, "end_time", *STATEMENT_INPUT_COLUMNS
    )

    sort_key = F.struct(*order_columns)
    bounds = (
        candidates.groupBy(group_columns)
        .agg(
            F.max(F.when(is_type(FULL), sort_key)).alias("full"),
            F.max(F.when(is_type(FULL, DIFF), sort_key)).alias("boundary"),
        )
        .filter(F.col("full").isNotNull())
    )
    members = lookup_join(candidates, bounds, group_columns, "inner").filter(
        (sort_key == F.col("full")) | (sort_key >= F.col("boundary"))
    )
    steps = add_running_columns(
        members.select(candidates.columns),
        group_columns,
        order_columns,
        step_no=position(),
    )
    return steps.select(
        *group_columns,
        F.col("step_no").cast("int"),
        *COMMAND_KEY,
        "backup_type",
        restore_command().alias("restore_command"),
    )
