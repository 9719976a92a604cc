"""Tests for physical plans, shuffle volume and skew handling with auto-broadcast joins disabled."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainwright.audits.files import find_unavailable_backups
from chainwright.logstore.store import LogStore
from chainwright.operators.joins import lookup_join
from chainwright.operators.running import (
    ID_BLOCK_BITS,
    add_running_columns,
    aggregate_as_of,
    position,
)
from chainwright.plans import queries
from chainwright.plans.backups import filter_completed
from chainwright.plans.chain import chain_steps, add_step_numbers
from chainwright.plans.variants import build_available_plan
from chainwright.registry import jobs
from chainwright.sources.tables import StoredTable
from tests.building import backups, make_df, collect_sorted

LONG_ROOT = "D:" + r"\folder" * 200


@pytest.fixture(autouse=True)
def without_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_final_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total uncompressed size of its shuffled rows, in bytes."""

    def sum_exchange_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_exchange_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_exchange_bytes(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return sum_exchange_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


def test_restore_plan_scans_twice_with_filter_pushdown_and_no_python_udfs(
    spark, small_fleet, capsys
):
    physical_plan = get_final_plan(queries.restore_plan(spark, small_fleet), capsys)
    scans = re.findall(r"FileScan.*", physical_plan)
    assert len(scans) == 2
    assert all(
        "PushedFilters: [EqualNullSafe(error_number,0)" in scan for scan in scans
    )
    assert not re.search("error_message|start_time|Python|Broadcast", physical_plan)


@pytest.mark.parametrize(
    "name",
    [
        "overlapping_backups",
        "script_freshness",
        "backup_gaps",
        "approx_frequent_failures",
    ],
)
def test_jobs_avoid_cartesian_nested_loop_and_broadcast_joins(
    spark, small_fleet, capsys, name
):
    physical_plan = get_final_plan(jobs()[name](spark, small_fleet), capsys)
    assert not re.search("Cartesian|NestedLoop|Broadcast", physical_plan)


def test_step_numbering_splits_long_chain_across_partitions(spark):
    row_count = 24 << ID_BLOCK_BITS
    chain_df = spark.range(row_count).withColumns(
        {"instance": F.lit("i"), "db_key": F.lit("hot")}
    )
    partition_stats_df = (
        add_step_numbers(chain_df)
        .groupBy(F.spark_partition_id())
        .agg(
            F.count("*").alias("rows"),
            F.bool_and(F.col("step_no") == F.col("id") + 1).alias("right"),
        )
    )
    assert all(
        stats.right and stats.rows < row_count / 2
        for stats in partition_stats_df.collect()
    )


@pytest.mark.parametrize(
    "name", ["restore_plan", "strict_restore_plan", "point_in_time_restore_plan"]
)
def test_restore_plans_shuffle_rows_once_and_aggregates_three_times(
    spark, small_fleet, capsys, name
):
    physical_plan = get_final_plan(jobs()[name](spark, small_fleet), capsys)
    assert physical_plan.count("Exchange hashpartitioning") == 4


def test_chain_selection_splits_long_chain_across_partitions(spark):
    row_count = 24 << ID_BLOCK_BITS
    backup_type = F.when(F.col("id") == 0, "Full").otherwise("Log")
    backups_df = spark.range(row_count).withColumns(
        {"instance": F.lit("i"), "db_key": F.lit("hot"), "backup_type": backup_type}
    )
    partition_stats_df = (
        chain_steps(backups_df)
        .groupBy(F.spark_partition_id())
        .agg(
            F.count("*").alias("rows"),
            F.bool_and(F.col("step_no") == F.col("id") + 1).alias("right"),
        )
    )
    assert all(
        stats.right and stats.rows < row_count / 2
        for stats in partition_stats_df.collect()
    )


def test_lookup_join_splits_skewed_key_between_aggregations(spark, settings, capsys):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(100_000).withColumn("key", F.least("id", F.lit(50)))
    max_ids_df = skewed_df.groupBy("key").agg(F.max("id").alias("highest"))
    result_df = (
        lookup_join(skewed_df, max_ids_df, ["key"])
        .groupBy("key")
        .agg(F.expr("sum(highest - id)"))
    )
    assert "skew=true" in get_final_plan(result_df, capsys)


def test_log_load_shuffles_only_duplicate_commands(spark, tmp_path):
    log_rows = backups("F" + " L" * 299, root=LONG_ROOT)
    store = LogStore(spark, str(tmp_path))
    with patch.object(store.table, "replace", wraps=store.table.replace) as replace_spy:
        store.load(make_df(spark, "command_log", log_rows + log_rows[:3]))
    assert collect_sorted(store.read(), "id") == list(range(1, 301))
    assert (
        measure_shuffle_bytes(replace_spy.call_args.args[0])
        < len(log_rows) * len(LONG_ROOT) / 5
    )


def test_paths_missing_from_storage_listing_are_not_shuffled(spark):
    log_rows = backups("F" + " L" * 299, root=LONG_ROOT)
    file_sizes = [(0, 9), (1, None), (2, 0), (2, 9), (3, 0)]
    files = [{**log_rows[index], "size_bytes": size} for index, size in file_sizes]
    completed_df = filter_completed(make_df(spark, "command_log", log_rows))
    unavailable_df = find_unavailable_backups(
        completed_df, make_df(spark, "backup_files", files)
    )
    assert collect_sorted(unavailable_df, "id") == list(range(4, 301))
    assert measure_shuffle_bytes(unavailable_df) < len(log_rows) * len(LONG_ROOT) / 5


def test_applying_patches_does_not_shuffle_base_table(spark, tmp_path):
    base_df = spark.range(200_000).withColumn(
        "text", F.sha2(F.col("id").cast("string"), 512)
    )
    table = StoredTable(spark, str(tmp_path), ["id"]).replace(base_df)
    table.upsert(spark.range(-2, 3).withColumn("text", F.lit("new"))).remove(
        spark.range(2, 5)
    )
    length_counts_df = table.read().groupBy(F.length("text").alias("length")).count()
    assert collect_sorted(length_counts_df) == [(3, 4), (128, 199_995)]
    assert measure_shuffle_bytes(length_counts_df) < 100_000


def test_large_sort_uses_more_partitions_than_session_default(spark):
    row_count = 2_400_000
    df = spark.range(row_count).withColumn("key", F.lit("hot"))
    partition_stats_df = (
        add_running_columns(df, ["key"], ["id"], place=position())
        .groupBy(F.spark_partition_id())
        .agg(
            F.count("*").alias("rows"),
            F.bool_and(F.col("place") == F.col("id") + 1).alias("right"),
        )
    )
    assert all(
        stats.right and stats.rows < row_count / 5
        for stats in partition_stats_df.collect()
    )


def test_aggregate_as_of_avoids_sort_merge_join(spark, capsys):
    probes_df = spark.range(1000).select(
        F.lit("hot").alias("key"), F.col("id").alias("time")
    )
    result_df = aggregate_as_of(
        probes_df, probes_df.withColumn("seen", F.lit(1)), ["key"], "time", seen=F.sum
    )
    assert "SortMergeJoin" not in get_final_plan(result_df, capsys)
    assert collect_sorted(result_df, "time", "seen") == [
        (time, time + 1) for time in range(1000)
    ]


def test_available_plan_does_not_shuffle_superseded_statements(spark):
    log_rows = backups("F" + " L" * 296 + " F L L", root=LONG_ROOT)
    log_df = make_df(spark, "command_log", log_rows)
    plan_df = build_available_plan(log_df, log_df.filter(F.col("id") == 300))
    assert collect_sorted(plan_df, "id", "has_all_logs") == [(298, False), (299, False)]
    assert measure_shuffle_bytes(plan_df) < len(log_rows) * len(LONG_ROOT) / 5
