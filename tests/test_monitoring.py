"""Tests for approximate metrics against exact values, and for detection of injected incidents."""

from collections import defaultdict
from datetime import timedelta
from math import ceil, floor

from chainwright.monitoring import queries
from chainwright.monitoring.durations import QUANTILES
from tests.building import at, backup, instance, collect_sorted, write_fleet
from tests.comparing import get_reference_rows


def test_approx_quantiles_are_within_rank_error(spark, any_fleet):
    durations_by_group = defaultdict(list)
    for row in get_reference_rows("good_backups", any_fleet):
        if row["backup_type"] and row["duration_us"] >= 0:
            durations_by_group[row["end_time"].date(), row["backup_type"]].append(
                row["duration_us"] / 1e6
            )

    rows = queries.approx_backup_duration_quantiles(spark, any_fleet).collect()
    assert len(rows) == len(durations_by_group)
    for row in rows:
        durations = sorted(durations_by_group[row.backup_date, row.backup_type])
        assert row.backup_count == len(durations)
        for name, quantile in QUANTILES.items():
            min_rank = max(floor((quantile - 0.002) * len(durations)), 1)
            max_rank = min(ceil((quantile + 0.002) * len(durations)), len(durations))
            assert durations[min_rank - 1] <= row[name] <= durations[max_rank - 1]


def test_approx_distinct_database_counts_are_within_five_percent(spark, any_fleet):
    databases_by_date = defaultdict(list)
    for row in get_reference_rows("good_backups", any_fleet):
        databases_by_date[row["end_time"].date()].append(
            (row["instance"], row["db_key"])
        )

    rows = queries.approx_protected_databases(spark, any_fleet).collect()
    assert sorted(row.backup_date for row in rows) == sorted(databases_by_date)
    for row in rows:
        assert row.backup_count == len(databases_by_date[row.backup_date])
        for window_days, estimate in ((1, row.databases_1d), (7, row.databases_7d)):
            dates = [
                row.backup_date - timedelta(days_ago) for days_ago in range(window_days)
            ]
            exact = len(
                {database for day in dates for database in databases_by_date[day]}
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_incidents_are_attributed_to_root_cause(spark, tmp_path):
    def get_error_number(instance_name: str, database: str, hour: int) -> int:
        if (instance_name, database) == ("C", "y") and hour >= 9:
            return 3043
        if instance_name in ("A", "A2", "B") and hour in (2, 3):
            return 3201
        return 3202 if instance_name in ("A", "A2") and hour == 6 else 0

    log_rows = [
        backup(
            "L",
            2 * hour + offset,
            database,
            root,
            instance=instance_name,
            start_time=at(hour),
        )
        | {"error_number": get_error_number(instance_name, database, hour)}
        for instance_name, root in {
            "A": r"\\nas",
            "A2": r"\\nas",
            "B": r"\\NAS",
            "C": "D:",
        }.items()
        for hour in range(12)
        for offset, database in enumerate("xy")
    ]
    job_history = [
        {
            "instance": instance_name,
            "job_id": "j",
            "started_at": at(hour),
            "outcome": "failed",
        }
        for instance_name, hour in (("A", 2), ("A", 2), ("B", 3), ("A", 6), ("B", 7))
    ]
    instances = [instance("A"), instance("A2", computer_name="a"), instance("B")]
    fleet = write_fleet(
        tmp_path, command_log=log_rows * 2, job_history=job_history, instances=instances
    )

    incidents_df = queries.backup_incident_causes(spark, fleet).drop(
        "incident_id", "last_failure_at"
    )
    assert collect_sorted(incidents_df) == [
        ("database", None, "C", "y", at(9), 3, 1, 1, 3043, 0),
        ("instance", None, "A", None, at(6), 2, 2, 1, 3202, 1),
        ("instance", None, "A2", None, at(6), 2, 2, 1, 3202, 0),
        ("storage_host", "nas", None, None, at(2), 12, 6, 3, 3201, 2),
    ]


def test_incidents_group_multiple_failures_in_sample_data(spark, medium_fleet):
    failure_counts = collect_sorted(
        queries.backup_incident_causes(spark, medium_fleet), "failure_count"
    )
    assert len(failure_counts) < sum(failure_counts) / 2


def test_every_failure_is_in_exactly_one_incident(spark, any_fleet):
    incidents = queries.backup_incident_causes(spark, any_fleet).collect()
    total_failures = sum(
        row["failed"] for row in get_reference_rows("backup_attempts", any_fleet)
    )
    assert sum(row.failure_count for row in incidents) == total_failures
    assert (
        len({row.incident_id for row in incidents}) == len(incidents) < total_failures
    )
