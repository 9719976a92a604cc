"""Tests for restore chain selection and statement generation, using hand-computed cases."""

from datetime import UTC, date, timedelta
from itertools import product
from random import Random

import pytest

from chainwright.plans import history, timing, variants
from chainwright.plans.backups import (
    get_completed_backups,
    get_media_files,
    build_restore_statements,
)
from chainwright.plans.chain import restore_plan
from tests.building import at, backup, backups, make_df, collect_sorted

CHAIN_CASES = {
    "a full alone": ("F", [1]),
    "logs before the full are dropped": ("L F L L", [2, 3, 4]),
    "a differential replaces earlier logs": ("F L D L", [1, 3, 4]),
    "only the last differential counts": ("F D L D L L", [1, 4, 5, 6]),
    "a differential before the last full is dropped": ("F D L F L", [4, 5]),
    "no full, no chain": ("D L", []),
    "a failed full is ignored": ("F L F! L", [1, 2, 4]),
    "a running differential is ignored": ("F L D~ L", [1, 2, 4]),
    "an unknown outcome is ignored": ("F L? L", [1, 3]),
    "a copy-only full can be the base": ("F L Fc D L", [3, 4, 5]),
    "copy-only logs follow": ("F L Fc Lc", [3, 4]),
    "untyped backups follow": ("F X L", [1, 2, 3]),
}

STATEMENT_CASES = {
    r"BACKUP DATABASE [a] TO DISK = N'D:\FULL\1.bak' WITH CHECKSUM": (
        r"RESTORE DATABASE [a] FROM DISK = N'D:\FULL\1.bak' WITH NORECOVERY, REPLACE;"
    ),
    r"BACKUP DATABASE [a] TO DISK = N'D:\DIFF\2.bak' WITH DIFFERENTIAL": (
        r"RESTORE DATABASE [a] FROM DISK = N'D:\DIFF\2.bak' WITH NORECOVERY;"
    ),
    r"backup log [Aa] to disk = N'D:\v1.2\log\4.TRN'": (
        r"RESTORE LOG [Aa] FROM DISK = N'D:\v1.2\log\4.TRN' WITH NORECOVERY;"
    ),
    r"BACKUP DATABASE [a] TO DISK = N'D:\FULL\1.bak', DISK = N'E:\FULL\2.bak'": (
        r"RESTORE DATABASE [a] FROM DISK = N'D:\FULL\1.bak' WITH NORECOVERY, REPLACE;"
    ),
    r"BACKUP DATABASE [my.bakery] TO DISK = N'D:\FULL\1.bak'": (
        "RESTORE DATABASE [my.bak' WITH NORECOVERY, REPLACE;"
    ),
    r"BACKUP DATABASE [a] TO DISK = N'D:\FULL\1.dmp'": "BAC' WITH NORECOVERY, REPLACE;",
    "BACKUP DATABASE [a] TO URL = N'https://example.com/FULL/1.bak'": (
        "RESTORE DATABASE [a] TO URL = N'https://example.com/FULL/1.bak' WITH NORECOVERY;"
    ),
}


def reference_chain(kinds_by_id: dict[int, str]) -> list[int]:
    """Return the expected restore chain by replaying the backups in ID order."""
    chain = []
    for backup_id, kind in sorted(kinds_by_id.items()):
        if kind == "F":
            chain = [backup_id]
        elif chain:
            chain = [*(chain[:1] if kind == "D" else chain), backup_id]
    return chain


def group_chains_by_instance(plan_df) -> dict[str, list[int]]:
    chains = {}
    for instance_name, step_no, backup_id in collect_sorted(
        plan_df, "instance", "step_no", "id"
    ):
        chains.setdefault(instance_name, []).append(backup_id)
        assert step_no == len(chains[instance_name])
    return chains


def test_chain_selection(spark):
    log_rows = [
        row
        for case, (kinds, _) in CHAIN_CASES.items()
        for row in backups(kinds, instance=case)
    ]
    chains = group_chains_by_instance(
        restore_plan(make_df(spark, "command_log", log_rows))
    )
    assert chains == {case: ids for case, (_, ids) in CHAIN_CASES.items() if ids}


def test_all_short_histories_match_reference_chain(spark):
    histories = {
        " ".join(kinds): dict(enumerate(kinds, 1))
        for kinds in product("FDLX", repeat=5)
    }
    log_rows = [row for kinds in histories for row in backups(kinds, instance=kinds)]
    chains = group_chains_by_instance(
        restore_plan(make_df(spark, "command_log", log_rows))
    )
    assert chains == {
        name: reference_chain(histories[name]) for name in histories if "F" in name
    }


def test_copy_only_backups_have_null_type_when_disabled(spark):
    log_df = make_df(
        spark, "command_log", backups("F L Fc Lc") + backups("Fc L", instance="other")
    )
    plan_df = restore_plan(log_df, include_copy_only=False)
    assert collect_sorted(plan_df, "id", "backup_type") == [
        (1, "Full"),
        (2, "Log"),
        (3, None),
        (4, None),
    ]


def test_name_variants_share_a_chain_and_null_or_ambiguous_names_have_none(spark):
    log_rows = [
        backup("F", 1, "Sales"),
        backup("L", 2, "SALES  "),
        backup("L", 2, "SALES  "),
    ]
    log_rows += [
        backup("F", backup_id, name)
        for backup_id, name in enumerate([None, "Log", "Diff"], 3)
    ]
    plan_df = restore_plan(make_df(spark, "command_log", log_rows))
    assert collect_sorted(plan_df, "step_no", "database_name") == [
        (1, "Sales"),
        (2, "SALES  "),
    ]


def test_restore_statement_text(spark):
    log_rows = [
        backup("L" if "backup log" in command else "F", backup_id, command=command)
        for backup_id, command in enumerate(STATEMENT_CASES)
    ]
    statements_df = build_restore_statements(make_df(spark, "command_log", log_rows))
    assert collect_sorted(statements_df, "id", "restore_command") == list(
        enumerate(STATEMENT_CASES.values())
    )


def test_extension_position_counts_code_points(spark):
    log_rows = [backup("F", 1, command="İ📦\n.BAK"), backup("L", 2, command="a.bak")]
    completed_df = get_completed_backups(make_df(spark, "command_log", log_rows))
    assert collect_sorted(completed_df, "id", "filechar") == [(1, 4), (2, 0)]


def test_long_commands_are_parsed_without_truncation(spark):
    path = "\\\\Host\\" + "long.name\\" * 20_000 + "it's.bak"
    command = "BACKUP DATABASE [a] TO DISK = N'" + path.replace("'", "''") + "'"
    log_df = make_df(spark, "command_log", [backup("F", 1, command=command)])
    assert collect_sorted(get_media_files(log_df), "path", "storage_host") == [
        (path, "host")
    ]
    assert collect_sorted(get_completed_backups(log_df), "filechar") == [
        len(command) - 4
    ]


def test_point_in_time_plan_stops_at_log_backup_covering_target(spark):
    log_df = make_df(spark, "command_log", backups("F L D L D L L"))
    steps = collect_sorted(
        variants.build_point_in_time_plan(log_df, at(4.5)), "id", "restore_command"
    )
    assert [backup_id for backup_id, _ in steps] == [1, 3, 4, 6]
    assert steps[-1][1].endswith("WITH NORECOVERY, STOPAT = N'2024-01-20T04:30:00';")
    with pytest.raises(ValueError, match="no zone"):
        variants.build_point_in_time_plan(log_df, at(4).replace(tzinfo=UTC))


def test_fallback_plan_uses_previous_full_and_log_backups(spark):
    log_df = make_df(spark, "command_log", backups("F F L D L F L D X"))
    assert collect_sorted(variants.build_fallback_plan(log_df), "id") == [2, 4, 5, 7, 9]


def test_available_plan_skips_unusable_bases_and_stops_at_unusable_log(spark):
    log_df = make_df(spark, "command_log", backups("F L D L F L D L L L"))
    plan_df = variants.build_available_plan(
        log_df, unusable=log_df.filter("id IN (3, 5, 9)")
    )
    assert collect_sorted(plan_df, "id", "has_all_logs") == [
        (n, False) for n in (1, 2, 4, 6, 8)
    ]


def test_catch_up_plan_includes_only_logs_since_last_run(spark):
    log_rows = backups("F L L F L") + [backup("F", 6, "new"), backup("L", 7, "new")]
    runs_df = make_df(
        spark, "runs", [{"instance": "SQL0", "run_ts": at(hour)} for hour in (1.5, 2.5)]
    )
    plan_df = variants.build_catch_up_plan(
        make_df(spark, "command_log", log_rows), runs_df
    )
    assert collect_sorted(plan_df, "step_no", "id") == [(1, 3), (2, 5)]


def test_validity_periods_match_reference_chain_at_every_timestamp(spark):
    rng, log_rows, expected = Random(4), [], {}
    for instance_name in map(str, range(60)):
        kinds = {index * 6000: rng.choice("FDLLX") for index in range(10)}
        end_times = {backup_id: at(rng.randrange(6)) for backup_id in kinds}
        log_rows += [
            backup(kinds[n], n, instance=instance_name, end_time=end_times[n])
            for n in kinds
        ]
        for as_of in map(at, range(6)):
            completed = {
                backup_id: kind
                for backup_id, kind in kinds.items()
                if end_times[backup_id] <= as_of
            }
            for backup_id in reference_chain(completed):
                valid_from, _ = expected.get((instance_name, backup_id), (as_of, None))
                valid_to = as_of + timedelta(hours=1) if as_of < at(5) else None
                expected[instance_name, backup_id] = (valid_from, valid_to)
    periods_df = history.compute_validity_periods(
        make_df(spark, "command_log", log_rows)
    )
    assert collect_sorted(
        periods_df, "instance", "id", "valid_from", "valid_to"
    ) == sorted((*key, *period) for key, period in expected.items())


@pytest.mark.parametrize("databases_per_pass", [7, 100])
def test_restore_lanes_are_scheduled_greedily_across_passes(spark, databases_per_pass):
    rng, estimates, expected = Random(5), [], []
    for instance_name, db_count in {"big": 20, "exact": 7, "small": 2}.items():
        lane_end_times = [0, 0, 0]
        for rank, restore_ms in enumerate(
            sorted(rng.choices(range(6), k=db_count), reverse=True), 1
        ):
            database = {"instance": instance_name, "db_key": f"{rank:02d}"}
            estimates.append(
                {**database, "slowest_rank": rank, "restore_ms": restore_ms}
            )
            start, lane = min((time, lane) for lane, time in enumerate(lane_end_times))
            lane_end_times[lane] += restore_ms
            expected.append((*database.values(), lane + 1, start, start + restore_ms))
    schema = dict(
        instance="string", db_key="string", slowest_rank="int", restore_ms="bigint"
    )
    schedule_df = timing.schedule_restore_lanes(
        make_df(spark, schema, estimates), 3, databases_per_pass
    )
    assert collect_sorted(schedule_df) == expected


def test_drill_samples_ten_percent_per_instance_rounded_up(spark):
    db_counts = {"a": 1, "b": 10, "c": 11, "d": 30}
    log_rows = [
        backup("F", n, f"db{n}", instance=name)
        for name in db_counts
        for n in range(db_counts[name])
    ]
    sampled_df = timing.sample_drill_databases(
        make_df(spark, "command_log", log_rows), date(2024, 2, 1)
    )
    assert collect_sorted(sampled_df, "instance") == list("abccddd")
