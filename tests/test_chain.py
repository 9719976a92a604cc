"""Tests for restore chains that span multiple ID blocks, against a row-by-row reference."""

from itertools import product

import pytest

from chainwright.audits.files import compute_outage_impact
from chainwright.operators.running import ID_BLOCK_BITS
from chainwright.plans.backups import filter_completed
from chainwright.plans.chain import chain_steps
from tests.building import at, backup, make_df, collect_sorted

BLOCK_WIDTH = 1 << ID_BLOCK_BITS
ID_LAYOUTS = [
    (1, 2, 3, 4),
    (-2, -1, 0, 1),
    (BLOCK_WIDTH - 1, BLOCK_WIDTH, 2 * BLOCK_WIDTH - 1, 2 * BLOCK_WIDTH),
    (-(2**63), 0, 2**33, 2**63 - 1),
]


def reference_chain_ids(kinds: tuple[str, ...], ids: tuple[int, ...]) -> list[int]:
    full_ids, subsequent_ids = [], []
    for kind, backup_id in zip(kinds, ids):
        if kind == "F":
            full_ids, subsequent_ids = [backup_id], []
        else:
            subsequent_ids = (
                [backup_id] if kind == "D" else [*subsequent_ids, backup_id]
            )
    return full_ids + subsequent_ids


@pytest.mark.parametrize("keep_waiting", [False, True])
def test_all_four_backup_histories_match_reference_across_block_boundaries(
    spark, keep_waiting
):
    log, expected = [], []
    for case_index, (kinds, ids) in enumerate(
        product(product("FDLX", repeat=4), ID_LAYOUTS)
    ):
        name = f"db{case_index:04d}"
        rows = [
            backup(kind, backup_id, name, start_time=at(0))
            for kind, backup_id in zip(kinds, ids)
        ]
        log += rows + rows[: case_index % 5]
        chain_ids = reference_chain_ids(kinds, ids)
        if keep_waiting or "F" in kinds:
            expected += [
                (name, backup_id, step_no if "F" in kinds else None, len(chain_ids))
                for step_no, backup_id in enumerate(chain_ids, 1)
            ]
    steps = chain_steps(
        filter_completed(make_df(spark, "command_log", log)), keep_waiting
    )
    assert collect_sorted(steps, "db_key", "id", "step_no", "step_count") == expected


def test_outage_truncates_plan_at_first_backup_with_stripe_on_host(spark):
    striped = backup("L", 3, root=r"\\nas1\b")
    extra_stripes = r"', DISK = N'\\NAS2\b\2.trn', DISK = N'\\nas2\b\3.trn' WITH"
    striped["command"] = striped["command"].replace("' WITH", extra_stripes)
    log = [
        backup("F", 1, root=r"\\retired\b"),
        backup("F", 2, root=r"\\nas1\b"),
        striped,
        striped,
        backup("L", 4),
        backup("L", 5, "without_full", root=r"\\nas1\b"),
    ]
    impact = compute_outage_impact(make_df(spark, "command_log", log))
    assert collect_sorted(
        impact, "storage_host", "step_count", "steps_on_host", "usable_steps"
    ) == [
        ("nas1", 3, 2, 0),
        ("nas2", 3, 1, 1),
        (None, 3, 1, 2),
    ]
