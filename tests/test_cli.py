"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from chainwright import cli
from tests.comparing import assert_matches_definition

pytestmark = pytest.mark.usefixtures("settings")


def test_save_as_writes_job_result(spark, small_fleet, tmp_path):
    output_path = str(tmp_path / "plan")
    cli.main(
        [
            "restore_plan",
            small_fleet,
            "--no-include-copy-only",
            "--save-as",
            output_path,
        ]
    )
    result = spark.read.parquet(output_path)
    assert_matches_definition(result, "restore_plan_without_copy_only", small_fleet)


def test_options_are_parsed_as_job_parameter_types():
    arguments = [
        "retention_plan",
        "fleet",
        "--now",
        "2025-06-01T08:00",
        "--hours",
        "12",
    ]
    options = cli.build_parser().parse_args(arguments)
    assert (options.now, options.hours, options.root) == (
        datetime(2025, 6, 1, 8),
        12,
        r"\\backups",
    )


def test_timestamp_options_are_required(capsys):
    with pytest.raises(SystemExit):
        cli.main(["retention_plan", "fleet"])
    assert "--now" in capsys.readouterr().err


def test_invalid_argument_exits_with_error_message(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["script_destinations", "fleet", "--mode", "", "--run-time", "2024-01-31"]
        )
    assert "script location" in capsys.readouterr().err
