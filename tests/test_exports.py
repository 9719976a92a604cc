"""Tests for parsing and ingesting exported log lines."""

import json
import re
from datetime import datetime
from random import Random

import pyarrow.parquet as pq

from chainwright.logstore import queries
from chainwright.logstore.exports import LINE_KEY, parse_lines
from chainwright.plans.backups import COMMAND_KEY
from chainwright.sources.tables import StoredTable
from tests.building import make_df, collect_sorted, write_fleet


def make_export_line(**overrides) -> str:
    defaults = {
        "ID": 1,
        "Command": "c",
        "CommandType": "t",
        "StartTime": "2024-03-10T02:30:00",
    }
    return json.dumps({**defaults, **overrides})


# Synthetic test lines, most of them deliberately corrupted.
LINES_BY_FAULT = {
    None: [
        make_export_line(),
        f" {make_export_line()}\r\n",
        make_export_line(
            ID=-(2**63), ErrorNumber=2**31 - 1, Other={"x": [1]}, id="ignored"
        ),
        make_export_line(Command="", DatabaseName=None, EndTime=None, ErrorNumber=None),
        make_export_line(EndTime="2024-02-29T23:59:59.123456"),
        '{"ID": "overridden", ' + make_export_line()[1:],
    ],
    "invalid": [
        "{}",
        make_export_line().replace('"ID"', '"id"'),
        *(
            make_export_line(ID=value)
            for value in (None, "1", 1.0, 1e30, 2**63, 10**50, True, [1])
        ),
        *(make_export_line(ErrorNumber=value) for value in ("0", 0.5, 2**31, False)),
        *(make_export_line(Command=value) for value in (None, 7, {})),
        make_export_line(DatabaseName=7),
        make_export_line(StartTime=None),
        *(
            make_export_line(EndTime=value)
            for value in (
                *(
                    "",
                    20240101,
                    "2024-01-01",
                    "2024-01-01 00:00:00",
                    "2024-01-01T00:00:00Z",
                ),
                *("2023-02-29T00:00:00", "2024-01-01T24:00:00", "2024-01-01T00:00:60"),
                *(
                    "2024-01-01T00:00:00.",
                    "2024-01-01T00:00:00.1234567",
                    "2024-01-01T00:00:00\n",
                ),
            )
        ),
    ],
    "malformed": [
        *(
            None,
            "",
            "  ",
            "null",
            "7",
            '"text"',
            "(3 rows written)",
            f"[{make_export_line()}]",
        ),
        *(
            make_export_line() + suffix
            for suffix in ("x", "]", ",", make_export_line(), ",{}", ',{"_seal":1}]')
        ),
        make_export_line()[:-1],
        make_export_line().replace('"', "'"),
        make_export_line(Other=float("nan")),
    ],
}


def test_parse_lines_flags_invalid_and_malformed_lines(spark):
    cases = [(line, fault) for fault, lines in LINES_BY_FAULT.items() for line in lines]
    lines = [
        {"line_no": line_no, "line": line} for line_no, (line, _) in enumerate(cases)
    ]
    parsed = (
        parse_lines(make_df(spark, "log_exports", lines)).orderBy("line_no").collect()
    )
    assert [(row.line, row.fault) for row in parsed] == cases
    assert parsed[0].start_time == datetime(2024, 3, 10, 2, 30)
    assert all(row.id is None and row.command is None for row in parsed if row.fault)


def test_ingest_keeps_latest_version_across_loads(spark, tmp_path):
    def ingest_file(file_name: str, *lines: str) -> list[str]:
        rows = [
            {
                "file_name": file_name,
                "line_no": line_no,
                "instance": "SQL0",
                "line": line,
            }
            for line_no, line in enumerate(lines, 1)
        ]
        fleet = write_fleet(tmp_path / file_name, log_exports=rows)
        report_df = queries.ingest_log_exports(spark, fleet, str(tmp_path))
        return [status for _, status in collect_sorted(report_df, "line_no", "status")]

    for _ in range(2):
        statuses = ingest_file(
            "b", make_export_line(), make_export_line(ErrorNumber=0), "cut"
        )
        assert statuses == ["superseded", "loaded", "malformed"]
    assert ingest_file("a", make_export_line(ErrorNumber=5)) == ["superseded"]

    commands_df = StoredTable(
        spark, f"{tmp_path}/exported_commands", COMMAND_KEY
    ).read()
    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantined_lines", LINE_KEY).read()
    assert collect_sorted(commands_df, "id", "error_number") == [(1, 0)]
    assert collect_sorted(quarantine_df, "line", "status") == [("cut", "malformed")]


def reference_decode(line: str | None) -> tuple | str:
    """Decode a line in plain Python, returning its values in log column order or its fault type."""

    def parse_int(value, bits: int) -> int:
        assert type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        return value

    def parse_string(value) -> str:
        assert type(value) is str
        return value

    def parse_timestamp(value) -> datetime:
        assert re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", parse_string(value)
        )
        return datetime.fromisoformat(value)

    def parse_optional(key: str, parser, *args):
        return None if fields.get(key) is None else parser(fields[key], *args)

    try:
        fields = json.loads(line or "")
        assert type(fields) is dict
    except (AssertionError, ValueError):
        return "malformed"
    try:
        return (
            parse_int(fields["ID"], 64),
            parse_optional("DatabaseName", parse_string),
            parse_string(fields["Command"]),
            parse_string(fields["CommandType"]),
            parse_timestamp(fields["StartTime"]),
            parse_optional("EndTime", parse_timestamp),
            parse_optional("ErrorNumber", parse_int, 32),
        )
    except (AssertionError, KeyError, ValueError):
        return "invalid"


def test_ingest_matches_python_reference_decoder(spark, medium_fleet, tmp_path):
    rng = Random(8)
    lines = pq.read_table(f"{medium_fleet}/log_exports.parquet").to_pylist()
    # Generate extra synthetic lines by corrupting sample lines at a random offset.
    for line_no, row in enumerate(
        rng.choices([row for row in lines if row["line"]], k=20_000)
    ):
        offset = rng.randrange(len(row["line"]) + 1)
        noise = rng.choice(["", *'"{}[],:\\ \t.-e0ü', "null", '"}', '{"ID":', "//"])
        line = row["line"][:offset] + noise + row["line"][offset + rng.randrange(3) :]
        lines.append(
            {**row, "file_name": "corrupted", "line_no": line_no, "line": line}
        )

    expected, seen_keys = [], set()
    for row in sorted(
        lines, key=lambda row: (row["file_name"], row["line_no"]), reverse=True
    ):
        status = values = reference_decode(row["line"])
        if isinstance(values, str):
            values = (None,) * 7
        else:
            status = (
                "superseded" if (row["instance"], values[0]) in seen_keys else "loaded"
            )
            seen_keys.add((row["instance"], values[0]))
        expected.append(
            (row["file_name"], row["line_no"], row["instance"], status, *values)
        )

    report_df = queries.ingest_log_exports(
        spark, write_fleet(tmp_path, log_exports=lines)
    )
    for actual_row, expected_row in zip(
        collect_sorted(report_df), reversed(expected), strict=True
    ):
        assert actual_row == expected_row
