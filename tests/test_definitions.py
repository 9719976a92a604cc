"""Tests that every job with a reference SQL definition returns the same result as that SQL."""

import pyarrow.parquet as pq
import pytest

from chainwright.registry import jobs, sql_texts
from tests.building import write_fleet
from tests.comparing import assert_matches_definition, get_reference_table
from tests.unruly import generate_fuzz_tables

JOBS_WITH_SQL = [name for name in jobs() if name in sql_texts()]


@pytest.fixture(scope="module")
def mixed_fleet(small_fleet, tmp_path_factory) -> str:
    """Write the union of the small sample fleet and the fuzzed tables, and return its path."""
    tables = {
        name: pq.read_table(f"{small_fleet}/{name}.parquet").to_pylist() + rows
        for name, rows in generate_fuzz_tables(seed=1).items()
    }
    return write_fleet(tmp_path_factory.mktemp("fleet"), **tables)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(spark, mixed_fleet, name):
    assert get_reference_table(name, mixed_fleet).num_rows > 0
    assert_matches_definition(jobs()[name](spark, mixed_fleet), name, mixed_fleet)
