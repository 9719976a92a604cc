"""DuckDB reference queries for corpus jobs that are fully expressible in SQL. Run only by tests."""

from importlib import resources


def get_job_definition(name: str) -> str:
    """Return the reference SQL query for the named job."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
