"""Discover the library's jobs and their reference SQL definitions.

A job is a public function with the signature ``(spark, data_dir, ...)`` in a package's ``queries``
module. Where its result can be expressed in SQL, ``sql/<name>.sql`` in the same package defines it
in plain DuckDB SQL. Tests validate each job against that definition; it never runs in production.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "scripts",
    "catalog",
    "logstore",
    "audits",
    "monitoring",
    "models",
    "streaming",
    "stages",
)

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    modules = [import_module(f"chainwright.{package}.queries") for package in PACKAGES]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in a ``queries`` module, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


@cache
def sql_texts() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by name."""
    folders = [
        resources.files(f"chainwright.{package}") / "sql" for package in PACKAGES
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        if folder.is_dir()
        for file in folder.iterdir()
    }


def build_sql_definition(name: str) -> str:
    """Build a self-contained query with a SQL file and its ``-- uses:`` dependencies as CTEs."""
    sql_by_name = sql_texts()
    dependencies = {}
    pending = [name]
    while pending:
        cte_name = pending.pop()
        dependencies[cte_name] = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[cte_name])
            for dep in line.split(", ")
        ]
        pending += dependencies[cte_name]
    ctes = (
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
