"""Explode row-level checks into one row per finding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_findings(**checks: Column) -> Column:
    """Emit one row with the name of each check that is true. Null is treated as false."""
    names = F.array(*(F.when(condition, name) for name, condition in checks.items()))
    return F.explode(F.array_compact(names))
