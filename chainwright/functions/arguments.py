"""Parse procedure arguments from a job step's command, ignoring order, case and whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_quoted_argument(name: str) -> Column:
    """Extract a quoted argument's first comma-separated value; null if missing, empty or ``NULL``."""
    value = F.regexp_extract("command", rf"(?i)@{name}\s*=\s*N?'([^',]*)", 1)
    return F.nullif(value, F.lit(""))


def extract_integer_argument(name: str) -> Column:
    """Extract an unquoted integer argument; null if it is missing or overflows a 64-bit long."""
    return F.regexp_extract("command", rf"(?i)@{name}\s*=\s*([0-9]+)", 1).try_cast(
        "long"
    )
