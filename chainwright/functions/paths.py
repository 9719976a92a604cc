"""Column expressions for Windows paths and job scheduler token expansion."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Job scheduler token delimiters.
_TOKEN_OPEN = "$(ESCAPE_SQUOTE("
_TOKEN_CLOSE = "))"


def token(name: str) -> str:
    """Return the scheduler placeholder for a value that is resolved at job run time."""
    return f"{_TOKEN_OPEN}{name}{_TOKEN_CLOSE}"


def expand_tokens(template: Column, values: Mapping[str, Column]) -> Column:
    """Substitute the tokens named in ``values`` and leave all others unchanged.

    Expansion is single-pass, so a value that looks like a token is not expanded again. The
    result is null if any token used in the template has a null value.
    """

    def append_segment(acc: Column, segment: Column) -> Column:
        expanded = F.concat(F.lit(_TOKEN_OPEN), segment)
        for name, value in values.items():
            prefix = name + _TOKEN_CLOSE
            remainder = F.substr(segment, F.lit(len(prefix) + 1))
            expanded = F.when(
                segment.startswith(prefix), F.concat(value, remainder)
            ).otherwise(expanded)
        return F.concat(acc, expanded)

    segments = F.split(template, rf"\Q{_TOKEN_OPEN}\E")
    return F.aggregate(
        F.slice(segments, 2, F.array_size(segments)), segments[0], append_segment
    )


def collapse_backslashes(path: Column) -> Column:
    """Collapse each pair of backslashes into one in a single pass, preserving a UNC prefix."""
    unc_prefix = F.when(path.startswith("\\\\"), "\\").otherwise("")
    return F.concat(unc_prefix, F.replace(path, F.lit("\\\\"), F.lit("\\")))


def normalize_folder(folder: Column) -> Column:
    """Normalize a folder for comparison: lowercase, backslash separators, no trailing separator."""
    return F.rtrim(F.replace(F.lower(folder), F.lit("/"), F.lit("\\")), F.lit("\\"))


def file_name(path: Column) -> Column:
    """Return the last path component, treating both slashes and backslashes as separators."""
    return F.substring_index(F.substring_index(path, "\\", -1), "/", -1)
