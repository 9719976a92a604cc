"""Extract backup devices (files and URLs) from backup and verification commands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A device is DISK or URL, an equals sign and a quoted path. Matching the keyword's last letter
# before the lookbehind makes the regex much faster.
_DEVICE_PATTERN = r"[KkLl](?i:(?<=(DISK|URL))\s*=\s*N?)'([^']*(?:''[^']*)*)'"
_REMOTE_HOST_PATTERN = r"^(?:\\\\|(?i:https?)://)([^/\\]*)"


def extract_device_types() -> Column:
    """Extract each stripe's device type (``DISK`` or ``URL``), preserving order and case."""
    return F.regexp_extract_all("command", F.lit(_DEVICE_PATTERN), 1)


def extract_quoted_paths() -> Column:
    """Extract each stripe's path in command order, with single quotes still escaped."""
    return F.regexp_extract_all("command", F.lit(_DEVICE_PATTERN), 2)


def unescape_path(path: Column) -> Column:
    """Unescape the doubled single quotes in a path from ``extract_quoted_paths``."""
    return F.replace(path, F.lit("''"), F.lit("'"))


def extract_first_path() -> Column:
    """Extract the path of the command's first device, or null if it has none."""
    return unescape_path(F.get(extract_quoted_paths(), 0))


def storage_host(path: Column) -> Column:
    """Return the lowercase host of a UNC path or URL; null for a local path."""
    return F.nullif(F.lower(F.regexp_extract(path, _REMOTE_HOST_PATTERN, 1)), F.lit(""))
