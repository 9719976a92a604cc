"""Write restore scripts to files so they remain available if the source server is lost."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.functions.times import format_file_timestamp, timestamp_ntz_literal
from chainwright.sources.files import compute_file_digests, write_text_files

LINE_END = "\r\n"

_READABLE_NAME_LENGTH = 80


def instance_folder(instance_col: str = "instance") -> Column:
    """Return a unique folder name for each instance.

    Instance names may contain path separators or differ only in case, so the folder name
    combines the sanitized name with a hash of the original.
    """
    return F.concat_ws(
        "-",
        _sanitize_instance_name(instance_col),
        F.substring(F.sha2(instance_col, 256), 1, 16),
    )


def script_file(run_time: datetime, version: int | None = None) -> Column:
    """Return an instance's script path for one run, relative to the output root."""
    suffix = "" if version is None else f"_v{version:06d}"
    return F.format_string(
        f"%s/%s_DatabaseRestore_%s{suffix}.txt",
        instance_folder(),
        _sanitize_instance_name("instance"),
        format_file_timestamp(timestamp_ntz_literal(run_time)),
    )


def _sanitize_instance_name(instance_col: str) -> Column:
    sanitized = F.regexp_replace(
        F.translate(instance_col, "\\", "$"), r"[^A-Za-z0-9$-]", "-"
    )
    return F.substring(sanitized, 1, _READABLE_NAME_LENGTH)


def write_scripts(
    script_df: DataFrame, root: str, run_time: datetime, version: int | None = None
) -> DataFrame:
    """Write one file per instance under ``root`` and return (instance, file, line_count).

    The write is idempotent: a rerun produces the same files, and files from other run times
    and versions are left unchanged.
    """
    lines_df = script_df.withColumn("file", script_file(run_time, version))
    return write_text_files(lines_df, root, LINE_END)


def add_file_checksums(files_df: DataFrame, root: str) -> DataFrame:
    """Read back each written script and add its full path, size and SHA-256 checksum."""
    metadata_cols = files_df.drop("file", "line_count").columns
    return compute_file_digests(files_df, root).select(
        *metadata_cols,
        F.concat(F.lit(f"{root}/"), "file").alias("file_path"),
        "byte_count",
        "sha256",
    )
