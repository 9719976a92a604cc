"""Write restore scripts to the destinations configured in the backup jobs.

A root folder mirrors the fleet's storage. Network shares are mounted under ``shares/<host>/...``
and each instance's local disks under ``local/<instance>-<hash>/<drive>/...``. Folder names are
lowercased, since Windows paths are case-insensitive.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.catalog.destinations import path_scope
from chainwright.catalog.steps import STEP_KEY
from chainwright.operators.joins import lookup_join
from chainwright.scripts.publish import LINE_END, instance_folder, add_file_checksums
from chainwright.scripts.retention import RetentionPolicy, is_script_name
from chainwright.sources.files import list_files, write_text_files
from chainwright.sources.workspace import materialize

# The name length limit of common file systems, and a safe fraction of their path length limit.
_MAX_NAME_BYTES = 255
_MAX_FOLDER_BYTES = 2048
# Overlong names are hashed, keeping enough of the suffix to still identify them as scripts.
_PRESERVED_SUFFIX_LENGTH = 40

_FILE_KEY = ("scope", "path_key")
_UNC_PREFIX = "\\\\"


def deliver(script_lines: DataFrame, destinations: DataFrame, root: str) -> DataFrame:
    """Write the script lines to the ``script_destinations`` and return a status per destination.

    If several instances target the same file, only the first by instance name writes it. The
    others get the status ``collision`` instead of overwriting it.
    """
    path = F.col("output_path")
    key_columns = {"scope": path_scope(), "path_key": F.lower(path)}
    steps = materialize(destinations.withColumns(key_columns))
    steps_by_file = steps.dropna(subset="output_path").groupBy(*_FILE_KEY)
    file_owners = steps_by_file.agg(
        F.min(F.struct("instance", path)).alias("first")
    ).select(*_FILE_KEY, "first.*")
    relative_path = F.concat_ws(
        "/", _mirror_folder(path), _sanitize_name(F.substring_index(path, "\\", -1))
    )
    files = file_owners.select(*_FILE_KEY, "instance", relative_path.alias("file"))
    written_files = write_text_files(
        lookup_join(script_lines, files, ["instance"], "inner"), root, LINE_END
    )

    status = (
        F.when(path.isNull(), "no_destination")
        .when(F.col("file_path").isNull(), "collision")
        .otherwise("written")
    )
    return lookup_join(
        steps, add_file_checksums(written_files, root), [*_FILE_KEY, "instance"]
    ).select(
        *STEP_KEY, path, status.alias("status"), "file_path", "byte_count", "sha256"
    )


def scan(
    destinations: DataFrame, root: str, policy: RetentionPolicy, now: datetime
) -> DataFrame:
    """List the files in the destination folders (non-recursively), with UTC modification times.

    ``expired`` flags restore scripts that are past their retention period. The folders also
    contain backups, so other files are never flagged. This function does not delete anything.
    """
    folders = materialize(get_delivery_folders(destinations))
    files = list_files(folders.select(F.col("mirror").alias("folder")), root)
    return lookup_join(
        files.withColumnRenamed("folder", "mirror"), folders, ["mirror"]
    ).select(
        "scope",
        "folder",
        "file_name",
        "modified_at",
        (is_script_name(F.col("file_name")) & policy.is_expired(now)).alias("expired"),
        F.concat_ws("/", F.lit(root), "mirror", "file_name").alias("file_path"),
    )


def get_delivery_folders(destinations: DataFrame) -> DataFrame:
    """Return each distinct destination (scope, folder), with its root-relative ``mirror`` path."""
    path = F.col("output_path")
    with_scope = destinations.dropna(subset="output_path").withColumn(
        "scope", path_scope()
    )
    folder = parent_folder(F.lower(path)).alias("folder")
    return with_scope.select(
        "scope", folder, _mirror_folder(path).alias("mirror")
    ).distinct()


def parent_folder(path: Column) -> Column:
    """Return the part of the path before the last backslash."""
    return F.left(
        path, F.length(path) - F.length(F.substring_index(path, "\\", -1)) - 1
    )


def _mirror_folder(path: Column) -> Column:
    """Map a path's parent folder, within the row's scope, to a unique root-relative folder."""
    folder = parent_folder(F.lower(path))
    is_unc_path = folder.startswith(_UNC_PREFIX)
    base_folder = F.when(is_unc_path, "shares").otherwise(
        F.concat(F.lit("local/"), instance_folder("scope"))
    )
    subpath = F.when(
        is_unc_path, F.substr(folder, F.lit(len(_UNC_PREFIX) + 1))
    ).otherwise(folder)
    segments = F.transform(F.split(subpath, r"\\"), _sanitize_name)
    mirror_path = F.concat_ws("/", base_folder, segments)
    return F.when(
        F.octet_length(mirror_path) <= _MAX_FOLDER_BYTES, mirror_path
    ).otherwise(F.concat(base_folder, F.lit("/%"), F.sha2(subpath, 256)))


def _sanitize_name(name: Column) -> Column:
    """Escape a path segment so it cannot be empty, be too long or allow path traversal.

    Ordinary names are returned unchanged.
    """
    for character in "%/\0":
        name = F.replace(name, F.lit(character), F.lit(f"%{ord(character):02X}"))
    name = F.regexp_replace(name, r"\A(?=\.{0,2}\z)", "%")
    hashed_name = F.concat(
        F.lit("%"), F.sha2(name, 256), F.right(name, F.lit(_PRESERVED_SUFFIX_LENGTH))
    )
    return F.when(F.octet_length(name) <= _MAX_NAME_BYTES, name).otherwise(hashed_name)
