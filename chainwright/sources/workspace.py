"""Shared storage for checkpoints and default job output."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from chainwright.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    Only local sessions may leave it unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="chainwright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class Location:
    """A file or directory on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return an absolute path for local or mounted storage, otherwise a qualified URI."""
        uri = self._file_system.makeQualified(self._path).toString()
        return uri.removeprefix("file:").rstrip("/")

    def names(self) -> list[str]:
        """List the directory's entry names, or return an empty list if it does not exist."""
        if not self._file_system.exists(self._path):
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]

    def modified_ms(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._path).getModificationTime()

    def size_bytes(self) -> int:
        """Return the size of the file, or the total size of the directory, in bytes."""
        return self._file_system.getContentSummary(self._path).getLength()

    def holds(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists under this directory."""
        return self._file_system.exists(self._path.suffix(f"/{name}"))

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths created by the running job."""
        self._file_system.delete(self._path, True)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` as an absolute path, defaulting to a unique checkpoint subdirectory."""
    if output is None:
        output = f"{get_checkpoint_dir(spark)}/chainwright-{uuid.uuid4().hex}"
    return Location(spark, output).absolute()
