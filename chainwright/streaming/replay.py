"""Streaming readers for Parquet folders and tables."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainwright.sources.fleet import read_table
from chainwright.sources.schemas import Schema, to_ddl
from chainwright.sources.tables import StoredTable

MIN_BATCHES = 3
MAX_ROWS_PER_FILE = 1_000_000


def read_folder_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder.

    Each file is read in place exactly once, so files must be immutable. ``files_per_batch``
    limits the micro-batch size and defaults to one file per cluster core.
    """
    # By default, the file source ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(to_ddl(schema)).option("maxFileAge", "36500d")
    max_files = files_per_batch or spark.sparkContext.defaultParallelism
    return reader.option("maxFilesPerTrigger", max_files).parquet(path)


def replay_table_as_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    spool: str,
    min_batches: int = MIN_BATCHES,
) -> DataFrame:
    """Stream new rows from a source table whose files may be rewritten between runs.

    A file is new if its combination of path, modification time and size has not been seen. Its
    rows are staged as immutable files in ``spool``, which the stream reads. Staged files are sized
    to fill ``min_batches`` micro-batches, or more if needed to bound the batch size. Files modified
    at or after the oldest new file are also reprocessed; the streaming jobs tolerate this.
    """
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "modificationTime", "length")
    )
    source_df = read_table(spark, path, schema)
    seen_files = StoredTable(spark, f"{spool}/seen", ["path"])
    new_files_df = (
        files_df.subtract(seen_files.read()) if seen_files.exists() else files_df
    )
    min_mtime = new_files_df.agg(F.unix_micros(F.min("modificationTime"))).first()[0]
    if min_mtime is not None:
        new_rows_df = source_df.filter(
            F.unix_micros("_metadata.file_modification_time") >= min_mtime
        )
        # Reserve half of the last batch for the partial file that each task writes last.
        num_full_files = (min_batches - 0.5) * spark.sparkContext.defaultParallelism
        rows_per_file = ceil(new_rows_df.count() / num_full_files)
        writer = new_rows_df.write.option(
            "maxRecordsPerFile", min(rows_per_file, MAX_ROWS_PER_FILE)
        )
        writer.parquet(f"{spool}/rows", mode="append")
        seen_files.replace(files_df)
    return read_folder_stream(spark, f"{spool}/rows", schema)
