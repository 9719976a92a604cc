"""Read input tables and validate them against their declared schemas."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainwright.sources import schemas
from chainwright.sources.schemas import Schema, to_ddl

# Text formats are untyped, so they are parsed with the declared schema and fail on malformed rows.
_TEXT_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
    },
    "json": {},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def enforce_schema(
    df: DataFrame, schema: Schema, source: str = "The input"
) -> DataFrame:
    """Select the declared columns, or raise ``SchemaError`` listing all missing or mistyped ones."""
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    errors = [
        (
            f"column {name} is {actual_types[name]}, not {data_type}"
            if name in actual_types
            else f"column {name} is missing"
        )
        for name, data_type in schema.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise SchemaError(f"{source} cannot be used: {'; '.join(errors)}")
    return df.select(*schema)


def read_table(
    spark: SparkSession, path: str, schema: Schema, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or folder in any Spark-supported format, selecting only the declared columns."""
    reader = spark.read.format(file_format)
    if file_format in _TEXT_FORMAT_OPTIONS:
        reader = reader.schema(to_ddl(schema)).options(
            mode="FAILFAST", **_TEXT_FORMAT_OPTIONS[file_format]
        )
    return enforce_schema(reader.load(path), schema, path)


def from_server_log(df: DataFrame, instance: Column) -> DataFrame:
    """Map a log with server-side column names, such as a JDBC read, to the command log schema."""
    return df.select(
        instance.alias("instance"),
        *(
            F.col(source_col).cast(schemas.COMMAND_LOG[target_col]).alias(target_col)
            for target_col, source_col in schemas.SERVER_COLUMN_NAMES.items()
        ),
    )


def _table_property(table_name: str, schema: Schema) -> cached_property[DataFrame]:
    return cached_property(
        lambda fleet: read_table(fleet.spark, fleet.path(table_name), schema)
    )


class Fleet:
    """Input tables collected from a server fleet, each stored as ``<data_dir>/<table>.parquet``.

    Tables are loaded lazily, so a job requires only the tables it reads.
    """

    command_log = _table_property("command_log", schemas.COMMAND_LOG)
    command_log_with_messages = _table_property(
        "command_log", schemas.COMMAND_LOG_WITH_MESSAGES
    )
    command_log_changes = _table_property(
        "command_log_changes", schemas.COMMAND_LOG_CHANGES
    )
    log_exports = _table_property("log_exports", schemas.LOG_EXPORTS)
    instances = _table_property("instances", schemas.INSTANCES)
    database_catalog = _table_property("database_catalog", schemas.DATABASE_CATALOG)
    jobs = _table_property("jobs", schemas.JOBS)
    job_steps = _table_property("job_steps", schemas.JOB_STEPS)
    job_history = _table_property("job_history", schemas.JOB_HISTORY)
    runs = _table_property("runs", schemas.RUNS)
    script_files = _table_property("script_files", schemas.SCRIPT_FILES)
    backup_files = _table_property("backup_files", schemas.BACKUP_FILES)
    backup_headers = _table_property("backup_headers", schemas.BACKUP_HEADERS)
    standby_databases = _table_property("standby_databases", schemas.STANDBY_DATABASES)

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.data_dir}/{table_name}.parquet"
