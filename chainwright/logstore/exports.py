"""Parse and ingest the command logs that servers export as JSON Lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainwright.operators.joins import lookup_join
from chainwright.plans.backups import COMMAND_KEY
from chainwright.sources.schemas import COMMAND_LOG, LOG_EXPORTS, SERVER_COLUMN_NAMES
from chainwright.sources.tables import StoredTable
from chainwright.sources.workspace import materialize

LINE_KEY = ("file_name", "line_no")

_REQUIRED_COLUMNS = ("id", "command", "command_type", "start_time")
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)

# Read fields as variants to preserve their JSON type, e.g. the number 1 versus the string "1".
_VARIANT_FIELDS_DDL = ", ".join(
    f"{key} variant" for key in [*SERVER_COLUMN_NAMES.values(), "_seal"]
)
_WRAPPED_LINE_SCHEMA = f"objects array<struct<{_VARIANT_FIELDS_DDL}>>, damage string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_lines(exports: DataFrame) -> DataFrame:
    """Parse each line into command columns and a ``fault``: ``malformed``, ``invalid`` or null."""
    # Spark stops reading after the first JSON value. Append a sentinel object holding the line's
    # checksum to verify that the line contains exactly one value.
    checksum = F.xxhash64("line")
    wrapped_line = F.concat(
        F.lit('{"objects":['),
        "line",
        F.lit(',{"_seal":'),
        checksum.cast("string"),
        F.lit("}]}"),
    )
    parsed = exports.withColumn(
        "json", F.from_json(wrapped_line, _WRAPPED_LINE_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    record = F.get("json.objects", 0)
    sentinel = F.get("json.objects", 1)
    is_single_object = (
        F.col("json.damage").isNull()
        & record.isNotNull()
        & sentinel["_seal"].try_cast("long").eqNullSafe(checksum)
    )

    is_valid = F.lit(True)
    for name, key in SERVER_COLUMN_NAMES.items():
        is_missing = record[key].isNull() | F.is_variant_null(record[key])
        is_valid &= F.col(name).isNotNull() | (
            is_missing & F.lit(name not in _REQUIRED_COLUMNS)
        )
    validated = parsed.withColumns(
        {
            name: _decode_field(record[key], COMMAND_LOG[name])
            for name, key in SERVER_COLUMN_NAMES.items()
        }
    ).withColumn(
        "fault", F.when(~is_single_object, "malformed").when(~is_valid, "invalid")
    )

    has_no_fault = F.col("fault").isNull()
    value_columns = (
        F.when(has_no_fault, F.col(name)).alias(name) for name in SERVER_COLUMN_NAMES
    )
    return validated.select(*LOG_EXPORTS, "fault", *value_columns)


def _decode_field(field: Column, data_type: str) -> Column:
    """Cast a variant field to ``data_type``, or return null if its JSON type does not match."""
    if data_type in ("bigint", "int"):
        return F.when(F.schema_of_variant(field) == "BIGINT", field.try_cast(data_type))
    text = F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))
    return (
        text
        if data_type == "string"
        else F.regexp_extract(text, _TIMESTAMP_PATTERN, 0).try_cast(data_type)
    )


def ingest_exports(
    exports: DataFrame, commands: StoredTable, quarantine: StoredTable
) -> DataFrame:
    """Upsert each command's latest version, quarantine bad lines and return every line's status.

    Stored commands track their source file and line, so ingesting files that were already loaded,
    or that are older than the stored version, is a no-op.
    """
    parsed = parse_lines(exports)
    has_fault = F.col("fault").isNotNull()
    lines = materialize(parsed.withColumn("line", F.when(has_fault, F.col("line"))))
    valid_rows = lines.filter(~has_fault).select(*COMMAND_LOG, *LINE_KEY)
    stored = commands.read_or_empty(like=valid_rows)

    line_position = F.struct(*LINE_KEY)
    latest = (
        valid_rows.unionByName(stored)
        .groupBy(*COMMAND_KEY)
        .agg(F.max(line_position).alias("latest"))
    )
    status = F.coalesce(
        "fault",
        F.when(line_position == F.col("latest"), "loaded").otherwise("superseded"),
    )
    report = lookup_join(lines, latest, COMMAND_KEY).withColumn("status", status)

    new_rows = report.filter(F.col("status") == "loaded").join(
        stored, list(LINE_KEY), "left_anti"
    )
    commands.upsert(new_rows.select(valid_rows.columns))
    quarantine.upsert(
        lines.filter(has_fault).select(*LOG_EXPORTS, F.col("fault").alias("status"))
    )
    return report.select(*LINE_KEY, "instance", "status", *SERVER_COLUMN_NAMES)
