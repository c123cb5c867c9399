"""Input table schemas, and readers for Parquet and for CSV with a header row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    raise_error,
    when,
)

from vouchercast.functions.parsing import parse_identifier
from vouchercast.sources.storage import exists, is_file, join_path

# The input location: a folder containing ``<table>.parquet`` or ``<table>.csv``, or a mapping
# from table name to path. A path may point to a file or a folder of files.
Source = str | Mapping[str, str]

STORE_LOG = "offline_log"
SCORING_RECEIPTS = "offline_test"
WEB_LOG = "online_log"
FEED_LINES = "feed_lines"
EXTERNAL_SCORES = "outside_scores"
IMPORTANCE_LIST = "importance_list"

_RECEIPT_COLUMNS = {
    "user_id": "bigint",
    "merchant_id": "bigint",
    "coupon_id": "bigint",
    "discount_rate": "string",
    "distance": "string",
    "date_received": "string",
}

# The schema of each table, with columns in CSV export order.
SCHEMAS = {
    STORE_LOG: {**_RECEIPT_COLUMNS, "date_used": "string"},
    SCORING_RECEIPTS: _RECEIPT_COLUMNS,
    WEB_LOG: {
        "user_id": "bigint",
        "merchant_id": "bigint",
        "action_code": "string",
        "coupon_id": "string",
        "discount_rate": "string",
        "date_received": "string",
        "date_used": "string",
    },
    FEED_LINES: {
        "line_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "line_no": "bigint",
        "delivered_at": "timestamp_ntz",
        "line_text": "string",
    },
    EXTERNAL_SCORES: {
        "user_id": "bigint",
        "coupon_id": "bigint",
        "date_received": "int",
        "prob": "double",
        "model_name": "string",
    },
    IMPORTANCE_LIST: {"feature_name": "string", "importance": "bigint"},
}

# CSV headers that differ from the column name by more than case.
HEADER_ALIASES = {"action": "action_code", "date": "date_used"}

# Non-nullable IDs: without them a row cannot be attributed to a user or merchant.
_REQUIRED_IDS = {
    STORE_LOG: ("user_id", "merchant_id"),
    SCORING_RECEIPTS: ("user_id", "merchant_id"),
    WEB_LOG: ("user_id",),
}

_CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")
_CORRUPT_RECORD_COLUMN = "_malformed_line"


class MultiLineCsv(str):
    """A path in a ``Source`` mapping to CSV files whose quoted values may contain line breaks.

    Multiline CSV is not splittable, so each file is read by a single task. Supply large tables as many files.
    """


def _find_table_path(spark: SparkSession, folder: str, table: str) -> str | None:
    paths = (
        join_path(folder, table + suffix) for suffix in (".parquet", *_CSV_SUFFIXES, "")
    )
    return next((path for path in paths if exists(spark, path)), None)


def find_table_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the path of each input table found in ``folder``, keyed by table name."""
    return {
        table: path
        for table in SCHEMAS
        if (path := _find_table_path(spark, folder, table))
    }


def get_table_path(spark: SparkSession, source: Source, table: str) -> str:
    """Return the path of the file or folder containing ``table``."""
    path = (
        source.get(table)
        if isinstance(source, Mapping)
        else _find_table_path(spark, source, table)
    )
    if not path:
        raise FileNotFoundError(f"The table {table} is not in {source}")
    return str(path).rstrip("/")


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read an input table with the columns in ``SCHEMAS``; raise ``ValueError`` if any are missing.

    A CSV line with the wrong number of fields fails the job, regardless of downstream projections and filters.
    """
    path = get_table_path(spark, source, table)
    return _conform_to_schema(
        _fail_on_malformed_rows(
            spark.read.load(path, **_build_read_options(spark, source, table)), table
        ),
        table,
    )


def read_table_stream(
    spark: SparkSession, source: Source, table: str, batch_bytes: int
) -> DataFrame:
    """Read an input table as a file stream in micro-batches of about ``batch_bytes``."""
    path = get_table_path(spark, source, table)
    options = _build_read_options(spark, source, table)
    if is_file(spark, path):
        # The file stream source requires a folder or a glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return _conform_to_schema(
        _fail_on_malformed_rows(
            spark.readStream.load(path, maxBytesPerTrigger=batch_bytes, **options),
            table,
        ),
        table,
    )


def _build_read_options(
    spark: SparkSession, source: Source, table: str
) -> dict[str, object]:
    path = get_table_path(spark, source, table)
    if not path.endswith(_CSV_SUFFIXES):
        return {"format": "parquet", "schema": spark.read.parquet(path).schema}
    options = {
        "format": "csv",
        "header": True,
        "escape": '"',
        "multiLine": isinstance(source, Mapping)
        and isinstance(source[table], MultiLineCsv),
        # Fail if headers differ between files rather than silently misaligning columns.
        "enforceSchema": False,
        # Column pruning would prevent the parser from validating the field count.
        "columnPruning": False,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    return {
        **options,
        "schema": spark.read.load(path, **options).schema.add(
            _CORRUPT_RECORD_COLUMN, "string"
        ),
    }


def _fail_on_malformed_rows(raw_df: DataFrame, table: str) -> DataFrame:
    """Raise on any access to a malformed row, so a filter cannot silently drop it based on misaligned values."""
    if _CORRUPT_RECORD_COLUMN not in raw_df.columns:
        return raw_df
    message = concat(
        lit(f"{table} has a line with the wrong number of fields: "),
        col(_CORRUPT_RECORD_COLUMN),
    )
    raise_if_malformed = when(
        col(_CORRUPT_RECORD_COLUMN).isNotNull(), raise_error(message)
    )
    fields = {
        name: coalesce(raise_if_malformed, col(f"`{name}`"))
        for name in raw_df.columns[:-1]
    }
    # This always-true filter forces validation even for a count, which reads no columns.
    validated_df = raw_df.filter(length(concat_ws("", fields[raw_df.columns[0]])) >= 0)
    return validated_df.select(*(field.alias(name) for name, field in fields.items()))


def _conform_to_schema(raw_df: DataFrame, table: str) -> DataFrame:
    """Select the table's columns by name and cast them to the expected types."""
    headers = (header.strip().lower() for header in raw_df.columns)
    renamed_df = raw_df.toDF(
        *(HEADER_ALIASES.get(header, header) for header in headers)
    )
    actual = dict(renamed_df.dtypes)
    expected = SCHEMAS[table]
    missing_columns = [name for name in expected if name not in actual]
    if missing_columns:
        raise ValueError(
            f"{table} lacks the required columns {missing_columns}; it has {raw_df.columns}"
        )
    casts = {
        name: _cast_column(table, name, actual[name])
        for name in expected
        if actual[name] != expected[name]
    }
    return renamed_df.withColumns(casts).selectExpr(*expected)


def _cast_column(table: str, name: str, actual_type: str) -> Column:
    if actual_type != "string" or not name.endswith("_id"):
        return col(name).try_cast(SCHEMAS[table][name])
    if name not in _REQUIRED_IDS.get(table, ()):
        return parse_identifier(name)
    message = concat_ws(" ", lit(f"{table} has a row without a readable {name}:"), name)
    return coalesce(parse_identifier(name), raise_error(message))
