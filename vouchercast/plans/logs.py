"""Jobs that normalize the raw logs and partition them into time slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vouchercast.functions.days import calendar_flags
from vouchercast.operators.normalize import (
    normalize_scoring_receipts,
    normalize_store_log,
    normalize_web_log,
    parse_store_log,
)
from vouchercast.operators.slices import (
    HISTORY,
    LABEL,
    LONG_SPLITS,
    MIDDLE,
    SLICE,
    SPLIT,
    STANDARD_SPLITS,
    Split,
)
from vouchercast.plans.inputs import read_slices
from vouchercast.sources.storage import resolve_output_path, write_table
from vouchercast.sources.tables import (
    SCORING_RECEIPTS,
    STORE_LOG,
    WEB_LOG,
    Source,
    read_table,
)

_SLICE_COLUMNS = (
    "user_id",
    "merchant_id",
    "coupon_id",
    "discount_rate",
    "distance",
    "date_received",
    "date_used",
)


def normalized_store_log(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the normalized store log, with parsed discounts, weekday indicators and the 15-day label."""
    normalized_df = normalize_store_log(read_table(spark, source, STORE_LOG))
    return write_table(
        normalized_df, resolve_output_path(spark, output_dir, "normalized_store_log")
    )


def normalized_scoring_receipts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the normalized scoring receipts, which have no outcome yet."""
    normalized_df = normalize_scoring_receipts(
        read_table(spark, source, SCORING_RECEIPTS)
    )
    return write_table(
        normalized_df,
        resolve_output_path(spark, output_dir, "normalized_scoring_receipts"),
    )


def normalized_web_log(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the normalized web log, with labels and a flash deal flag."""
    normalized_df = normalize_web_log(read_table(spark, source, WEB_LOG))
    return write_table(
        normalized_df, resolve_output_path(spark, output_dir, "normalized_web_log")
    )


def receipt_calendar_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return Saturday, Sunday and early/mid/late-month flags for the received date of each store log row."""
    store_df = parse_store_log(read_table(spark, source, STORE_LOG))
    keys_df = store_df.select("user_id", "merchant_id", "coupon_id", "date_received")
    return keys_df.withColumns(calendar_flags("date_received"))


def time_slices(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    splits: Sequence[Split] = STANDARD_SPLITS,
) -> DataFrame:
    """Write the history, middle and label slices of each split, partitioned by split and slice."""
    return _write_slices(
        spark, source, splits, resolve_output_path(spark, output_dir, "time_slices")
    )


def long_history_slices(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    splits: Sequence[Split] = LONG_SPLITS,
) -> DataFrame:
    """Write the slices of the alternative splits, whose long histories include purchases without a coupon."""
    return _write_slices(
        spark,
        source,
        splits,
        resolve_output_path(spark, output_dir, "long_history_slices"),
    )


def _write_slices(
    spark: SparkSession, source: Source, splits: Sequence[Split], path: str
) -> DataFrame:
    slices_df = read_slices(spark, source, splits, (HISTORY, MIDDLE, LABEL))
    return write_table(slices_df, path, partition_by=(SPLIT, SLICE)).select(
        SPLIT, SLICE, *_SLICE_COLUMNS
    )
