"""Parse raw log rows into typed rows. All transforms are projections, so they also work on streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from vouchercast.functions.days import weekday_columns
from vouchercast.functions.outcomes import days_to_use, redemption_label
from vouchercast.functions.parsing import (
    MISSING,
    is_flash_deal,
    fill_missing,
    parse_day,
    parse_discount_rate,
    parse_min_spend,
    parse_number,
    parse_web_coupon,
    parse_web_discount_rate,
)

WEEKDAY_COLUMNS = ("weekday", *(f"week_{n}" for n in range(7)))
_RECEIPT_COLUMNS = (
    "user_id",
    "merchant_id",
    "coupon_id",
    "distance",
    "discount_rate",
    "is_threshold",
    "min_spend",
    "date_received",
)


def _is_threshold() -> Column:
    return (col("min_spend") != MISSING).cast("int")


def _parse_store_values(raw_df: DataFrame, date_used: Column) -> DataFrame:
    return raw_df.select(
        "user_id",
        "merchant_id",
        fill_missing("coupon_id").alias("coupon_id"),
        fill_missing(parse_number("distance")).alias("distance"),
        fill_missing(parse_discount_rate("discount_rate")).alias("discount_rate"),
        fill_missing(parse_min_spend("discount_rate")).alias("min_spend"),
        parse_day("date_received").alias("date_received"),
        date_used.alias("date_used"),
    )


def parse_store_log(raw_df: DataFrame) -> DataFrame:
    """Parse the store log into the eight typed columns from which all other columns are derived."""
    return _parse_store_values(raw_df, parse_day("date_used"))


def parse_scoring_receipts(raw_df: DataFrame) -> DataFrame:
    """Parse scoring receipts into the ``parse_store_log`` schema. The outcome is unknown, so ``date_used`` is NULL."""
    return _parse_store_values(raw_df, lit(None).cast("date"))


def with_outcome(df: DataFrame) -> DataFrame:
    """Add the ``gap`` and ``label`` columns. ``gap`` is 0 if either date is missing."""
    return df.withColumns(
        {"gap": coalesce(days_to_use(), lit(0)), "label": redemption_label()}
    )


def with_receipt_features(df: DataFrame) -> DataFrame:
    """Add the features derived from each row's offer and receipt date."""
    return df.withColumns(
        {"is_threshold": _is_threshold(), **weekday_columns("date_received")}
    )


def normalize_store_log(raw_df: DataFrame) -> DataFrame:
    """Return the typed store log with weekday indicators, gap and label, one row per input row."""
    df = with_outcome(with_receipt_features(parse_store_log(raw_df)))
    return df.select(*_RECEIPT_COLUMNS, "date_used", *WEEKDAY_COLUMNS, "gap", "label")


def normalize_scoring_receipts(raw_df: DataFrame) -> DataFrame:
    """Return the typed scoring receipts with weekday indicators and no outcome columns."""
    return with_receipt_features(parse_scoring_receipts(raw_df)).select(
        *_RECEIPT_COLUMNS, *WEEKDAY_COLUMNS
    )


def normalize_web_log(raw_df: DataFrame) -> DataFrame:
    """Return the typed, labelled web log. Flash deals are flagged, with coupon ID and discount rate set to 0."""
    min_spend = parse_min_spend("discount_rate")
    return raw_df.select(
        "user_id",
        "merchant_id",
        fill_missing(parse_number("action_code")).alias("action_code"),
        fill_missing(parse_web_coupon("coupon_id")).alias("coupon_id"),
        is_flash_deal("coupon_id").cast("int").alias("is_fixed"),
        fill_missing(parse_web_discount_rate("discount_rate")).alias("discount_rate"),
        min_spend.isNotNull().cast("int").alias("is_threshold"),
        fill_missing(min_spend).alias("min_spend"),
        parse_day("date_received").alias("date_received"),
        parse_day("date_used").alias("date_used"),
    ).withColumn("label", redemption_label())
