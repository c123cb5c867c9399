"""Data quality checks for the logs: unparseable values, duplicates, inconsistencies and redemption delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from vouchercast.functions.outcomes import RECEIPT_KEYS, days_to_use, redemption_label
from vouchercast.functions.parsing import (
    MISSING,
    is_missing,
    fill_missing,
    parse_day,
    parse_discount_rate,
    parse_number,
    parse_web_coupon,
    parse_web_discount_rate,
)


def compute_log_quality(raw_df: DataFrame, web: bool = False) -> DataFrame:
    """Return one row of data quality counts for a raw log. Checks on columns the log lacks report no issues.

    Identical rows are grouped first, so the log is scanned once and each distinct row is parsed once.
    """
    distinct_rows = raw_df.groupBy(*raw_df.columns).agg(count("*").alias("copies"))
    missing_columns = {
        name: lit(None).cast("string")
        for name in ("distance", "date_used")
        if name not in raw_df.columns
    }
    parsed_df = distinct_rows.withColumns(missing_columns).withColumns(
        {
            "has_coupon": fill_missing(
                parse_web_coupon("coupon_id") if web else "coupon_id"
            )
            != MISSING,
            "rate": (
                parse_web_discount_rate("discount_rate")
                if web
                else parse_discount_rate("discount_rate")
            ),
            "distance_class": parse_number("distance"),
            "received": parse_day("date_received"),
            "used": parse_day("date_used"),
        }
    )

    def is_unparseable(raw_name: str, parsed_name: str) -> Column:
        return col(parsed_name).isNull() & ~is_missing(raw_name)

    has_coupon = col("has_coupon")
    received = col("received")
    copies = col("copies")
    checks = {
        "bad_discounts": is_unparseable("discount_rate", "rate"),
        "bad_distances": is_unparseable("distance", "distance_class"),
        "bad_dates": is_unparseable("date_received", "received")
        | is_unparseable("date_used", "used"),
        "coupon_without_day": has_coupon & received.isNull(),
        "day_without_coupon": ~has_coupon & received.isNotNull(),
        "coupon_without_discount": has_coupon & (fill_missing("rate") == MISSING),
        "used_before_received": col("used") < received,
    }
    metrics = {
        "row_count": copies,
        "repeated_rows": copies - 1,
        **{name: when(condition, copies) for name, condition in checks.items()},
    }
    return parsed_df.agg(
        *(
            coalesce(F.sum(metric), lit(0)).alias(name)
            for name, metric in metrics.items()
        )
    )


def find_duplicate_receipts(receipts: DataFrame) -> DataFrame:
    """Return duplicate receipt keys with their row, variant, merchant and positive counts and a label conflict flag."""
    variants = receipts.groupBy(*receipts.columns).agg(count("*").alias("copies"))
    per_merchant = variants.groupBy(*RECEIPT_KEYS, "merchant_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("variants"),
        F.sum(col("copies") * redemption_label()).alias("positives"),
    )
    per_key = per_merchant.groupBy(*RECEIPT_KEYS).agg(
        F.sum("copies").alias("copies"),
        F.sum("variants").alias("variants"),
        count("*").alias("merchants"),
        F.sum("positives").alias("positives"),
    )
    return per_key.filter("copies > 1").selectExpr(
        "*", "positives > 0 AND positives < copies AS conflicting"
    )


def compute_gap_distribution(receipts: DataFrame) -> DataFrame:
    """Count redemptions by offer type and days to redeem, with cumulative totals and shares.

    The windows run over counts per gap, so their partition size is bounded by the date range.
    """
    is_threshold = (col("min_spend") != MISSING).cast("int")
    counts = receipts.groupBy(
        is_threshold.alias("is_threshold"), days_to_use().alias("gap")
    ).count()
    redemptions = when(col("gap").isNotNull(), col("count"))
    gap_window = Window.partitionBy("is_threshold").orderBy("gap")
    offer_type_window = gap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_redemptions = F.sum(redemptions).over(gap_window)
    return counts.select(
        "is_threshold",
        "gap",
        redemptions.alias("redemptions"),
        cumulative_redemptions.alias("redeemed_by_then"),
        try_divide(
            cumulative_redemptions, F.sum(redemptions).over(offer_type_window)
        ).alias("share_of_redemptions"),
        try_divide(
            cumulative_redemptions, F.sum("count").over(offer_type_window)
        ).alias("share_of_receipts"),
    ).filter("gap IS NOT NULL")
