"""Expressions that identify coupon receipts and label redemptions in normalized rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, lit, try_divide, when

from vouchercast.functions.parsing import MISSING

# A coupon gets a positive label if it is redeemed at most this many days after receipt.
REDEMPTION_DAYS = 15

# Key columns for a receipt in datasets and score files. Not necessarily unique across log rows.
RECEIPT_KEYS = ("user_id", "coupon_id", "date_received")


def has_coupon() -> Column:
    """Return false for regular purchases and other rows without a coupon ID."""
    return col("coupon_id") != MISSING


def is_receipt() -> Column:
    """Return true for rows with a coupon ID and a non-null ``date_received``."""
    return has_coupon() & col("date_received").isNotNull()


def days_to_use() -> Column:
    """Return the days from receipt to redemption: negative if redeemed before receipt, NULL if either date is NULL."""
    return datediff("date_used", "date_received")


def redemption_label() -> Column:
    """Return 1 if redeemed within ``REDEMPTION_DAYS``, else 0. Redemptions dated before the receipt also get 1."""
    return when(days_to_use() <= REDEMPTION_DAYS, 1).otherwise(0)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is NULL."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
