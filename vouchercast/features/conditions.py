"""Filter conditions that select the store log rows each feature aggregates."""

from pyspark.sql import DataFrame

from vouchercast.features.definition import Condition
from vouchercast.functions.days import MONTH_THIRDS, calendar_flags
from vouchercast.functions.outcomes import REDEMPTION_DAYS
from vouchercast.functions.parsing import MISSING
from vouchercast.operators.normalize import with_outcome
from vouchercast.operators.slices import HISTORY, LABEL, SLICE


def with_condition_columns(slices: DataFrame) -> DataFrame:
    """Add the columns referenced by the conditions in this module.

    Dozens of measures share the same few predicates. Precomputing them as non-null flags keeps
    the generated code small enough for the JVM to compile.
    """
    is_receipt = f"NOT coupon_id <=> {MISSING} AND date_received IS NOT NULL"
    flagged_df = with_outcome(slices).selectExpr(
        "*",
        f"{SLICE} <=> '{HISTORY}' AS in_history",
        f"{SLICE} <=> '{LABEL}' AND date_received IS NOT NULL AS in_label",
        f"{is_receipt} AS receipt",
        f"{is_receipt} AND date_used IS NOT NULL AS redeemed",
        f"gap >= 0 AND gap <= {REDEMPTION_DAYS} AS short_gap",
    )
    return flagged_df.withColumns(calendar_flags("date_received"))


# Event type. "Redeemed" means used at any time, even before the receipt date or after the slice ends.
WITH_COUPON = Condition("with_coupon", f"coupon_id <> {MISSING}")
RECEIPT = Condition("receipt", "receipt")
PURCHASE = Condition("purchase", "date_used IS NOT NULL")
PLAIN_PURCHASE = Condition("plain_purchase", "date_used IS NOT NULL AND NOT receipt")
REDEEMED = Condition("redeemed", "redeemed")
UNREDEEMED = Condition("unredeemed", "receipt AND NOT redeemed")

# Redemption timing. The gap is 0 if either date is missing.
SHORT_GAP = Condition("short_gap", "short_gap")
TIMELY = Condition("timely", "redeemed AND short_gap")
UNTIMELY = Condition("untimely", "redeemed AND NOT short_gap")
REDEEMED_IN_ORDER = Condition("redeemed_in_order", "redeemed AND gap >= 0")
POSITIVE = Condition("positive", "label = 1")
NEGATIVE = Condition("negative", "label = 0")

# Offer type.
THRESHOLD = Condition("threshold", f"min_spend <> {MISSING}")
NO_THRESHOLD = Condition("no_threshold", f"min_spend = {MISSING}")
HIGH_MIN_SPEND = Condition("big_spend", "min_spend >= 200")

KNOWN_RATE = Condition("known_rate", f"discount_rate <> {MISSING}")
KNOWN_DISTANCE = Condition("known_distance", f"distance <> {MISSING}")

# Calendar period in which the coupon was received.
PERIODS = {
    period: Condition(period, f"is_{period} = 1")
    for period in ("sunday", *MONTH_THIRDS)
}


def distance_between(min_distance: int, max_distance: int) -> Condition:
    """Match distance classes from ``min_distance`` to ``max_distance``, inclusive."""
    return Condition(
        f"distance_{min_distance}_to_{max_distance}",
        f"distance >= {min_distance} AND distance <= {max_distance}",
    )


def rate_at_least(min_rate: float) -> Condition:
    """Match discount rates (the fraction of the price paid) of at least ``min_rate``."""
    return Condition(
        f"rate_from_{_format_rate(min_rate)}", f"discount_rate >= {min_rate}D"
    )


def rate_below(upper_bound: float) -> Condition:
    """Match discount rates (the fraction of the price paid) strictly below ``upper_bound``."""
    return Condition(
        f"rate_below_{_format_rate(upper_bound)}", f"discount_rate < {upper_bound}D"
    )


def rate_between(min_rate: float, max_rate: float) -> Condition:
    """Match discount rates from ``min_rate`` to ``max_rate``, inclusive."""
    return rate_at_least(min_rate) & Condition(
        f"to_{_format_rate(max_rate)}", f"discount_rate <= {max_rate}D"
    )


def _format_rate(rate: float) -> str:
    return str(rate).replace(".", "_")


NEAR = distance_between(0, 5)
