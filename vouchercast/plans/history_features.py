"""Jobs that compute historical features for the users, merchants and coupons in a label window.

Each returns one row per key in the label rows of ``split``. Features default to zero for keys without history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from vouchercast.features import offer, pairs, user, web
from vouchercast.features.definition import COUPON, MERCHANT, RATE, USER
from vouchercast.functions.outcomes import is_receipt
from vouchercast.operators.slices import HISTORY, LONG_SECOND, TRAIN, Split
from vouchercast.plans.inputs import read_features, read_slices
from vouchercast.sources.tables import Source


def user_history_features(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Compute each user's historical redemption volume, distance and time to redemption."""
    return read_features(spark, source, split, USER, user.USER_HISTORY)


def merchant_history_features(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Compute each merchant's historical coupon receipt and redemption features."""
    return read_features(spark, source, split, MERCHANT, offer.MERCHANT_HISTORY)


def coupon_history_features(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Compute each coupon's historical uptake, 15-day redemption and minimum spend features."""
    return read_features(spark, source, split, COUPON, offer.COUPON_HISTORY)


def user_merchant_history_features(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Count historical receipts and redemptions per user-merchant pair."""
    return read_features(
        spark, source, split, USER + MERCHANT, pairs.USER_MERCHANT_HISTORY
    )


def user_coupon_history_features(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Count historical receipts and redemptions per user-coupon pair."""
    return read_features(spark, source, split, USER + COUPON, pairs.USER_COUPON_HISTORY)


def merchant_coupon_history_features(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Compute historical 15-day redemption features per merchant-coupon pair."""
    return read_features(
        spark, source, split, MERCHANT + COUPON, offer.MERCHANT_COUPON_HISTORY
    )


def user_discount_history_features(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Compute historical offer response features per user and discount rate."""
    return read_features(spark, source, split, USER + RATE, pairs.USER_DISCOUNT_HISTORY)


def web_user_features(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Compute each store user's click, purchase and coupon usage features from the full web log."""
    return read_features(spark, source, split, USER, web.WEB_ACTIVITY)


def user_merchant_affinity(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Compute each pair's historical redeemed and unredeemed receipts as shares of its user and merchant totals."""
    return read_features(
        spark, source, split, USER + MERCHANT, pairs.USER_MERCHANT_AFFINITY
    )


def user_discount_profile(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Summarize the discount rates of each user's redemptions and their response to small and medium discounts."""
    return read_features(spark, source, split, USER, user.USER_DISCOUNT_PROFILE)


def user_distance_profile(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Compute distance statistics for each user's redemptions."""
    return read_features(spark, source, split, USER, user.USER_DISTANCE_PROFILE)


def user_threshold_profile(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Summarize each user's response to minimum-spend offers, overall and for thresholds of 200 or more."""
    return read_features(spark, source, split, USER, user.USER_THRESHOLD_PROFILE)


def user_redemption_breadth(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Summarize each user's redemptions by distinct merchants, distinct coupons and time to redemption."""
    return read_features(spark, source, split, USER, user.USER_REDEMPTION_BREADTH)


def user_calendar_profile(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Summarize each user's receipts and redemptions for Sundays and each third of the month."""
    return read_features(spark, source, split, USER, user.USER_CALENDAR_PROFILE)


def user_purchase_mix(
    spark: SparkSession, source: Source, split: Split = LONG_SECOND
) -> DataFrame:
    """Compute the share of each user's purchases that used a coupon, over a history including non-coupon purchases."""
    return read_features(spark, source, split, USER, user.USER_PURCHASE_MIX)


def user_merchant_redemption_profile(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Summarize each user-merchant pair's redemptions by distance, discount and time to redemption."""
    return read_features(
        spark, source, split, USER + MERCHANT, pairs.USER_MERCHANT_REDEMPTION_PROFILE
    )


def merchant_discount_profile(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Compute discount rate statistics per merchant, for all redemptions and for on-time redemptions."""
    return read_features(
        spark, source, split, MERCHANT, offer.MERCHANT_DISCOUNT_PROFILE
    )


def merchant_distance_profile(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Compute user distance statistics per merchant, for all redemptions and for on-time redemptions."""
    return read_features(
        spark, source, split, MERCHANT, offer.MERCHANT_DISTANCE_PROFILE
    )


def merchant_redemption_breadth(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Compute the share of each merchant's users and coupons with at least one redemption."""
    return read_features(
        spark, source, split, MERCHANT, offer.MERCHANT_REDEMPTION_BREADTH
    )


def merchant_calendar_profile(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Break down each merchant's redemptions by receipt date: Sundays and each third of the month."""
    return read_features(
        spark, source, split, MERCHANT, offer.MERCHANT_CALENDAR_PROFILE
    )


def plain_purchase_counts(
    spark: SparkSession, source: Source, split: Split = LONG_SECOND
) -> DataFrame:
    """Count each merchant's transactions and each user's non-coupon purchases at that merchant."""
    return read_features(
        spark, source, split, USER + MERCHANT + COUPON, pairs.PLAIN_PURCHASE_COUNTS
    )


def user_daily_activity(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Count total and redeemed receipts per user and receipt date in the history window."""
    receipts = read_slices(spark, source, [split], [HISTORY]).filter(is_receipt())
    return receipts.groupBy("user_id", "date_received").agg(
        count("*").alias("day_receipts"), count("date_used").alias("day_redeemed")
    )
