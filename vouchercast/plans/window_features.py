"""Jobs that compute features from the receipts in a label window.

Each job returns one row per key in the label rows of ``split``. Label rows without a coupon appear
in the output but are excluded from the aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vouchercast.features import window
from vouchercast.features.definition import COUPON, DAY, MERCHANT, RATE, USER
from vouchercast.operators.slices import TRAIN, Split
from vouchercast.plans.inputs import read_features
from vouchercast.sources.tables import Source


def window_receipt_mix(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Count receipts by user, merchant and user-merchant pair, split into threshold and other offers."""
    return read_features(
        spark, source, split, USER + MERCHANT + COUPON, window.RECEIPT_MIX
    )


def window_first_last_flags(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Flag receipts on the user's first or last receipt date: overall, per merchant and per coupon."""
    return read_features(
        spark, source, split, USER + MERCHANT + COUPON + DAY, window.FIRST_LAST_FLAGS
    )


def window_offer_popularity(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Compute popularity counts for each coupon and discount rate, overall and per user."""
    return read_features(
        spark, source, split, USER + COUPON + RATE, window.OFFER_POPULARITY
    )


def window_user_profile(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Profile each user's receipts: distances, discount rates, merchants and days of the month."""
    return read_features(spark, source, split, USER, window.WINDOW_USER_PROFILE)


def window_user_merchant_profile(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Compute distance and discount rate statistics for each user-merchant pair."""
    return read_features(
        spark, source, split, USER + MERCHANT, window.WINDOW_USER_MERCHANT_PROFILE
    )


def window_same_day_counts(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Compute same-day receipt counts and each coupon's share of a user's receipts to detect bulk collection."""
    return read_features(
        spark, source, split, USER + MERCHANT + COUPON + DAY, window.SAME_DAY_COUNTS
    )


def window_merchant_profile(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Profile each merchant's receipts: distinct users and coupons, distances, discount rates and days of the month."""
    return read_features(spark, source, split, MERCHANT, window.WINDOW_MERCHANT_PROFILE)


def window_coupon_distance(
    spark: SparkSession, source: Source, split: Split = TRAIN
) -> DataFrame:
    """Compute user-to-merchant distance statistics for each coupon."""
    return read_features(spark, source, split, COUPON, window.WINDOW_COUPON_DISTANCE)
