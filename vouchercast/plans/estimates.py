"""Jobs that compute approximate aggregates with a specified error tolerance in a single pass over all receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vouchercast.operators.sketches import estimate_merchant_medians, estimate_reach
from vouchercast.plans.inputs import read_receipts
from vouchercast.sources.tables import Source


def approx_distinct_features(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct users who received and redeemed coupons, per merchant and per coupon."""
    return estimate_reach(read_receipts(spark, source))


def approx_median_features(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each merchant's median discount rate, distance and minimum spend."""
    return estimate_merchant_medians(read_receipts(spark, source))
