"""Approximate aggregations using mergeable sketches, for when exact distinct counts and medians are too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    when,
)

from vouchercast.functions.parsing import MISSING

# 2^13 HyperLogLog registers give a standard error of 1.2%. Small sets are nearly exact and use far less space.
SKETCH_REGISTER_BITS = 13
# Limits the rank error of an approximate median to 0.1%.
MEDIAN_ACCURACY = 1000


def estimate_reach(receipts: DataFrame) -> DataFrame:
    """Return the receipt count and approximate distinct user and redeemer counts for each merchant and each coupon."""

    def estimate_distinct(name: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(name, SKETCH_REGISTER_BITS))

    users = receipts.withColumn(
        "redeemer_id", when(col("date_used").isNotNull(), col("user_id"))
    )
    entities = users.selectExpr(
        "stack(2, 'merchant', merchant_id, 'coupon', coupon_id) AS (entity, entity_id)",
        "*",
    )
    return entities.groupBy("entity", "entity_id").agg(
        count("*").alias("receipts"),
        estimate_distinct("user_id").alias("approx_users"),
        estimate_distinct("redeemer_id").alias("approx_redeemers"),
    )


def estimate_merchant_medians(receipts: DataFrame) -> DataFrame:
    """Return each merchant's receipt count and approximate median rate, distance and minimum spend (0 if unknown)."""

    def estimate_median(name: str) -> Column:
        non_missing = when(col(name) != MISSING, col(name).cast("double"))
        return coalesce(percentile_approx(non_missing, 0.5, MEDIAN_ACCURACY), lit(0.0))

    return receipts.groupBy("merchant_id").agg(
        count("*").alias("receipts"),
        estimate_median("discount_rate").alias("approx_median_discount"),
        estimate_median("distance").alias("approx_median_distance"),
        estimate_median("min_spend").alias("approx_median_min_spend"),
    )
