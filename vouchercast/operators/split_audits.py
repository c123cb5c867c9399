"""Split audits: history coverage of label rows, and leakage of future events into features.

Both audits match label rows to related events with an aggregation instead of a join, so hot keys
are reduced on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    count_if,
    create_map,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    map_keys,
    struct,
)

from vouchercast.functions.outcomes import has_coupon, safe_ratio
from vouchercast.functions.parsing import MISSING
from vouchercast.operators.slices import HISTORY, SLICE, SPLIT, Split, is_label_row

# The keys of each grain whose features come from the history slice.
HISTORY_GRAINS = {
    "user": ("user_id",),
    "merchant": ("merchant_id",),
    "coupon": ("coupon_id",),
    "user_merchant": ("user_id", "merchant_id"),
    "user_coupon": ("user_id", "coupon_id"),
    "merchant_coupon": ("merchant_id", "coupon_id"),
    "user_discount": ("user_id", "discount_rate"),
}
WEB_GRAIN = "online"


def _explode_range(count: int, name: str) -> Column:
    return explode(lit(list(range(count)))).alias(name)


def _is_coupon_history_row() -> Column:
    return (col(SLICE) == HISTORY) & has_coupon()


def _grain_key(grain_index: int, keys: Sequence[str]) -> Column:
    """Build a grain's key struct. All grains share one narrow numeric schema to keep hashing and shuffling cheap."""
    first, second, *_ = *(col(key) for key in keys if key != "discount_rate"), lit(
        0
    ).cast("bigint")
    rate = col("discount_rate") if "discount_rate" in keys else lit(0.0)
    return struct(
        lit(grain_index).alias("grain_no"),
        first.alias("first"),
        second.alias("second"),
        rate.alias("rate"),
    )


def _total(name: str, condition: str = "true") -> Column:
    return expr(f"coalesce(sum({name}) FILTER (WHERE {condition}), 0)")


def compute_coverage_by_grain(
    slices: DataFrame, web_actions: DataFrame, splits: Sequence[Split]
) -> DataFrame:
    """Count, per split and grain, the label rows and how many of them have history for their key."""
    split_names = [split.name for split in splits]
    grains = {**HISTORY_GRAINS, WEB_GRAIN: ("user_id",)}
    web_index = list(grains).index(WEB_GRAIN)
    store_rows = slices.filter(is_label_row() | _is_coupon_history_row()).select(
        (array_position(lit(split_names), col(SPLIT)).cast("int") - 1).alias(
            "split_no"
        ),
        (col(SLICE) != HISTORY).alias("is_label"),
        "*",
    )
    grain_keys = inline(
        array(*(_grain_key(index, keys) for index, keys in enumerate(grains.values())))
    )
    # Store history does not count toward web coverage, and a missing discount rate never matches.
    provides_coverage = (col("grain_no") != web_index) & ~col("rate").eqNullSafe(
        MISSING
    )
    web_users = (
        web_actions.select("user_id")
        .distinct()
        .select(_grain_key(web_index, grains[WEB_GRAIN]).alias("key"))
    )
    web_keys = web_users.select(
        _explode_range(len(splits), "split_no"), lit(False).alias("is_label"), "key.*"
    )
    per_key = (
        store_rows.select("split_no", "is_label", grain_keys)
        .filter(col("is_label") | provides_coverage)
        .unionByName(web_keys)
        .groupBy(
            (col("split_no") * len(grains) + col("grain_no")).alias("line"),
            "first",
            "second",
            "rate",
        )
        .agg(
            count_if("is_label").alias("label_rows"),
            bool_or(~col("is_label")).alias("covered"),
        )
    )
    all_split_grains = slices.sparkSession.range(1, numPartitions=1).select(
        _explode_range(len(splits) * len(grains), "line")
    )
    split_name = get(lit(split_names), expr(f"int(line div {len(grains)})")).alias(
        SPLIT
    )
    totals = (
        per_key.unionByName(all_split_grains, allowMissingColumns=True)
        .groupBy(
            split_name, get(lit(list(grains)), col("line") % len(grains)).alias("grain")
        )
        .agg(
            _total("label_rows").alias("label_rows"),
            _total("label_rows", "covered").alias("covered_rows"),
        )
    )
    return totals.withColumn("coverage", safe_ratio("covered_rows", "label_rows"))


def audit_outcome_leakage(
    slices: DataFrame, web_actions: DataFrame, splits: Sequence[Split]
) -> DataFrame:
    """Count the events used by each split's features that occurred on or after its ``label_start``."""
    label_starts = create_map(
        *(lit(value) for split in splits for value in (split.name, split.label_start))
    )
    is_redeemed = _is_coupon_history_row() & col("date_used").isNotNull()
    store_events = slices.filter(is_label_row() | is_redeemed).select(
        SPLIT,
        "user_id",
        is_redeemed.alias("history_redeemed"),
        (is_redeemed & (col("date_used") >= label_starts[col(SPLIT)])).alias(
            "future_redeemed"
        ),
        is_label_row().alias("label_rows"),
    )
    web_events = (
        web_actions.select(
            "user_id", greatest("date_received", "date_used").alias("last_day")
        )
        .select("*", explode(label_starts).alias(SPLIT, "label_start"))
        .filter("last_day >= label_start")
        .select(SPLIT, "user_id", lit(True).alias("future_online_rows"))
    )
    flag_columns = (
        "history_redeemed",
        "future_redeemed",
        "future_online_rows",
        "label_rows",
    )
    events = store_events.unionByName(web_events, allowMissingColumns=True)
    per_user = events.groupBy(SPLIT, "user_id").agg(
        *(count_if(name).alias(name) for name in flag_columns)
    )
    all_splits = slices.sparkSession.range(1, numPartitions=1).select(
        explode(map_keys(label_starts)).alias(SPLIT)
    )
    return (
        per_user.unionByName(all_splits, allowMissingColumns=True)
        .groupBy(SPLIT)
        .agg(
            label_starts[col(SPLIT)].alias("label_start"),
            *(_total(name).alias(name) for name in flag_columns),
            _total("label_rows", "future_redeemed > 0").alias("offline_affected"),
            _total("label_rows", "future_online_rows > 0").alias("online_affected"),
        )
    )
