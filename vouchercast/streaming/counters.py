"""Streaming jobs that incrementally update aggregate tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    max_by,
    min_by,
    posexplode,
    trunc,
    when,
    window,
)

from vouchercast.features.assembly import build_grains
from vouchercast.features.definition import MERCHANT, USER, to_select_exprs
from vouchercast.features.web import WEB_ACTIVITY
from vouchercast.functions.outcomes import (
    REDEMPTION_DAYS,
    days_to_use,
    is_receipt,
    safe_ratio,
)
from vouchercast.operators.bitmaps import to_bitmaps, cardinality
from vouchercast.operators.measures import aggregate
from vouchercast.operators.normalize import (
    normalize_web_log,
    parse_scoring_receipts,
    parse_store_log,
)
from vouchercast.operators.slices import HISTORY, HISTORY_DAYS, VALIDATION
from vouchercast.sources.batch_tables import AppendTable, KeyedTable, by_bucket, by_day
from vouchercast.sources.storage import join_path, resolve_output_path
from vouchercast.sources.tables import (
    SCORING_RECEIPTS,
    STORE_LOG,
    WEB_LOG,
    Source,
    read_table_stream,
)
from vouchercast.streaming.arrivals import append_unseen, append_unseen_members
from vouchercast.streaming.runner import DEFAULT_BATCH_BYTES, process_available_batches

# Sliding windows start every 15 days, aligned with the earliest history period in the campaign calendar.
SLIDE_DAYS = 15
SLIDE_ANCHOR = VALIDATION.periods()[HISTORY].start

# Number of buckets for tables keyed by user, so that a small batch touches only a few partitions.
USER_BUCKETS = 64

_COUPON_MONTH_KEYS = ("coupon_id", "month_start")
_MERCHANT_WINDOW_KEYS = (*MERCHANT, "window_start")


def stream_web_user_features(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Incrementally update each user's ten web features from the web log stream."""
    output_path = resolve_output_path(spark, output_dir, "web_user_features")
    table = KeyedTable(spark, output_path, USER)
    actions = normalize_web_log(read_table_stream(spark, source, WEB_LOG, batch_bytes))
    (user_grain,) = build_grains(WEB_ACTIVITY)
    features = aggregate(actions, USER, user_grain.measures).selectExpr(
        *USER, *to_select_exprs(WEB_ACTIVITY)
    )
    process_available_batches(features, output_path, table.upsert, "update")
    return table.read()


def _sliding_windows() -> Column:
    """Return a ``window`` column that assigns a receipt to every sliding window containing it."""
    offset = (SLIDE_ANCHOR - date(1970, 1, 1)).days % SLIDE_DAYS
    event_time = col("date_received").cast("timestamp_ntz")
    return window(
        event_time, f"{HISTORY_DAYS} days", f"{SLIDE_DAYS} days", f"{offset} days"
    )


def stream_sliding_merchant_history(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Incrementally update each merchant's receipt counts and redemption rate over 60-day sliding windows.

    Windows slide by 15 days, so each receipt falls into four. Incomplete windows are included.
    """
    output_path = resolve_output_path(spark, output_dir, "sliding_merchant_history")
    table = KeyedTable(spark, output_path, _MERCHANT_WINDOW_KEYS)
    receipts = parse_store_log(
        read_table_stream(spark, source, STORE_LOG, batch_bytes)
    ).filter(is_receipt())
    counts = receipts.groupBy(*MERCHANT, _sliding_windows()).agg(
        count("*").alias("m_receipts"), count("date_used").alias("m_redeemed")
    )
    history = counts.select(
        *MERCHANT,
        col("window.start").cast("date").alias("window_start"),
        "m_receipts",
        "m_redeemed",
        (col("m_receipts") - col("m_redeemed")).alias("m_unredeemed"),
        safe_ratio("m_redeemed", "m_receipts").alias("m_redeem_rate"),
    )
    process_available_batches(history, output_path, table.upsert, "update")
    return table.read()


def _distinct_count_columns() -> dict[str, Column]:
    """Map each distinct-count metric to the ID it counts, which is null for receipts that do not qualify."""
    is_redeemed = col("date_used").isNotNull()
    is_timely = days_to_use().between(0, REDEMPTION_DAYS)
    user_id = col("user_id")
    coupon_id = col("coupon_id")
    return {
        "m_users": user_id,
        "m_redeemers": when(is_redeemed, user_id),
        "m_received_coupons": coupon_id,
        "m_redeemed_coupons": when(is_redeemed, coupon_id),
        "m_timely_coupons": when(is_timely, coupon_id),
    }


def _sum_reach_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_MERCHANT_WINDOW_KEYS).agg(
        *(F.sum(name).alias(name) for name in _distinct_count_columns())
    )


def stream_sliding_merchant_reach(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Maintain exact distinct counts of users, redeemers and coupons per merchant over 60-day sliding windows.

    Uses the same windows as ``stream_sliding_merchant_history``. The IDs seen in each window are stored as bitmaps,
    and a batch appends only new bits, so late or duplicate receipts are counted once. Bitmaps are compared per word,
    which distributes hot merchant keys across all tasks. Receipts with a null merchant are excluded.
    """
    output_path = resolve_output_path(spark, output_dir, "sliding_merchant_reach")
    table = KeyedTable(
        spark, output_path, _MERCHANT_WINDOW_KEYS, part=by_day("window_start")
    )
    members_table = AppendTable(
        spark, join_path(output_path, "members"), by_day("window_start")
    )
    metrics = _distinct_count_columns()

    def process_batch(batch_id: int, bitmaps: DataFrame) -> None:
        append_unseen_members(
            members_table, batch_id, bitmaps, (*_MERCHANT_WINDOW_KEYS, "kind")
        )
        increments = (
            cardinality(col("kind") == index).alias(name)
            for index, name in enumerate(metrics)
        )
        table.merge(
            batch_id,
            members_table.read([batch_id])
            .groupBy(*_MERCHANT_WINDOW_KEYS)
            .agg(*increments),
            _sum_reach_counts,
        )

    receipts = parse_store_log(
        read_table_stream(spark, source, STORE_LOG, batch_bytes)
    ).filter(is_receipt())
    explode_expr = posexplode(array(*metrics.values())).alias("kind", "member")
    members = (
        receipts.select(*MERCHANT, "date_received", explode_expr)
        .dropna()
        .withColumn("window", _sliding_windows())
    )
    windowed_members = members.selectExpr(
        *MERCHANT, "date(window.start) AS window_start", "kind", "member"
    )
    process_available_batches(
        to_bitmaps(windowed_members, "member"), output_path, process_batch
    )
    return table.read().withColumns(
        {
            "m_redeemer_share": safe_ratio("m_redeemers", "m_users"),
            "m_redeemed_coupon_share": safe_ratio(
                "m_redeemed_coupons", "m_received_coupons"
            ),
        }
    )


def _sum_popularity_counts(counts: DataFrame) -> DataFrame:
    count_columns = ("wc_receipts", "wc_users", "wc_merchants")
    return counts.groupBy(*_COUPON_MONTH_KEYS).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def stream_coupon_month_popularity(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Maintain receipt counts and exact distinct counts of users and merchants per coupon and month.

    A second table stores one row per distinct user and per distinct merchant for each coupon and month. Each
    batch increments the stored counts by its receipts and by the IDs that were not already in that table.
    """
    output_path = resolve_output_path(spark, output_dir, "coupon_month_popularity")
    table = KeyedTable(
        spark, output_path, _COUPON_MONTH_KEYS, part=by_day("month_start")
    )
    members_table = AppendTable(
        spark, join_path(output_path, "members"), by_day("month_start")
    )

    def process_batch(batch_id: int, receipts: DataFrame) -> None:
        members = receipts.selectExpr(
            *_COUPON_MONTH_KEYS,
            "stack(2, true, user_id, false, merchant_id) AS (is_user, id)",
        )
        append_unseen(members_table, batch_id, members)
        receipt_increments = receipts.selectExpr(
            *_COUPON_MONTH_KEYS,
            "1 AS wc_receipts",
            "0 AS wc_users",
            "0 AS wc_merchants",
        )
        member_increments = members_table.read([batch_id]).selectExpr(
            *_COUPON_MONTH_KEYS,
            "0 AS wc_receipts",
            "int(is_user) AS wc_users",
            "int(NOT is_user) AS wc_merchants",
        )
        table.merge(
            batch_id,
            _sum_popularity_counts(receipt_increments.unionByName(member_increments)),
            _sum_popularity_counts,
        )

    stream = parse_store_log(
        read_table_stream(spark, source, STORE_LOG, batch_bytes)
    ).filter(is_receipt())
    month_start = trunc("date_received", "month").alias("month_start")
    process_available_batches(
        stream.select(*USER, *MERCHANT, "coupon_id", month_start),
        output_path,
        process_batch,
    )
    return table.read()


def _aggregate_date_ranges(daily_counts: DataFrame) -> DataFrame:
    """Roll up daily receipt counts into a date range and receipt counts per user-merchant pair."""
    return daily_counts.groupBy(*USER, *MERCHANT).agg(
        F.sum("count").alias("receipts"),
        F.min("date_received").alias("first_day"),
        F.max("date_received").alias("last_day"),
        min_by("count", "date_received").alias("first_day_receipts"),
        max_by("count", "date_received").alias("last_day_receipts"),
    )


def _merge_date_ranges(spans: DataFrame) -> DataFrame:
    """Merge the stored and incoming date ranges for each user-merchant pair."""
    pair_window = Window.partitionBy(*USER, *MERCHANT)

    def get_boundary_count(boundary: str, date_agg: Column) -> Column:
        return when(
            col(f"{boundary}_day") == date_agg.over(pair_window),
            col(f"{boundary}_day_receipts"),
        )

    boundary_counts = spans.withColumns(
        {
            "first_day_receipts": get_boundary_count("first", F.min("first_day")),
            "last_day_receipts": get_boundary_count("last", F.max("last_day")),
        }
    )
    return boundary_counts.groupBy(*USER, *MERCHANT).agg(
        F.sum("receipts").alias("receipts"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("first_day_receipts").alias("first_day_receipts"),
        F.sum("last_day_receipts").alias("last_day_receipts"),
    )


def stream_first_last_receipts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Track the first and last receipt dates per user and merchant, updating both when late receipts arrive.

    ``first_day_receipts`` and ``last_day_receipts`` count the receipts on those dates.
    """
    output_path = resolve_output_path(spark, output_dir, "first_last_receipts")
    table = KeyedTable(
        spark, output_path, USER + MERCHANT, part=by_bucket("user_id", USER_BUCKETS)
    )
    stream = read_table_stream(spark, source, SCORING_RECEIPTS, batch_bytes)

    def process_batch(batch_id: int, receipts: DataFrame) -> None:
        table.merge(
            batch_id,
            _aggregate_date_ranges(receipts.groupBy(*receipts.columns).count()),
            _merge_date_ranges,
        )

    process_available_batches(
        parse_scoring_receipts(stream)
        .filter(is_receipt())
        .select(*USER, *MERCHANT, "date_received"),
        output_path,
        process_batch,
    )
    return table.read()
