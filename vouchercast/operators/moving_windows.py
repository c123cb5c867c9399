"""Rolling-window history features, computed per weekly cutoff or per receipt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lit,
    next_day,
    struct,
    unix_date,
    when,
)

from vouchercast.functions.outcomes import days_to_use, safe_ratio
from vouchercast.operators.skew import Keys, Lookup, join_lookups, find_hot_keys
from vouchercast.operators.slices import HISTORY_DAYS, MIDDLE_DAYS

_WEEKLY_SUM_COLUMNS = ("u_receipts", "u_redeemed", "gap_days", "gaps")


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def weekly_user_history(
    receipts: DataFrame,
    history_days: int = HISTORY_DAYS,
    middle_days: int = MIDDLE_DAYS,
) -> DataFrame:
    """Compute user features for each Monday ``label_start`` whose history window contains a receipt of the user.

    A receipt contributes to the Mondays from ``first_monday`` to ``last_monday``. Rows are shuffled
    as date ranges and exploded to one row per Monday only after the final shuffle, where a user's
    row count is bounded by the number of possible ranges in the calendar.
    """
    gap = when(days_to_use() >= 0, days_to_use())
    pair_ranges = receipts.groupBy(
        "user_id",
        "merchant_id",
        next_day(date_add("date_received", middle_days), "Monday").alias(
            "first_monday"
        ),
        next_day(
            date_add("date_received", middle_days + history_days - 7), "Monday"
        ).alias("last_monday"),
    ).agg(
        count("*").alias("u_receipts"),
        count("date_used").alias("u_redeemed"),
        F.sum(gap).alias("gap_days"),
        count(gap).alias("gaps"),
    )
    # Count a merchant only on Mondays not covered by the user-merchant pair's previous range, so
    # the distinct count can be computed as a sum.
    pair_window = Window.partitionBy("user_id", "merchant_id").orderBy(
        "first_monday", "last_monday"
    )
    user_ranges = (
        pair_ranges.withColumn(
            "counted_until",
            greatest(lag("last_monday").over(pair_window), date_sub("first_monday", 7)),
        )
        .groupBy("user_id", "first_monday", "last_monday", "counted_until")
        .agg(*_sum_columns(*_WEEKLY_SUM_COLUMNS), count("*").alias("merchants"))
        .repartition("user_id")
    )
    mondays = expr(
        "IF(first_monday <= last_monday, sequence(first_monday, last_monday, INTERVAL 7 DAYS), NULL)"
    )
    new_merchants = when(col("label_start") > col("counted_until"), col("merchants"))
    totals = (
        user_ranges.withColumn("label_start", explode(mondays))
        .groupBy("label_start", "user_id")
        .agg(
            *_sum_columns(*_WEEKLY_SUM_COLUMNS),
            F.sum(new_merchants).alias("u_merchants"),
        )
    )
    return totals.select(
        "label_start",
        "user_id",
        "u_receipts",
        "u_redeemed",
        "u_merchants",
        safe_ratio("u_redeemed", "u_receipts").alias("u_redeem_rate"),
        safe_ratio("gap_days", "gaps").alias("u_mean_gap"),
    )


def compute_trailing_counts(
    receipts: DataFrame, keys: Keys, prefix: str, days: int = HISTORY_DAYS
) -> DataFrame:
    """Count, per key and receipt date, the receipts of the preceding ``days`` days and those already redeemed.

    To avoid a range join, each receipt is expanded into dated events: it is received, its redemption
    becomes known, and it leaves the window. Events are pre-aggregated by day, so each window
    partition has at most one row per calendar day.
    """
    received_day = unix_date("date_received")
    known_day = greatest(received_day, unix_date("date_used")) + 1
    window_exit_day = received_day + days + 1

    def make_event(day: Column, receipt_delta: int, redeemed_delta: int) -> Column:
        return struct(
            day.alias("day"),
            lit(receipt_delta).alias("arrived"),
            lit(redeemed_delta).alias("known"),
        )

    receipt_event = make_event(received_day, 1, 0)
    events = when(
        col("date_used").isNotNull() & (known_day < window_exit_day),
        array(
            receipt_event,
            make_event(known_day, 0, 1),
            make_event(window_exit_day, 0, -1),
        ),
    ).otherwise(array(receipt_event))
    daily_deltas = (
        receipts.select(*keys, inline(events))
        .groupBy(*keys, "day")
        .agg(*_sum_columns("arrived", "known"))
    )
    day_window = Window.partitionBy(*keys).orderBy("day")
    totals = daily_deltas.select(
        *keys,
        date_from_unix_date("day").alias("date_received"),
        "arrived",
        coalesce(
            F.sum("arrived").over(day_window.rangeBetween(-days, -1)), lit(0)
        ).alias(f"{prefix}_receipts"),
        F.sum("known")
        .over(day_window.rangeBetween(Window.unboundedPreceding, 0))
        .alias(f"{prefix}_redeemed"),
    )
    return totals.filter("arrived > 0").drop("arrived")


def compute_trailing_history(
    receipts: DataFrame, days: int = HISTORY_DAYS
) -> DataFrame:
    """Compute user, merchant and user-merchant trailing counts for each user, merchant and receipt date.

    ``receipts`` is scanned once per grain and should be materialized.
    """
    lookups = [
        Lookup(
            compute_trailing_counts(receipts, (f"{grain}_id",), grain, days),
            (f"{grain}_id", "date_received"),
        )
        for grain in ("user", "merchant")
    ]
    pair_counts = compute_trailing_counts(
        receipts, ("user_id", "merchant_id"), "pair", days
    )
    counts = join_lookups(
        pair_counts,
        lookups,
        find_hot_keys(receipts, [lookup.keys for lookup in lookups]),
    )
    feature_columns = [
        f"{grain}_{metric}"
        for grain in ("user", "merchant", "pair")
        for metric in ("receipts", "redeemed")
    ]
    return counts.select("user_id", "merchant_id", "date_received", *feature_columns)
