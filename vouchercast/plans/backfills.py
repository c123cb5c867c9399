"""Jobs that backfill features per week or per receipt, or incrementally update a stored feature table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vouchercast.features.assembly import build_grains
from vouchercast.features.conditions import with_condition_columns
from vouchercast.features.definition import MERCHANT, to_select_exprs
from vouchercast.features.offer import MERCHANT_HISTORY
from vouchercast.functions.outcomes import is_receipt
from vouchercast.operators.changes import DELETE, UNCHANGED, diff_tables
from vouchercast.operators.moving_windows import (
    compute_trailing_history,
    weekly_user_history,
)
from vouchercast.operators.slices import HISTORY, HISTORY_DAYS, SCORING, TRAIN, Split
from vouchercast.plans.inputs import read_receipts, read_slices
from vouchercast.plans.merchant_days import MerchantDailySummaries
from vouchercast.sources.batch_tables import KeyedTable
from vouchercast.sources.sizing import sized_for
from vouchercast.sources.storage import (
    join_path,
    resolve_output_folder,
    resolve_output_path,
    stage,
    write_table,
)
from vouchercast.sources.tables import STORE_LOG, Source

STORED_MERCHANT_FEATURES = {
    name: MERCHANT_HISTORY[name]
    for name in ("m_receipts", "m_redeemed", "m_users", "m_coupons", "m_redeem_rate")
}


def rolling_window_features(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    label_start: date | None = None,
) -> DataFrame:
    """Write user history features for every Monday, so that a label window can start in any week.

    The table has one partition per Monday. If ``label_start`` is given, only that partition is computed and overwritten.
    """
    spark = sized_for(spark, source, STORE_LOG)
    path = resolve_output_path(spark, output_dir, "weekly_user_history")
    if label_start is None:
        return write_table(
            weekly_user_history(read_receipts(spark, source)),
            path,
            partition_by=["label_start"],
        )
    if label_start.weekday() != 0:
        raise ValueError(f"{label_start} is not a Monday")
    receipts = read_slices(
        spark, source, [Split("week", label_start)], [HISTORY]
    ).filter(is_receipt())
    week_df = (
        weekly_user_history(receipts)
        .filter(col("label_start") == label_start)
        .drop("label_start")
    )
    written_df = write_table(week_df, join_path(path, f"label_start={label_start}"))
    return written_df.select(lit(label_start).alias("label_start"), "*")


def trailing_receipt_features(
    spark: SparkSession, source: Source, days: int = HISTORY_DAYS
) -> DataFrame:
    """Compute point-in-time trailing features for each receipt, using only data known before its date.

    Returns one row per user, merchant and date. Each row counts the receipts in the preceding ``days`` days
    and how many of them were already redeemed, for the user, the merchant and the user-merchant pair.
    """
    receipts = read_receipts(spark, source).select(
        "user_id", "merchant_id", "date_received", "date_used"
    )
    return compute_trailing_history(stage(receipts), days)


def merchant_features(spark: SparkSession, source: Source, split: Split) -> DataFrame:
    """Compute the stored feature set directly from the log, for merchants with receipts in the history of ``split``."""
    receipts = read_slices(spark, source, [split], [HISTORY]).filter(is_receipt())
    (grain,) = build_grains(STORED_MERCHANT_FEATURES)
    return grain.table(with_condition_columns(receipts)).selectExpr(
        *MERCHANT, *to_select_exprs(STORED_MERCHANT_FEATURES)
    )


def sync_table(table: KeyedTable, desired_df: DataFrame) -> None:
    """Update ``table`` to match ``desired_df``, writing only the inserts, updates and deletes."""
    changes = stage(
        diff_tables(table.read(), desired_df, table.keys).filter(
            col("change_kind") != UNCHANGED
        )
    )
    if not changes.isEmpty():
        upsert_df = changes.withColumn("gone", col("change_kind") == DELETE).drop(
            "change_kind"
        )
        table.upsert(table.next_batch_id(), upsert_df, deleted_if="gone")


def incremental_merchant_features(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    old: Split = TRAIN,
    new: Split = SCORING,
    restated: Collection[date] = (),
) -> DataFrame:
    """Update the stored merchant features to the history window of ``new`` and return a per-merchant diff.

    If nothing is stored yet, the table is initialized from the history of ``old``. The diff compares the two
    windows, so a rerun returns the same result but writes nothing. Features come from stored daily summaries,
    so only new dates are parsed, along with the ``restated`` dates, whose log records have changed.
    """
    folder = resolve_output_folder(spark, output_dir)
    old_summaries, new_summaries = (
        MerchantDailySummaries(
            spark, join_path(folder, "merchant_days"), s.periods()[HISTORY]
        )
        for s in (old, new)
    )
    old_summaries.complete(source, restated)
    new_summaries.complete(source)
    return _update_merchant_features(
        folder, stage(old_summaries.features()), stage(new_summaries.features())
    )


def restate_merchant_features(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    split: Split = SCORING,
) -> DataFrame:
    """Apply late-arriving data to the stored merchant features and return a per-merchant diff.

    Late receipts, redemptions and corrections affect dates that are already summarized. Checksums identify those dates
    in the history of ``split``. Only their summaries are recomputed, and only changed merchants are written.
    The table then matches a full rebuild. If nothing was stored or nothing has changed, every merchant is ``same``.
    """
    folder = resolve_output_folder(spark, output_dir)
    summaries = MerchantDailySummaries(
        spark, join_path(folder, "merchant_days"), split.periods()[HISTORY]
    )
    stale_dates = summaries.outdated(source)
    summaries.complete(source)
    before = stage(summaries.features())
    after = (
        stage(summaries.features())
        if summaries.complete(source, stale_dates)
        else before
    )
    return _update_merchant_features(folder, before, after)


def _update_merchant_features(
    folder: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    table = KeyedTable(
        after.sparkSession, join_path(folder, "merchant_features"), MERCHANT
    )
    if table.next_batch_id() == 0:
        table.upsert(0, before)
    sync_table(table, after)
    return diff_tables(before, after, MERCHANT).fillna(0)
