"""Daily receipt summaries per merchant, used to compute features for any window without rescanning the log.

Daily counts are additive but distinct counts are not, so each summary stores the day's users and coupons as bitmaps,
whose union gives exact distinct counts. Sliding a window only requires parsing the days not yet summarized. A checksum
of each day's receipts is used to detect later changes to the log.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterator, Mapping
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    lit,
    posexplode,
    when,
    xxhash64,
)

from vouchercast.functions.outcomes import is_receipt, safe_ratio
from vouchercast.operators.bitmaps import to_bitmaps, cardinality, union_bitmaps
from vouchercast.operators.normalize import parse_store_log
from vouchercast.operators.slices import Period
from vouchercast.sources.batch_tables import AppendTable, by_day
from vouchercast.sources.reports import report_table
from vouchercast.sources.storage import join_path
from vouchercast.sources.tables import STORE_LOG, Source, read_table

_COUNT_COLUMNS = ("receipts", "redeemed")
_USERS, _COUPONS = range(2)
_EPOCH = date(1970, 1, 1)


class MerchantDailySummaries:
    """Daily summaries for ``period``, stored under ``folder``. Periods with the same date columns share summaries.

    Each summarized day also has a marker row with a null merchant, so days without receipts are recorded as processed.
    """

    def __init__(self, spark: SparkSession, folder: str, period: Period) -> None:
        self._spark, self._period = spark, period
        self._days = [
            period.start + timedelta(n) for n in range((period.end - period.start).days)
        ]
        self._table = AppendTable(
            spark, join_path(folder, "_".join(("by", *period.dated_by))), by_day("day")
        )

    def complete(self, source: Source, restated: Collection[date] = ()) -> list[date]:
        """Backfill missing summaries and return the days processed. If there are none, the log is not read.

        A summary reflects the log at the time it was computed. Pass days with late-arriving rows or redemptions as
        ``restated`` to recompute them. Use ``outdated`` to find those days.
        """
        pending_days = sorted(
            {*self._days} - self._newest_batches().keys() | {*restated}
        )
        if pending_days:
            batch_id = self._table.last_batch_id() + 1
            markers_df = report_table(self._spark, zip(pending_days), "day date")
            summaries_df = self._summaries(source, pending_days).unionByName(
                markers_df, allowMissingColumns=True
            )
            self._table.append(
                batch_id, summaries_df.withColumn("batch_id", lit(batch_id))
            )
        return pending_days

    def outdated(self, source: Source) -> list[date]:
        """Return the days with receipts added, removed, corrected or redeemed since they were summarized.

        Requires one scan, which shuffles one row per day and task. Row order and raw formatting are ignored.
        """
        latest_batches = self._newest_batches()
        if not latest_batches:
            return []
        days = sorted(latest_batches)
        stored_checksums, source_checksums = (
            dict(df.groupBy("day").sum("checksum").collect())
            for df in (self._current(latest_batches), self._receipts(source, days))
        )
        return [
            day
            for day in days
            if stored_checksums.get(day) != source_checksums.get(day)
        ]

    def features(self) -> DataFrame:
        """Return receipts, redemptions, distinct users and coupons, and redemption rate per merchant with receipts."""
        latest_batches = self._newest_batches()
        if missing_days := sorted({*self._days} - latest_batches.keys()):
            raise FileNotFoundError(
                f"{len(missing_days)} days from {missing_days[0]} on are not summarized"
            )
        is_user_bitmap = col("kind") == _USERS
        is_coupon_bitmap = col("kind") == _COUPONS
        by_merchant = union_bitmaps(
            self._current(latest_batches), ["merchant_id", "kind"], _COUNT_COLUMNS
        ).groupBy("merchant_id")
        return by_merchant.agg(
            *(
                F.sum(when(is_coupon_bitmap, col(name))).alias(f"m_{name}")
                for name in _COUNT_COLUMNS
            ),
            cardinality(is_user_bitmap).alias("m_users"),
            cardinality(is_coupon_bitmap).alias("m_coupons"),
        ).withColumn("m_redeem_rate", safe_ratio("m_redeemed", "m_receipts"))

    def _stored(self) -> DataFrame:
        return self._table.read(parts=[(day - _EPOCH).days for day in self._days])

    def _current(self, latest_batches: Mapping[date, int]) -> DataFrame:
        """Return each day's summaries from its latest batch."""
        latest_batch_id = lit([latest_batches.get(day, -1) for day in self._days])[
            datediff("day", lit(self._period.start))
        ]
        return self._stored().filter(
            col("merchant_id").isNotNull() & (col("batch_id") == latest_batch_id)
        )

    def _newest_batches(self) -> dict[date, int]:
        if not self._table.batch_ids():
            return {}
        return dict(
            self._stored()
            .filter("merchant_id IS NULL")
            .groupBy("day")
            .max("batch_id")
            .collect()
        )

    def _receipts(self, source: Source, days: Collection[date]) -> DataFrame:
        """Read the receipts for the sorted ``days``, selecting the summary input columns and a ``checksum`` of them."""
        periods = list(self._stretches(days))
        raw_df = read_table(self._spark, source, STORE_LOG).filter(
            reduce(operator.or_, map(Period.may_hold, periods))
        )
        receipts_df = parse_store_log(raw_df).filter(
            is_receipt() & reduce(operator.or_, map(Period.holds, periods))
        )
        input_cols = (
            "merchant_id",
            "user_id",
            "coupon_id",
            col("date_used").isNotNull().cast("int").alias("redeemed"),
        )
        # Cast to decimal so that summing 64-bit hashes does not overflow.
        checksum = xxhash64(*input_cols).cast("decimal(20, 0)").alias("checksum")
        day = coalesce(*self._period.dated_by).alias("day")
        return receipts_df.filter("merchant_id IS NOT NULL").select(
            day, *input_cols, checksum
        )

    def _summaries(self, source: Source, days: Collection[date]) -> DataFrame:
        exploded_ids = posexplode(array("user_id", "coupon_id")).alias("kind", "member")
        members_df = self._receipts(source, days).select(
            "*", exploded_ids, lit(1).alias("receipts")
        )
        # Store the checksum on the coupon rows, since coupon bitmaps need far fewer words than user bitmaps.
        members_df = members_df.withColumn(
            "checksum", when(col("kind") == _COUPONS, col("checksum"))
        )
        return union_bitmaps(
            to_bitmaps(members_df, "member"),
            ["day", "merchant_id", "kind"],
            (*_COUNT_COLUMNS, "checksum"),
        )

    def _stretches(self, days: Collection[date]) -> Iterator[Period]:
        """Merge consecutive ``days`` into contiguous periods. The days must be in ascending order."""
        starts = (day for day in days if day - timedelta(1) not in days)
        ends = (day + timedelta(1) for day in days if day + timedelta(1) not in days)
        return (
            replace(self._period, start=start, end=end)
            for start, end in zip(starts, ends)
        )
