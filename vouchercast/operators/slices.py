"""Assign store log rows to the time slices that datasets are built from.

A split consists of a label window, a history window used for features, and a middle window
between them in which the last coupons of the history window can still be redeemed.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from vouchercast.functions.days import to_day_number
from vouchercast.functions.outcomes import REDEMPTION_DAYS
from vouchercast.functions.parsing import date_range_prefilter

SPLIT = "split_name"
SLICE = "slice_name"

HISTORY = "history"
MIDDLE = "middle"
LABEL = "label"

HISTORY_DAYS = 60
MIDDLE_DAYS = REDEMPTION_DAYS
LABEL_DAYS = 31


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive).

    A row's date is the first non-null value among the ``dated_by`` columns.
    """

    start: date
    end: date
    dated_by: tuple[str, ...] = ("date_received",)

    def holds(self) -> Column:
        """Return the exact date range predicate for typed rows."""
        row_date = coalesce(*self.dated_by)
        return (row_date >= self.start.isoformat()) & (row_date < self.end.isoformat())

    def may_hold(self) -> Column:
        """Return a looser predicate for raw rows that can be pushed down to the file scan, before parsing."""
        first_day = to_day_number(self.start)
        last_day = to_day_number(self.end - timedelta(1))
        return reduce(
            operator.or_,
            (date_range_prefilter(name, first_day, last_day) for name in self.dated_by),
        )


@dataclass(frozen=True)
class Split:
    """The time windows of one dataset, defined relative to ``label_start``.

    ``scoring`` uses the scoring receipts as label rows, regardless of their dates.
    ``history_by_use`` dates history rows by purchase date, which also includes purchases without a coupon.
    """

    name: str
    label_start: date
    label_days: int = LABEL_DAYS
    middle_days: int = MIDDLE_DAYS
    history_days: int = HISTORY_DAYS
    history_by_use: bool = False
    scoring: bool = False

    def __post_init__(self) -> None:
        if self.label_days < 1 or self.history_days < 1 or self.middle_days < 0:
            raise ValueError(
                f"The windows of a split cannot be empty or run backwards: {self}"
            )

    def periods(self) -> dict[str, Period]:
        """Return the periods this split reads from the store log, keyed by slice name."""
        history_end = self.label_start - timedelta(self.middle_days)
        date_columns = (
            ("date_used", "date_received")
            if self.history_by_use
            else ("date_received",)
        )
        periods = {
            HISTORY: Period(
                history_end - timedelta(self.history_days), history_end, date_columns
            )
        }
        if self.middle_days:
            periods[MIDDLE] = Period(history_end, self.label_start, ("date_used",))
        if not self.scoring:
            periods[LABEL] = Period(
                self.label_start, self.label_start + timedelta(self.label_days)
            )
        return periods


# Standard campaign splits: two labelled months for model training, and July for scoring.
TRAIN = Split("train", date(2016, 5, 16))
VALIDATION = Split("validation", date(2016, 3, 31))
SCORING = Split("test", date(2016, 7, 1), scoring=True)
STANDARD_SPLITS = (TRAIN, VALIDATION, SCORING)

# Alternative splits with longer history windows that end where the label window starts.
LONG_FIRST = Split(
    "first",
    date(2016, 4, 14),
    label_days=30,
    middle_days=0,
    history_days=104,
    history_by_use=True,
)
LONG_SECOND = Split(
    "second",
    date(2016, 5, 15),
    label_days=30,
    middle_days=0,
    history_days=104,
    history_by_use=True,
)
LONG_SCORING = Split(
    "test",
    date(2016, 7, 1),
    middle_days=0,
    history_days=108,
    history_by_use=True,
    scoring=True,
)
LONG_SPLITS = (LONG_FIRST, LONG_SECOND, LONG_SCORING)


def partition_splits_by_purpose(splits: Sequence[Split]) -> tuple[list[Split], Split]:
    """Return the labelled splits and the single scoring split."""
    labelled_splits = [split for split in splits if not split.scoring]
    scoring_splits = [split for split in splits if split.scoring]
    if not labelled_splits or len(scoring_splits) != 1:
        raise ValueError(
            "At least one labelled split and exactly one scoring split are needed"
        )
    return labelled_splits, scoring_splits[0]


def get_slice_periods(
    splits: Sequence[Split], slice_names: Sequence[str]
) -> dict[tuple[str, str], Period]:
    """Return the periods of the requested slices, keyed by split name and slice name."""
    if not splits or len({split.name for split in splits}) < len(splits):
        raise ValueError(
            f"Expected splits with different names, not {[split.name for split in splits]}"
        )
    return {
        (split.name, name): period
        for split in splits
        for name, period in split.periods().items()
        if name in slice_names
    }


def assign_slices(df: DataFrame, periods: dict[tuple[str, str], Period]) -> DataFrame:
    """Return one row per typed row and matching slice. All slices are assigned in a single scan."""
    memberships = [
        when(
            period.holds(),
            struct(lit(split_name).alias(SPLIT), lit(slice_name).alias(SLICE)),
        )
        for (split_name, slice_name), period in periods.items()
    ]
    tagged_df = df.withColumn("membership", explode(array(*memberships))).filter(
        col("membership").isNotNull()
    )
    return tagged_df.select("membership.*", *df.columns)


def as_label_slice(df: DataFrame, split: Split) -> DataFrame:
    """Assign every row of ``df`` to the label slice of ``split``."""
    return df.select(lit(split.name).alias(SPLIT), lit(LABEL).alias(SLICE), "*")


def is_label_row() -> Column:
    """Return a predicate for label rows, which become dataset rows. Excludes scoring receipts without a valid date."""
    return (col(SLICE) == LABEL) & col("date_received").isNotNull()


def mask_future_uses(slices: DataFrame, cutoff_date: date) -> DataFrame:
    """Null out ``date_used`` in history rows used on or after ``cutoff_date``, giving a point-in-time history."""
    is_future_use = (col(SLICE) == HISTORY) & (col("date_used") >= cutoff_date)
    return slices.withColumn("date_used", when(~is_future_use, col("date_used")))


def is_in_splits(splits: Iterable[Split]) -> Column:
    """Return a predicate matching slice or dataset rows that belong to any of ``splits``."""
    return col(SPLIT).isin([split.name for split in splits])
