"""Calendar expressions over date columns. Columns are passed by name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from vouchercast.functions.parsing import MISSING

SATURDAY = 5
SUNDAY = 6

# Inclusive day range for each third of a month. Day 31 falls outside all three.
MONTH_THIRDS = {"early": (1, 10), "mid": (11, 20), "late": (21, 30)}


def day_number(column: str) -> Column:
    """Convert a date column to a yyyymmdd integer, the format used in datasets and score files."""
    return expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


def to_day_number(day: date) -> int:
    """Convert a Python date to a yyyymmdd integer, matching ``day_number``."""
    return day.year * 10000 + day.month * 100 + day.day


def _is_day_of_week(column: str, weekday: int) -> Column:
    return expr(f"int(weekday({column}) <=> {weekday})")


def weekday_columns(column: str) -> dict[str, Column]:
    """Return ``weekday`` (Monday is 0) and its seven one-hot columns, which are all 0 for a NULL date."""
    return {
        "weekday": F.weekday(column),
        **{f"week_{n}": _is_day_of_week(column, n) for n in range(7)},
    }


def calendar_flags(column: str) -> dict[str, Column]:
    """Return flags for Sunday and Saturday (0 for a NULL date) and each third of the month (-1 for a NULL date)."""
    month_third_flags = {
        f"is_{third}": expr(
            f"coalesce(int(day({column}) >= {first} AND day({column}) <= {last}), {MISSING})"
        )
        for third, (first, last) in MONTH_THIRDS.items()
    }
    return {
        "is_sunday": _is_day_of_week(column, SUNDAY),
        "is_saturday": _is_day_of_week(column, SATURDAY),
        **month_third_flags,
    }
