"""Parsers for the string columns of a CSV export.

Each parser takes a column name, trims surrounding spaces and returns NULL for missing or
malformed values. Parsers never raise, even when the session runs in ANSI mode.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, substring, trim, when

# Value formats accepted in an export.
NUMBER_PATTERN = "[0-9]{1,9}"
IDENTIFIER_PATTERN = "[0-9]{1,18}"
DATE_PATTERN = "(?!0000)[0-9]{8}"
THRESHOLD_OFFER_PATTERN = f"(?!0+:){NUMBER_PATTERN}:{NUMBER_PATTERN}"
PLAIN_RATE_PATTERN = rf"{NUMBER_PATTERN}(?:\.[0-9]+)?"
FLASH_DEAL = "fixed"
NULL_STRINGS = ("", "null")

# Sentinel used in typed tables for a missing coupon, distance, rate, minimum spend or action.
MISSING = -1


def _when_matches(column: str, pattern: str, value_sql: str) -> Column:
    return expr(
        rf"CASE WHEN trim({column}) RLIKE r'\A{pattern}\z' THEN {value_sql} END"
    )


def _offer_part_sql(column: str, part: int) -> str:
    return f"try_cast(substring_index({column}, ':', {part}) AS INT)"


def is_missing(column: str) -> Column:
    """Return true if the value is NULL or one of ``NULL_STRINGS``. Malformed values do not count as missing."""
    return expr(f"{column} IS NULL OR trim({column}) IN {NULL_STRINGS}")


def fill_missing(value: Column | str) -> Column:
    """Replace NULL with the ``MISSING`` sentinel."""
    return coalesce(value, lit(MISSING))


def parse_number(column: str) -> Column:
    """Parse a distance bucket or action code as an INT."""
    return _when_matches(column, NUMBER_PATTERN, f"try_cast({column} AS INT)")


def parse_identifier(column: str) -> Column:
    """Parse a user, merchant or coupon ID as a BIGINT."""
    return _when_matches(column, IDENTIFIER_PATTERN, f"try_cast({column} AS BIGINT)")


def parse_day(column: str) -> Column:
    """Parse a yyyymmdd string as a DATE, returning NULL for invalid calendar dates."""
    trimmed_sql = f"trim({column})"
    # Casting an ISO string is cheaper than pattern-based parsing and independent of the session's parser policy.
    iso_date_sql = f"concat_ws('-', substr({trimmed_sql}, 1, 4), substr({trimmed_sql}, 5, 2), substr({trimmed_sql}, 7, 2))"
    return _when_matches(column, DATE_PATTERN, f"try_cast({iso_date_sql} AS DATE)")


def date_range_prefilter(column: str, start_date: int, end_date: int) -> Column:
    """Build a pushdown predicate that keeps all dates from ``start_date`` to ``end_date`` (yyyymmdd, inclusive).

    Date strings sort chronologically unless they have leading spaces, so those values are always kept.
    Most other out-of-range rows are dropped before parsing.
    """
    return expr(
        f"({column} >= '{start_date:08d}' AND {column} < '{end_date:08d}~') OR startswith({column}, ' ')"
    )


def month_prefilter(column: str, months: Collection[int]) -> Column:
    """Restrict ``date_range_prefilter`` to ``months`` (yyyymm), so an outlier does not admit the months in between."""
    min_month = min(months, default=0)
    max_month = max(months, default=0)
    matches_month = substring(trim(column), 1, 6).isin(
        [f"{month:06d}" for month in months]
    )
    return (
        date_range_prefilter(column, 100 * min_month, 100 * max_month + 31)
        & matches_month
    )


def parse_min_spend(column: str) -> Column:
    """Extract X from a threshold offer ``X:Y`` ("spend X, save Y"), returning NULL for any other discount."""
    return _when_matches(column, THRESHOLD_OFFER_PATTERN, _offer_part_sql(column, 1))


def parse_discount_rate(column: str) -> Column:
    """Parse the fraction of the price paid after discount: (X-Y)/X for ``X:Y``, or a plain rate such as ``0.95``."""
    spend_sql = _offer_part_sql(column, 1)
    saving_sql = _offer_part_sql(column, -1)
    return coalesce(
        _when_matches(
            column,
            THRESHOLD_OFFER_PATTERN,
            f"try_divide({spend_sql} - {saving_sql}, {spend_sql})",
        ),
        _when_matches(column, PLAIN_RATE_PATTERN, f"try_cast({column} AS DOUBLE)"),
    )


def is_flash_deal(column: str) -> Column:
    """Return true if a web coupon or discount value is the ``FLASH_DEAL`` marker."""
    return expr(f"trim({column}) <=> '{FLASH_DEAL}'")


def parse_web_coupon(column: str) -> Column:
    """Parse a web coupon ID, mapping flash deals to 0."""
    return when(is_flash_deal(column), 0).otherwise(parse_identifier(column))


def parse_web_discount_rate(column: str) -> Column:
    """Parse a web discount rate, mapping flash deals to 0."""
    return when(is_flash_deal(column), 0.0).otherwise(parse_discount_rate(column))
