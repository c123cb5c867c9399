"""Validation of incoming CSV lines against their feed's schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    max_by,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from vouchercast.functions.outcomes import is_receipt
from vouchercast.functions.parsing import (
    is_missing,
    fill_missing,
    parse_day,
    parse_discount_rate,
    parse_identifier,
    parse_min_spend,
    parse_number,
    parse_web_coupon,
    parse_web_discount_rate,
)
from vouchercast.sources.tables import SCHEMAS, SCORING_RECEIPTS, STORE_LOG, WEB_LOG

STORE_FEED = "offline"
WEB_FEED = "online"

# Each feed's fields match the columns of its table, in the same order.
FEED_FIELDS = {
    STORE_FEED: tuple(SCHEMAS[STORE_LOG]),
    "test": tuple(SCHEMAS[SCORING_RECEIPTS]),
    WEB_FEED: tuple(SCHEMAS[WEB_LOG]),
}
QUARANTINE = "quarantine"

SKIPPED = "skipped"
ACCEPTED = "accepted"
REJECTED = "rejected"

# Natural key of a delivered receipt.
DELIVERY_KEYS = ("user_id", "merchant_id", "coupon_id", "date_received")

_ID_COLUMNS = ("user_id", "merchant_id")
_NUMERIC_COLUMNS = (
    "action_code",
    "coupon_id",
    "discount_rate",
    "min_spend",
    "distance",
)
_DATE_COLUMNS = ("date_received", "date_used")
TYPED_COLUMNS = (*_ID_COLUMNS, *_NUMERIC_COLUMNS, *_DATE_COLUMNS)

# The union of all feeds' fields, preserving the field order of each feed.
_FIELDS = tuple(name for name in TYPED_COLUMNS if name != "min_spend")


def get_typed_columns(feed: str) -> list[str]:
    """Return the names of the typed columns parsed from a feed."""
    return [name for name in TYPED_COLUMNS if name in (*FEED_FIELDS[feed], "min_spend")]


def _feed_has_column(name: str) -> Column:
    return col("feed").isin(
        *(feed for feed in FEED_FIELDS if name in get_typed_columns(feed))
    )


def _raw_field(name: str) -> Column:
    positions = [
        (feed, fields.index(name))
        for feed, fields in FEED_FIELDS.items()
        if name in fields
    ]
    return coalesce(
        *(
            when(col("feed") == feed, get("fields", position))
            for feed, position in positions
        )
    )


def _parse_fields() -> dict[str, Column]:
    raw_cols = {name: f"raw_{name}" for name in _FIELDS}
    is_web = col("feed") == WEB_FEED
    coupon = raw_cols["coupon_id"]
    discount = raw_cols["discount_rate"]
    return {
        **{name: parse_identifier(raw_cols[name]) for name in _ID_COLUMNS},
        **{name: parse_day(raw_cols[name]) for name in _DATE_COLUMNS},
        "action_code": parse_number(raw_cols["action_code"]),
        "distance": parse_number(raw_cols["distance"]),
        "coupon_id": when(is_web, parse_web_coupon(coupon)).otherwise(
            parse_identifier(coupon)
        ),
        "discount_rate": when(is_web, parse_web_discount_rate(discount)).otherwise(
            parse_discount_rate(discount)
        ),
        "min_spend": parse_min_spend(discount),
    }


def _first_invalid_field() -> Column:
    def is_invalid(name: str) -> Column:
        is_null = col(name).isNull()
        return is_null if name in _ID_COLUMNS else is_null & ~is_missing(f"raw_{name}")

    return coalesce(*(when(is_invalid(name), name) for name in _FIELDS))


def _structure_error() -> Column:
    expected_count = coalesce(
        *(
            when(col("feed") == feed, len(fields))
            for feed, fields in FEED_FIELDS.items()
        )
    )
    return when(expected_count.isNull(), "unknown_feed").when(
        size("fields") != expected_count, "field_count"
    )


def _with_pushdown_barrier(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns through a generator to block predicate pushdown.

    Otherwise a filter on a line's status would be rewritten in terms of its text, and would split
    and parse the line dozens of times.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Validate each line, adding its ``status``, its typed values and, if rejected, a ``reason`` and ``bad_field``.

    Headers and empty lines are skipped. A line is accepted if its field count matches its feed,
    both ids parse and every other field parses or is missing. Quoting is not supported, so an
    unmatched quote cannot consume subsequent lines.
    """
    split_df = lines_df.withColumn(
        "fields", split(regexp_replace("line_text", r"\r\z", ""), ",")
    )
    raw_df = _with_pushdown_barrier(
        split_df,
        {
            "shape_fault": _structure_error(),
            **{f"raw_{name}": _raw_field(name) for name in _FIELDS},
        },
    )
    parsed_df = _with_pushdown_barrier(
        _with_pushdown_barrier(raw_df, _parse_fields()),
        {"faulty_field": _first_invalid_field()},
    )
    is_skipped = (col("line_no") == 1) | col("line_text").isin("", "\r")
    bad_field = when(~is_skipped & col("shape_fault").isNull(), col("faulty_field"))
    field_error = when(bad_field.isin(*_ID_COLUMNS), "bad_id").when(
        bad_field.isNotNull(), "bad_value"
    )
    reason = when(~is_skipped, coalesce("shape_fault", field_error))
    return parsed_df.select(
        *lines_df.columns,
        when(is_skipped, SKIPPED)
        .when(reason.isNull(), ACCEPTED)
        .otherwise(REJECTED)
        .alias("status"),
        reason.alias("reason"),
        bad_field.alias("bad_field"),
        *_ID_COLUMNS,
        *(
            when(_feed_has_column(name), fill_missing(name)).alias(name)
            for name in _NUMERIC_COLUMNS
        ),
        *_DATE_COLUMNS,
    )


def filter_accepted_lines(validated_df: DataFrame, feed: str) -> DataFrame:
    """Return the lines of ``feed`` that passed validation."""
    return validated_df.filter((col("feed") == feed) & (col("status") == ACCEPTED))


def filter_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their original text and rejection reason."""
    rejected_df = validated_df.filter(col("status") == REJECTED)
    return rejected_df.select(
        "line_id", "feed", "file_name", "line_no", "line_text", "reason", "bad_field"
    )


def route_lines(validated_df: DataFrame) -> dict[str, DataFrame]:
    """Split validated lines into one typed table per feed and a quarantine table."""
    tables = {
        feed: filter_accepted_lines(validated_df, feed).select(
            "line_id", *get_typed_columns(feed)
        )
        for feed in FEED_FIELDS
    }
    return {**tables, QUARANTINE: filter_rejected_lines(validated_df)}


def extract_delivered_receipts(lines_df: DataFrame) -> DataFrame:
    """Return the accepted store feed lines that have a coupon and a received date."""
    accepted_df = filter_accepted_lines(validate_lines(lines_df), STORE_FEED)
    return accepted_df.filter(is_receipt()).select(
        "line_id", "delivered_at", *get_typed_columns(STORE_FEED)
    )


def winning_lines(receipts: DataFrame) -> DataFrame:
    """Deduplicate receipts, keeping the highest-precedence line for each key.

    Lines with a ``date_used`` take precedence, so a late-arriving record never undoes a redemption.
    Ties are broken by latest delivery, then by highest line id. The result does not depend on
    how the lines are ordered or batched.
    """
    value_cols = [name for name in receipts.columns if name not in DELIVERY_KEYS]
    precedence = struct(col("date_used").isNotNull(), "delivered_at", "line_id")
    deduplicated_df = receipts.groupBy(*DELIVERY_KEYS).agg(
        max_by(struct(*value_cols), precedence).alias("winner")
    )
    return deduplicated_df.select(*DELIVERY_KEYS, "winner.*")
