"""DuckDB SQL for the normalized logs and their time slices."""

from vouchercast.plans.inputs_sql import (
    LONG_SLICES,
    SCORING_ROWS,
    STANDARD_SLICES,
    STORE_ROWS,
    WEB_ROWS,
    date_range_query,
    union,
)

NORMALIZED_STORE_LOG = STORE_ROWS
NORMALIZED_SCORING_RECEIPTS = (
    f"SELECT * EXCLUDE (date_used, gap, label) FROM ({SCORING_ROWS})"
)
NORMALIZED_WEB_LOG = WEB_ROWS

RECEIPT_CALENDAR_FLAGS = f"""
SELECT user_id, merchant_id, coupon_id, date_received, week_6 AS is_sunday, week_5 AS is_saturday,
    coalesce(((day(date_received) - 1) // 10 = 0)::INTEGER, -1) AS is_early,
    coalesce(((day(date_received) - 1) // 10 = 1)::INTEGER, -1) AS is_mid,
    coalesce(((day(date_received) - 1) // 10 = 2)::INTEGER, -1) AS is_late
FROM ({STORE_ROWS})"""


def _slices_query(splits: dict[str, dict[str, str]]) -> str:
    return f"WITH store AS MATERIALIZED ({STORE_ROWS}) " + union(
        f"""SELECT '{split_name}' AS split_name, '{slice_name}' AS slice_name,
            user_id, merchant_id, coupon_id, discount_rate, distance, date_received, date_used
        FROM ({query})"""
        for split_name, slices in splits.items()
        for slice_name, query in slices.items()
    )


_MIDDLE_DATE_RANGES = {
    "train": ("05-01", "05-15"),
    "validation": ("03-16", "03-30"),
    "test": ("06-16", "06-30"),
}

TIME_SLICES = _slices_query(
    {
        split: {
            **slices,
            "middle": date_range_query("date_used", *_MIDDLE_DATE_RANGES[split]),
        }
        for split, slices in STANDARD_SLICES.items()
    }
)
LONG_HISTORY_SLICES = _slices_query(LONG_SLICES)
