"""DuckDB SQL for the label-window features. Each ``*_TABLE`` query reads the views defined by ``with_split_views``."""

from vouchercast.plans.inputs_sql import (
    CALENDAR_CONDITIONS,
    with_split_views,
    aggregate_by_label_key,
    safe_divide,
    summary_stats,
)


def _join_grain_aggregates(keys: str, aggregates_by_grain: dict[str, str]) -> str:
    joins = " ".join(
        f"JOIN ({aggregate_by_label_key(grain, 'window_receipts', aggregates)}) USING ({grain})"
        for grain, aggregates in aggregates_by_grain.items()
    )
    return f"SELECT * FROM (SELECT DISTINCT {keys} FROM label_rows) {joins}"


def _receipt_mix_aggregates(prefix: str) -> str:
    return f"""
    count(one) AS {prefix}_receipts,
    count(one) FILTER (is_threshold = 1) AS {prefix}_threshold,
    count(one) FILTER (is_threshold = 0) AS {prefix}_other,
    {safe_divide(f"{prefix}_threshold", "count(one)")} AS {prefix}_threshold_share,
    {safe_divide(f"{prefix}_other", "count(one)")} AS {prefix}_other_share"""


RECEIPT_MIX_TABLE = _join_grain_aggregates(
    "user_id, merchant_id, coupon_id",
    {
        "user_id": _receipt_mix_aggregates("wu"),
        "user_id, coupon_id": "count(one) AS wuc_receipts",
        "user_id, merchant_id": _receipt_mix_aggregates("wum"),
        "merchant_id": _receipt_mix_aggregates("wm"),
    },
)


def _first_last_flags(suffix: str, keys: str) -> str:
    receipt_date = "CASE WHEN coupon_id <> -1 THEN date_received END"
    return f"""
    coalesce(date_received = min({receipt_date}) OVER (PARTITION BY {keys}), false)::INTEGER AS first_{suffix},
    coalesce(date_received = max({receipt_date}) OVER (PARTITION BY {keys}), false)::INTEGER AS last_{suffix}"""


FIRST_LAST_FLAGS_TABLE = f"""
SELECT DISTINCT user_id, merchant_id, coupon_id, date_received,
    {_first_last_flags("at_merchant", "user_id, merchant_id")},
    {_first_last_flags("of_coupon", "user_id, coupon_id")},
    {_first_last_flags("of_user", "user_id")}
FROM label_rows"""

OFFER_POPULARITY_TABLE = _join_grain_aggregates(
    "user_id, coupon_id, discount_rate",
    {
        "coupon_id": """
            count(one) AS wc_receipts,
            count(DISTINCT user_id) AS wc_users,
            count(DISTINCT merchant_id) AS wc_merchants""",
        "discount_rate": """
            count(one) FILTER (discount_rate <> -1) AS wd_receipts,
            count(DISTINCT coupon_id) FILTER (discount_rate <> -1) AS wd_coupons,
            count(DISTINCT merchant_id) FILTER (discount_rate <> -1) AS wd_merchants""",
        "user_id, coupon_id": "count(date_received) AS wuc_dated_receipts",
        "user_id, discount_rate": """
            count(one) AS wud_receipts,
            count(DISTINCT coupon_id) AS wud_coupons,
            count(DISTINCT merchant_id) AS wud_merchants""",
    },
)

USER_PROFILE_TABLE = aggregate_by_label_key(
    "user_id",
    "window_receipts",
    f"""
    count(one) AS wu_receipts,
    count(DISTINCT merchant_id) AS wu_merchants,
    count(one) FILTER (distance BETWEEN 0 AND 5) AS wu_near,
    {safe_divide("wu_near", "wu_receipts")} AS wu_near_share,
    {summary_stats("wu_{}_distance", "distance", "distance <> -1", "mean max min")},
    {summary_stats("wu_{}_discount", "discount_rate", "true", "mean min max")},
    count(one) FILTER (discount_rate BETWEEN 0.8 AND 1) AS wu_mild,
    count(one) FILTER ({CALENDAR_CONDITIONS["sunday"]}) AS wu_sunday,
    {safe_divide("wu_sunday", "wu_receipts")} AS wu_sunday_share,
    count(one) FILTER ({CALENDAR_CONDITIONS["early"]}) AS wu_early,
    count(one) FILTER ({CALENDAR_CONDITIONS["mid"]}) AS wu_mid,
    count(one) FILTER ({CALENDAR_CONDITIONS["late"]}) AS wu_late""",
)

USER_MERCHANT_PROFILE_TABLE = aggregate_by_label_key(
    "user_id, merchant_id",
    "window_receipts",
    f"""
    {summary_stats("wum_{}_distance", "distance", "distance <> -1", "mean max min")},
    count(one) FILTER (distance BETWEEN 0 AND 3) AS wum_close,
    {summary_stats("wum_{}_discount", "discount_rate", "discount_rate <> -1", "mean max min")}""",
)

_SAME_DAY_PARTS = _join_grain_aggregates(
    "user_id, merchant_id, coupon_id, date_received",
    {
        "user_id, date_received": "count(one) AS wu_day_receipts",
        "user_id, coupon_id, date_received": "count(one) AS wuc_day_receipts",
        "user_id, coupon_id": "count(one) AS of_coupon",
        "user_id": "count(one) AS of_user",
        "merchant_id, coupon_id": "count(one) AS wmc_receipts",
    },
)

SAME_DAY_COUNTS_TABLE = f"""
SELECT user_id, merchant_id, coupon_id, date_received, wu_day_receipts, wuc_day_receipts,
    {safe_divide("of_coupon", "of_user")} AS wuc_share, wmc_receipts
FROM ({_SAME_DAY_PARTS})"""

MERCHANT_PROFILE_TABLE = aggregate_by_label_key(
    "merchant_id",
    "window_receipts",
    f"""
    count(DISTINCT user_id) AS wm_users,
    count(DISTINCT coupon_id) AS wm_coupons,
    count(one) FILTER (distance BETWEEN 0 AND 5) AS wm_near,
    count(one) FILTER (distance BETWEEN 5 AND 10) AS wm_far,
    {summary_stats("wm_{}_distance", "distance", "distance <> -1", "mean median max min")},
    {summary_stats("wm_{}_discount", "discount_rate", "discount_rate <> -1", "mean median max min")},
    count(one) FILTER (discount_rate >= 0.8) AS wm_mild,
    {", ".join(f"count(one) FILTER ({condition}) AS wm_{name}" for name, condition in CALENDAR_CONDITIONS.items())}""",
)

COUPON_DISTANCE_TABLE = aggregate_by_label_key(
    "coupon_id",
    "window_receipts",
    summary_stats(
        "wc_{}_distance", "distance", "distance <> -1", "max mean min median"
    ),
)

WINDOW_RECEIPT_MIX = with_split_views(RECEIPT_MIX_TABLE)
WINDOW_FIRST_LAST_FLAGS = with_split_views(FIRST_LAST_FLAGS_TABLE)
WINDOW_OFFER_POPULARITY = with_split_views(OFFER_POPULARITY_TABLE)
WINDOW_USER_PROFILE = with_split_views(USER_PROFILE_TABLE)
WINDOW_USER_MERCHANT_PROFILE = with_split_views(USER_MERCHANT_PROFILE_TABLE)
WINDOW_SAME_DAY_COUNTS = with_split_views(SAME_DAY_COUNTS_TABLE)
WINDOW_MERCHANT_PROFILE = with_split_views(MERCHANT_PROFILE_TABLE)
WINDOW_COUPON_DISTANCE = with_split_views(COUPON_DISTANCE_TABLE)
