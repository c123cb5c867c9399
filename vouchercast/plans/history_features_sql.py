"""DuckDB SQL for the history features. Each ``_TABLE`` query reads the views defined by ``with_split_views``."""

from vouchercast.plans.inputs_sql import (
    LONG_SLICES,
    CALENDAR_CONDITIONS,
    WEB_ROWS,
    with_split_views,
    aggregate_by_label_key,
    safe_divide,
    summary_stats,
)

_RECEIPTS = "history WHERE receipt"
_REDEEMED = "history WHERE redeemed"

USER_HISTORY_TABLE = aggregate_by_label_key(
    "user_id",
    _RECEIPTS,
    f"""
    count(one) AS u_receipts,
    {summary_stats("u_{}_distance", "distance", "true", "max min mean")},
    count(date_used) AS u_redeemed,
    u_receipts - u_redeemed AS u_unredeemed,
    {safe_divide("u_redeemed", "u_receipts")} AS u_redeem_rate,
    count(DISTINCT merchant_id) AS u_merchants,
    count(DISTINCT merchant_id) FILTER (timely) AS u_timely_merchants,
    {safe_divide("u_timely_merchants", "u_timely_merchants + count(DISTINCT merchant_id) FILTER (redeemed AND NOT timely)")}
        AS u_timely_merchant_share,
    {safe_divide("u_redeemed", "u_timely_merchants")} AS u_redeemed_per_timely_merchant,
    count(DISTINCT coupon_id) FILTER (timely AND discount_rate <> -1) AS u_timely_coupons,
    {safe_divide("u_timely_coupons", "count(DISTINCT coupon_id)")} AS u_timely_coupon_share,
    {summary_stats("u_timely_{}_discount", "discount_rate", "timely AND discount_rate <> -1", "median max min")},
    {summary_stats("u_timely_{}_distance", "distance", "timely AND distance <> -1", "max mean min")},
    {summary_stats("u_{}_gap", "gap", "redeemed AND gap >= 0", "mean min")}""",
)

MERCHANT_HISTORY_TABLE = aggregate_by_label_key(
    "merchant_id",
    "history",
    f"""
    count(one) FILTER (receipt) AS m_receipts,
    count(DISTINCT user_id) FILTER (receipt) AS m_users,
    count(one) FILTER (redeemed) AS m_redeemed,
    {safe_divide("m_redeemed", "m_receipts")} AS m_redeem_rate,
    m_receipts - m_redeemed AS m_unredeemed,
    count(DISTINCT nullif(coupon_id, -1)) AS m_coupons,
    {safe_divide("m_redeemed", "m_coupons")} AS m_redeemed_per_coupon,
    {safe_divide("m_redeemed", "count(DISTINCT user_id) FILTER (redeemed)")} AS m_redeemed_per_redeemer,
    {summary_stats("m_timely_{}_gap", "gap", "timely", "mean min")},
    {safe_divide("count(DISTINCT coupon_id) FILTER (timely)", "m_coupons")} AS m_timely_coupon_share,
    count(DISTINCT coupon_id) FILTER (timely) AS m_timely_coupons""",
)

COUPON_HISTORY_TABLE = aggregate_by_label_key(
    "coupon_id",
    "history",
    f"""
    count(one) FILTER (receipt) AS c_receipts,
    count(one) FILTER (label = 1) AS c_positive,
    count(one) - c_positive AS c_negative,
    {safe_divide("c_positive", "c_negative")} AS c_odds,
    {safe_divide("c_positive", "c_receipts")} AS c_positive_rate,
    {safe_divide("c_negative", "c_receipts")} AS c_negative_rate,
    {summary_stats("c_{}_gap", "gap", "gap BETWEEN 0 AND 15", "mean")},
    {summary_stats("c_{}_min_spend", "min_spend", "receipt AND is_threshold = 1", "median")}""",
)


def _redemption_stats_query(prefix: str, keys: str) -> str:
    return aggregate_by_label_key(
        keys,
        _RECEIPTS,
        f"""
        count(one) AS {prefix}_receipts,
        count(date_used) AS {prefix}_redeemed,
        count(one) - count(date_used) AS {prefix}_unredeemed,
        {safe_divide("count(date_used)", "count(one)")} AS {prefix}_redeem_rate,
        {safe_divide("count(one) - count(date_used)", "count(one)")} AS {prefix}_unredeemed_rate""",
    )


USER_MERCHANT_HISTORY_TABLE = _redemption_stats_query("um", "user_id, merchant_id")
USER_COUPON_HISTORY_TABLE = _redemption_stats_query("uc", "user_id, coupon_id")

MERCHANT_COUPON_HISTORY_TABLE = aggregate_by_label_key(
    "merchant_id, coupon_id",
    "history",
    f"""
    count(one) FILTER (receipt) AS mc_receipts,
    count(one) FILTER (label = 1) AS mc_positive,
    {safe_divide("mc_positive", "mc_receipts")} AS mc_positive_rate""",
)

USER_DISCOUNT_HISTORY_TABLE = aggregate_by_label_key(
    "user_id, discount_rate",
    "history WHERE discount_rate <> -1",
    f"""
    count(one) FILTER (receipt) AS ud_receipts,
    count(one) FILTER (label = 1) AS ud_positive,
    count(one) - ud_positive AS ud_negative,
    {safe_divide("ud_positive", "ud_receipts")} AS ud_positive_rate""",
)

WEB_AGGREGATES = f"""
    count(one) FILTER (action_code <> -1) AS o_actions,
    count(one) FILTER (action_code = 0) AS o_clicks,
    {safe_divide("o_clicks", "o_actions")} AS o_click_rate,
    count(one) FILTER (action_code = 1) AS o_buys,
    {safe_divide("o_buys", "o_actions")} AS o_buy_rate,
    count(one) FILTER (action_code = 2 OR date_received IS NOT NULL) AS o_receives,
    {safe_divide("o_receives", "o_actions")} AS o_receive_rate,
    count(one) - count(date_used) AS o_unused,
    count(one) FILTER (action_code = 2 OR (date_used - date_received) IS NOT NULL) AS o_used,
    {safe_divide("o_used", "o_receives")} AS o_use_rate"""

WEB_USER_TABLE = aggregate_by_label_key("user_id", f"({WEB_ROWS})", WEB_AGGREGATES)


def _outcome_counts_query(prefix: str, keys: str) -> str:
    counts = f"count(date_used) AS {prefix}_redeemed, count(one) - count(date_used) AS {prefix}_unredeemed"
    return aggregate_by_label_key(keys, _RECEIPTS, counts)


USER_MERCHANT_AFFINITY_TABLE = f"""
SELECT *,
    {safe_divide("um_unredeemed", "u_unredeemed")} AS x_user_unredeemed_share,
    {safe_divide("um_redeemed", "u_redeemed")} AS x_user_redeemed_share,
    {safe_divide("um_redeemed", "m_redeemed")} AS x_merchant_redeemed_share,
    {safe_divide("um_unredeemed", "m_unredeemed")} AS x_merchant_unredeemed_share,
    (um_unredeemed > 0)::INTEGER AS x_any_unredeemed
FROM ({_outcome_counts_query("um", "user_id, merchant_id")})
JOIN ({_outcome_counts_query("u", "user_id")}) USING (user_id)
JOIN ({_outcome_counts_query("m", "merchant_id")}) USING (merchant_id)"""


def _redemption_aggregates(name: str, condition: str) -> str:
    return f"""
    count(one) FILTER ({condition}) AS u_{name}_receipts,
    count(date_used) FILTER ({condition}) AS u_{name}_redeemed,
    {safe_divide(f"u_{name}_redeemed", f"u_{name}_receipts")} AS u_{name}_rate"""


USER_DISCOUNT_PROFILE_TABLE = aggregate_by_label_key(
    "user_id",
    _RECEIPTS,
    f"""
    {summary_stats("u_redeemed_{}_discount", "discount_rate", "redeemed", "mean")},
    {summary_stats("u_redeemed_{}_discount", "discount_rate", "redeemed AND discount_rate <> -1", "max min median")},
    {_redemption_aggregates("light", "discount_rate >= 0.9")},
    {_redemption_aggregates("medium", "discount_rate >= 0.8 AND discount_rate < 0.9")}""",
)

USER_DISTANCE_PROFILE_TABLE = aggregate_by_label_key(
    "user_id",
    _REDEEMED,
    f"""
    {summary_stats("u_redeemed_{}_distance", "distance", "true", "mean")},
    {summary_stats("u_redeemed_{}_distance", "distance", "distance <> -1", "max min")},
    count(one) FILTER (distance BETWEEN 0 AND 5) AS u_near_redeemed,
    count(one) FILTER (distance BETWEEN 6 AND 10) AS u_far_redeemed""",
)

USER_THRESHOLD_PROFILE_TABLE = aggregate_by_label_key(
    "user_id",
    _RECEIPTS,
    f"""
    {_redemption_aggregates("threshold", "is_threshold = 1")},
    {safe_divide("u_threshold_receipts", "count(one)")} AS u_threshold_receipt_share,
    {safe_divide("u_threshold_redeemed", "count(date_used)")} AS u_threshold_redeemed_share,
    {_redemption_aggregates("big", "min_spend >= 200")},
    {safe_divide("u_big_redeemed", "count(date_used)")} AS u_big_redeemed_share""",
)

_TIMELY_MERCHANTS = "count(DISTINCT merchant_id) FILTER (timely)"

USER_REDEMPTION_BREADTH_TABLE = aggregate_by_label_key(
    "user_id",
    _RECEIPTS,
    f"""
    count(DISTINCT merchant_id) FILTER (redeemed) AS u_redeemed_merchants,
    count(DISTINCT coupon_id) FILTER (redeemed) AS u_redeemed_coupons,
    {safe_divide("u_redeemed_merchants", "count(DISTINCT merchant_id)")} AS u_redeemed_merchant_share,
    {safe_divide("u_redeemed_coupons", "count(DISTINCT coupon_id)")} AS u_redeemed_coupon_share,
    {safe_divide("count(date_used)", "count(DISTINCT merchant_id)")} AS u_redeemed_per_merchant,
    {safe_divide("count(date_used)", "count(one) - count(date_used)")} AS u_redeem_odds,
    {safe_divide(_TIMELY_MERCHANTS, "count(date_used)")} AS u_timely_merchants_per_redeemed,
    {safe_divide(_TIMELY_MERCHANTS, "count(DISTINCT merchant_id) FILTER (redeemed AND NOT timely)")}
        AS u_timely_merchant_odds,
    coalesce(avg(gap) FILTER (redeemed AND gap >= 0) / 30, 0) AS u_scaled_gap""",
)

USER_CALENDAR_PROFILE_TABLE = aggregate_by_label_key(
    "user_id",
    _RECEIPTS,
    ", ".join(
        f"{_redemption_aggregates(name, condition)}, {safe_divide(f'u_{name}_redeemed', 'count(date_used)')} AS u_{name}_share"
        for name, condition in CALENDAR_CONDITIONS.items()
    ),
)

USER_PURCHASE_MIX_TABLE = aggregate_by_label_key(
    "user_id",
    "history WHERE date_used IS NOT NULL",
    f"""
    count(one) AS u_purchases,
    count(one) FILTER (receipt) AS u_coupon_purchases,
    count(one) FILTER (coupon_id <> -1 OR date_received IS NULL) AS u_coupon_or_undated_purchases,
    {safe_divide("u_coupon_purchases", "u_purchases")} AS u_coupon_purchase_share,
    {safe_divide("u_coupon_or_undated_purchases", "u_purchases")} AS u_coupon_or_undated_share""",
)

USER_MERCHANT_REDEMPTION_PROFILE_TABLE = aggregate_by_label_key(
    "user_id, merchant_id",
    _REDEEMED,
    f"""
    {summary_stats("um_{}_distance", "distance", "true", "mean")},
    {summary_stats("um_{}_discount", "discount_rate", "discount_rate <> -1", "mean max min")},
    count(one) FILTER (distance BETWEEN 0 AND 5) AS um_near,
    count(one) FILTER (discount_rate BETWEEN 0.9 AND 1) AS um_light,
    count(one) FILTER (discount_rate BETWEEN 0.8 AND 0.9) AS um_medium,
    count(one) FILTER (timely) AS um_timely,
    {safe_divide("um_near", "count(one)")} AS um_near_share,
    {safe_divide("um_light", "count(one)")} AS um_light_share,
    {safe_divide("um_medium", "count(one)")} AS um_medium_share,
    {safe_divide("um_timely", "count(one)")} AS um_timely_share""",
)

MERCHANT_DISCOUNT_PROFILE_TABLE = aggregate_by_label_key(
    "merchant_id",
    _REDEEMED,
    f"""
    {summary_stats("m_redeemed_{}_discount", "discount_rate", "discount_rate >= 0", "mean max min")},
    {summary_stats("m_timely_{}_discount", "discount_rate", "timely AND discount_rate >= 0", "mean max min")},
    count(one) FILTER (discount_rate BETWEEN 0.8 AND 0.9) AS m_medium,
    count(one) FILTER (discount_rate BETWEEN 0.9 AND 1) AS m_light,
    {safe_divide("m_medium", "count(one)")} AS m_medium_share,
    {safe_divide("m_light", "count(one)")} AS m_light_share""",
)

MERCHANT_DISTANCE_PROFILE_TABLE = aggregate_by_label_key(
    "merchant_id",
    f"{_REDEEMED} AND distance <> -1",
    f"""
    {summary_stats("m_redeemed_{}_distance", "distance", "true", "mean max min")},
    count(one) FILTER (distance <= 5) AS m_near_redeemed,
    {summary_stats("m_timely_{}_distance", "distance", "timely", "mean max min")}""",
)

MERCHANT_REDEMPTION_BREADTH_TABLE = aggregate_by_label_key(
    "merchant_id",
    "history",
    f"""
    {safe_divide("count(DISTINCT user_id) FILTER (redeemed)", "count(DISTINCT user_id) FILTER (receipt)")}
        AS m_redeemer_share,
    count(DISTINCT coupon_id) FILTER (receipt) AS m_received_coupons,
    count(DISTINCT coupon_id) FILTER (redeemed) AS m_redeemed_coupons,
    {safe_divide("m_redeemed_coupons", "m_received_coupons")} AS m_redeemed_coupon_share,
    {safe_divide("count(one) FILTER (redeemed)", "m_received_coupons")} AS m_redeemed_per_received_coupon,
    count(one) FILTER (timely) AS m_timely,
    {safe_divide("m_timely", "count(one) FILTER (redeemed)")} AS m_timely_share,
    count(DISTINCT nullif(coupon_id, -1)) FILTER (is_threshold = 1) AS m_threshold_coupons""",
)

MERCHANT_CALENDAR_PROFILE_TABLE = aggregate_by_label_key(
    "merchant_id",
    _REDEEMED,
    ", ".join(
        [
            f"count(one) FILTER ({condition}) AS m_{name}_redeemed"
            for name, condition in CALENDAR_CONDITIONS.items()
        ]
        + [
            f"{safe_divide(f'm_{name}_redeemed', 'count(one)')} AS m_{name}_share"
            for name in CALENDAR_CONDITIONS
        ]
    ),
)

_PLAIN_PURCHASES = "history WHERE NOT receipt"

PLAIN_PURCHASE_TABLE = f"""
SELECT *
FROM (SELECT DISTINCT user_id, merchant_id, coupon_id FROM label_rows)
JOIN ({aggregate_by_label_key("merchant_id", "history", "count(date_used) AS m_purchases")}) USING (merchant_id)
JOIN ({aggregate_by_label_key("user_id, merchant_id", _PLAIN_PURCHASES, "count(date_used) AS um_plain_purchases")})
    USING (user_id, merchant_id)
JOIN ({aggregate_by_label_key("user_id, coupon_id", _PLAIN_PURCHASES, "count(date_used) AS uc_plain_purchases")})
    USING (user_id, coupon_id)"""

USER_HISTORY_FEATURES = with_split_views(USER_HISTORY_TABLE)
MERCHANT_HISTORY_FEATURES = with_split_views(MERCHANT_HISTORY_TABLE)
COUPON_HISTORY_FEATURES = with_split_views(COUPON_HISTORY_TABLE)
USER_MERCHANT_HISTORY_FEATURES = with_split_views(USER_MERCHANT_HISTORY_TABLE)
USER_COUPON_HISTORY_FEATURES = with_split_views(USER_COUPON_HISTORY_TABLE)
MERCHANT_COUPON_HISTORY_FEATURES = with_split_views(MERCHANT_COUPON_HISTORY_TABLE)
USER_DISCOUNT_HISTORY_FEATURES = with_split_views(USER_DISCOUNT_HISTORY_TABLE)
WEB_USER_FEATURES = with_split_views(WEB_USER_TABLE)
USER_MERCHANT_AFFINITY = with_split_views(USER_MERCHANT_AFFINITY_TABLE)
USER_DISCOUNT_PROFILE = with_split_views(USER_DISCOUNT_PROFILE_TABLE)
USER_DISTANCE_PROFILE = with_split_views(USER_DISTANCE_PROFILE_TABLE)
USER_THRESHOLD_PROFILE = with_split_views(USER_THRESHOLD_PROFILE_TABLE)
USER_REDEMPTION_BREADTH = with_split_views(USER_REDEMPTION_BREADTH_TABLE)
USER_CALENDAR_PROFILE = with_split_views(USER_CALENDAR_PROFILE_TABLE)
USER_PURCHASE_MIX = with_split_views(USER_PURCHASE_MIX_TABLE, LONG_SLICES["second"])
USER_MERCHANT_REDEMPTION_PROFILE = with_split_views(
    USER_MERCHANT_REDEMPTION_PROFILE_TABLE
)
MERCHANT_DISCOUNT_PROFILE = with_split_views(MERCHANT_DISCOUNT_PROFILE_TABLE)
MERCHANT_DISTANCE_PROFILE = with_split_views(MERCHANT_DISTANCE_PROFILE_TABLE)
MERCHANT_REDEMPTION_BREADTH = with_split_views(MERCHANT_REDEMPTION_BREADTH_TABLE)
MERCHANT_CALENDAR_PROFILE = with_split_views(MERCHANT_CALENDAR_PROFILE_TABLE)
PLAIN_PURCHASE_COUNTS = with_split_views(PLAIN_PURCHASE_TABLE, LONG_SLICES["second"])
USER_DAILY_ACTIVITY = with_split_views(f"""
    SELECT user_id, date_received, count(*) AS day_receipts, count(*) FILTER (redeemed) AS day_redeemed
    FROM {_RECEIPTS} GROUP BY ALL""")
