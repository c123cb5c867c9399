"""DuckDB SQL for the expected output of the streaming aggregations after all input is processed."""

from vouchercast.plans.history_features_sql import WEB_AGGREGATES
from vouchercast.plans.inputs_sql import ALL_RECEIPTS, SCORING_ROWS, WEB_ROWS

WEB_USER_FEATURES = f"SELECT user_id, {WEB_AGGREGATES} FROM (SELECT *, 1 AS one FROM ({WEB_ROWS})) GROUP BY user_id"

COUPON_MONTH_POPULARITY = f"""
SELECT coupon_id, date_trunc('month', date_received)::DATE AS month_start, count(*) AS wc_receipts,
    count(DISTINCT user_id) AS wc_users, count(DISTINCT merchant_id) AS wc_merchants
FROM ({ALL_RECEIPTS})
GROUP BY ALL"""

SLIDING_MERCHANT_HISTORY = f"""
SELECT merchant_id, window_start, count(*) AS m_receipts, count(date_used) AS m_redeemed,
    count(*) - count(date_used) AS m_unredeemed, count(date_used) / count(*) AS m_redeem_rate
FROM (SELECT *, date_received - unnest(range(60))::INTEGER AS window_start FROM ({ALL_RECEIPTS}))
WHERE (window_start - DATE '2016-01-16') % 15 = 0
GROUP BY ALL"""

SLIDING_MERCHANT_REACH = f"""
SELECT merchant_id, window_start, count(DISTINCT user_id) AS m_users,
    count(DISTINCT user_id) FILTER (date_used IS NOT NULL) AS m_redeemers,
    count(DISTINCT coupon_id) AS m_received_coupons,
    count(DISTINCT coupon_id) FILTER (date_used IS NOT NULL) AS m_redeemed_coupons,
    count(DISTINCT coupon_id) FILTER (date_used - date_received BETWEEN 0 AND 15) AS m_timely_coupons,
    m_redeemers / m_users AS m_redeemer_share, m_redeemed_coupons / m_received_coupons AS m_redeemed_coupon_share
FROM (SELECT *, date_received - unnest(range(60))::INTEGER AS window_start FROM ({ALL_RECEIPTS}))
WHERE (window_start - DATE '2016-01-16') % 15 = 0 AND merchant_id IS NOT NULL
GROUP BY merchant_id, window_start"""

FIRST_LAST_RECEIPTS = f"""
SELECT user_id, merchant_id, count(*) AS receipts, first_day, last_day,
    count(*) FILTER (date_received = first_day) AS first_day_receipts,
    count(*) FILTER (date_received = last_day) AS last_day_receipts
FROM (
    SELECT *, min(date_received) OVER pair AS first_day, max(date_received) OVER pair AS last_day
    FROM ({SCORING_ROWS})
    WHERE coupon_id <> -1 AND date_received IS NOT NULL
    WINDOW pair AS (PARTITION BY user_id, merchant_id)
)
GROUP BY ALL"""
