"""DuckDB SQL for the rolling-window features, written directly from their definitions."""

from vouchercast.plans.inputs_sql import ALL_RECEIPTS, safe_divide

ROLLING_WINDOW_FEATURES = f"""
SELECT label_start, user_id, count(*) AS u_receipts, count(date_used) AS u_redeemed,
    count(DISTINCT merchant_id) AS u_merchants, count(date_used) / count(*) AS u_redeem_rate,
    coalesce(avg(gap) FILTER (date_used >= date_received), 0) AS u_mean_gap
FROM (SELECT *, date_received + unnest(range(16, 76))::INTEGER AS label_start FROM ({ALL_RECEIPTS}))
WHERE isodow(label_start) = 1
GROUP BY label_start, user_id"""


def _trailing_counts_query(prefix: str, keys: str) -> str:
    return f"""
    SELECT {keys}, today AS date_received,
        count(*) FILTER (today - date_received BETWEEN 1 AND 60) AS {prefix}_receipts,
        count(*) FILTER (today - date_received BETWEEN 1 AND 60 AND date_used < today) AS {prefix}_redeemed
    FROM (SELECT DISTINCT {keys}, date_received AS today FROM receipts) JOIN receipts USING ({keys})
    GROUP BY {keys}, today"""


TRAILING_RECEIPT_FEATURES = f"""
WITH receipts AS MATERIALIZED ({ALL_RECEIPTS})
SELECT *
FROM (SELECT DISTINCT user_id, merchant_id, date_received FROM receipts)
JOIN ({_trailing_counts_query("user", "user_id")}) USING (user_id, date_received)
JOIN ({_trailing_counts_query("merchant", "merchant_id")}) USING (merchant_id, date_received)
JOIN ({_trailing_counts_query("pair", "user_id, merchant_id")}) USING (user_id, merchant_id, date_received)"""


def merchant_counts_query(
    start_date: str, end_date: str, redemption_cutoff: str = "infinity"
) -> str:
    """Return SQL for per-merchant counts over an inclusive date range, with redemptions up to ``redemption_cutoff``."""
    redeemed_count = f"count(*) FILTER (date_used <= DATE '{redemption_cutoff}')"
    return f"""
    SELECT merchant_id, [count(*), {redeemed_count}, count(DISTINCT user_id), count(DISTINCT coupon_id)] AS counts
    FROM receipts WHERE date_received BETWEEN DATE '{start_date}' AND DATE '{end_date}' GROUP BY merchant_id"""


def merchant_changes_query(old_counts: str, new_counts: str) -> str:
    """Return SQL that diffs two ``merchant_counts_query`` results, giving the new features and the change type."""
    return f"""
WITH receipts AS MATERIALIZED ({ALL_RECEIPTS})
SELECT merchant_id,
    coalesce(later.counts[1], 0) AS m_receipts,
    coalesce(later.counts[2], 0) AS m_redeemed,
    coalesce(later.counts[3], 0) AS m_users,
    coalesce(later.counts[4], 0) AS m_coupons,
    {safe_divide("m_redeemed", "m_receipts")} AS m_redeem_rate,
    CASE WHEN earlier.counts IS NULL THEN 'insert' WHEN later.counts IS NULL THEN 'delete'
        WHEN earlier.counts = later.counts THEN 'same' ELSE 'update' END AS change_kind
FROM ({old_counts}) AS earlier
FULL JOIN ({new_counts}) AS later USING (merchant_id)"""


MERCHANT_FEATURE_CHANGES = merchant_changes_query(
    merchant_counts_query("2016-03-02", "2016-04-30"),
    merchant_counts_query("2016-04-17", "2016-06-15"),
)
