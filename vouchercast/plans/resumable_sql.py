"""DuckDB SQL for the control totals of an uninterrupted dataset build."""

from vouchercast.plans.datasets_sql import ALL_STANDARD_ROWS

_CONTROL_TOTAL_COLUMNS = (
    "u_receipts",
    "m_users",
    "c_positive",
    "um_redeemed",
    "wu_receipts",
    "first_of_user",
    "o_actions",
)

DATASET_CONTROL_TOTALS = f"""
SELECT split_name, count(user_id) AS row_count, count(DISTINCT user_id) AS users,
    CASE WHEN split_name <> 'test' THEN count(*) FILTER (label = 1) END AS positives,
    {", ".join(f"coalesce(sum({name}), 0)::BIGINT AS sum_{name}" for name in _CONTROL_TOTAL_COLUMNS)}
FROM (SELECT unnest(['train', 'validation', 'test']) AS split_name) LEFT JOIN ({ALL_STANDARD_ROWS}) USING (split_name)
GROUP BY split_name"""
