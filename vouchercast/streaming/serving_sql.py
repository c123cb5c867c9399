"""DuckDB SQL for the expected enriched receipts after all input is processed."""

from vouchercast.plans.inputs_sql import (
    SCORING_ROWS,
    SCORING_SLICES,
    with_split_views,
    safe_divide,
)


def _build_history_join(prefix: str, join_keys: str) -> str:
    return f"""
    LEFT JOIN (
        SELECT {join_keys}, count(*) AS {prefix}_all, count(date_used) AS {prefix}_used
        FROM history WHERE receipt GROUP BY ALL
    ) USING ({join_keys})"""


ENRICHED_RECEIPTS = with_split_views(
    f"""
    SELECT user_id, merchant_id, coupon_id, date_received,
        coalesce(u_all, 0) AS u_receipts, {safe_divide("u_used", "u_all")} AS u_redeem_rate,
        coalesce(m_all, 0) AS m_receipts, {safe_divide("m_used", "m_all")} AS m_redeem_rate,
        coalesce(um_all, 0) AS um_receipts, {safe_divide("um_used", "um_all")} AS um_redeem_rate,
        {safe_divide("um_used", "u_used")} AS x_user_redeemed_share
    FROM ({SCORING_ROWS})
    {_build_history_join("u", "user_id")} {_build_history_join("m", "merchant_id")} {_build_history_join("um", "user_id, merchant_id")}""",
    SCORING_SLICES,
)
