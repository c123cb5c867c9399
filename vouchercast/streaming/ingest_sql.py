"""DuckDB SQL for the expected output of the streaming ingestion jobs after all input is processed."""

from vouchercast.plans.feeds_sql import DELIVERED_RECEIPTS, VALIDATED_LINES
from vouchercast.plans.inputs_sql import ALL_RECEIPTS

LABELLED_RECEIPTS = f"""
SELECT DISTINCT user_id, merchant_id, coupon_id, distance, discount_rate, min_spend, date_received, date_used, label
FROM ({ALL_RECEIPTS})"""

FILE_STATS = f"""
SELECT feed, file_name, count(*) AS line_count,
    count(*) FILTER (good IS NULL) AS skipped,
    count(*) FILTER (good) AS accepted,
    count(*) FILTER (NOT good) AS rejected,
    min(date_received) FILTER (good) AS first_received,
    max(date_received) FILTER (good) AS last_received
FROM feed_lines LEFT JOIN (SELECT line_id, reason IS NULL AS good, date_received FROM ({VALIDATED_LINES})) USING (line_id)
GROUP BY ALL"""

REDEMPTION_PAIRS = f"""
WITH receipts AS MATERIALIZED ({DELIVERED_RECEIPTS})
SELECT announced.line_id AS open_line_id, used.line_id AS used_line_id, user_id, merchant_id, coupon_id, date_received,
    used.date_used, (used.date_used - date_received)::INTEGER AS gap,
    used.delivered_at < announced.delivered_at AS out_of_order
FROM receipts AS announced JOIN receipts AS used USING (user_id, merchant_id, coupon_id, date_received)
WHERE announced.date_used IS NULL AND used.date_used - date_received <= 15"""
