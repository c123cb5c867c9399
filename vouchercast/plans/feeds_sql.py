"""DuckDB SQL for ingesting raw CSV feed lines."""

from vouchercast.plans.inputs_sql import (
    day,
    zero_if_flash_deal,
    identifier,
    min_spend,
    rate,
    whole_number,
)

# For each feed, the parsers for the fields that follow user_id and merchant_id, in CSV order.
_RECEIPT_FIELD_PARSERS = {
    "coupon_id": identifier,
    "discount_rate": rate,
    "distance": whole_number,
    "date_received": day,
}
_FEED_PARSERS = {
    "offline": {**_RECEIPT_FIELD_PARSERS, "date_used": day},
    "test": _RECEIPT_FIELD_PARSERS,
    "online": {
        "action_code": whole_number,
        "coupon_id": lambda field: zero_if_flash_deal(field, identifier(field)),
        "discount_rate": lambda field: zero_if_flash_deal(field, rate(field)),
        "date_received": day,
        "date_used": day,
    },
}


def _validation_query(feed: str, parsers: dict) -> str:
    raw_fields = {
        name: f"fields[{position}]" for position, name in enumerate(parsers, start=3)
    }
    parsed_exprs = {name: parse(raw_fields[name]) for name, parse in parsers.items()}
    invalid_field_cases = " ".join(
        f"WHEN trim({raw_fields[name]}, ' ') NOT IN ('', 'null') AND ({expr}) IS NULL THEN '{name}'"
        for name, expr in parsed_exprs.items()
    )
    typed_columns = ", ".join(
        (
            f"{expr} AS {name}"
            if name.startswith("date")
            else f"coalesce({expr}, -1) AS {name}"
        )
        for name, expr in parsed_exprs.items()
    )
    return f"""
    SELECT *, {identifier("fields[1]")} AS user_id, {identifier("fields[2]")} AS merchant_id, {typed_columns},
        coalesce({min_spend(raw_fields["discount_rate"])}, -1) AS min_spend,
        len(fields) = {len(raw_fields) + 2} AS complete,
        CASE WHEN NOT complete THEN NULL WHEN user_id IS NULL THEN 'user_id'
            WHEN merchant_id IS NULL THEN 'merchant_id' {invalid_field_cases} END AS bad_field,
        CASE WHEN NOT complete THEN 'field_count' WHEN user_id IS NULL OR merchant_id IS NULL THEN 'bad_id'
            WHEN bad_field IS NOT NULL THEN 'bad_value' END AS reason
    FROM lines WHERE feed = '{feed}'"""


# All lines except headers and blank lines. A line is valid if its rejection reason is NULL.
VALIDATED_LINES = f"""
WITH lines AS (
    SELECT *, string_split(regexp_replace(line_text, '\\r$', ''), ',') AS fields
    FROM feed_lines WHERE line_no <> 1 AND fields <> ['']
)
{" UNION ALL BY NAME ".join(_validation_query(feed, parsers) for feed, parsers in _FEED_PARSERS.items())}
UNION ALL BY NAME SELECT *, 'unknown_feed' AS reason FROM lines WHERE feed NOT IN ('offline', 'test', 'online')"""

DELIVERED_RECEIPTS = f"""
SELECT * FROM ({VALIDATED_LINES})
WHERE reason IS NULL AND feed = 'offline' AND coupon_id <> -1 AND date_received IS NOT NULL"""

LOADED_LINES = f"""
SELECT line_id, feed, user_id, merchant_id, action_code, coupon_id, discount_rate, min_spend, distance,
    date_received, date_used
FROM ({VALIDATED_LINES}) WHERE reason IS NULL"""

QUARANTINED_LINES = f"""
SELECT line_id, feed, file_name, line_no, line_text, reason, bad_field FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL"""

CURRENT_RECEIPTS = f"""
SELECT user_id, merchant_id, coupon_id, date_received, line_id, discount_rate, min_spend, distance, date_used,
    coalesce(date_used - date_received <= 15, false)::INTEGER AS label
FROM ({DELIVERED_RECEIPTS})
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, merchant_id, coupon_id, date_received
    ORDER BY date_used IS NULL, delivered_at DESC, line_id DESC
)"""
