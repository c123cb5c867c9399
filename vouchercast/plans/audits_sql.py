"""DuckDB SQL for the data quality audits of the logs and splits."""

from vouchercast.plans.inputs_sql import (
    ALL_RECEIPTS,
    SCORING_ROWS,
    STANDARD_SLICES,
    STORE_ROWS,
    WEB_ROWS,
    day,
    zero_if_flash_deal,
    with_split_views,
    rate,
    safe_divide,
    union,
    whole_number,
)


def _is_unparseable(column: str, parsed_expr: str) -> str:
    return f"(trim({column}, ' ') NOT IN ('', 'null') AND ({parsed_expr}) IS NULL)"


def _quality_query(
    log: str,
    typed_rows: str,
    discount_expr: str,
    invalid_distance: str,
    date_columns: list[str],
) -> str:
    def count_raw_rows(predicate: str) -> str:
        return f"(SELECT count(*) FROM {log} WHERE {predicate})"

    return f"""
    SELECT '{log}' AS log_name, count(*) AS row_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {log})) AS repeated_rows,
        {count_raw_rows(_is_unparseable("discount_rate", discount_expr))} AS bad_discounts,
        {count_raw_rows(invalid_distance)} AS bad_distances,
        {count_raw_rows(" OR ".join(_is_unparseable(column, day(column)) for column in date_columns))} AS bad_dates,
        count(*) FILTER (coupon_id <> -1 AND date_received IS NULL) AS coupon_without_day,
        count(*) FILTER (coupon_id = -1 AND date_received IS NOT NULL) AS day_without_coupon,
        count(*) FILTER (coupon_id <> -1 AND discount_rate = -1) AS coupon_without_discount,
        count(*) FILTER (date_used < date_received) AS used_before_received
    FROM ({typed_rows})"""


_INVALID_DISTANCE = _is_unparseable("distance", whole_number("distance"))
_RATE = rate("discount_rate")
_DATE_COLUMNS = ["date_received", "date_used"]

LOG_QUALITY_REPORT = union(
    [
        _quality_query(
            "offline_log", STORE_ROWS, _RATE, _INVALID_DISTANCE, _DATE_COLUMNS
        ),
        _quality_query(
            "offline_test", SCORING_ROWS, _RATE, _INVALID_DISTANCE, ["date_received"]
        ),
        _quality_query(
            "online_log",
            WEB_ROWS,
            zero_if_flash_deal("discount_rate", _RATE),
            "false",
            _DATE_COLUMNS,
        ),
    ]
)

DUPLICATE_RECEIPT_AUDIT = f"""
SELECT user_id, coupon_id, date_received, count(*) AS copies,
    count(DISTINCT (merchant_id, distance, discount_rate, min_spend, date_used)) AS variants,
    count(DISTINCT merchant_id) AS merchants, sum(label)::BIGINT AS positives, min(label) < max(label) AS conflicting
FROM ({ALL_RECEIPTS})
GROUP BY ALL
HAVING count(*) > 1"""

REDEMPTION_GAP_DISTRIBUTION = f"""
WITH receipts AS MATERIALIZED ({ALL_RECEIPTS}),
kinds AS (SELECT is_threshold, count(*) AS received, count(date_used) AS redeemed FROM receipts GROUP BY ALL),
gaps AS (SELECT is_threshold, gap, count(*) AS redemptions FROM receipts WHERE date_used IS NOT NULL GROUP BY ALL)
SELECT gaps.*, (sum(redemptions) OVER (PARTITION BY is_threshold ORDER BY gap))::BIGINT AS redeemed_by_then,
    redeemed_by_then / redeemed AS share_of_redemptions, redeemed_by_then / received AS share_of_receipts
FROM gaps JOIN kinds USING (is_threshold)"""

_COUPON_HISTORY = "history WHERE coupon_id <> -1"

# Grain -> (join keys, source rows). A label row is covered if it matches a source row.
_COVERAGE_SOURCES = {
    "user": ("user_id", _COUPON_HISTORY),
    "merchant": ("merchant_id", _COUPON_HISTORY),
    "coupon": ("coupon_id", _COUPON_HISTORY),
    "user_merchant": ("user_id, merchant_id", _COUPON_HISTORY),
    "user_coupon": ("user_id, coupon_id", _COUPON_HISTORY),
    "merchant_coupon": ("merchant_id, coupon_id", _COUPON_HISTORY),
    "user_discount": (
        "user_id, discount_rate",
        f"{_COUPON_HISTORY} AND discount_rate <> -1",
    ),
    "online": ("user_id", "online_log"),
}

_COVERAGE_COUNTS = union(
    f"""SELECT '{grain}' AS grain, (SELECT count(*) FROM label_rows) AS label_rows, count(*) AS covered_rows
    FROM label_rows SEMI JOIN (SELECT * FROM {source_rows}) USING ({join_keys})"""
    for grain, (join_keys, source_rows) in _COVERAGE_SOURCES.items()
)

HISTORY_COVERAGE = union(
    f"""SELECT '{name}' AS split_name, *, {safe_divide("covered_rows", "label_rows")} AS coverage
    FROM ({with_split_views(_COVERAGE_COUNTS, slices)})"""
    for name, slices in STANDARD_SLICES.items()
)


def _leakage_query(split_name: str, label_start: str) -> str:
    start = f"DATE '{label_start}'"
    return with_split_views(
        f"""
        WITH late_uses AS (SELECT user_id FROM history WHERE redeemed AND date_used >= {start}),
        late_actions AS (SELECT user_id FROM ({WEB_ROWS}) WHERE date_received >= {start} OR date_used >= {start})
        SELECT '{split_name}' AS split_name, {start} AS label_start,
            (SELECT count(*) FROM history WHERE redeemed) AS history_redeemed,
            (SELECT count(*) FROM late_uses) AS future_redeemed,
            (SELECT count(*) FROM late_actions) AS future_online_rows,
            count(*) AS label_rows,
            count(*) FILTER (user_id IN (FROM late_uses)) AS offline_affected,
            count(*) FILTER (user_id IN (FROM late_actions)) AS online_affected
        FROM label_rows""",
        STANDARD_SLICES[split_name],
    )


OUTCOME_LEAK_AUDIT = union(
    [
        _leakage_query("train", "2016-05-16"),
        _leakage_query("validation", "2016-03-31"),
        _leakage_query("test", "2016-07-01"),
    ]
)
