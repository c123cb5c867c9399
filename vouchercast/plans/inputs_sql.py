"""Shared DuckDB SQL for parsing the logs and selecting the slices of a split."""


def whole_number(column: str, digits: int = 9, sql_type: str = "INTEGER") -> str:
    """Return SQL that parses one to ``digits`` ASCII digits as an integer, or NULL if invalid."""
    trimmed = f"trim({column}, ' ')"
    return f"CASE WHEN regexp_full_match({trimmed}, '[0-9]{{1,{digits}}}') THEN TRY_CAST({trimmed} AS {sql_type}) END"


def identifier(column: str) -> str:
    """Return SQL that parses an ID as a BIGINT, or NULL if invalid."""
    return whole_number(column, 18, "BIGINT")


def day(column: str) -> str:
    """Return SQL that parses a yyyymmdd date, or NULL if invalid."""
    trimmed = f"trim({column}, ' ')"
    return f"""CASE WHEN regexp_full_match({trimmed}, '[0-9]{{8}}') AND {trimmed} >= '0001'
        THEN try_strptime({trimmed}, '%Y%m%d')::DATE END"""


def _offer_part(column: str, group_index: int) -> str:
    return f"TRY_CAST(regexp_extract(trim({column}, ' '), '^([0-9]{{1,9}}):([0-9]{{1,9}})$', {group_index}) AS INTEGER)"


def min_spend(column: str) -> str:
    """Return SQL for the minimum spend of a threshold offer, or NULL if there is none."""
    return f"nullif({_offer_part(column, 1)}, 0)"


def rate(column: str) -> str:
    """Return SQL for the fraction of the price paid after the discount, or NULL if invalid."""
    trimmed = f"trim({column}, ' ')"
    return f"""CASE WHEN regexp_full_match({trimmed}, '[0-9]{{1,9}}([.][0-9]+)?') THEN TRY_CAST({trimmed} AS DOUBLE)
        ELSE ({min_spend(column)} - {_offer_part(column, 2)})::DOUBLE / {min_spend(column)} END"""


def zero_if_flash_deal(column: str, value: str) -> str:
    """Return SQL that evaluates to 0 for a flash deal and to ``value`` otherwise."""
    return f"CASE WHEN trim({column}, ' ') = 'fixed' THEN 0 ELSE {value} END"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 if the denominator is zero or either operand is NULL."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def _typed_store_query(table: str, date_used_expr: str) -> str:
    weekday_flags = ", ".join(
        f"coalesce(weekday = {n}, false)::INTEGER AS week_{n}" for n in range(7)
    )
    return f"""
    SELECT *, (isodow(date_received) - 1)::INTEGER AS weekday, {weekday_flags},
        coalesce(date_used - date_received, 0)::INTEGER AS gap,
        coalesce(date_used - date_received <= 15, false)::INTEGER AS label
    FROM (
        SELECT user_id, merchant_id, coalesce(raw.coupon_id, -1) AS coupon_id,
            coalesce({whole_number("raw.distance")}, -1) AS distance,
            coalesce({rate("raw.discount_rate")}, -1) AS discount_rate,
            ({min_spend("raw.discount_rate")} IS NOT NULL)::INTEGER AS is_threshold,
            coalesce({min_spend("raw.discount_rate")}, -1) AS min_spend,
            {day("raw.date_received")} AS date_received,
            {date_used_expr} AS date_used
        FROM {table} AS raw
    )"""


STORE_ROWS = _typed_store_query("offline_log", day("raw.date_used"))
SCORING_ROWS = _typed_store_query("offline_test", "NULL::DATE")
ALL_RECEIPTS = (
    f"SELECT * FROM ({STORE_ROWS}) WHERE coupon_id <> -1 AND date_received IS NOT NULL"
)

WEB_ROWS = f"""
SELECT *, coalesce(date_used - date_received <= 15, false)::INTEGER AS label
FROM (
    SELECT user_id, merchant_id, coalesce({whole_number("raw.action_code")}, -1) AS action_code,
        coalesce({zero_if_flash_deal("raw.coupon_id", identifier("raw.coupon_id"))}, -1) AS coupon_id,
        coalesce(trim(raw.coupon_id, ' ') = 'fixed', false)::INTEGER AS is_fixed,
        coalesce({zero_if_flash_deal("raw.discount_rate", rate("raw.discount_rate"))}, -1) AS discount_rate,
        ({min_spend("raw.discount_rate")} IS NOT NULL)::INTEGER AS is_threshold,
        coalesce({min_spend("raw.discount_rate")}, -1) AS min_spend,
        {day("raw.date_received")} AS date_received,
        {day("raw.date_used")} AS date_used
    FROM online_log AS raw
)"""


def date_range_query(column: str, start: str, end: str) -> str:
    """Return a query for the ``store`` rows with ``column`` between two MM-DD dates in 2016, inclusive."""
    return f"SELECT * FROM store WHERE {column} BETWEEN DATE '2016-{start}' AND DATE '2016-{end}'"


_RECEIVED_DATE = "date_received"
_LAST_EVENT_DATE = "coalesce(date_used, date_received)"

# Slice queries for each split.
TRAIN_SLICES = {
    "history": date_range_query(_RECEIVED_DATE, "03-02", "04-30"),
    "label": date_range_query(_RECEIVED_DATE, "05-16", "06-15"),
}
VALIDATION_SLICES = {
    "history": date_range_query(_RECEIVED_DATE, "01-16", "03-15"),
    "label": date_range_query(_RECEIVED_DATE, "03-31", "04-30"),
}
SCORING_SLICES = {
    "history": date_range_query(_RECEIVED_DATE, "04-17", "06-15"),
    "label": SCORING_ROWS,
}
STANDARD_SLICES = {
    "train": TRAIN_SLICES,
    "validation": VALIDATION_SLICES,
    "test": SCORING_SLICES,
}
LONG_SLICES = {
    "first": {
        "history": date_range_query(_LAST_EVENT_DATE, "01-01", "04-13"),
        "label": date_range_query(_RECEIVED_DATE, "04-14", "05-13"),
    },
    "second": {
        "history": date_range_query(_LAST_EVENT_DATE, "02-01", "05-14"),
        "label": date_range_query(_RECEIVED_DATE, "05-15", "06-13"),
    },
    "test": {
        "history": date_range_query(_LAST_EVENT_DATE, "03-15", "06-30"),
        "label": SCORING_ROWS,
    },
}


def with_split_views(query: str, slices: dict[str, str] = TRAIN_SLICES) -> str:
    """Wrap ``query`` with the ``history``, ``label_rows`` and ``window_receipts`` CTEs of a split."""
    return f"""
    WITH store AS MATERIALIZED ({STORE_ROWS}),
    history AS MATERIALIZED (
        SELECT *, coupon_id <> -1 AND date_received IS NOT NULL AS receipt,
            receipt AND date_used IS NOT NULL AS redeemed,
            redeemed AND gap BETWEEN 0 AND 15 AS timely
        FROM ({slices["history"]})
    ),
    label_rows AS MATERIALIZED (SELECT * FROM ({slices["label"]}) WHERE date_received IS NOT NULL),
    window_receipts AS (SELECT * FROM label_rows WHERE coupon_id <> -1)
    SELECT * FROM ({query})"""


def aggregate_by_label_key(keys: str, from_clause: str, aggregates: str) -> str:
    """Return a query that aggregates ``from_clause`` (aliased ``r``) for each ``keys`` value in the label rows."""
    return f"""
    SELECT {keys}, {aggregates}
    FROM (SELECT DISTINCT {keys} FROM label_rows) LEFT JOIN (SELECT *, 1 AS one FROM {from_clause}) AS r USING ({keys})
    GROUP BY {keys}"""


# Filter conditions on the coupon's received date.
CALENDAR_CONDITIONS = {
    "sunday": "weekday = 6",
    "early": "day(date_received) <= 10",
    "mid": "day(date_received) BETWEEN 11 AND 20",
    "late": "day(date_received) BETWEEN 21 AND 30",
}


def summary_stats(
    alias_template: str, value: str, condition: str, functions: str
) -> str:
    """Return SQL for filtered aggregates of ``value`` (0 if empty), aliased by filling in ``alias_template``."""
    return ", ".join(
        f"coalesce({function}({value}) FILTER (WHERE {condition}), 0) AS {alias_template.format(function)}"
        for function in functions.split()
    )


def union(queries) -> str:
    """Combine ``queries`` with UNION ALL."""
    return " UNION ALL ".join(f"SELECT * FROM ({query})" for query in queries)
