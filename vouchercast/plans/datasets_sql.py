"""DuckDB SQL for the wide datasets and their summary reports."""

from vouchercast.plans import history_features_sql as history
from vouchercast.plans import window_features_sql as window
from vouchercast.plans.inputs_sql import (
    LONG_SLICES,
    CALENDAR_CONDITIONS,
    STANDARD_SLICES,
    TRAIN_SLICES,
    day,
    with_split_views,
    union,
)

_USER_KEY = "user_id"
_MERCHANT_KEY = "merchant_id"
_USER_MERCHANT_KEYS = "user_id, merchant_id"
_USER_MERCHANT_COUPON_KEYS = "user_id, merchant_id, coupon_id"
_USER_MERCHANT_COUPON_DATE_KEYS = f"{_USER_MERCHANT_COUPON_KEYS}, date_received"


def _affinity_query(columns: str) -> str:
    return f"SELECT {_USER_MERCHANT_KEYS}, {columns} FROM ({history.USER_MERCHANT_AFFINITY_TABLE})"


# (feature table, join keys) pairs.
_STANDARD_TABLES = [
    (history.USER_HISTORY_TABLE, _USER_KEY),
    (window.RECEIPT_MIX_TABLE, _USER_MERCHANT_COUPON_KEYS),
    (window.FIRST_LAST_FLAGS_TABLE, _USER_MERCHANT_COUPON_DATE_KEYS),
    (window.OFFER_POPULARITY_TABLE, "user_id, coupon_id, discount_rate"),
    (history.MERCHANT_HISTORY_TABLE, _MERCHANT_KEY),
    (history.COUPON_HISTORY_TABLE, "coupon_id"),
    (history.USER_MERCHANT_HISTORY_TABLE, _USER_MERCHANT_KEYS),
    (history.WEB_USER_TABLE, _USER_KEY),
    (history.USER_COUPON_HISTORY_TABLE, "user_id, coupon_id"),
    (history.USER_DISCOUNT_HISTORY_TABLE, "user_id, discount_rate"),
    (history.MERCHANT_COUPON_HISTORY_TABLE, "merchant_id, coupon_id"),
    (
        _affinity_query(
            "x_user_unredeemed_share, x_user_redeemed_share, x_merchant_redeemed_share"
        ),
        _USER_MERCHANT_KEYS,
    ),
]
_CALENDAR = f"""
    SELECT DISTINCT date_received, week_5 AS is_saturday,
        {", ".join(f"({predicate})::INTEGER AS is_{name}" for name, predicate in CALENDAR_CONDITIONS.items())}
    FROM label_rows"""
_OPTIONAL_TABLES = [
    (_CALENDAR, "date_received"),
    (
        _affinity_query("x_merchant_unredeemed_share, x_any_unredeemed"),
        _USER_MERCHANT_KEYS,
    ),
    (f"SELECT * EXCLUDE (wu_receipts) FROM ({window.USER_PROFILE_TABLE})", _USER_KEY),
    (window.USER_MERCHANT_PROFILE_TABLE, _USER_MERCHANT_KEYS),
    (window.SAME_DAY_COUNTS_TABLE, _USER_MERCHANT_COUPON_DATE_KEYS),
    (window.MERCHANT_PROFILE_TABLE, _MERCHANT_KEY),
    (window.COUPON_DISTANCE_TABLE, "coupon_id"),
    (history.USER_DISCOUNT_PROFILE_TABLE, _USER_KEY),
    (history.USER_DISTANCE_PROFILE_TABLE, _USER_KEY),
    (history.USER_THRESHOLD_PROFILE_TABLE, _USER_KEY),
    (history.USER_REDEMPTION_BREADTH_TABLE, _USER_KEY),
    (history.USER_CALENDAR_PROFILE_TABLE, _USER_KEY),
    (history.USER_PURCHASE_MIX_TABLE, _USER_KEY),
    (history.USER_MERCHANT_REDEMPTION_PROFILE_TABLE, _USER_MERCHANT_KEYS),
    (history.MERCHANT_DISCOUNT_PROFILE_TABLE, _MERCHANT_KEY),
    (history.MERCHANT_DISTANCE_PROFILE_TABLE, _MERCHANT_KEY),
    (history.MERCHANT_REDEMPTION_BREADTH_TABLE, _MERCHANT_KEY),
    (history.MERCHANT_CALENDAR_PROFILE_TABLE, _MERCHANT_KEY),
    (history.PLAIN_PURCHASE_TABLE, _USER_MERCHANT_COUPON_KEYS),
]


def _dataset(
    split_name: str, slices: dict[str, str], feature_tables: list[tuple[str, str]]
) -> str:
    ctes = ", ".join(
        f"table_{i} AS MATERIALIZED ({query})"
        for i, (query, _) in enumerate(feature_tables)
    )
    joins = " ".join(
        f"LEFT JOIN table_{i} USING ({join_keys})"
        for i, (_, join_keys) in enumerate(feature_tables)
    )
    label_expr = "NULL::INTEGER" if split_name == "test" else "label"
    return with_split_views(
        f"""
        WITH {ctes}
        SELECT DISTINCT '{split_name}' AS split_name, * EXCLUDE (merchant_id, date_used, gap)
            REPLACE (strftime(date_received, '%Y%m%d')::INTEGER AS date_received, {label_expr} AS label)
        FROM (SELECT * FROM label_rows {joins})""",
        slices,
    )


# Full datasets, with all feature columns and the split name.
STANDARD_ROWS = {
    name: _dataset(name, slices, _STANDARD_TABLES)
    for name, slices in STANDARD_SLICES.items()
}
ALL_STANDARD_ROWS = union(STANDARD_ROWS.values())
LONG_HISTORY_ROWS = union(
    _dataset(name, slices, _STANDARD_TABLES) for name, slices in LONG_SLICES.items()
)
EXTENDED_ROWS = _dataset(
    "second", LONG_SLICES["second"], _STANDARD_TABLES + _OPTIONAL_TABLES
)

_FEATURE_COLUMNS = (
    "COLUMNS(* EXCLUDE (split_name, user_id, coupon_id, date_received, label))"
)
_FEATURE_SUM = f"list_sum(list_value(UNPACK({_FEATURE_COLUMNS}::DOUBLE))) AS input_sum"
_SUMMARY_COLUMNS = """
    user_id, coupon_id, distance, date_received, discount_rate, min_spend, u_receipts, wu_receipts, first_of_user,
    wd_receipts, m_redeem_rate, c_positive_rate, um_redeemed, o_actions, uc_receipts, ud_receipts, mc_positive,
    x_user_redeemed_share"""

TRAIN_DATASET = (
    f"SELECT {_SUMMARY_COLUMNS}, label, {_FEATURE_SUM} FROM ({STANDARD_ROWS['train']})"
)
SCORING_DATASET = (
    f"SELECT {_SUMMARY_COLUMNS}, {_FEATURE_SUM} FROM ({STANDARD_ROWS['test']})"
)
STACKED_TRAINING_SET = f"""
SELECT {_SUMMARY_COLUMNS}, label, {_FEATURE_SUM} FROM ({union([STANDARD_ROWS["train"], STANDARD_ROWS["validation"]])})"""

LONG_HISTORY_DATASETS = f"""
SELECT split_name, user_id, coupon_id, distance, date_received, discount_rate, min_spend, u_receipts, wu_receipts,
    first_of_user, wd_receipts, m_coupons, c_mean_gap, um_redeemed, o_actions, uc_receipts, ud_negative, mc_positive,
    x_user_redeemed_share, label, {_FEATURE_SUM}
FROM ({LONG_HISTORY_ROWS})"""

EXTENDED_TRAIN_DATASET = f"""
SELECT user_id, coupon_id, date_received, is_late, x_merchant_unredeemed_share, wu_mean_discount, wum_close,
    wuc_day_receipts, wm_median_discount, wc_median_distance, u_redeemed_median_discount, u_threshold_rate,
    u_scaled_gap, u_sunday_rate, u_coupon_purchase_share, um_timely_share, m_redeemed_mean_discount,
    m_redeemer_share, um_plain_purchases, label, {_FEATURE_SUM}
FROM ({EXTENDED_ROWS})"""

_POINT_IN_TIME_HISTORY = f"""
SELECT * REPLACE (NULL::DATE AS date_used, 0 AS gap, 0 AS label)
FROM ({TRAIN_SLICES["history"]}) WHERE date_used >= DATE '2016-05-16'
UNION ALL
SELECT * FROM ({TRAIN_SLICES["history"]}) WHERE coalesce(date_used < DATE '2016-05-16', true)"""

POINT_IN_TIME_TRAIN_DATASET = f"""
WITH online_log AS (
    SELECT * FROM main.online_log
    WHERE coalesce({day("date_received")} < DATE '2016-05-16', true)
        AND coalesce({day("date_used")} < DATE '2016-05-16', true)
)
SELECT user_id, coupon_id, distance, date_received, discount_rate, min_spend, u_receipts, u_redeemed, u_mean_gap,
    wu_receipts, m_redeem_rate, c_mean_gap, um_redeemed, o_actions, o_receives, o_unused, uc_unredeemed,
    x_user_redeemed_share, label, {_FEATURE_SUM}
FROM ({_dataset("train", TRAIN_SLICES | {"history": _POINT_IN_TIME_HISTORY}, _STANDARD_TABLES)})"""

# Row 0 is a placeholder that preserves the column names through the UNPIVOT when the input is empty.
INPUT_CORRELATIONS = f"""
WITH amounts AS MATERIALIZED (
    UNPIVOT (
        SELECT row_no, coalesce(COLUMNS(* EXCLUDE (row_no, split_name, user_id, coupon_id, date_received)), 0)::DOUBLE
        FROM (
            SELECT row_number() OVER () AS row_no, * FROM ({ALL_STANDARD_ROWS}) WHERE split_name <> 'test'
            UNION ALL BY NAME SELECT 0 AS row_no
        )
    )
    ON COLUMNS(* EXCLUDE (row_no)) INTO NAME name VALUE amount
)
SELECT a.name AS first_name, b.name AS second_name, count(*) - 1 AS row_count,
    nullif(corr(a.amount, b.amount) FILTER (row_no > 0), 'NaN') AS correlation
FROM amounts AS a JOIN amounts AS b USING (row_no)
WHERE a.name < b.name
GROUP BY ALL"""

# A placeholder row with a NULL split preserves the feature names when all datasets are empty.
_FEATURE_VALUES = f"""
UNPIVOT (
    SELECT split_name, coalesce({_FEATURE_COLUMNS}, 0)::DOUBLE
    FROM ({ALL_STANDARD_ROWS} UNION ALL BY NAME SELECT NULL AS split_name)
)
ON COLUMNS(* EXCLUDE (split_name)) INTO NAME feature_name VALUE amount"""

DATASET_INPUT_PROFILE = f"""
SELECT split_name, feature_name, count(*) AS row_count, count(*) FILTER (amount = 0) AS zero_rows,
    min(amount) AS min_value, max(amount) AS max_value, avg(amount) AS mean_value
FROM ({_FEATURE_VALUES})
WHERE split_name IS NOT NULL
GROUP BY ALL"""

IMPORTANCE_PRUNED_DATASETS = f"""
SELECT feature_name, importance,
    count(*) FILTER (split_name <> 'test') AS train_rows,
    count(*) FILTER (split_name = 'test') AS test_rows,
    coalesce(sum(amount) FILTER (split_name <> 'test'), 0) AS train_sum,
    coalesce(sum(amount) FILTER (split_name = 'test'), 0) AS test_sum
FROM ({_FEATURE_VALUES}) LEFT JOIN importance_list USING (feature_name)
WHERE importance IS NULL OR importance > 10
GROUP BY ALL"""
