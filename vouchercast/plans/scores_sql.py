"""DuckDB SQL for blends and AUCs. AUC uses the rank-sum formula, with average ranks for tied scores."""

from vouchercast.plans.inputs_sql import STORE_ROWS

_KEYS = "user_id, coupon_id, date_received"

_SCORES = f"""
SELECT model_name, {_KEYS}, max(prob) AS score
FROM outside_scores WHERE prob BETWEEN 0 AND 1 AND NOT isnan(prob) GROUP BY ALL"""

_LABELS = f"""
SELECT user_id, coupon_id, strftime(date_received, '%Y%m%d')::INTEGER AS date_received, max(label) AS label
FROM ({STORE_ROWS}) GROUP BY ALL"""

_MATCHED = f"SELECT * FROM ({_SCORES}) JOIN ({_LABELS}) USING ({_KEYS})"

_PIVOTED_SCORES = f"""
SELECT {_KEYS},
    max(score) FILTER (model_name = 'model_a') AS prob_a,
    max(score) FILTER (model_name = 'model_b') AS prob_b,
    max(score) FILTER (model_name = 'model_c') AS prob_c
FROM ({_SCORES}) WHERE model_name IN ('model_a', 'model_b', 'model_c') GROUP BY ALL"""


def _auc_query(source_query: str, keys: str) -> str:
    return f"""
    SELECT {keys}, count(*) AS receipts, sum(label)::BIGINT AS positives,
        (sum(label * twice_rank) - positives * (positives + 1)) / nullif(2 * positives * (receipts - positives), 0)
            AS auc
    FROM (
        SELECT *, 2 * rank() OVER (PARTITION BY {keys} ORDER BY score)
            + count(*) OVER (PARTITION BY {keys}, score) - 1 AS twice_rank
        FROM ({source_query})
    )
    GROUP BY {keys}"""


BLEND_SCORES = f"""
SELECT *, 0.5 * prob_a + 0.5 * prob_b AS blend_two, 0.4 * prob_a + 0.2 * prob_b + 0.4 * prob_c AS blend_three
FROM ({_PIVOTED_SCORES})"""

SCORE_AUC = f"""
SELECT model_name, coalesce(receipts, 0) AS receipts, coalesce(positives, 0) AS positives,
    scored - coalesce(receipts, 0) AS unmatched, auc
FROM (SELECT model_name, count(*) AS scored FROM ({_SCORES}) GROUP BY ALL)
LEFT JOIN ({_auc_query(_MATCHED, "model_name")}) USING (model_name)"""

COUPON_AUC = f"""
SELECT *, avg(auc) OVER (PARTITION BY model_name) AS model_mean_auc
FROM ({_auc_query(_MATCHED, "model_name, coupon_id")})
WHERE auc IS NOT NULL"""

_WEIGHT_COLUMNS = "weight_a, weight_b, weight_c"

BLEND_WEIGHT_SEARCH = f"""
WITH weights AS (
    SELECT a::INTEGER AS weight_a, b::INTEGER AS weight_b, (10 - a - b)::INTEGER AS weight_c
    FROM (SELECT a, unnest(range(11 - a)) AS b FROM range(11) AS first_weights(a))
),
blends AS (
    SELECT {_WEIGHT_COLUMNS}, label,
        weight_a * round(prob_a * 1e8) + weight_b * round(prob_b * 1e8) + weight_c * round(prob_c * 1e8) AS score
    FROM (
        SELECT *, unnest((SELECT list(weights) FROM weights), recursive := true)
        FROM ({_PIVOTED_SCORES}) JOIN ({_LABELS}) USING ({_KEYS})
    )
    WHERE score IS NOT NULL
)
SELECT {_WEIGHT_COLUMNS}, coalesce(receipts, 0) AS receipts, auc, coalesce(auc = max(auc) OVER (), false) AS is_best
FROM weights LEFT JOIN ({_auc_query("FROM blends", _WEIGHT_COLUMNS)}) USING ({_WEIGHT_COLUMNS})"""

SCORE_CALIBRATION = f"""
SELECT *, sum(receipts * abs(mean_prob - observed_rate)) OVER model / sum(receipts) OVER model
    AS model_calibration_error
FROM (
    SELECT model_name, len(list_filter(range(1, 10), lambda n: score >= n::DOUBLE / 10))::INTEGER AS band,
        count(*) AS receipts, sum(label)::BIGINT AS positives, avg(score) AS mean_prob, avg(label) AS observed_rate
    FROM ({_MATCHED}) GROUP BY model_name, band
)
WINDOW model AS (PARTITION BY model_name)"""

SCORE_FILE_FINDINGS = f"""
WITH due AS (
    SELECT unnest((SELECT list(DISTINCT model_name) FROM outside_scores)) AS model_name, {_KEYS}, true AS expected
    FROM ({_LABELS}) WHERE coupon_id <> -1 AND date_received BETWEEN 20160331 AND 20160430
),
given AS (
    SELECT model_name, {_KEYS}, count(*) AS total, count(*) - count(valid) AS invalid,
        min(valid) AS min_prob, max(valid) AS max_prob
    FROM (SELECT *, CASE WHEN prob BETWEEN 0 AND 1 AND NOT isnan(prob) THEN prob END AS valid FROM outside_scores)
    GROUP BY ALL
)
SELECT model_name, {_KEYS},
    CASE WHEN expected IS NULL THEN 'unexpected' WHEN total IS NULL THEN 'missing' WHEN invalid > 0 THEN 'invalid'
        WHEN min_prob < max_prob THEN 'conflicting' WHEN total > 1 THEN 'repeated' END AS finding,
    coalesce(total, 0) AS score_rows, coalesce(invalid, 0) AS invalid_rows, min_prob, max_prob
FROM due FULL JOIN given USING (model_name, {_KEYS})
WHERE finding IS NOT NULL"""


def _placement(score_column: str) -> str:
    """Build the SQL expression for a score's DeLong placement value.

    The overall midrank minus the within-class midrank counts the lower scores in the opposite class.
    """
    pair_keys = "first_model, second_model"
    ranks = (
        f"(2 * rank() OVER (PARTITION BY {keys} ORDER BY {score_column}) + count(*) OVER (PARTITION BY {keys}, {score_column}))"
        for keys in (pair_keys, f"{pair_keys}, label")
    )
    opposite_class_count = f"count(*) OVER (PARTITION BY {pair_keys}) - count(*) OVER (PARTITION BY {pair_keys}, label)"
    return f"abs(1 - label - ({' - '.join(ranks)}) / nullif(2 * ({opposite_class_count}), 0))"


AUC_DIFFERENCES = f"""
WITH matched AS ({_MATCHED}), pairs AS (
    SELECT a.model_name AS first_model, b.model_name AS second_model, a.label, a.score AS one, b.score AS other
    FROM matched a JOIN matched b USING ({_KEYS}) WHERE a.model_name < b.model_name
), placed AS (
    SELECT first_model, second_model, label, {_placement("one")} AS by_first, {_placement("other")} AS by_second
    FROM pairs
)
SELECT first_model, second_model, count(*) AS receipts, sum(label)::BIGINT AS positives,
    avg(by_first) FILTER (label = 1) AS first_auc, avg(by_second) FILTER (label = 1) AS second_auc,
    sqrt(var_samp(by_first - by_second) FILTER (label = 1) / positives
        + var_samp(by_first - by_second) FILTER (label = 0) / (receipts - positives)) AS standard_error,
    coalesce(abs(first_auc - second_auc) > 1.96 * standard_error, false) AS is_significant
FROM placed GROUP BY first_model, second_model"""
