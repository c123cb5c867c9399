"""DeLong's test for the difference between two models' AUCs on the same receipts (DeLong et al., 1988).

A receipt's placement value is the fraction of opposite-label receipts that the model ranks it correctly against.
The AUC is the mean placement, so the variance of the placement differences gives the AUC difference's standard error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from vouchercast.functions.outcomes import RECEIPT_KEYS
from vouchercast.operators.running_totals import with_running_totals
from vouchercast.operators.skew import Lookup, join_lookups, find_hot_keys
from vouchercast.sources.storage import stage

# Critical z-value for a two-sided test at the 5% significance level.
CRITICAL_VALUE = 1.96

_SIDES = ("first", "second")
_MODEL_PAIR_KEYS = ("first_model", "second_model")


def compare_aucs(
    scores: DataFrame, critical_value: float = CRITICAL_VALUE
) -> DataFrame:
    """Test each pair of models that share a receipt, given one ``prob`` and ``label`` per model and receipt.

    Only receipts scored by both models are used. The AUCs are NULL unless both labels occur. If either label occurs
    fewer than two times, ``standard_error`` is NULL and the difference is reported as not significant.
    """
    score_pairs = stage(_count_score_pairs(scores))
    lookups = [_compute_placements(score_pairs, side) for side in _SIDES]
    # Salt hot keys, since a model that gives most receipts the same score would skew the join.
    placements = join_lookups(
        score_pairs,
        lookups,
        find_hot_keys(score_pairs, [lookup.keys for lookup in lookups]),
    )
    diff_expr = "CAST(first_half_wins - second_half_wins AS DECIMAL(13, 0))"
    label_stats = placements.groupBy(*_MODEL_PAIR_KEYS, "label").agg(
        F.sum("count").alias("count"),
        *(
            expr(
                f"sum(CAST(count AS DECIMAL(19, 0)) * {side}_half_wins) AS {side}_half_wins"
            )
            for side in _SIDES
        ),
        expr(f"sum({diff_expr} * {diff_expr} * count) AS lead_squares"),
    )
    is_positive = col("label") == 1
    model_pairs = label_stats.groupBy(*_MODEL_PAIR_KEYS).agg(
        F.sum("count").alias("receipts"),
        F.sum(col("count") * col("label")).alias("positives"),
        *(
            F.max(when(is_positive, col(f"{side}_half_wins")))
            .cast("double")
            .alias(side)
            for side in _SIDES
        ),
        when(F.count(_variance_of_sum()) == 2, sqrt(F.sum(_variance_of_sum()))).alias(
            "spread"
        ),
    )
    auc_denominator = 2.0 * col("positives") * (col("receipts") - col("positives"))
    is_significant = F.abs(col("first") - col("second")) > critical_value * col(
        "spread"
    )
    return model_pairs.select(
        *_MODEL_PAIR_KEYS,
        "receipts",
        "positives",
        *(try_divide(side, auc_denominator).alias(f"{side}_auc") for side in _SIDES),
        try_divide("spread", auc_denominator).alias("standard_error"),
        coalesce(is_significant, lit(False)).alias("is_significant"),
    )


def _count_score_pairs(scores: DataFrame) -> DataFrame:
    """Count receipts by model pair, score pair and label."""
    model_scores = sort_array(collect_list(struct("model_name", "prob"))).alias(
        "entries"
    )
    receipts = scores.groupBy(*RECEIPT_KEYS, "label").agg(model_scores)
    first_scores = receipts.select(
        "label", "entries", posexplode("entries").alias("place", "first")
    )
    pairs = first_scores.selectExpr(
        "label", "first", "explode(slice(entries, place + 2, size(entries))) AS second"
    )
    model_columns = (
        col(f"{side}.model_name").alias(f"{side}_model") for side in _SIDES
    )
    return pairs.groupBy(
        *model_columns,
        *(col(f"{side}.prob").alias(f"{side}_prob") for side in _SIDES),
        "label",
    ).count()


def _compute_placements(score_pairs: DataFrame, side: str) -> Lookup:
    """Compute unnormalized placements by score and label: 2 per correctly ranked opposite-label receipt, 1 per tie."""
    score_column = f"{side}_prob"
    counts = score_pairs.groupBy(*_MODEL_PAIR_KEYS, score_column).agg(
        expr("sum(count * label) AS positives"),
        expr("sum(count * (1 - label)) AS negatives"),
    )
    placements_expr = "array(2 * (positives_total - positives_below) - positives, 2 * negatives_below + negatives)"
    cumulative_counts = with_running_totals(
        counts, _MODEL_PAIR_KEYS, score_column, ["positives", "negatives"]
    )
    placements = cumulative_counts.selectExpr(
        *_MODEL_PAIR_KEYS,
        score_column,
        f"posexplode({placements_expr}) AS (label, {side}_half_wins)",
    )
    return Lookup(placements, (*_MODEL_PAIR_KEYS, score_column, "label"))


def _variance_of_sum() -> Column:
    """Return the variance of the sum of one label's unnormalized placement differences.

    The integer part of the mean is subtracted in exact arithmetic to avoid catastrophic cancellation.
    """
    count = col("count")
    total = col("first_half_wins") - col("second_half_wins")
    integer_mean = call_function("div", total, count)
    remainder = total % count
    shifted_sum_squares = (
        col("lead_squares") - integer_mean * (total + remainder)
    ).cast("double")
    return try_divide(count * shifted_sum_squares - F.pow(remainder, 2), count - 1)
