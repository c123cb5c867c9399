"""Jobs that blend and evaluate score files from external models.

A model's score for a receipt is its maximum valid probability, so duplicate rows do not affect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from vouchercast.functions.days import day_number
from vouchercast.functions.outcomes import RECEIPT_KEYS, has_coupon
from vouchercast.functions.parsing import month_prefilter
from vouchercast.model.evaluation import auc_by_coupon
from vouchercast.operators.auc import approximate_auc, exact_auc
from vouchercast.operators.blending import (
    auc_by_weights,
    best_scores,
    receipt_labels,
    scores_side_by_side,
    weighted_blend,
)
from vouchercast.operators.normalize import parse_store_log
from vouchercast.operators.score_checks import compute_calibration, reconcile_scores
from vouchercast.operators.significance import compare_aucs
from vouchercast.operators.slices import LABEL, VALIDATION, Split, is_label_row
from vouchercast.plans.inputs import read_slices
from vouchercast.sources.sizing import sized_for
from vouchercast.sources.storage import resolve_output_path, stage, write_csv
from vouchercast.sources.tables import EXTERNAL_SCORES, STORE_LOG, Source, read_table

# The score column of each blended model, and the column weights of each blend.
BLENDED_MODELS = {"model_a": "prob_a", "model_b": "prob_b", "model_c": "prob_c"}
BLENDS = {
    "blend_two": {"prob_a": 0.5, "prob_b": 0.5},
    "blend_three": {"prob_a": 0.4, "prob_b": 0.2, "prob_c": 0.4},
}


def _read_scores_and_labels(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Read the score files and the labels for the months they cover, a small subset of the log."""
    scores = read_table(spark, source, EXTERNAL_SCORES)
    months = scores.selectExpr("date_received div 100 AS month").distinct()
    # Safe to collect: the result is bounded by the number of calendar months.
    valid_months = [
        month
        for (month,) in months.filter(
            "month BETWEEN 101 AND 999912 AND month % 100 <= 12"
        ).collect()
    ]
    filtered_log = read_table(spark, source, STORE_LOG).filter(
        month_prefilter("date_received", valid_months)
    )
    return scores, receipt_labels(parse_store_log(filtered_log))


def _read_labelled_scores(
    spark: SparkSession, source: Source, how: str = "inner"
) -> DataFrame:
    scores, labels = _read_scores_and_labels(spark, source)
    return best_scores(scores).join(labels, list(RECEIPT_KEYS), how)


def blend_scores(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Compute the two-model (0.5/0.5) and three-model (0.4/0.2/0.4) blends and write the latter as a score file.

    Weights are not renormalized: a blend is NULL if any of its input scores is missing, and those
    receipts are excluded from the file.
    """
    scores = scores_side_by_side(
        read_table(spark, source, EXTERNAL_SCORES), BLENDED_MODELS
    )
    blended = stage(scores).withColumns(
        {name: weighted_blend(weights) for name, weights in BLENDS.items()}
    )
    submission = blended.select(*RECEIPT_KEYS, "blend_three").dropna(
        subset="blend_three"
    )
    write_csv(submission, resolve_output_path(spark, output_dir, "blended_submission"))
    return blended


def score_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each model's exact AUC and count its scores with no matching receipt in the log."""
    results = exact_auc(_read_labelled_scores(spark, source, "left"), ["model_name"])
    return results.selectExpr(
        "model_name",
        "positives + negatives AS receipts",
        "positives",
        "scored - positives - negatives AS unmatched",
        "auc",
    )


def approx_score_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each model's AUC to within 0.005 without sorting its scores."""
    results = approximate_auc(_read_labelled_scores(spark, source), ["model_name"])
    return results.selectExpr(
        "model_name", "scored AS receipts", "positives", "auc AS approx_auc"
    )


def coupon_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each model's AUC per coupon and its mean across coupons.

    Coupons whose receipts all have the same label are excluded because their AUC is undefined.
    """
    return auc_by_coupon(_read_labelled_scores(spark, source))


def model_pair_significance(spark: SparkSession, source: Source) -> DataFrame:
    """Test each pair of models for a significant AUC difference on the receipts scored by both.

    A difference should only decide which model is submitted if it exceeds 1.96 standard errors.
    """
    return compare_aucs(_read_labelled_scores(spark, source))


def score_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each model's probabilities with the observed redemption rate in ten equal-width bins.

    Blending assumes that the models' scores are on the same scale, which holds only if each is calibrated.
    """
    return compute_calibration(_read_labelled_scores(spark, source))


def score_file_reconciliation(
    spark: SparkSession, source: Source, split: Split = VALIDATION
) -> DataFrame:
    """List the missing, unexpected, invalid, conflicting and repeated scores in each model's file.

    A file should score every receipt in the label window of ``split`` exactly once.
    """
    receipts = read_slices(spark, source, [split], [LABEL]).filter(
        is_label_row() & has_coupon()
    )
    expected = receipts.withColumn("date_received", day_number("date_received"))
    return reconcile_scores(read_table(spark, source, EXTERNAL_SCORES), expected)


def blend_weight_search(spark: SparkSession, source: Source) -> DataFrame:
    """Grid search all 66 three-model weight combinations in steps of 0.1 and flag those with the best AUC.

    Only receipts scored by all three models are included. Scores are rounded to eight decimals so
    that blends and ties are computed exactly.
    """
    scores, labels = _read_scores_and_labels(
        sized_for(spark, source, EXTERNAL_SCORES, STORE_LOG), source
    )
    labelled = scores_side_by_side(scores, BLENDED_MODELS).join(
        labels, list(RECEIPT_KEYS)
    )
    results = auc_by_weights(labelled, list(BLENDED_MODELS.values()))
    weights = [
        col("weights")[i].alias(name.replace("model", "weight"))
        for i, name in enumerate(BLENDED_MODELS)
    ]
    # All 66 rows have the same receipt count, so they fall into a single window partition.
    is_best = coalesce(
        col("auc") == F.max("auc").over(Window.partitionBy("receipts")), lit(False)
    )
    return results.select(*weights, "receipts", "auc", is_best.alias("is_best"))
