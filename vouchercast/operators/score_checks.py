"""Validation checks for score files before they are blended or submitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    when,
)

from vouchercast.functions.outcomes import RECEIPT_KEYS
from vouchercast.operators.blending import is_probability

NUM_CALIBRATION_BINS = 10

# Possible issues with a model's scores for a receipt. Only the first match is reported.
FINDING_CONDITIONS = {
    "unexpected": "NOT expected",
    "missing": "score_rows = 0",
    "invalid": "invalid_rows > 0",
    "conflicting": "min_prob < max_prob",
    "repeated": "score_rows > 1",
}


def compute_calibration(scores: DataFrame) -> DataFrame:
    """Compute the mean score and positive rate per model and ``prob`` bin, plus each model's calibration error."""
    # Compare against bin edges, because multiplying by ten would round some scores just below an edge up to it.
    bin_id = sum(
        (col("prob") >= edge / NUM_CALIBRATION_BINS).cast("int")
        for edge in range(1, NUM_CALIBRATION_BINS)
    )
    bin_stats = scores.groupBy("model_name", bin_id.alias("band")).agg(
        count("*").alias("receipts"),
        F.sum("label").alias("positives"),
        avg("prob").alias("mean_prob"),
        avg("label").alias("observed_rate"),
    )
    model_window = Window.partitionBy("model_name")
    error = F.sum(expr("receipts * abs(mean_prob - observed_rate)")).over(
        model_window
    ) / F.sum("receipts").over(model_window)
    return bin_stats.withColumn("model_calibration_error", error)


def reconcile_scores(scores: DataFrame, expected_receipts: DataFrame) -> DataFrame:
    """Return one row per model and receipt that matches any of ``FINDING_CONDITIONS``, given the expected receipts.

    Expected and actual rows are unioned and compared in a single aggregation, so a hot key cannot cause skew.
    """
    models = scores.agg(collect_set("model_name")).scalar()
    expected_df = expected_receipts.withColumn("models", models).select(
        explode("models").alias("model_name"), *RECEIPT_KEYS
    )
    actual_df = scores.select(
        "model_name", *RECEIPT_KEYS, when(is_probability(), col("prob")).alias("valid")
    )
    combined_df = actual_df.unionByName(
        expected_df.withColumn("due", lit(True)), allowMissingColumns=True
    )
    receipt_stats = combined_df.groupBy("model_name", *RECEIPT_KEYS).agg(
        expr("count(due) > 0 AS expected"),
        expr("count_if(due IS NULL) AS score_rows"),
        expr("count_if(due IS NULL AND valid IS NULL) AS invalid_rows"),
        F.min("valid").alias("min_prob"),
        F.max("valid").alias("max_prob"),
    )
    finding = coalesce(
        *(when(expr(condition), name) for name, condition in FINDING_CONDITIONS.items())
    ).alias("finding")
    metric_columns = ("score_rows", "invalid_rows", "min_prob", "max_prob")
    return receipt_stats.select(
        "model_name", *RECEIPT_KEYS, finding, *metric_columns
    ).filter("finding IS NOT NULL")
