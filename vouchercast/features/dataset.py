"""Wide datasets for training and scoring, with one row per coupon receipt and one column per model input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, element_at, lit, when

from vouchercast.features import offer, pairs, user, window
from vouchercast.features.assembly import (
    BATCH_COLUMN,
    build_grains,
    compute_label_measures,
)
from vouchercast.features.definition import Features, to_select_exprs
from vouchercast.features.web import WEB_ACTIVITY
from vouchercast.functions.days import calendar_flags, day_number
from vouchercast.functions.outcomes import RECEIPT_KEYS
from vouchercast.operators.normalize import WEEKDAY_COLUMNS, with_receipt_features
from vouchercast.operators.slices import SPLIT, Split, is_in_splits
from vouchercast.sources.buckets import BucketedRows

BASE_INPUTS = (
    "distance",
    "discount_rate",
    "is_threshold",
    "min_spend",
    *WEEKDAY_COLUMNS,
)
OPTIONAL_BASE_INPUTS = ("is_sunday", "is_saturday", "is_early", "is_mid", "is_late")

STANDARD_FEATURES = {
    **user.USER_HISTORY,
    **window.RECEIPT_MIX,
    **window.FIRST_LAST_FLAGS,
    **window.OFFER_POPULARITY,
    **offer.MERCHANT_HISTORY,
    **offer.COUPON_HISTORY,
    **pairs.USER_MERCHANT_HISTORY,
    **WEB_ACTIVITY,
    **pairs.USER_COUPON_HISTORY,
    **pairs.USER_DISCOUNT_HISTORY,
    **offer.MERCHANT_COUPON_HISTORY,
    **pairs.AFFINITY_SHARES,
}

EXTENDED_FEATURES = {
    **STANDARD_FEATURES,
    **pairs.USER_MERCHANT_AFFINITY,
    **window.WINDOW_USER_PROFILE,
    **window.WINDOW_USER_MERCHANT_PROFILE,
    **window.SAME_DAY_COUNTS,
    **window.WINDOW_MERCHANT_PROFILE,
    **window.WINDOW_COUPON_DISTANCE,
    **user.USER_DISCOUNT_PROFILE,
    **user.USER_DISTANCE_PROFILE,
    **user.USER_THRESHOLD_PROFILE,
    **user.USER_REDEMPTION_BREADTH,
    **user.USER_CALENDAR_PROFILE,
    **user.USER_PURCHASE_MIX,
    **pairs.USER_MERCHANT_REDEMPTION_PROFILE,
    **offer.MERCHANT_DISCOUNT_PROFILE,
    **offer.MERCHANT_DISTANCE_PROFILE,
    **offer.MERCHANT_REDEMPTION_BREADTH,
    **offer.MERCHANT_CALENDAR_PROFILE,
    **pairs.PLAIN_PURCHASE_COUNTS,
}

STANDARD_INPUTS = (*BASE_INPUTS, *STANDARD_FEATURES)
EXTENDED_INPUTS = (*BASE_INPUTS, *OPTIONAL_BASE_INPUTS, *EXTENDED_FEATURES)


def features_without(origin: str) -> Features:
    """Return the standard features that do not depend on ``origin`` (a slice name or ``WEB``)."""
    return {
        name: feature
        for name, feature in STANDARD_FEATURES.items()
        if all(scope.origin != origin for scope, _ in feature.needs)
    }


def get_input_columns(dataset: DataFrame) -> list[str]:
    """Return the model input columns: everything except the split name, receipt keys and label."""
    return [
        name for name in dataset.columns if name not in (SPLIT, *RECEIPT_KEYS, "label")
    ]


def build_datasets(
    slices: DataFrame | BucketedRows,
    web: DataFrame | BucketedRows,
    splits: Sequence[Split],
    extended: bool = False,
) -> DataFrame:
    """Build the datasets for ``splits``: split name, receipt keys, inputs and label (NULL for scoring splits).

    ``slices`` is scanned several times and should be materialized. Duplicate log rows count towards
    the features, but the output is deduplicated across all columns. ``extended`` adds the optional
    inputs to the standard ones.
    """
    features = EXTENDED_FEATURES if extended else STANDARD_FEATURES
    inputs = EXTENDED_INPUTS if extended else STANDARD_INPUTS
    # Encode split names as integers, which are cheaper to sort, hash and join on.
    split_names = lit([split.name for split in splits])
    split_index = array_position(split_names, col(SPLIT))
    indexed_slices = slices.transform(
        lambda df: df.filter(is_in_splits(splits)).withColumn("split_no", split_index)
    )
    base_columns = (
        "split_no",
        *RECEIPT_KEYS,
        "distance",
        "discount_rate",
        "min_spend",
        "label",
    )
    grains = build_grains(features, ("split_no",))
    measures_df = compute_label_measures(
        indexed_slices, (*base_columns, "merchant_id"), grains, web, lot_by=base_columns
    )
    # merchant_id is not a model input, so receipts at merchants with identical features are deduplicated too.
    deduplicated_df = measures_df.selectExpr(
        BATCH_COLUMN, *base_columns, *to_select_exprs(features)
    ).distinct()
    features_df = with_receipt_features(deduplicated_df).withColumn(
        SPLIT, element_at(split_names, col("split_no").cast("int"))
    )
    result_df = features_df.withColumns(
        {
            **calendar_flags("date_received"),
            "date_received": day_number("date_received"),
            "label": when(
                is_in_splits(split for split in splits if not split.scoring),
                col("label"),
            ),
        }
    )
    return result_df.selectExpr(SPLIT, *RECEIPT_KEYS, *inputs, "label")


def select_splits(datasets: DataFrame, *splits: Split) -> DataFrame:
    """Filter to ``splits`` and drop the split column. Also drop the label if all are scoring splits."""
    is_scoring_only = all(split.scoring for split in splits)
    return datasets.filter(is_in_splits(splits)).drop(
        SPLIT, *(["label"] if is_scoring_only else [])
    )
