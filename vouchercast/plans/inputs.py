"""Typed readers for the input tables, shared by most jobs."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from vouchercast.features.assembly import build_feature_table
from vouchercast.features.dataset import build_datasets, select_splits
from vouchercast.features.definition import WEB, Features
from vouchercast.functions.outcomes import is_receipt
from vouchercast.operators.normalize import (
    normalize_web_log,
    parse_scoring_receipts,
    parse_store_log,
)
from vouchercast.operators.skew import Keys
from vouchercast.operators.slices import (
    HISTORY,
    LABEL,
    SPLIT,
    Split,
    as_label_slice,
    partition_splits_by_purpose,
    assign_slices,
    get_slice_periods,
    mask_future_uses,
)
from vouchercast.sources.sizing import sized_for
from vouchercast.sources.storage import stage, write_table
from vouchercast.sources.tables import (
    SCORING_RECEIPTS,
    STORE_LOG,
    WEB_LOG,
    Source,
    read_table,
)


def get_source_tables(splits: Sequence[Split]) -> list[str]:
    """Return the source tables needed to build the datasets for ``splits``."""
    return [
        STORE_LOG,
        WEB_LOG,
        *([SCORING_RECEIPTS] if any(split.scoring for split in splits) else []),
    ]


def read_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Read and parse the store log rows that have both a coupon ID and a received date."""
    raw_df = read_table(spark, source, STORE_LOG).filter(
        "coupon_id IS NOT NULL AND date_received IS NOT NULL"
    )
    return parse_store_log(raw_df).filter(is_receipt())


def read_web_actions(spark: SparkSession, source: Source) -> DataFrame:
    """Read and normalize the web log."""
    return normalize_web_log(read_table(spark, source, WEB_LOG))


def read_slices(
    spark: SparkSession,
    source: Source,
    splits: Sequence[Split],
    slice_names: Sequence[str] = (HISTORY, LABEL),
) -> DataFrame:
    """Read the requested slices of ``splits`` with a single scan of the store log."""
    slice_dfs = []
    if periods := get_slice_periods(splits, slice_names):
        date_prefilter = reduce(
            operator.or_, (period.may_hold() for period in periods.values())
        )
        slice_dfs.append(
            assign_slices(
                parse_store_log(
                    read_table(spark, source, STORE_LOG).filter(date_prefilter)
                ),
                periods,
            )
        )
    for split in splits:
        if split.scoring and LABEL in slice_names:
            slice_dfs.append(
                as_label_slice(
                    parse_scoring_receipts(read_table(spark, source, SCORING_RECEIPTS)),
                    split,
                )
            )
    return reduce(DataFrame.unionByName, slice_dfs)


def read_features(
    spark: SparkSession, source: Source, split: Split, keys: Keys, features: Features
) -> DataFrame:
    """Compute ``features`` for each distinct ``keys`` value in the label rows, reading only the required inputs."""
    origins = {
        scope.origin for feature in features.values() for scope, _ in feature.needs
    }
    slices_df = read_slices(spark, source, [split], [LABEL, *origins])
    web_df = read_web_actions(spark, source) if WEB in origins else None
    return build_feature_table(slices_df, keys, features, web_df)


def read_datasets(
    spark: SparkSession, source: Source, splits: Sequence[Split], extended: bool = False
) -> DataFrame:
    """Build the datasets for ``splits``, intended for a single consumer. The logs are parsed once for all splits."""
    spark = sized_for(spark, source, *get_source_tables(splits))
    slices_df = stage(read_slices(spark, source, splits))
    return build_datasets(slices_df, read_web_actions(spark, source), splits, extended)


def read_point_in_time_dataset(
    spark: SparkSession, source: Source, split: Split
) -> DataFrame:
    """Build the dataset for ``split`` with history and web features as of the start of its label window."""
    spark = sized_for(spark, source, *get_source_tables([split]))
    slices_df = stage(
        mask_future_uses(read_slices(spark, source, [split]), split.label_start)
    )
    last_event_date = greatest("date_received", "date_used")
    web_df = read_web_actions(spark, source).filter(
        last_event_date.isNull() | (last_event_date < split.label_start)
    )
    return select_splits(build_datasets(slices_df, web_df, [split]), split)


def materialize_datasets(
    spark: SparkSession,
    source: Source,
    splits: Sequence[Split],
    path: str | None = None,
    extended: bool = False,
) -> DataFrame:
    """Write the ``read_datasets`` output, partitioned by split, to ``path`` or by default to a staging table."""
    datasets_df = read_datasets(spark, source, splits, extended)
    return (
        write_table(datasets_df, path, [SPLIT]) if path else stage(datasets_df, [SPLIT])
    )


def build_stacked_dataset(
    spark: SparkSession, source: Source, splits: Sequence[Split]
) -> DataFrame:
    """Materialize the datasets for ``splits`` and return them as a single training set."""
    return select_splits(materialize_datasets(spark, source, splits), *splits)


def build_training_and_scoring_sets(
    spark: SparkSession, source: Source, splits: Sequence[Split], extended: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the training set (the union of all labelled splits) and the scoring set."""
    labelled_splits, scoring_split = partition_splits_by_purpose(splits)
    datasets_df = materialize_datasets(spark, source, splits, extended=extended)
    return select_splits(datasets_df, *labelled_splits), select_splits(
        datasets_df, scoring_split
    )
