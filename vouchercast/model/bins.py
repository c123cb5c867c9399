"""Bin feature values for tree splits, using exact counts over all training rows.

Rows are pre-aggregated map-side into counts per feature and value, which can be merged in any order. Nothing is
sampled, so trees can split on a sparse feature that is set in only a few rows, regardless of the dataset size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, rint

from vouchercast.features.selection import input_array, to_input_matrix
from vouchercast.operators.running_totals import with_running_totals
from vouchercast.sources.reports import report_table
from vouchercast.sources.storage import stage

# Features with at most this many distinct values get one bin per value. A bin index fits in one byte.
MAX_BINS = 256
# For other features, a multi-value bin holds at most 1 / BIN_FRACTION of the rows, giving at most 201 bins.
BIN_FRACTION = 100
# Values are first merged into runs of at most 1 / RUN_FRACTION of the rows, bounding the data collected per feature.
RUN_FRACTION = 500
# Values that round to the same multiple of this (below 1e-12) differ by floating-point noise and are treated as equal.
VALUE_RESOLUTION = 2.0**-40

_BINS_SCHEMA = "feature_name string, bin_no int, min_value double, max_value double, row_count bigint, positives bigint"
_VALUE_COUNTS_SCHEMA = "input bigint, value double, row_count bigint, positives bigint"


class Bin(NamedTuple):
    """A value range with its observed minimum and maximum, row count and number of rows with label 1."""

    min_value: float
    max_value: float
    row_count: int
    positives: int


@dataclass(frozen=True)
class ValueBins:
    """Bins per feature, in ascending order. Nulls and NaN are not binned; trees treat them as greater than any value."""

    by_input: dict[str, list[Bin]]

    @classmethod
    def of(cls, df: DataFrame, feature_names: Sequence[str]) -> ValueBins:
        """Compute bins from labelled rows. The result is independent of row order and partitioning."""
        runs_by_feature = {name: [] for name in feature_names}
        for feature_index, value_count, *fields in _compute_value_runs(
            df, feature_names
        ).collect():
            runs_by_feature[feature_names[feature_index]].append(
                (Bin(*fields), value_count)
            )
        return cls(
            {
                name: _merge_runs_into_bins(sorted(runs))
                for name, runs in runs_by_feature.items()
            }
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of bins per feature, with a minimum of 1."""
        return np.array(
            [max(len(bins), 1) for bins in self.by_input.values()], np.int64
        )

    def thresholds(self, halfway: bool) -> list[np.ndarray]:
        """Return each feature's split thresholds: the upper bin's minimum, or the gap's midpoint if ``halfway``."""
        bounds = [
            np.reshape([value_bin[:2] for value_bin in bins], (-1, 2)).T
            for bins in self.by_input.values()
        ]
        if not halfway:
            return [lows[1:] for lows, _ in bounds]
        midpoints = [highs[:-1] / 2 + lows[1:] / 2 for lows, highs in bounds]
        return [
            np.where(midpoint > highs[:-1], midpoint, lows[1:])
            for midpoint, (lows, highs) in zip(midpoints, bounds)
        ]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``feature_name`` and 1-based ``bin_no``."""
        rows = (
            (name, bin_no, *value_bin)
            for name, bins in self.by_input.items()
            for bin_no, value_bin in enumerate(bins, 1)
        )
        return report_table(spark, rows, _BINS_SCHEMA)


def _compute_value_runs(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Return the feature index, value count and ``Bin`` fields for each single value or run of adjacent rare values."""
    labelled_df = df.select(
        input_array(feature_names).alias("values"),
        col("label").eqNullSafe(1).alias("is_positive"),
    )
    partial_counts_df = labelled_df.mapInArrow(
        partial(_count_values, len(feature_names)), _VALUE_COUNTS_SCHEMA
    ).dropna(subset="value")
    rounded = coalesce(
        rint(col("value") / VALUE_RESOLUTION) * VALUE_RESOLUTION, lit(0.0)
    )
    counts_df = partial_counts_df.groupBy("input", rounded.alias("rounded")).agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("row_count").alias("row_count"),
        F.sum("positives").alias("positives"),
    )
    ranked_df = with_running_totals(
        stage(counts_df).withColumn("one", lit(1)),
        ["input"],
        "rounded",
        ["row_count", "one"],
    )
    # Split the sorted rows into equal-frequency buckets. A value that spans a bucket boundary gets its own run.
    bucket_size_expr = f"greatest(row_count_total div {RUN_FRACTION}, 1)"
    run_id_expr = f"row_count_below div {bucket_size_expr} + (row_count_below + row_count - 1) div {bucket_size_expr}"
    run_groups = ranked_df.groupBy(
        "input", expr(f"if(one_total <= {MAX_BINS}, one_below, {run_id_expr}) AS run")
    )
    agg_exprs = (
        count("*"),
        F.min("min_value"),
        F.max("max_value"),
        F.sum("row_count"),
        F.sum("positives"),
    )
    return run_groups.agg(*agg_exprs).drop("run")


def _count_values(
    input_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count rows and positives by feature and value within each batch, to avoid exploding every row into its values."""
    for batch in batches:
        is_positive = batch["is_positive"].to_numpy(zero_copy_only=False)
        feature_counts = []
        for feature_index, values in enumerate(
            to_input_matrix(batch["values"], input_count)
        ):
            unique_values, counts = np.unique(values, return_counts=True)
            positives = np.bincount(
                unique_values.searchsorted(values[is_positive]),
                minlength=len(unique_values),
            )
            feature_counts.append(
                (
                    np.full(len(unique_values), feature_index),
                    unique_values,
                    counts,
                    positives,
                )
            )
        if feature_counts:
            yield pa.record_batch(
                [*map(np.concatenate, zip(*feature_counts))],
                ["input", "value", "row_count", "positives"],
            )


def _merge_runs_into_bins(runs: Sequence[tuple[Bin, int]]) -> list[Bin]:
    """Greedily merge consecutive runs into bins, or keep one bin per value if there are at most ``MAX_BINS`` values."""
    if sum(value_count for _, value_count in runs) <= MAX_BINS:
        return [run for run, _ in runs]
    max_rows_per_bin = sum(run.row_count for run, _ in runs) // BIN_FRACTION
    bins = []
    for run, _ in runs:
        if bins and bins[-1].row_count + run.row_count <= max_rows_per_bin:
            last = bins.pop()
            run = Bin(
                last.min_value,
                run.max_value,
                last.row_count + run.row_count,
                last.positives + run.positives,
            )
        bins.append(run)
    return bins
