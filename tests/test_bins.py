"""Tests for feature binning against a reference computed from all values."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from vouchercast.model.bins import Bin, ValueBins
from vouchercast.model.boosting import train
from vouchercast.model.settings import MAIN
from vouchercast.sources.reports import report_table


def make_value_distributions(count):
    rng = np.random.default_rng(count)
    indices = np.arange(count)
    return {
        "constant": np.zeros(count),
        "just_few": indices % 256,
        "just_many": indices % 257,
        "singles_and_twins": indices * 2 // 3,
        "around_zero": rng.normal(size=count),
        "mostly_missing": np.where(indices < 280, rng.random(count), -1),
        "crowded": 0.5 + indices * 1e-11,
        "vast": rng.zipf(1.2, count) * 1.0,
    }


@pytest.mark.parametrize("count", [399, 20_000])
def test_each_row_falls_in_exactly_one_bin_regardless_of_partitioning(spark, count):
    pdf = (
        pd.DataFrame(make_value_distributions(count))
        .astype(float)
        .assign(label=np.arange(count) % 3 // 2)
    )
    input_cols = list(pdf.columns[:-1])
    df = spark.createDataFrame(pdf)
    value_bins = ValueBins.of(df, input_cols)
    assert (
        ValueBins.of(df.repartition(5).sortWithinPartitions("around_zero"), input_cols)
        == value_bins
    )
    for (name, bins), thresholds in zip(
        value_bins.by_input.items(), value_bins.thresholds(halfway=True)
    ):
        groups = pdf.groupby(np.searchsorted(thresholds, pdf[name], side="right"))
        assert bins == [
            (group[name].min(), group[name].max(), len(group), group.label.sum())
            for _, group in groups
        ]
        assert len(bins) <= 256
        max_bin_rows = count // 100 if pdf[name].nunique() > 256 else 0
        assert all(
            b.row_count <= max_bin_rows for b in bins if b.min_value < b.max_value
        ), name


def test_binning_handles_missing_infinite_and_nearly_equal_values(spark):
    values = [None, np.nan, -np.inf, -0.0, 0.0, 0.1 + 0.2, 0.3, np.inf]
    df = report_table(
        spark,
        [(value, None, 1) for value in values],
        "odd double, absent double, label int",
    )
    bins = ValueBins.of(df, ["odd", "absent"])
    expected = [
        Bin(-np.inf, -np.inf, 1, 1),
        Bin(0, 0, 2, 2),
        Bin(0.3, 0.1 + 0.2, 2, 2),
        Bin(np.inf, np.inf, 1, 1),
    ]
    assert bins.by_input == {"odd": expected, "absent": []}
    assert list(map(list, bins.thresholds(halfway=True))) == [[0, 0.15, np.inf], []]
    assert ValueBins.of(df.limit(0), ["odd"]).table(spark).count() == 0


def test_tree_splits_on_rare_binary_feature(spark):
    df = spark.range(2_000_000).selectExpr(
        "id", "int(id % 100000 = 7) AS flag", "int(flag = 1 OR id % 5 = 0) label"
    )
    model = train(df, ["flag"], replace(MAIN, max_depth=1, row_share=1, round_limit=1))
    assert model.split_importance() == {"flag": 1}
    assert list(model.trees[0].rows[1:]) == [2_000_000, 1_999_980, 20]
