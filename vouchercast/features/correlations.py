"""Pairwise Pearson correlations, with all column pairs computed in a single pass.

Each task reduces its rows to a matrix of centred cross-products, and the matrices are summed element-wise. Centring
on the global means keeps the result numerically stable even for columns with large values and low variance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from vouchercast.features.selection import (
    input_array,
    summarize_inputs,
    to_input_matrix,
)
from vouchercast.sources.reports import report_table


def compute_correlations(dataset: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate each pair of ``columns`` of a materialized dataset, in name order. Constant columns yield NULL."""
    names = sorted(columns)
    agg_exprs = [
        avg("value").alias("mean"),
        (F.min("value") < F.max("value")).alias("varies"),
    ]
    summary = {
        row.feature_name: row
        for row in summarize_inputs(dataset, names, agg_exprs).collect()
    }
    non_constant = [name for name in names if name in summary and summary[name].varies]
    means = np.array([summary[name].mean for name in non_constant])
    values_df = dataset.select(input_array(non_constant).alias("values"))
    partial_sums_df = values_df.mapInArrow(
        partial(_sum_centred_products, means), "cell bigint, product double"
    )
    totals = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("cell")
    )
    products = (
        totals["product"].to_numpy().reshape(len(non_constant), len(non_constant))
    )
    corr_matrix = (
        products / np.sqrt(np.outer(products.diagonal(), products.diagonal()))
    ).clip(-1, 1)
    corr_by_pair = {
        (non_constant[i], non_constant[j]): corr_matrix[i, j]
        for i, j in combinations(range(len(non_constant)), 2)
    }
    row_count = dataset.count()
    return report_table(
        dataset.sparkSession,
        [(*pair, row_count, corr_by_pair.get(pair)) for pair in combinations(names, 2)],
        "first_name string, second_name string, row_count bigint, correlation double",
    )


def _sum_centred_products(
    means: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    products = np.zeros((len(means), len(means)))
    for batch in batches:
        centred = to_input_matrix(batch["values"], len(means)) - means[:, None]
        products += centred @ centred.T
    yield pa.record_batch(
        {"cell": np.arange(products.size), "product": products.ravel()}
    )
