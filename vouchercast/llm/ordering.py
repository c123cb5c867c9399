"""Compute global row positions and running totals without sorting the whole table in one task.

Rows are range-partitioned and sorted within partitions. Only the per-partition totals go through a global window,
and there is at most one per shuffle partition. The implementation uses only DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from vouchercast.llm.frames import settle


def _materialize_sorted_ranges(sorted_df: DataFrame, weight: Column) -> DataFrame:
    """Materialize sorted range partitions and join each row to its partition's offsets.

    ``_first`` is the partition's first row ID, and ``_earlier`` is the total weight of all preceding partitions.
    """
    materialized = settle(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_totals = materialized.groupBy("_range").agg(
        F.min("_place").alias("_first"), F.sum(weight).alias("_weight")
    )
    preceding_weight = F.sum("_weight").over(Window.orderBy("_range")) - col("_weight")
    return materialized.join(
        broadcast(
            partition_totals.select(
                "_range", "_first", preceding_weight.alias("_earlier")
            )
        ),
        "_range",
    )


def with_position(df: DataFrame, sort_col: str, size_col: str) -> DataFrame:
    """Add a zero-based ``position`` ordered by ``sort_col``. Ties are broken arbitrarily but stay fixed once assigned.

    Partitions are balanced by ``size_col`` rather than row count to avoid skew when large rows sort together.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    boundaries = compute_range_boundaries(
        settle(df.select(sort_col, size_col)), sort_col, size_col, n_partitions
    )
    partition_id = step_function(
        col(sort_col), list(boundaries.values()), list(boundaries)
    ).cast("int")
    sorted_df = df.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        sort_col
    )
    position = col("_earlier") + col("_place") - col("_first")
    return _materialize_sorted_ranges(sorted_df, lit(1)).select(
        *df.columns, position.alias("position")
    )


def with_preceding_weight(
    df: DataFrame, sort_cols: Sequence[str], weight_col: str
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight_col`` ordered by ``sort_cols``."""
    with_offsets = _materialize_sorted_ranges(
        df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        col(weight_col),
    )
    local_prefix_sum = F.sum(weight_col).over(
        Window.partitionBy("_range").orderBy("_place")
    ) - col(weight_col)
    return with_offsets.select(
        *df.columns, (col("_earlier") + local_prefix_sum).alias("before")
    )


def compute_range_boundaries(
    df: DataFrame, sort_col: str, weight_col: str, n_partitions: int
) -> dict[int, Any]:
    """Compute boundaries that split ``sort_col`` into ``n_partitions`` ranges of roughly equal weight.

    Returns the minimum value of each non-empty partition, keyed by partition ID. Each row is assigned by the
    midpoint of its cumulative weight interval. ``df`` is scanned multiple times.
    """
    (total_weight,) = df.agg(F.sum(weight_col)).first()
    if not total_weight:
        return {}
    midpoint = col("before") + col(weight_col) / 2
    partition_id = least(
        floor(midpoint / total_weight * n_partitions), lit(n_partitions - 1)
    )
    with_prefix_sums = with_preceding_weight(
        df.select(sort_col, weight_col), [sort_col], weight_col
    )
    return dict(
        sorted(with_prefix_sums.groupBy(partition_id).agg(F.min(sort_col)).collect())
    )


def step_function(
    value: Column, thresholds: Sequence[Any], results: Sequence[int]
) -> Column:
    """Binary-search the ascending ``thresholds`` and return the result for the last one at or below ``value``.

    Returns 0 if there is no such threshold or ``value`` is null.
    """
    if not thresholds:
        return lit(0).cast("bigint")
    bounds = lit(list(thresholds))
    strides = lit([2**power for power in reversed(range(len(thresholds).bit_length()))])
    bucket_index = aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(bounds, acc + stride - 1) <= value, acc + stride
        ).otherwise(acc),
    )
    return get(lit([0, *results]), bucket_index).cast("bigint")
