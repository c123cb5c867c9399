"""Per-key running totals that avoid sorting all of a key's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

# Bins are log-scaled: about 1 / BINS_PER_UNIT wide near 0, and abs(value) / BINS_PER_UNIT wide far from it.
BINS_PER_UNIT = 2**16


def with_running_totals(
    counts: DataFrame,
    keys: Sequence[str],
    order_column: str,
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add per-key sums of ``sum_columns`` over lower ``order_column`` values (``_below``) and all rows (``_total``).

    ``counts`` must have one row per key and value, with no nulls in either. It is read twice. Values are sorted only
    within narrow bins, and only the bin totals are sorted across a whole key.
    """
    # A nullable bin would make the join add a null filter to one branch, so the counts would be computed twice.
    bin_id = expr(
        f"coalesce(rint(signum({order_column}) * log1p(abs({order_column})) * {BINS_PER_UNIT}), 0)"
    )
    binned_counts = counts.withColumn("band", bin_id)
    bin_totals = binned_counts.groupBy(*keys, "band").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    key_window = Window.partitionBy(*keys)
    bin_window = key_window.orderBy("band").rowsBetween(Window.unboundedPreceding, 0)
    value_window = (
        Window.partitionBy(*keys, "band")
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = bin_totals.select(
        *keys,
        "band",
        *(
            (F.sum(name).over(bin_window) - col(name)).alias(f"{name}_below")
            for name in sum_columns
        ),
        *(F.sum(name).over(key_window).alias(f"{name}_total") for name in sum_columns),
    )
    prefix_sums = {
        f"{name}_below": col(f"{name}_below")
        + F.sum(name).over(value_window)
        - col(name)
        for name in sum_columns
    }
    return (
        binned_counts.join(offsets, [*keys, "band"])
        .withColumns(prefix_sums)
        .drop("band")
    )
