"""Conditional aggregation: multiple statistics per key, each with its own filter, in one pass."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

COUNT_DISTINCT = "distinct"
MEDIAN = "median"

MEDIAN_BINS_PER_DOUBLING = 4096


@dataclass(frozen=True)
class Measure:
    """An aggregate that applies ``function`` to column ``value`` over rows matching the SQL condition ``where``.

    ``function`` is ``COUNT_DISTINCT``, ``MEDIAN`` or the name of a SQL aggregate.
    """

    name: str
    function: str
    value: str
    where: str


def aggregate(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Return one row per key with a column for each measure.

    Every step uses map-side aggregation and distinct values are shuffled by key and value, so the
    rows of a hot key are never all sent to one task.
    """
    agg_exprs = [
        _aggregate_expression(measure, measures)
        for measure in measures
        if measure.function != MEDIAN
    ]
    result_df = (
        df.groupBy(*keys).agg(*agg_exprs) if agg_exprs else df.select(*keys).distinct()
    )
    for measure in measures:
        if measure.function == MEDIAN:
            medians_df = exact_median(
                df.filter(measure.where), keys, measure.value, measure.name
            )
            result_df = result_df.join(medians_df, list(keys), "left")
    return result_df


def _aggregate_expression(measure: Measure, all_measures: Sequence[Measure]) -> Column:
    agg_sql = f"{measure.function}({measure.value})"
    if measure.function == COUNT_DISTINCT:
        # Distinct counts of the same expression share one deduplication. Values that match none of
        # their filters are set to NULL, so that they collapse before the shuffle.
        matching = (
            other
            for other in all_measures
            if (other.function, other.value) == (COUNT_DISTINCT, measure.value)
        )
        agg_sql = f"count(DISTINCT IF({' OR '.join(f'({other.where})' for other in matching)}, {measure.value}, NULL))"
    return expr(f"{agg_sql} FILTER (WHERE {measure.where}) AS {measure.name}")


def with_window_measures(
    df: DataFrame, measures_by_keys: Mapping[tuple[str, ...], Sequence[Measure]]
) -> DataFrame:
    """Add per-key measures to every row with window functions, replacing ``aggregate`` and joins with sorts.

    Distinct counts flag the first matching row for each value and sum the flags, so the work is linear in the
    rows per key. All rows of a key go to one task, so hot keys must be filtered out beforehand.
    """
    window_exprs = defaultdict(list)
    for keys, measures in measures_by_keys.items():
        for measure in measures:
            value_sql = f"IF({measure.where}, {1 if measure.value == '*' else measure.value}, NULL)"
            agg_sql = f"{measure.function}({value_sql})"
            if measure.function == COUNT_DISTINCT:
                distinct_keys = (*keys, measure.value)
                flag_col = f"{measure.name}_first"
                running_count = f"count({value_sql}) OVER (PARTITION BY {', '.join(distinct_keys)} ROWS UNBOUNDED PRECEDING)"
                window_exprs[distinct_keys].append(
                    f"{value_sql} IS NOT NULL AND {running_count} = 1 AS {flag_col}"
                )
                agg_sql = f"count_if({flag_col})"
            window_exprs[keys].append(
                f"{agg_sql} OVER (PARTITION BY {', '.join(keys)}) AS {measure.name}"
            )
    # Reverse order puts each key prefix after its longer keys, so its flags already exist and it reuses their sort.
    for keys in sorted(window_exprs, reverse=True):
        df = df.selectExpr("*", *window_exprs[keys])
    return df


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of ``value_col`` per key, averaging the two middle values for even counts.

    Rows are reduced to a count per key and value. The median is first located among narrow log-scale bins
    and then within its bin, so even a high-cardinality key never needs a full sort.
    """
    # A nullable bin would make the join add a null filter to one use of the counts, so they would be computed twice.
    bin_expr = expr(
        f"coalesce(floor(signum({value_col}) * log2(1 + abs({value_col})) * {MEDIAN_BINS_PER_DOUBLING}), 0)"
    )
    counts_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .count()
        .withColumn("band", bin_expr)
    )
    bins_df = counts_df.groupBy(*keys, "band").agg(F.sum("count").alias("count"))
    totals_df = bins_df.withColumns(
        {"before": lit(0), "total": F.sum("count").over(Window.partitionBy(*keys))}
    )
    candidates_df = counts_df.join(
        _select_median_rows(totals_df, keys, "band").drop("count"), [*keys, "band"]
    )
    return (
        _select_median_rows(candidates_df, [*keys, "band"], value_col)
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )


def _select_median_rows(
    counts_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the one or two rows containing the median of ``total`` values; ``before`` is the group's rank offset."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked_df = counts_df.withColumn(
        "before", col("before") + F.sum("count").over(running_window) - col("count")
    )
    return ranked_df.filter("2 * before <= total AND 2 * (before + count) >= total")
