"""Utilities for profiling, validating and selecting model inputs."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, posexplode

from vouchercast.features.dataset import (
    EXTENDED_FEATURES,
    OPTIONAL_BASE_INPUTS,
    STANDARD_FEATURES,
    get_input_columns,
)

# Inputs with an importance at or below this threshold are dropped.
IMPORTANCE_THRESHOLD = 10


def input_array(inputs: Sequence[str]) -> Column:
    """Combine the input columns into an array of doubles."""
    return expr(
        f"CAST(array({', '.join(f'double({name})' for name in inputs)}) AS ARRAY<DOUBLE>)"
    )


def to_input_matrix(values: pa.ListArray, input_count: int) -> np.ndarray:
    """Convert a batch of ``input_array`` values to a matrix with one contiguous row per input. Nulls become NaN."""
    return (
        values.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(values), input_count)
        .T.copy()
    )


def input_checksum(inputs: Sequence[str]) -> Column:
    """Return a per-row checksum of the inputs, for comparing two builds without listing every column."""
    # Sum in groups to keep the expression tree shallow.
    group_sums = (
        " + ".join(f"double({name})" for name in group)
        for group in itertools.batched(inputs, 16)
    )
    return expr(" + ".join(f"({group_sum})" for group_sum in group_sums))


def validate_input_schemas(datasets: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` unless all datasets have the same input names, types and order."""
    schemas = {}
    for name, dataset in datasets.items():
        dtypes = dict(dataset.dtypes)
        schemas[name] = [
            (column, dtypes[column]) for column in get_input_columns(dataset)
        ]
    (first_name, expected_schema), *other_schemas = schemas.items()
    for name, schema in other_schemas:
        if schema != expected_schema:
            schema_diff = sorted(set(schema) ^ set(expected_schema)) or "their order"
            raise ValueError(
                f"The inputs of {name} and {first_name} differ in {schema_diff}"
            )


def summarize_inputs(
    dataset: DataFrame,
    inputs: Sequence[str],
    agg_exprs: Sequence[Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``inputs`` into a ``value`` column and apply ``agg_exprs``, returning one row per group and input."""
    unpivoted_df = dataset.select(
        *group_by, posexplode(input_array(inputs)).alias("input_no", "value")
    )
    summary_df = unpivoted_df.groupBy(*group_by, "input_no").agg(*agg_exprs)
    feature_name = get(lit(list(inputs)).cast("array<string>"), "input_no")
    return summary_df.withColumn("input_no", feature_name).withColumnRenamed(
        "input_no", "feature_name"
    )


def select_inputs_by_importance(
    inputs: Sequence[str],
    importance_df: DataFrame,
    threshold: int = IMPORTANCE_THRESHOLD,
) -> dict[str, int | None]:
    """Return the inputs whose importance is missing or above ``threshold``, in order, mapped to their importance.

    Names must match exactly. At most one row per input is collected, regardless of the size of ``importance_df``.
    """
    matched_df = importance_df.filter(col("feature_name").isin(*inputs))
    importances = dict(
        matched_df.groupBy("feature_name").agg(F.min("importance")).collect()
    )
    return {
        name: importances.get(name)
        for name in inputs
        if importances.get(name) is None or importances[name] > threshold
    }


def get_input_families() -> dict[str, list[str]]:
    """Group all features and optional base inputs by tier, origin and whether they are keyed by user."""
    families = defaultdict(list, optional_calendar=list(OPTIONAL_BASE_INPUTS))
    for name, feature in EXTENDED_FEATURES.items():
        scope, _ = feature.needs[0]
        tier = "standard" if name in STANDARD_FEATURES else "optional"
        families[
            f"{tier}_{scope.origin}_{'user' if 'user_id' in scope.keys else 'offer'}"
        ].append(name)
    return dict(families)
