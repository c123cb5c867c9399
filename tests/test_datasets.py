"""Tests for the columns of the stored datasets and for the resumable build."""

import logging
from dataclasses import replace
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql
from vouchercast.features.selection import (
    validate_input_schemas,
    select_inputs_by_importance,
)
from vouchercast.sources.reports import report_table


def assert_stored(spark, path, query, campaign, column_count):
    stored_df = spark.read.parquet(str(path))
    assert len(stored_df.columns) == column_count
    assert_matches_sql(
        stored_df, f"SELECT {', '.join(stored_df.columns)} FROM ({query})", campaign
    )
    return stored_df


def flatten_plan(plan):
    children = plan.children()
    return [
        plan,
        *(
            node
            for i in range(children.size())
            for node in flatten_plan(children.apply(i))
        ),
    ]


def test_feature_selection_drops_only_exact_name_matches_at_or_below_threshold(spark):
    rows = [("a", 10), ("b", 11), ("C", 0), ("d ", 0), ("label", 1), ("e", -5)]
    importance_df = report_table(spark, rows, "feature_name string, importance bigint")
    assert select_inputs_by_importance(["e", "d", "c", "b", "a"], importance_df) == {
        "d": None,
        "c": None,
        "b": 11,
    }


@pytest.mark.parametrize("other", ["a int", "a int, b int", "b double, a int"])
def test_mismatched_input_schemas_are_rejected(spark, other):
    labelled_df = report_table(spark, [], "user_id bigint, a int, b double, label int")
    validate_input_schemas({"train": labelled_df, "test": labelled_df.drop("label")})
    with pytest.raises(ValueError, match="inputs of test and train differ"):
        validate_input_schemas(
            {"train": labelled_df, "test": report_table(spark, [], other)}
        )
