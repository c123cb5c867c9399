"""Tests for sketch-based estimates against exact counts and medians."""

import pytest

from tests.comparing import run_sql
from vouchercast.operators.sketches import estimate_merchant_medians, estimate_reach
from vouchercast.plans.estimates import approx_distinct_features, approx_median_features
from vouchercast.plans.inputs_sql import ALL_RECEIPTS

MEDIAN_SOURCE_COLUMNS = {
    "approx_median_discount": "discount_rate",
    "approx_median_distance": "distance",
    "approx_median_min_spend": "min_spend",
}


@pytest.fixture(scope="module")
def busy_merchants(spark):
    """Return receipts with groups far too large for the sketches to be exact."""
    return spark.range(300_000).selectExpr(
        "pmod(hash(id), 120000) * 1L AS user_id",
        "floor(log2(id + 1)) AS merchant_id",
        "id % 3 AS coupon_id",
        "pmod(hash(id, 1), 100000) / 100000 AS discount_rate",
        "pmod(hash(id, 2), 12) - 1 AS distance",
        "-1 AS min_spend",
        "IF(id % 5 = 1, DATE '2016-05-01', NULL) AS date_used",
    )


def assert_reach_is_close(estimates_df, receipts_pdf):
    exact_counts = {
        (entity, key): (
            len(group),
            group.user_id.nunique(),
            group[group.date_used.notna()].user_id.nunique(),
        )
        for entity in ("merchant", "coupon")
        for key, group in receipts_pdf.groupby(f"{entity}_id")
    }
    estimated_counts = {row[:2]: row[2:] for row in estimates_df.collect()}
    assert estimated_counts.keys() == exact_counts.keys()
    for key, (row_count, *distinct_counts) in exact_counts.items():
        assert estimated_counts[key][0] == row_count
        for estimate, exact in zip(estimated_counts[key][1:], distinct_counts):
            assert abs(estimate - exact) <= max(0.05 * exact, 2)
            assert (estimate == 0) == (exact == 0)


def assert_medians_are_close(estimates_df, receipts_pdf):
    receipts_by_merchant = dict(iter(receipts_pdf.groupby("merchant_id")))
    rows = estimates_df.collect()
    assert {row.merchant_id: row.receipts for row in rows} == {
        key: len(group) for key, group in receipts_by_merchant.items()
    }
    for row in rows:
        for median_col, source_col in MEDIAN_SOURCE_COLUMNS.items():
            values = receipts_by_merchant[row.merchant_id][source_col]
            known_values = values[values != -1]
            if known_values.empty:
                assert row[median_col] == 0
            else:
                assert (
                    min(
                        (known_values <= row[median_col]).mean(),
                        (known_values >= row[median_col]).mean(),
                    )
                    >= 0.49
                )


@pytest.mark.parametrize("name", ["sample_campaign", "odd_campaign"])
def test_campaign_estimates_are_within_tolerance(spark, request, name):
    campaign = request.getfixturevalue(name)
    receipts_pdf = run_sql(ALL_RECEIPTS, campaign).to_pandas()
    assert_reach_is_close(approx_distinct_features(spark, campaign), receipts_pdf)
    assert_medians_are_close(approx_median_features(spark, campaign), receipts_pdf)


def test_large_group_estimates_are_within_tolerance(busy_merchants):
    receipts_pdf = busy_merchants.toArrow().to_pandas()
    assert_reach_is_close(estimate_reach(busy_merchants), receipts_pdf)
    assert_medians_are_close(estimate_merchant_medians(busy_merchants), receipts_pdf)
