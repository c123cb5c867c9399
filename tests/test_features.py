"""Tests for error-prone feature rules against hand-computed values."""

import random
import statistics

import pytest
from pytest import approx

from tests.campaigns import write_campaign
from tests.comparing import assert_same_rows
from vouchercast.features.assembly import build_grains
from vouchercast.features.conditions import with_condition_columns
from vouchercast.features.dataset import (
    EXTENDED_FEATURES,
    EXTENDED_INPUTS,
    BASE_INPUTS,
    STANDARD_INPUTS,
)
from vouchercast.features.selection import get_input_families
from vouchercast.features.user import USER_HISTORY
from vouchercast.operators.measures import aggregate, with_window_measures, exact_median
from vouchercast.operators.slices import TRAIN
from vouchercast.plans import history_features, window_features
from vouchercast.plans.inputs import read_slices
from vouchercast.sources.reports import report_table

HISTORY_ROWS = [
    (
        1,
        1,
        10,
        "200:20",
        "1",
        "20160302",
        "20160305",
    ),  # received on the first day of the history window, redeemed in time
    (1, 1, 10, "200:20", None, "20160310", None),  # never redeemed, distance unknown
    (1, 2, 11, "0.9", "5", "20160401", "20160420"),  # redeemed too late
    (1, 2, 12, "0.95", "2", "20160410", "20160408"),  # used before it was received
    (
        2,
        1,
        10,
        "20:1",
        "0",
        "20160430",
        "20160515",
    ),  # redeemed on day 15, after the history window ends
    (2, 1, None, None, "3", "20160420", None),  # has a received date but no coupon
]
LABEL_ROWS = [
    (1, 1, 10, "200:20", "1", "20160516", None),
    (1, 1, 10, "200:20", "1", "20160516", None),
    (1, 1, 11, "0.9", "1", "20160520", None),
    (1, 2, 12, "0.95", "1", "20160601", None),
    (1, 2, None, None, "1", "20160601", None),
    (2, 3, None, "100:5", "1", "20160615", None),
    (3, 3, None, None, None, "20160615", None),
]
WEB_ROWS = [
    (1, 9, "0", None, None, None, None),
    (1, 9, "1", "fixed", "fixed", "20160401", "20160401"),
    (1, 9, "2", "100", "0.9", "20160402", None),
    (
        1,
        9,
        None,
        "101",
        "50:5",
        "20160630",
        None,
    ),  # null action, dated after the label window
]


@pytest.fixture(scope="module")
def features_by_key(spark, tmp_path_factory):
    campaign = write_campaign(
        tmp_path_factory.mktemp("by_hand"),
        offline_log=HISTORY_ROWS + LABEL_ROWS,
        online_log=WEB_ROWS,
    )

    def collect_by_key(job, key_count=1):
        return {
            row[0] if key_count == 1 else row[:key_count]: row
            for row in job(spark, campaign).collect()
        }

    return collect_by_key


def get_fields(row, names):
    return [row[name] for name in names.split()]


def test_user_history(features_by_key):
    users = features_by_key(history_features.user_history_features)
    assert get_fields(
        users[1], "u_receipts u_redeemed u_unredeemed u_redeem_rate u_merchants"
    ) == [4, 3, 1, 0.75, 2]
    # An unknown distance counts as -1 in the overall aggregates but is excluded from the timely ones.
    assert get_fields(
        users[1], "u_max_distance u_min_distance u_mean_distance u_timely_min_distance"
    ) == [5, -1, 1.75, 1]
    # The timely count is a distinct merchant count, so redemptions per timely merchant can exceed 1.
    assert get_fields(
        users[1],
        "u_timely_merchants u_timely_merchant_share u_redeemed_per_timely_merchant",
    ) == [1, 0.5, 3]
    assert get_fields(
        users[1], "u_timely_coupon_share u_timely_median_discount"
    ) == approx([1 / 3, 0.9])
    # Gap statistics include late redemptions and exclude negative gaps.
    assert get_fields(users[1], "u_mean_gap u_min_gap") == [11, 3]
    assert get_fields(
        users[2], "u_receipts u_redeemed u_timely_median_discount u_min_gap"
    ) == [1, 1, 0.95, 15]
    assert set(users[3][1:]) == {0}


def test_merchant_history(features_by_key):
    merchants = features_by_key(history_features.merchant_history_features)
    assert merchants[1][1:] == approx((3, 2, 2, 2 / 3, 1, 1, 2, 1, 9, 3, 1, 1))
    assert merchants[2][1:] == (2, 1, 2, 1, 0, 2, 1, 2, 0, 0, 0, 0)
    assert set(merchants[3][1:]) == {0}


def test_coupon_history(features_by_key):
    coupons = features_by_key(history_features.coupon_history_features)
    # The unredeemed receipt contributes 0 days to the mean gap: (3 + 0 + 15) / 3.
    assert coupons[10][1:] == approx((3, 2, 1, 2, 2 / 3, 1 / 3, 6, 200))
    assert coupons[11][1:] == (1, 0, 1, 0, 0, 1, 0, 0)
    assert coupons[12][1:] == (1, 1, 0, 0, 1, 0, 0, 0)
    # Rows without a coupon count as negatives for coupon ID -1, but not as receipts.
    assert coupons[-1][1:] == (0, 0, 1, 0, 0, 0, 0, 0)


def test_discounts_join_on_rate_and_missing_discount_never_matches(features_by_key):
    pairs = features_by_key(history_features.user_discount_history_features, 2)
    assert pairs[1, 0.9][2:] == approx((3, 1, 2, 1 / 3))
    assert pairs[2, 0.95][2:] == (1, 1, 0, 1)
    assert pairs[1, -1][2:] == (0, 0, 0, 0)


def test_affinity_is_relative_to_user_and_merchant_totals(features_by_key):
    pairs = features_by_key(history_features.user_merchant_affinity, 2)
    assert pairs[1, 1][2:] == approx((1, 1, 3, 1, 2, 1, 1, 1 / 3, 1 / 2, 1, 1))
    assert (2, 1) not in pairs


def test_web_features_cover_all_dates_and_count_coupon_claims_as_use(features_by_key):
    users = features_by_key(history_features.web_user_features)
    assert users[1][1:] == approx((3, 1, 1 / 3, 1, 1 / 3, 3, 1, 3, 2, 2 / 3))
    assert set(users[2][1:]) == {0}


def test_first_last_flags_include_ties_and_use_only_dates_of_coupon_rows(
    features_by_key,
):
    flags = {
        key: row[4:]
        for key, row in features_by_key(
            window_features.window_first_last_flags, 3
        ).items()
    }
    assert flags == {
        (1, 1, 10): (1, 0, 1, 1, 1, 0),
        (1, 1, 11): (0, 1, 1, 1, 0, 0),
        (1, 2, 12): (1, 1, 1, 1, 0, 1),
        (1, 2, -1): (1, 1, 0, 0, 0, 1),
        (2, 3, -1): (0, 0, 0, 0, 0, 0),
        (3, 3, -1): (0, 0, 0, 0, 0, 0),
    }


def test_window_counts_include_duplicate_rows(features_by_key):
    receipt_mix = features_by_key(window_features.window_receipt_mix, 3)
    assert get_fields(
        receipt_mix[1, 1, 10],
        "wu_receipts wu_threshold wu_other_share wuc_receipts wum_receipts",
    ) == [4, 2, 0.5, 2, 3]
    offers = features_by_key(window_features.window_offer_popularity, 3)
    assert offers[1, 10, 0.9][3:] == (2, 1, 1, 3, 2, 1, 2, 3, 2, 1)
    assert offers[2, -1, 0.95][3:] == (0, 0, 0, 1, 1, 1, 0, 0, 0, 0)


def test_exact_median_averages_middle_values_and_handles_duplicates(spark):
    groups = {
        "one": [4],
        "pair": [1, 4],
        "odd": [1, 1, 9],
        "even": [1, 1, 2, 2],
        "inner": [1, 2, 2, 9],
    }
    groups["gap"] = [None, 3]
    df = report_table(
        spark,
        [(key, v) for key, values in groups.items() for v in values],
        "key string, v int",
    )
    medians = dict(exact_median(df, ["key"], "v", "median").collect())
    assert medians == {
        "one": 4,
        "pair": 2.5,
        "odd": 1,
        "even": 1.5,
        "inner": 2,
        "gap": 3,
    }


def test_exact_median_is_correct_within_and_across_buckets(spark):
    rng = random.Random(4)
    samplers = [
        rng.random,
        lambda: rng.gauss(0.9, 1e-6),
        lambda: rng.uniform(-1e9, 1e9),
        lambda: rng.randint(-2, 2),
    ]
    groups = {
        key: [float(samplers[key % 4]()) for _ in range(key // 4 + 1)]
        for key in range(200)
    }
    df = report_table(
        spark,
        [(key, v) for key, values in groups.items() for v in values],
        "key int, v double",
    )
    medians = dict(exact_median(df, ["key"], "v", "median").collect())
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_window_measures_match_grouped_aggregation(spark, odd_campaign):
    facts_df = with_condition_columns(read_slices(spark, odd_campaign, [TRAIN]))
    (grain,) = build_grains(USER_HISTORY)
    aggregated_df = aggregate(facts_df, grain.keys, grain.measures)
    assert_same_rows(
        with_window_measures(facts_df, {grain.keys: grain.measures})
        .select(*aggregated_df.columns)
        .distinct(),
        aggregated_df,
    )


def test_measure_column_names_are_unique():
    names = [
        measure.name.lower()
        for grain in build_grains(EXTENDED_FEATURES)
        for measure in grain.measures
    ]
    assert len(names) == len(set(names))


def test_inputs_are_unique_and_belong_to_one_family():
    assert (len(set(STANDARD_INPUTS)), len(set(EXTENDED_INPUTS))) == (115, 271)
    family_inputs = [name for names in get_input_families().values() for name in names]
    assert sorted([*BASE_INPUTS, *family_inputs]) == sorted(EXTENDED_INPUTS)
