"""Scalability tests for skew handling, shuffle counts, column pruning and predicate pushdown."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_same_rows, get_physical_plan, session_settings
from vouchercast.features import assembly
from vouchercast.features.assembly import (
    build_feature_table,
    build_grains,
    compute_label_measures,
)
from vouchercast.features.dataset import EXTENDED_FEATURES
from vouchercast.features.definition import WEB
from vouchercast.features.user import USER_HISTORY
from vouchercast.features.web import WEB_ACTIVITY
from vouchercast.features.window import FIRST_LAST_FLAGS
from vouchercast.operators import skew
from vouchercast.operators.measures import exact_median
from vouchercast.operators.skew import Lookup, join_lookups, skew_join, find_hot_keys
from vouchercast.operators.slices import TRAIN
from vouchercast.plans.history_features import merchant_calendar_profile
from vouchercast.plans.inputs import read_datasets, read_slices
from vouchercast.sources.storage import stage

KEY = ("key",)


@pytest.fixture
def as_if_large(spark, eager_salting):
    """Simulate large inputs by disabling automatic broadcast joins and adaptive partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, settings):
        yield


def largest_partition_share(df):
    partition_sizes = (
        df.select("*", spark_partition_id().alias("partition"))
        .toPandas()
        .partition.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


def test_join_lookups_salts_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, 0, id % 2000) AS key")
    lookup = Lookup(
        spark.range(1500).selectExpr("id AS key", "id + 0.5D AS value"), KEY
    )
    hot_keys = find_hot_keys(df, [KEY, ("id",)])
    assert [len(hot.shards) for hot in hot_keys.values()] == [1, 0]

    unsalted_df = join_lookups(df, [lookup], {})
    salted_df = join_lookups(df, [lookup], hot_keys)
    assert_same_rows(salted_df, unsalted_df)
    assert largest_partition_share(unsalted_df) > 1 / 3
    assert largest_partition_share(salted_df) < 0.12


def test_skew_join_salts_key_that_is_hot_on_both_sides(spark, as_if_large):
    left_df = spark.range(3000).selectExpr(
        "id AS left_id", "IF(id < 200, -1, IF(id < 2000, -2, id)) AS key"
    )
    right_df = spark.range(3000).selectExpr(
        "id AS right_id", "IF(id < 150, -1, IF(id < 155, -2, id)) AS key"
    )
    unsalted_df = left_df.join(right_df, "key")
    salted_df = skew_join(left_df, right_df, KEY)
    assert_same_rows(salted_df, unsalted_df)
    assert largest_partition_share(unsalted_df) > 0.7
    assert largest_partition_share(salted_df) < 0.12


def test_hot_user_does_not_skew_window_partitions(spark, as_if_large):
    slices_df = spark.range(6000).selectExpr(
        "'label' AS slice_name",
        "IF(id % 3 = 0, 0, id % 1000) AS user_id",
        "id AS merchant_id",
        "id % 7 AS coupon_id",
        "DATE '2016-05-16' + int(id % 31) AS date_received",
        "date(NULL) AS date_used",
    )
    columns = ["user_id", "merchant_id", "coupon_id", "date_received"]
    measures_df = compute_label_measures(
        slices_df, columns, build_grains(FIRST_LAST_FLAGS)
    )
    assert measures_df.count() == 6000
    assert largest_partition_share(measures_df) < 0.12


def test_find_hot_keys_returns_most_frequent_keys_above_max_shard_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_SHARD_ROWS", 10)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 40)
    df = spark.range(100).selectExpr("id AS key", "explode(sequence(0, id))")
    hot_keys_df = (
        df.where(find_hot_keys(df, [KEY])[KEY].holds()).select("key").distinct()
    )
    assert sorted(key for (key,) in hot_keys_df.collect()) == list(range(60, 100))


def test_distinct_counts_avoid_collect_set_for_large_user_below_hot_key_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_SHARD_ROWS", 10**6)
    slices_df = spark.range(200_001).selectExpr(
        "IF(id = 0, 'label', 'history') AS slice_name",
        "1L AS user_id",
        "id AS merchant_id",
        "id % 1000 AS coupon_id",
        "1 AS distance",
        "0.9D AS discount_rate",
        "DATE '2016-03-02' AS date_received",
        "IF(id % 2 = 1, DATE '2016-03-03', NULL) AS date_used",
    )
    features_df = build_feature_table(slices_df, ("user_id",), USER_HISTORY)
    assert "Window" in get_physical_plan(
        features_df
    ) and "collect_set" not in get_physical_plan(features_df)
    assert features_df.select(
        "u_merchants", "u_timely_merchants", "u_timely_coupons"
    ).first() == (200_000, 100_000, 500)


def test_all_user_grains_share_one_shuffle(spark, odd_campaign):
    grains = [
        g
        for g in build_grains(EXTENDED_FEATURES)
        if g.keys[0] == "user_id" and WEB not in g.origins
    ]
    assert len(grains) == 6
    assert (
        count_shuffles(
            compute_label_measures(
                stage(read_slices(spark, odd_campaign, [TRAIN])), ["user_id"], grains
            )
        )
        == 1
    )


def test_single_grain_uses_one_pruned_scan_with_pushdown_and_no_join(
    spark, odd_campaign
):
    profile_df = merchant_calendar_profile(spark, odd_campaign)
    plan = get_physical_plan(profile_df)
    assert (count_shuffles(profile_df), "Join" in plan) == (1, False)
    assert "GreaterThanOrEqual(date_received,20160302)" in plan
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert (
        read_schema
        == "merchant_id:bigint,coupon_id:bigint,date_received:string,date_used:string"
    )


def test_exact_median_scans_input_once(spark, odd_campaign):
    medians_df = exact_median(
        read_slices(spark, odd_campaign, [TRAIN]),
        ["merchant_id"],
        "discount_rate",
        "median",
    )
    medians_df.collect()
    final_plan, _ = get_physical_plan(medians_df).split("== Initial Plan ==")
    assert final_plan.count("Scan parquet") == 1


def test_dataset_plan_has_no_forced_broadcast_or_python_udfs(
    spark, odd_campaign, as_if_large
):
    plan = get_physical_plan(read_datasets(spark, odd_campaign, [TRAIN]))
    assert not re.findall(
        "Broadcast|Cartesian|SinglePartition|Python|InPandas|InArrow|collect_set", plan
    )


def test_dataset_deduplication_does_not_shuffle_feature_columns(
    spark, odd_campaign, as_if_large, monkeypatch
):
    monkeypatch.setattr(assembly, "MIN_LOT_ROWS", 1)
    plan = get_physical_plan(read_datasets(spark, odd_campaign, [TRAIN]))
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[(\d+)\]: (.*)", plan, re.MULTILINE
    )
    wide_shuffles = [
        columns
        for count, columns in shuffle_inputs
        if int(count) > 50 and "user_id#" in columns
    ]
    assert wide_shuffles and not any(
        "u_receipts#" in columns for columns in wide_shuffles
    )


def test_isolating_hot_user_does_not_broadcast_web_measures_of_other_users(
    spark, eager_salting
):
    date_exprs = "DATE '2016-05-16' AS date_received", "date(NULL) AS date_used"
    key_exprs = (
        "'label' AS slice_name",
        "IF(id % 3 = 0, 0, id) AS user_id",
        "1L AS coupon_id",
    )
    slices_df = stage(spark.range(600).selectExpr(*key_exprs, *date_exprs))
    web_df = spark.range(600).selectExpr(
        "id AS user_id", "0 AS action_code", *date_exprs
    )
    measures_df = compute_label_measures(
        slices_df, ["user_id"], build_grains(WEB_ACTIVITY), web_df
    )
    non_skewed_join, _ = re.findall(
        r"^\(\d+\) (\w+Join)", get_physical_plan(measures_df), re.MULTILINE
    )
    assert (non_skewed_join, measures_df.dropna().count()) == ("SortMergeJoin", 401)


def test_screening_finds_same_hot_keys_and_prunes_most_rare_keys(
    spark, as_if_large, monkeypatch
):
    # The shard size is 100 rows, so key -2 (101 rows) is hot and key -3 (100 rows) is not.
    key_expr = "CASE WHEN id < 900 THEN -1 WHEN id <= 1000 THEN -2 WHEN id <= 1100 THEN -3 WHEN id > 1400 THEN id END AS key"
    df = spark.range(12_800).selectExpr("id", key_expr)
    key_sets = [("id",), KEY]
    candidate_dfs = []
    original_screen = skew._in_overfull_cells
    monkeypatch.setattr(skew, "MIN_SCREENED_ROWS", 1)
    monkeypatch.setattr(
        skew,
        "_in_overfull_cells",
        lambda *args: candidate_dfs.append(original_screen(*args)) or candidate_dfs[-1],
    )
    hot_keys = find_hot_keys(df, key_sets, screen=True)
    assert hot_keys == find_hot_keys(df, key_sets) and sorted(
        hot_keys[KEY].shards.values()
    ) == [2, 4, 16]
    assert candidate_dfs[0].distinct().count() < 200
    assert not find_hot_keys(df, [("id",)], screen=True)["id",]
