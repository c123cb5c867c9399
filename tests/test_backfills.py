"""Tests for rolling-window features and their backfilled tables."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.campaigns import write_campaign
from tests.comparing import assert_matches_sql, assert_same_rows, get_file_mtimes
from vouchercast.operators.bitmaps import (
    to_bitmaps,
    cardinality,
    union_bitmaps,
    subtract_bitmaps,
)
from vouchercast.operators.slices import HISTORY, LONG_SCORING, SCORING, TRAIN
from vouchercast.plans import backfills, backfills_sql
from vouchercast.plans.history_features import user_history_features
from vouchercast.plans.merchant_days import MerchantDailySummaries
from vouchercast.sources.reports import report_table


def test_single_week_backfill_overwrites_only_its_partition_and_matches_user_history(
    spark, odd_campaign, tmp_path
):
    backfills.rolling_window_features(spark, odd_campaign, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    week_df = backfills.rolling_window_features(
        spark, odd_campaign, str(tmp_path), label_start=date(2016, 5, 16)
    )
    changed_partitions = {
        path.parent.name
        for path, _ in mtimes_before.items() ^ get_file_mtimes(tmp_path).items()
    }
    assert changed_partitions == {"label_start=2016-05-16"}

    stored_df = spark.read.parquet(str(tmp_path / "weekly_user_history")).select(
        *week_df.columns
    )
    assert_matches_sql(stored_df, backfills_sql.ROLLING_WINDOW_FEATURES, odd_campaign)
    history_df = (
        user_history_features(spark, odd_campaign)
        .filter("u_receipts > 0")
        .select(*week_df.columns[1:])
    )
    assert_same_rows(
        week_df.drop("label_start").join(history_df, "user_id", "left_semi"), history_df
    )


def test_label_start_must_be_a_monday(spark, odd_campaign):
    with pytest.raises(ValueError, match="not a Monday"):
        backfills.rolling_window_features(
            spark, odd_campaign, label_start=date(2016, 5, 17)
        )


def test_trailing_features_use_only_the_previous_sixty_days(spark, tmp_path):
    date_pairs = [
        ("20160101", "20160105"),
        ("20160105", None),
        ("20160106", None),
        ("20160301", None),
        ("20160302", None),
    ]
    campaign = write_campaign(
        tmp_path, offline_log=[(1, 1, 1, "0.9", "1", *pair) for pair in date_pairs]
    )
    rows = sorted(backfills.trailing_receipt_features(spark, campaign).collect())
    assert [(row.pair_receipts, row.pair_redeemed) for row in rows] == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 1),
        (3, 0),
    ]


def test_union_of_daily_bitmaps_gives_exact_distinct_counts(spark):
    members = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**32, 2**63 - 1]
    rows = [
        ("all", day, member) for day in range(3) for member in members[day:] * 2
    ] + [("none", 0, None)]
    daily_df = union_bitmaps(
        to_bitmaps(report_table(spark, rows, "key string, day int, id bigint"), "id"),
        ["key", "day"],
    )
    counts_df = (
        union_bitmaps(daily_df, ["key"]).groupBy("key").agg(cardinality(lit(True)))
    )
    assert dict(counts_df.collect()) == {"all": len(members), "none": 0}


def test_subtract_bitmaps_keeps_only_new_members(spark):
    def make_bitmaps(**members_by_key):
        rows = [
            (key, member)
            for key, members in members_by_key.items()
            for member in members
        ]
        return to_bitmaps(report_table(spark, rows, "key string, id bigint"), "id")

    left_df = union_bitmaps(
        make_bitmaps(a=[-1, 0, 1, 63, 64, 2**63 - 1], b=[5], c=[5]), ["key"]
    )
    difference_df = subtract_bitmaps(
        left_df, make_bitmaps(a=[0, 63, 63, 64, 65], b=[5], d=[5]), ["key"]
    )
    assert_same_rows(
        difference_df, union_bitmaps(make_bitmaps(a=[-1, 1, 2**63 - 1], c=[5]), ["key"])
    )


def test_shifted_window_processes_only_new_and_restated_days(spark, tmp_path):
    def write_log(name, receipts):
        return write_campaign(
            tmp_path / name,
            offline_log=[(u, 1, c, "0.9", "1", *dates) for u, c, *dates in receipts],
        )

    april_rows = [(1, 5, "20160420", None), (2, 5, "20160421", None)]
    june_rows = [(1, 6, "20160601", "20160602")]
    train_summaries, scoring_summaries = (
        MerchantDailySummaries(spark, str(tmp_path), split.periods()[HISTORY])
        for split in (TRAIN, SCORING)
    )
    assert len(train_summaries.complete(write_log("until_april", april_rows))) == 60
    with pytest.raises(FileNotFoundError, match="46 days from 2016-05-01 on"):
        scoring_summaries.features()

    # Stored days must be reused: the first call's log lacks April, and the second call gets no log at all.
    assert min(scoring_summaries.complete(write_log("from_may", june_rows))) == date(
        2016, 5, 1
    )
    assert scoring_summaries.complete({}) == []
    assert_same_rows(
        scoring_summaries.features(),
        backfills.merchant_features(
            spark, write_log("whole", april_rows + june_rows), SCORING
        ),
    )

    corrected_log = write_log("corrected", [(1, 5, "20160420", "20160501")])
    restated_days = [date(2016, 4, 20), date(2016, 4, 21)]
    assert (
        scoring_summaries.complete(corrected_log, restated=restated_days)
        == restated_days
    )
    assert scoring_summaries.features().collect() == [(1, 2, 2, 1, 2, 1.0)]


def test_daily_summaries_support_history_filtered_by_date_used(
    spark, odd_campaign, tmp_path
):
    summaries = MerchantDailySummaries(
        spark, str(tmp_path), LONG_SCORING.periods()[HISTORY]
    )
    summaries.complete(odd_campaign)
    assert_same_rows(
        summaries.features(),
        backfills.merchant_features(spark, odd_campaign, LONG_SCORING),
    )
