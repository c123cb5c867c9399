"""Tests for splits, their time slices and writing the normalized logs."""

from datetime import date

import pytest

from tests.campaigns import write_campaign
from vouchercast.operators.slices import (
    SCORING,
    TRAIN,
    Split,
    partition_splits_by_purpose,
)
from vouchercast.plans.logs import normalized_store_log, time_slices

SHORT_SPLIT_KWARGS = {
    "label_start": date(2020, 1, 10),
    "label_days": 2,
    "middle_days": 3,
    "history_days": 4,
}

# (date_received, date_used) pairs. The list index is the user ID.
RECEIVED_USED_DATES = [
    ("20200102", None),
    ("20200103", None),
    (" 20200106", "20200107"),
    ("20200107", "20200110"),
    ("20200110", "20200104"),
    ("20200111  ", None),
    ("20200112", None),
    (None, "20200106"),
    (None, None),
]


@pytest.fixture
def campaign(tmp_path):
    store_rows = [
        (user_id, 1, 1, "0.9", "1", *dates)
        for user_id, dates in enumerate(RECEIVED_USED_DATES)
    ]
    scoring_rows = [(20, 1, 1, "0.9", "1", "19990101"), (21, 1, 1, "0.9", "1", None)]
    return write_campaign(
        tmp_path / "input", offline_log=store_rows, offline_test=scoring_rows
    )


def get_users_by_slice(slices_df):
    return slices_df.toPandas().groupby("slice_name").user_id.apply(sorted).to_dict()


def test_windows_match_split_parameters_and_exclude_end_date(spark, campaign):
    slices_df = time_slices(
        spark, campaign, splits=[Split("short", **SHORT_SPLIT_KWARGS)]
    )
    assert get_users_by_slice(slices_df) == {
        "history": [1, 2],
        "middle": [2],
        "label": [4, 5],
    }


def test_history_by_use_includes_purchases_and_excludes_coupons_redeemed_later(
    spark, campaign
):
    slices_df = time_slices(
        spark,
        campaign,
        splits=[Split("short", **SHORT_SPLIT_KWARGS, history_by_use=True)],
    )
    assert get_users_by_slice(slices_df)["history"] == [1, 4, 7]


def test_label_partition_contains_all_scoring_receipts_and_is_readable_directly(
    spark, campaign, tmp_path
):
    time_slices(
        spark,
        campaign,
        str(tmp_path),
        [Split("2020", **SHORT_SPLIT_KWARGS, scoring=True)],
    )
    label_df = spark.read.parquet(
        str(tmp_path / "time_slices" / "split_name=2020" / "slice_name=label")
    )
    assert sorted(label_df.select("user_id", "date_used").collect()) == [
        (20, None),
        (21, None),
    ]


def test_invalid_splits_are_rejected(spark, campaign):
    with pytest.raises(ValueError, match="cannot be empty"):
        Split("backwards", date(2020, 1, 1), history_days=0)
    with pytest.raises(ValueError, match="different names"):
        time_slices(spark, campaign, splits=[TRAIN, Split("train", date(2020, 1, 1))])
    for splits in ([TRAIN], [SCORING]):
        with pytest.raises(ValueError, match="exactly one scoring split"):
            partition_splits_by_purpose(splits)


def test_rerun_overwrites_only_its_output_table(spark, campaign, tmp_path):
    for _ in range(2):
        normalized_store_log(spark, campaign, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "normalized_store_log")).count() == len(
        RECEIVED_USED_DATES
    )
    assert (tmp_path / "input" / "offline_log.parquet").exists()
