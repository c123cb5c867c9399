"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import random
import shutil
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.campaigns import write_rows
from vouchercast.sources.tables import STORE_LOG
from vouchercast.streaming import counters, ingest
from vouchercast.streaming.runner import STATE_STORE_SETTINGS


def test_empty_and_duplicate_batches_add_no_receipts(spark, tmp_path):
    receipt = (1, 2, 3, "20:1", None, "20160301", None)
    reformatted_duplicate = (1, 2, 3, " 020:1 ", "null", "20160301 ", "")
    for batch_index, rows in enumerate(
        [[receipt, receipt], [], [reformatted_duplicate]]
    ):
        write_rows(tmp_path, STORE_LOG, rows, f"delivery-{batch_index}")
        assert (
            ingest.stream_labelled_receipts(spark, str(tmp_path), str(tmp_path)).count()
            == 1
        )


def test_user_is_counted_once_per_window_despite_late_and_duplicate_events(
    spark, tmp_path
):
    march_row = (1, 2, 3, "0.9", None, "20160301", None)
    february_row = (1, 2, 4, "0.9", None, "20160229", "20160316")
    for batch_index, rows in enumerate(
        [[march_row], [march_row, february_row, (2, *march_row[1:])]]
    ):
        write_rows(tmp_path, STORE_LOG, rows, f"delivery-{batch_index}")
        reach_df = counters.stream_sliding_merchant_reach(
            spark, str(tmp_path), str(tmp_path)
        )
    assert sorted(reach_df.drop("merchant_id").collect()) == [
        (date(2016, 1, 1), 1, 1, 1, 1, 0, 1.0, 1.0),
        (date(2016, 1, 16), 2, 1, 2, 1, 0, 0.5, 0.5),
        (date(2016, 1, 31), 2, 1, 2, 1, 0, 0.5, 0.5),
        (date(2016, 2, 15), 2, 1, 2, 1, 0, 0.5, 0.5),
        (date(2016, 3, 1), 2, 0, 1, 0, 0, 0.0, 0.0),
    ]


def test_stream_with_lost_checkpoint_fails_instead_of_dropping_rows(spark, tmp_path):
    write_rows(
        tmp_path, STORE_LOG, [(1, 2, 3, "20:1", None, "20160301", None)], "first"
    )
    ingest.stream_labelled_receipts(spark, str(tmp_path), str(tmp_path))
    shutil.rmtree(tmp_path / "labelled_receipts" / "progress")
    write_rows(
        tmp_path, STORE_LOG, [(4, 2, 3, "20:1", None, "20160301", None)], "second"
    )
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="belongs to another stream"):
            ingest.stream_labelled_receipts(spark, str(tmp_path), str(tmp_path))


def test_csv_stream_uses_rocksdb_state_store_and_rerun_is_idempotent(spark, tmp_path):
    input_folder = tmp_path / "online_log.csv"
    input_folder.mkdir()
    for name in ("monday.csv", "tuesday.csv"):
        header = "User_id,Merchant_id,Action,Coupon_id,Discount_rate,Date_received,Date"
        (input_folder / name).write_text(f"{header}\n7,1,0,null,null,null,20160301")
    for _ in range(2):
        features_df = counters.stream_web_user_features(
            spark, str(tmp_path), str(tmp_path)
        )
        assert features_df.select("user_id", "o_clicks").collect() == [(7, 2)]
    assert (
        "RocksDB"
        in (tmp_path / "web_user_features" / "progress" / "offsets" / "0").read_text()
    )
    assert [spark.conf.get(key, None) for key in STATE_STORE_SETTINGS] == [None] * len(
        STATE_STORE_SETTINGS
    )
