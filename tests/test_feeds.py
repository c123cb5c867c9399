"""Tests for CSV feed ingestion. All lines, including the malformed ones, are synthetic."""

from datetime import date, datetime

from tests.campaigns import write_rows
from tests.comparing import assert_matches_sql
from vouchercast.operators.feeds import validate_lines
from vouchercast.plans import feeds, feeds_sql
from vouchercast.sources.tables import FEED_LINES, read_table

VALID_LINE = "1,2,3,20:1,4,20160301,20160302"

# Each case is (feed, line number, text, expected status, expected reason, expected invalid field).
VALIDATION_CASES = [
    ("offline", 1, VALID_LINE, "skipped", None, None),
    ("nowhere", 2, "\r", "skipped", None, None),
    ("offline", 2, VALID_LINE + "\r", "accepted", None, None),
    ("offline", 2, " 1 , 2 ,null,,  ,null,", "accepted", None, None),
    ("test", 2, "1,2,3,0.9,4,20160701", "accepted", None, None),
    ("online", 2, "1,2,1,fixed,fixed,,20160302", "accepted", None, None),
    ("Offline", 2, VALID_LINE, "rejected", "unknown_feed", None),
    ("test", 2, VALID_LINE, "rejected", "field_count", None),
    ("offline", 2, " ", "rejected", "field_count", None),
    ("offline", 2, '1,2,3,"20,1",4,20160301,', "rejected", "field_count", None),
    (
        "offline",
        9,
        "User_id,Merchant_id,Coupon_id,a,b,c,d",
        "rejected",
        "bad_id",
        "user_id",
    ),
    ("offline", 2, "1,null,x,20:1,4,20160301,", "rejected", "bad_id", "merchant_id"),
    ("offline", 2, "1,2,fixed,fixed,4,20160301,", "rejected", "bad_value", "coupon_id"),
    ("online", 2, "1,2,click,x,fixed,,", "rejected", "bad_value", "action_code"),
    ("offline", 2, "1,2,3,20:1,2km,20160231,", "rejected", "bad_value", "distance"),
    ("offline", 2, VALID_LINE + "\r\r", "rejected", "bad_value", "date_used"),
]


def test_validate_lines_reports_first_failing_rule(spark, tmp_path):
    lines = [
        (line_id, feed, "f.csv", line_no, datetime(2016, 3, 3), text)
        for line_id, (feed, line_no, text, *_) in enumerate(VALIDATION_CASES)
    ]
    validated_df = validate_lines(
        read_table(spark, write_rows(tmp_path, FEED_LINES, lines), FEED_LINES)
    )
    assert (
        validated_df.select(
            "feed", "line_no", "line_text", "status", "reason", "bad_field"
        ).collect()
        == VALIDATION_CASES
    )


def test_load_writes_one_table_per_feed_and_is_idempotent(
    spark, odd_campaign, tmp_path
):
    for _ in range(2):
        feeds.load_csv_feeds(spark, odd_campaign, str(tmp_path))
    excluded_columns = {
        "offline": "action_code",
        "test": "action_code, date_used",
        "online": "distance",
    }
    for feed, columns in excluded_columns.items():
        expected_sql = f"SELECT * EXCLUDE (feed, {columns}) FROM ({feeds_sql.LOADED_LINES}) WHERE feed = '{feed}'"
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / "feeds" / feed)),
            expected_sql,
            odd_campaign,
        )
    quarantine_df = spark.read.parquet(str(tmp_path / "feeds" / "quarantine"))
    assert_matches_sql(quarantine_df, feeds_sql.QUARANTINED_LINES, odd_campaign)


def test_upsert_keeps_redemption_when_unredeemed_record_arrives_late(spark, tmp_path):
    deliveries = [
        (datetime(2016, 3, 5), "1,2,3,20:1,1,20160301,20160304"),
        (datetime(2016, 3, 5), "1,2,3,20:1,2,20160301,20160304"),
        (datetime(2016, 4, 1), "1,2,3,20:1,9,20160301,"),
    ]
    lines = [
        (line_id, "offline", "f.csv", 2, delivered_at, text)
        for line_id, (delivered_at, text) in enumerate(deliveries)
    ]
    state_df = feeds.receipt_state_upsert(
        spark, write_rows(tmp_path, FEED_LINES, lines)
    )
    assert state_df.select("line_id", "distance", "date_used", "label").collect() == [
        (1, 2, date(2016, 3, 4), 1)
    ]
