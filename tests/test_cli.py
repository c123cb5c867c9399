"""Tests for running jobs from the command line."""

import csv
import json

import pytest
from vouchercast.cli import main

RECEIPT_HEADER = [
    "User_id",
    "Merchant_id",
    "Coupon_id",
    "Discount_rate",
    "Distance",
    "Date_received",
]
HEADERS = {
    "offline_log": [*RECEIPT_HEADER, "Date"],
    "offline_test": RECEIPT_HEADER,
    "online_log": [
        "User_id",
        "Merchant_id",
        "Action",
        "Coupon_id",
        "Discount_rate",
        "Date_received",
        "Date",
    ],
}


def test_calendar_option_overrides_windows_and_result_is_written_to_parquet(
    spark, tmp_path
):
    rows = [
        HEADERS["offline_log"],
        "1,1,1,0.9,1,20240105,".split(","),
        "1,1,1,0.9,1,20240205,".split(","),
    ]
    (tmp_path / "offline_log.csv").write_text("\n".join(",".join(row) for row in rows))
    calendar_path = tmp_path / "calendar.json"
    calendar_path.write_text(
        json.dumps(
            [{"name": "february", "label_start": "2024-02-01", "middle_days": 0}]
        )
    )
    main(
        [
            "coupon_history_features",
            "--input",
            str(tmp_path),
            "--output",
            str(tmp_path),
            "--calendar",
            str(calendar_path),
        ]
    )
    stored_df = spark.read.parquet(str(tmp_path / "coupon_history_features"))
    assert stored_df.select("coupon_id", "c_receipts").collect() == [(1, 1)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["score_auc"], "give --input or --table"),
        (
            ["score_auc", "--input", "in", "--round-limit", "5"],
            "takes no --round-limit",
        ),
        (["score_auc", "--table", "receipts=in"], "expected NAME=PATH"),
        (
            ["time_slices", "--input", "in", "--calendar", "absent.json"],
            "is no list of splits",
        ),
    ],
)
def test_invalid_arguments_are_rejected(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main([*arguments, "--output", "out"])
    assert complaint in capsys.readouterr().err
