"""Tests for locating and reading the input tables. All malformed files are synthetic."""

import gzip

import pytest
from pyspark.errors import PySparkException

from tests.campaigns import write_rows
from vouchercast.operators.normalize import normalize_store_log
from vouchercast.sources.tables import (
    SCORING_RECEIPTS,
    STORE_LOG,
    WEB_LOG,
    MultiLineCsv,
    read_table,
    find_table_paths,
)

STORE_HEADER = "User_id,Merchant_id,Coupon_id,Discount_rate,Distance,Date_received,Date"


def test_csv_and_parquet_inputs_normalize_to_same_rows(spark, tmp_path):
    lines = [
        STORE_HEADER,
        "1,2,3,20:1,0,20160301,null",
        " 4 ,5,null,,null,null,20160302",
        "6,7,x, 0.9 ,2km,20160231,",
    ]
    (tmp_path / "offline_log.csv").write_text(
        "\ufeff" + "\r\n".join(lines), encoding="utf-8"
    )
    rows = [
        (1, 2, 3, "20:1", "0", "20160301", None),
        (4, 5, *[None] * 4, "20160302"),
        (6, 7, None, "0.9", *[None] * 3),
    ]
    csv_rows, parquet_rows = (
        normalize_store_log(read_table(spark, folder, STORE_LOG)).collect()
        for folder in (str(tmp_path), write_rows(tmp_path / "tables", STORE_LOG, rows))
    )
    assert csv_rows == parquet_rows


def test_reads_gzipped_csv_and_matches_columns_by_name(spark, tmp_path):
    path = tmp_path / "web.csv.gz"
    text = "Date,note,ACTION,Coupon_id,Discount_rate,Date_received,Merchant_id,User_id\n20160301,x,1,fixed,fixed,,,7"
    path.write_bytes(gzip.compress(text.encode()))
    df = read_table(spark, {WEB_LOG: str(path)}, WEB_LOG)
    assert df.collect() == [(7, None, "1", "fixed", "fixed", None, "20160301")]


def test_mismatched_csv_headers_raise_error(spark, tmp_path):
    folder = tmp_path / "offline_log.csv"
    folder.mkdir()
    (folder / "a.csv").write_text(f"{STORE_HEADER}\n1,2,3,0.9,1,20160301,")
    assert read_table(spark, str(tmp_path), STORE_LOG).select(
        "merchant_id"
    ).collect() == [(2,)]
    swapped_header = STORE_HEADER.replace("User_id,Merchant_id", "Merchant_id,User_id")
    (folder / "b.csv").write_text(f"{swapped_header}\n2,1,3,0.9,1,20160301,")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_table(spark, str(tmp_path), STORE_LOG).select("merchant_id").collect()


def test_date_used_is_required_for_store_log_but_not_scoring_receipts(spark, tmp_path):
    path = tmp_path / "receipts.csv"
    path.write_text(STORE_HEADER.removesuffix(",Date") + "\n1,2,3,0.9,1,20160701")
    source = {STORE_LOG: str(path), SCORING_RECEIPTS: str(path)}
    assert read_table(spark, source, SCORING_RECEIPTS).count() == 1
    with pytest.raises(ValueError, match="lacks the required columns .'date_used'."):
        read_table(spark, source, STORE_LOG)


def test_unparseable_user_id_raises_error(spark, tmp_path):
    (tmp_path / "offline_log.csv").write_text(
        f"{STORE_HEADER}\nsomeone,2,3,0.9,1,20160301,"
    )
    with pytest.raises(PySparkException, match="without a readable user_id: someone"):
        read_table(spark, str(tmp_path), STORE_LOG).collect()


@pytest.mark.parametrize(
    "line",
    ["1,2,3,0,95,1,20160301,20160302", "1,2,3,0.95,1,20160301", '1,2,3,"0.9\n",1,,'],
)
def test_wrong_field_count_raises_error_regardless_of_projection_or_filter(
    spark, tmp_path, line
):
    (tmp_path / "offline_log.csv").write_text(
        f"{STORE_HEADER}\n1,2,3,0.9,1,20160301,\n{line}"
    )
    df = read_table(spark, str(tmp_path), STORE_LOG)
    for action in (
        df.select("distance").collect,
        df.filter("date_received = '20160401'").collect,
        df.count,
    ):
        with pytest.raises(PySparkException, match="wrong number of fields"):
            action()


def test_multiline_csv_reads_quoted_line_breaks(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text(
        f'{STORE_HEADER}\n1,2,3,"terms,\n""and"" more",1,20160301,\n4,5,6,0.9,,,20160302\n'
    )
    df = read_table(spark, {STORE_LOG: MultiLineCsv(path)}, STORE_LOG)
    assert df.select("user_id", "discount_rate").collect() == [
        (1, 'terms,\n"and" more'),
        (4, "0.9"),
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    folder = write_rows(tmp_path, STORE_LOG, [])
    assert list(find_table_paths(spark, folder)) == [STORE_LOG]
    for source in (folder, find_table_paths(spark, folder)):
        with pytest.raises(FileNotFoundError, match=WEB_LOG):
            read_table(spark, source, WEB_LOG)
