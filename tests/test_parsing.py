"""Tests for the value parsers and log normalization. All malformed values are synthetic."""

from datetime import date

import pytest

from tests.comparing import session_settings
from vouchercast.functions import parsing
from vouchercast.functions.days import calendar_flags, day_number
from vouchercast.operators.normalize import normalize_store_log, normalize_web_log
from vouchercast.sources.reports import report_table
from vouchercast.sources.tables import SCHEMAS, STORE_LOG, WEB_LOG

UNPARSEABLE_VALUES = [
    None,
    "",
    " ",
    "null",
    "NaN",
    "-1",
    "+1",
    "1e3",
    "1 2",
    "7\n",
    "\t7",
    "７",
    "FIXED",
    "x" * 20000,
]

CASES = {
    parsing.parse_number: {
        "0": 0,
        " 10  ": 10,
        "007": 7,
        "999999999": 999999999,
        "1000000000": None,
        "3.0": None,
    },
    parsing.parse_identifier: {
        "9" * 18: 10**18 - 1,
        " 5 ": 5,
        "1" * 19: None,
        "fixed": None,
    },
    parsing.parse_web_coupon: {"fixed": 0, " fixed ": 0, "12": 12},
    parsing.parse_min_spend: {
        "200:20": 200,
        " 030:5 ": 30,
        "0.95": None,
        "0:5": None,
        "00:5": None,
        "30:": None,
    },
    parsing.parse_web_discount_rate: {"fixed": 0.0, "50:5": 0.9},
    parsing.parse_discount_rate: {
        **{
            "200:20": 0.9,
            "20:1": 0.95,
            " 100:5 ": 0.95,
            "0.95": 0.95,
            " 0.950 ": 0.95,
            "1": 1.0,
            "10:15": -0.5,
        },
        **dict.fromkeys(
            [
                "0:5",
                "30:",
                ":5",
                "30 :5",
                "50:10:2",
                "20：5",
                "5.",
                ".5",
                "85%",
                "0.9d",
                "fixed",
            ]
        ),
    },
    parsing.parse_day: {
        **{
            "20160229": date(2016, 2, 29),
            " 20160516  ": date(2016, 5, 16),
            "00020101": date(2, 1, 1),
        },
        **dict.fromkeys(
            [
                "20150229",
                "20161305",
                "20160500",
                "00000101",
                "2016051",
                "201605160",
                "2016-05-20",
            ]
        ),
    },
}


def make_raw_df(spark, table, rows):
    return report_table(
        spark,
        rows,
        ", ".join(f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()),
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parser", CASES, ids=lambda parser: parser.__name__)
def test_parser_accepts_valid_formats_and_returns_null_otherwise(spark, parser, ansi):
    expected = {**dict.fromkeys(UNPARSEABLE_VALUES), **CASES[parser]}
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        text_df = report_table(spark, [(text,) for text in expected], "text string")
        assert dict(text_df.select("text", parser("text")).collect()) == expected


def test_is_missing_distinguishes_missing_from_malformed_values(spark):
    expected = {
        None: True,
        "": True,
        "  ": True,
        " null": True,
        "NULL": False,
        "n/a": False,
        "0": False,
    }
    text_df = report_table(spark, [(text,) for text in expected], "text string")
    assert (
        dict(text_df.select("text", parsing.is_missing("text")).collect()) == expected
    )


def test_date_range_prefilter_keeps_padded_boundary_dates(spark):
    in_range = [
        "20160302",
        "20160302 ",
        "  20160302",
        "20160430",
        "20160430  ",
        " 20160430 ",
    ]
    text_df = report_table(
        spark,
        [(text,) for text in [*in_range, "20160301", "20160501", "null", None]],
        "text string",
    )
    filtered_df = text_df.filter(
        parsing.date_range_prefilter("text", 20160302, 20160430)
    )
    assert [row.text for row in filtered_df.collect()] == in_range


@pytest.mark.parametrize(
    ("received", "used", "gap", "label"),
    [
        ("20160501", "20160501", 0, 1),
        ("20160501", "20160516", 15, 1),
        ("20160501", "20160517", 16, 0),
        ("20160501", "20160301", -61, 1),
        ("20160501", None, 0, 0),
        (None, "20160501", 0, 0),
    ],
)
def test_label_applies_only_an_upper_bound_to_gap(spark, received, used, gap, label):
    store_row = normalize_store_log(
        make_raw_df(spark, STORE_LOG, [(1, 2, 3, "0.9", "1", received, used)])
    ).first()
    web_row = normalize_web_log(
        make_raw_df(spark, WEB_LOG, [(1, 2, "1", "3", "0.9", received, used)])
    ).first()
    assert (store_row.gap, store_row.label, web_row.label) == (gap, label, label)


def test_normalize_store_log_fills_sentinels_and_one_hot_encodes_weekday(spark):
    raw_rows = [
        (1, 2, 3, "200:20", "4", "20160516", None),
        (1, 2, None, None, None, None, "20160516"),
    ]
    monday = date(2016, 5, 16)
    assert normalize_store_log(make_raw_df(spark, STORE_LOG, raw_rows)).collect() == [
        (1, 2, 3, 4, 0.9, 1, 200, monday, None, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0),
        (1, 2, -1, -1, -1.0, 0, -1, None, monday, None, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_is_fixed_distinguishes_flash_deals_from_coupon_id_zero(spark):
    raw_rows = [
        (1, 2, "1", "fixed", "fixed", None, None),
        (1, 2, None, "0", "50:5", None, None),
    ]
    normalized_df = normalize_web_log(make_raw_df(spark, WEB_LOG, raw_rows))
    result_df = normalized_df.select(
        "action_code",
        "coupon_id",
        "is_fixed",
        "discount_rate",
        "is_threshold",
        "min_spend",
    )
    assert result_df.collect() == [(1, 0, 1, 0.0, 0, -1), (-1, 0, 0, 0.9, 1, 50)]


def test_calendar_flags_exclude_day_31_from_all_ten_day_periods(spark):
    dates_df = report_table(
        spark,
        [(date(2016, 7, n),) for n in (10, 11, 20, 21, 30, 31)] + [(None,)],
        "day date",
    )
    assert dates_df.select(
        day_number("day"), *calendar_flags("day").values()
    ).collect() == [
        (20160710, 1, 0, 1, 0, 0),
        (20160711, 0, 0, 0, 1, 0),
        (20160720, 0, 0, 0, 1, 0),
        (20160721, 0, 0, 0, 0, 1),
        (20160730, 0, 1, 0, 0, 1),
        (20160731, 1, 0, 0, 0, 0),
        (None, 0, 0, -1, -1, -1),
    ]
