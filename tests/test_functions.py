"""Test column expressions against known values."""

import datetime

import pytest
from pyspark.sql import functions as F

from lessontrail.functions import days, text
from lessontrail.functions.events import is_video_complete
from tests.support import make_event, create_events_df, create_df


def apply_column_function(spark, data_type, column_fn, values):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_mask_phone(spark):
    # The phone numbers are synthetic.
    cases = {
        "55512345678": "555****5678",
        "99955512345678": "999****2345678",
        "5551234567855587654321": "555****5678555****4321",
        "tel 55512345678.": "tel 555****5678.",
        "555****5678": "555****5678",
        "555-1234-5678": "555-1234-5678",
        "５５５１２３４５６７８": "５５５１２３４５６７８",
        "": "",
        None: None,
    }
    assert apply_column_function(spark, "string", text.mask_phone, cases) == cases


def test_parse_strict_integer(spark):
    cases = {
        "1": 1,
        "+1": 1,
        "007": 7,
        "-0": 0,
        "-2147483648": -(2**31),
        "0" * 30 + "5": 5,
    }
    cases |= dict.fromkeys(
        ["", "+", " 1", "1 ", "1\n", "1.0", "1e3", "１", "2147483648", None]
    )
    cases |= dict.fromkeys(
        ["1 2", ".5", "1.", "+-1", "0x1", "1_0", "\x7f1", "1\x7f", "1L", "1,0"]
    )
    assert (
        apply_column_function(
            spark, "string", lambda _: text.parse_strict_integer("value", "int"), cases
        )
        == cases
    )


def test_ipv4_number(spark):
    cases = {"0.0.0.0": 0, "1.2.3.4": 16909060, "001.002.003.010": 16909066}
    cases |= {"255.255.255.255": 2**32 - 1}
    cases |= dict.fromkeys(
        ["1.2.3", "1.2.3.4.5", "1.2.3.256", "1.2.3.4\n", "1..3.4", "", None]
    )
    assert apply_column_function(spark, "string", text.ipv4_number, cases) == cases


@pytest.mark.parametrize(
    "zone, cases",
    [
        (
            "+08:00",
            {1555171199: "20190413", 1555171200: "20190414", 9999999999: "22861121"},
        ),
        ("UTC", {1555171200: "20190413", 0: "19700101"}),
        (
            "America/New_York",
            {0: "19691231", 1555128000: "20190413", 1547355599: "20190112"},
        ),
    ],
)
def test_local_day(spark, zone, cases):
    assert (
        apply_column_function(
            spark, "bigint", lambda value: days.local_day(value, zone), cases
        )
        == cases
    )


def test_parse_day(spark):
    cases = {"20200229": datetime.date(2020, 2, 29)}
    cases |= dict.fromkeys(
        ["20190229", "2019041", "201904130", " 20190413", "unknown", "", None]
    )
    assert apply_column_function(spark, "string", days.parse_day, cases) == cases


def test_floor_to_rounds_negative_timestamps_down(spark):
    cases = {-6: -10, -5: -5, -1: -5, 0: 0, 4: 0, 5: 5}
    assert (
        apply_column_function(
            spark, "bigint", lambda value: days.floor_to(value, 5), cases
        )
        == cases
    )


def test_days_after_whole_months(spark):
    cases = [
        ("20190415", "20190427", 12),
        ("20190415", "20190520", 5),
        ("20190415", "20190401", -14),
        ("20190415", "20200415", 0),
        ("20190131", "20190301", 1),
        ("20190520", "20190415", -5),
        ("20190510", "20190413", -27),
    ]
    df = create_df(spark, "start string, end string", [case[:2] for case in cases])
    start = days.parse_day(F.col("start"))
    end = days.parse_day(F.col("end"))
    assert df.select("*", days.days_after_whole_months(start, end)).collect() == cases


@pytest.mark.parametrize("day", ["2019-04-13", "20190230", "2019041", ""])
def test_to_date_rejects_invalid_dates(day):
    with pytest.raises(ValueError):
        days.to_date(day)


def test_is_video_complete_boundary_values(spark):
    max_long = 2**63 - 1
    cases = [
        (10, 70, True),
        (10, 69, False),
        (10, None, None),
        (-max_long, 9, True),
        (max_long, -9, False),
    ]
    rows = [
        make_event(
            event_key="endVideo",
            video_length=60,
            start_video_time=start,
            end_video_time=end,
        )
        for start, end, _ in cases
    ]
    result_df = create_events_df(spark, rows).select(
        "start_video_time", "end_video_time", is_video_complete()
    )
    assert result_df.collect() == cases
