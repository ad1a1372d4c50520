from datetime import date, timedelta

import pytest

from tests.odd_tables import write_tables
from tillcast.functions.dates import (
    day_key,
    combine_date_and_time,
    parse_date,
    parse_day_key,
    week_end,
    week_start,
)
from tillcast.functions.free_dates import normalize_free_form_date
from tillcast.queries.feeds import parse_free_form_dates

MARCH_5 = date(2024, 3, 5)
ALL_DATES = [date(2023, 12, 25) + timedelta(days) for days in range(380)]


def parse_freely(text):
    return parse_date(normalize_free_form_date(text))


def find_parse_mismatches(apply, parse_fn, texts, expected):
    return {
        text: actual
        for text, actual in zip(texts, apply(parse_fn, texts))
        if actual != expected
    }


def test_parses_supported_formats(apply):
    texts = [
        "2024-03-05 14:05:09",
        "2024/3/5T9:05",
        "03-05-2024 23:59",
        "03/05/2024 02:05 PM",
        "3/5-24 2:05:09 pm",
        "5 mar 2024",
        "\t05 MAR 2024 0:00\N{NO-BREAK SPACE}",
    ]
    assert not find_parse_mismatches(apply, parse_date, texts, MARCH_5)


def test_unsupported_formats_and_invalid_timestamps_parse_to_null(apply):
    invalid_dates = [
        "29/02/2023",
        "31-04-24",
        "13-13-2024",
        "2024-13-05",
        "0000-00-00",
        "00-01-2024",
        "0 mar 2024",
    ]
    out_of_range = ["9999-12-31", "1677-12-31", "2262-01-01", "05-03-0024"]
    invalid_times = [
        f"2024-03-05 {time}"
        for time in ("24:00", "9:60", "9:05:60", "0:05 am", "13:05 PM", "9:5")
    ]
    unsupported = [
        "2024-03-05  9:05",
        "2024-03-05 9:05pm",
        "5 mar 24",
        "5-mar-2024",
        "5 march 2024",
        "3-5-202",
        "٥-٣-٢٤",
    ]
    assert not find_parse_mismatches(
        apply,
        parse_date,
        [*invalid_dates, *out_of_range, *invalid_times, *unsupported, "", None],
        None,
    )


def test_ambiguous_dates_default_to_month_first(apply):
    texts = ["03-05-24", "23-03-24", "03-23-99"]
    unambiguous = [date(2024, 3, 23), date(2099, 3, 23)]
    assert apply(parse_date, texts) == [MARCH_5, *unambiguous]
    assert apply(lambda text: parse_date(text, day_first=True), texts) == [
        date(2024, 5, 3),
        *unambiguous,
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_timestamps_are_independent_of_session_time_zone(apply, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    cases = {
        "2024-03-10 02:30:09": "2024-03-10 02:30:09",
        "12/30/2011 12:15 AM": "2011-12-30 00:15:00",
        "12/30/2011 12:15 pm": "2011-12-30 12:15:00",
        "1 jan 1678t1:02:03 PM": "1678-01-01 13:02:03",
        "2261-12-31": "2261-12-31 00:00:00",
        "pending": None,
        "": None,
    }
    assert apply(
        lambda text: combine_date_and_time(parse_date(text), text).cast("string"),
        list(cases),
    ) == [*cases.values()]


def test_day_keys_round_trip_as_day_first(apply):
    assert (
        apply(
            lambda text: parse_day_key(day_key(text)), [str(day) for day in ALL_DATES]
        )
        == ALL_DATES
    )
    assert not find_parse_mismatches(
        apply,
        parse_day_key,
        ["05-23-2024", "05/03/2024", "05-03-24", "05-03-2024 9:05"],
        None,
    )


def test_weeks_run_monday_to_sunday_across_year_boundary(apply):
    days = ["2024-12-30", "2025-01-01", "2025-01-05"]
    assert not find_parse_mismatches(apply, week_start, days, date(2024, 12, 30))
    assert not find_parse_mismatches(apply, week_end, days, date(2025, 1, 5))


def test_parses_free_form_dates(apply):
    texts = [
        "Tuesday, March 5th, 2024 at 2 pm",
        "the 5th of March 2024, 2.30 p.m.",
        "Tue, 05 Mar 2024 23:59:59 -0800",
        "Tue Mar  5 14:05:09 CET 2024",
        "Tue Mar 05 2024 14:05:09 GMT+0100",
        "2024-03-05T23:30:00.123456-05:00",
        "2024-03-05T14:05Z",
        "14:05 2024-03-05",
        "20240305",
        "20240305T140509Z",
        "20240305140509",
        "05MAR2024",
        "5-Mar-24",
        "Mar. 5, '24",
        "2024 March 5",
        "2024.03.05.",
        "2024年3月5日",
        "3.5.2024 14h05",
    ]
    assert not find_parse_mismatches(apply, parse_freely, texts, MARCH_5)


def test_incomplete_and_invalid_free_form_dates_parse_to_null(apply):
    incomplete = [
        "March 2024",
        "5 March",
        "2024",
        "14:05",
        "Tuesday",
        "yesterday",
        "1709647509",
    ]
    invalid = [
        "February 30th, 2024",
        "2024-03-05 25:10",
        "20241305",
        "9999-12-31",
        "5 Marchx 2024",
    ]
    assert not find_parse_mismatches(
        apply,
        parse_freely,
        [*incomplete, *invalid, "order 3 5 2024", "########", None],
        None,
    )


@pytest.mark.parametrize(
    "layout",
    ["%A, %B %d, %Y", "%a %d %b %y 11:59 PM", "%Y%m%d", "%d. %B %Y", "%m.%d.%Y"],
)
def test_all_dates_round_trip_through_free_form_parser(apply, layout):
    assert apply(parse_freely, [day.strftime(layout) for day in ALL_DATES]) == ALL_DATES


def test_free_form_query_reports_parse_status_and_line_counts(spark, tmp_path):
    raw_timestamps = ["03-05-24", "March 5th, 2024", "March 5th, 2024", "pending", None]
    data_dir = write_tables(
        tmp_path,
        manual_orders=[
            (1, "lamp", "40", "1", timestamp) for timestamp in raw_timestamps
        ],
    )
    assert set(map(tuple, parse_free_form_dates(spark, data_dir).collect())) == {
        ("manual", "03-05-24", MARCH_5, "listed", 1),
        ("manual", "March 5th, 2024", MARCH_5, "free_form", 2),
        ("manual", "pending", None, "unreadable", 1),
        ("manual", None, None, "unreadable", 1),
    }
