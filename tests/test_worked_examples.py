"""Tests that compare query results with hand-calculated rows. Day 0 is Monday, 18 December 2023."""

from datetime import date, datetime, timedelta
from math import sqrt
from statistics import fmean, pstdev

import pytest
from pytest import approx

from tests.odd_tables import START_DATE, line, write_tables
from tillcast.queries import feeds, models, reports, series, updates


def day(offset):
    return START_DATE + timedelta(offset)


@pytest.fixture
def rows_of(spark, tmp_path):
    """Return a helper that runs a query on the given input rows and collects the result, sorted by all columns."""

    def run_query(query, ledger=(), **tables):
        result_df = query(spark, write_tables(tmp_path, order_ledger=ledger, **tables))
        return [tuple(row) for row in result_df.orderBy(*result_df.columns).collect()]

    return run_query


def test_order_count_audit(rows_of):
    ledger = [
        *[line(0, 10, 2, order_id="7")] * 2,
        line(0, 10, 2, order_id="7", days_late=3),
        line(0, 10, 2, order_id="7", source="kiosk"),
        line(0, 10, 2, order_id="007"),
        *[line(0, 99, order_id=None), line(1, 99, order_id=None)] * 2,
    ]
    assert rows_of(reports.order_count_audit, ledger) == [
        (day(0), 7, 5, 2, 1, 2, 40),
        (day(1), 2, 0, 0, 0, 0, 0),
    ]


def test_order_count_audit_handles_null_and_empty_fields(rows_of):
    def with_null_at(index, row):
        return *row[:index], None, *row[index + 1 :]

    price_index, event_time_index = 2, 5
    ledger = [
        *[line(0, 10, -2, product=None, order_id="")] * 3,
        line(0, 10, -2, product="", order_id=""),
        *[with_null_at(price_index, line(1, 10))] * 2,
        line(1, 10, source=None),
        line(2, 10, order_id=None),
        line(2, 10, order_id=None, source="kiosk"),
        *[with_null_at(event_time_index, line(0, 10))] * 2,
    ]
    assert rows_of(reports.order_count_audit, ledger) == [
        (None, 2, 2, 1, 0, 1, 10),
        (day(0), 4, 4, 1, 0, 2, -40),
        (day(1), 3, 3, 1, 1, 1, 0),
        (day(2), 2, 0, 0, 0, 0, 0),
    ]


def test_weekly_top_products(rows_of):
    first_week = [line(6, 5, product=name) for name in "abcdefghijk"] + [
        line(0, 3, 2, "z")
    ]
    later_weeks = [
        line(7, 9, product="k"),
        line(13, 9, product="New"),
        line(8, 4, -1, "z"),
        line(21, 1, product="k"),
    ]
    assert rows_of(reports.weekly_top_products, first_week + later_weeks) == [
        (day(0), 1, "z", 6, 2, None),
        *((day(0), rank, name, 5, 1, None) for rank, name in enumerate("abcdefghi", 2)),
        (day(7), 1, "New", 9, 1, None),
        (day(7), 2, "k", 9, 1, 12),
        (day(7), 3, "z", -4, -1, 1),
        (day(21), 1, "k", 1, 1, None),
    ]


def test_weekly_trend_leaders(rows_of):
    ledger = [
        *(
            line(offset, 2 * offset, product=name)
            for offset in range(7)
            for name in ("steady", "Steady")
        ),
        # The gap-filled week is 1, 1, 1, 0, 0, 0, 30, so the slope is (-3 - 2 - 1 + 90) / 28.
        *(line(offset, price, product="gappy") for offset, price in [(0, 1), (6, 30)]),
        *(line(offset, 5, product="flat") for offset in range(7)),
        *(line(offset, 99 * offset, product="from Tuesday") for offset in range(1, 9)),
    ]
    assert rows_of(series.weekly_trend_leaders, ledger) == [
        (day(0), 1, "gappy", 3, 33),
        (day(0), 2, "Steady", 2, 42),
        (day(0), 3, "steady", 2, 42),
    ]


def test_product_spelling_variants(rows_of):
    sales = [
        ("tea pot", 1),
        ("teapots", 2),
        ("teapots", 2),
        ("tea-pot", 3),
        ("tea-pot", -3),
        ("Teapot", 9),
    ]
    ledger = [
        line(0, price, product=name)
        for name, price in [*sales, ("teapotss", 9), ("s", 4), ("", 6)]
    ]
    assert rows_of(reports.product_spelling_variants, ledger) == [
        ("", "", "", 1, 6, 10),
        ("s", "", "", 1, 4, 10),
        ("tea pot", "teapot", "tea-pot", 1, 1, 5),
        ("tea-pot", "teapot", "tea-pot", 2, 0, 5),
        ("teapots", "teapot", "tea-pot", 2, 4, 5),
    ]


def test_product_channel_summary(rows_of):
    ledger = [
        line(0, 10, 1, "lamp", "kiosk", "1"),
        line(0, 10, 2, "lamp", "shop", "1"),
        line(1, 5, 2, "lamp", "shop", "2"),
        line(0, 4, 1, "rug", "kiosk", None),
        line(0, 4, -1, "rug", "kiosk", None),
    ]
    assert rows_of(reports.product_channel_summary, ledger) == [
        ("lamp", "kiosk", 10, 1, 1, 2, 10, 0.25),
        ("lamp", "shop", 30, 4, 2, 2, 7.5, 0.75),
        ("rug", "kiosk", 0, 0, 0, 0, None, None),
    ]


def test_channel_weekly_summary(rows_of):
    storefront = [
        (1, "Lamp", "30", "1", "2023-12-24", None),
        (2, "Lamp", "5", "1", "2023-12-25", None),
    ]
    manual = [
        (None, "Lamp", "10", "-1", "18 dec 2023"),
        (3, "Lamp", "5", "-1", "12/31/23"),
    ]
    manual.append((4, "Lamp", "no price", "1", "1/1/24"))
    assert rows_of(
        reports.channel_weekly_summary,
        storefront_orders=storefront,
        manual_orders=manual,
    ) == [
        ("manual", day(0), day(6), 0, -10, -1, -0.5),
        ("manual", day(7), day(13), 1, -5, -1, None),
        ("storefront", day(0), day(6), 1, 30, 1, 1.5),
        ("storefront", day(7), day(13), 1, 5, 1, None),
    ]


def test_ambiguous_date_exposure(rows_of):
    prices = {
        "03-05-24": "1",
        "3/5/2024": "2",
        "2024-03-05": "4",
        "5 mar 2024": "8",
        "03-03-24": "9",
        "3/13/24": "9",
    }
    manual = [
        (1, "Lamp", price, "1", raw_date)
        for raw_date, price in [*prices.items(), ("03-05-24", "free")]
    ]
    assert rows_of(feeds.ambiguous_date_exposure, manual_orders=manual) == [
        ("manual", date(2024, 3, 5), date(2024, 5, 3), 2, 3, 15)
    ]


def test_baseline_window_search(rows_of):
    ledger = [
        *(line(offset, offset, product="rising") for offset in range(16)),
        *(line(offset, 5, product="flat") for offset in range(15)),
        *(
            line(offset, price, product="spike")
            for offset, price in enumerate([0] * 13 + [42, 3])
        ),
        *(line(offset, 5, product="too short") for offset in range(14)),
    ]
    assert rows_of(series.baseline_window_search, ledger) == [
        ("flat", 1, 0, 0, 0, 3),
        ("rising", 2, 2, 4, 7.5, 3),
        ("spike", 1, 11, 3, 0, 14),
    ]


def test_fill_limit_comparison(rows_of):
    assert rows_of(
        series.fill_limit_comparison,
        [line(0, 7), line(7, 10), line(3, -2, product="rug")],
    ) == [
        ("lamp", 0, 8, 2, 17, 9),
        ("lamp", 2, 8, 4, 31, 7),
        ("rug", 0, 1, 0, -2, None),
        ("rug", 2, 1, 0, -2, None),
    ]


def test_product_sales_gaps(rows_of):
    ledger = [
        line(0, 3),
        line(0, 3),
        line(2, 5),
        line(7, 4),
        line(8, 0),
        line(11, 1),
        line(4, 9, product="rug"),
    ]
    assert rows_of(series.product_sales_gaps, ledger) == [
        ("lamp", day(1), day(1), 1, 1, 6),
        ("lamp", day(3), day(6), 4, 2, 10),
        ("lamp", day(9), day(10), 2, 2, 0),
    ]


def test_series_profile(rows_of):
    ledger = [line(0, 10), line(4, 5), line(4, 5, -1, product="all", source="kiosk")]
    assert rows_of(series.series_profile, ledger) == [
        ("product", "all", day(4), day(4), 1, 0, -5),
        ("product", "lamp", day(0), day(4), 5, 4, 7),
        ("source", "kiosk", day(4), day(4), 1, 0, -5),
        ("source", "storefront", day(0), day(4), 5, 4, 7),
        ("total", "all", day(0), day(4), 5, 3, 6),
    ]


def test_restate_reports(rows_of):
    deliveries = [
        ("a.csv", 1, ["1,Lamp,10,2023-12-18", "2,Vase,5,2023-12-19"]),
        ("b.csv", 1, ["1,Lamp,10,2023-12-18", "3,Rug,1,2023-12-20"]),
        ("a.csv", 2, []),
        ("c.csv", 6, [",Lamp,7,2023-12-25"]),
    ]
    files = [
        (i, "shop", name, datetime(2024, month, 1))
        for i, (name, month, _) in enumerate(deliveries)
    ]
    lines = [
        (i, *row)
        for i, (*_, data_lines) in enumerate(deliveries)
        for row in enumerate(["id,item,cost,date", *data_lines], 1)
    ]
    assert rows_of(updates.restate_reports, export_files=files, export_lines=lines) == [
        ("daily_summary", "2023-12-18", "restated", 20, 10, 2, 1, 1, 1),
        ("daily_summary", "2023-12-19", "removed", 5, None, 1, None, 1, None),
        ("daily_summary", "2023-12-20", "kept", 1, 1, 1, 1, 1, 1),
        ("daily_summary", "2023-12-25", "inserted", None, 7, None, 1, None, 0),
        ("product_summary", "lamp", "restated", 20, 17, 2, 2, 1, 1),
        ("product_summary", "rug", "kept", 1, 1, 1, 1, 1, 1),
        ("product_summary", "vase", "removed", 5, None, 1, None, 1, None),
        ("weekly_summary", "2023-12-18", "restated", 26, 11, 4, 2, 4, 2),
        ("weekly_summary", "2023-12-25", "inserted", None, 7, None, 1, None, 0),
    ]


# Revenue is 10 times the day index, for 27 days. Days 7 to 21 (25 December to 8 January) are the training set.
LINEAR_TREND_LINES = [line(offset, 10 * offset) for offset in range(27)] + [
    line(offset, 1, product="short") for offset in (0, 25)
]
EXPECTED_STDDEV = sqrt((15**2 - 1) / 12)


def test_feature_scalers(rows_of):
    actual = {
        feature: stats
        for product, feature, *stats in rows_of(
            models.feature_scalers, LINEAR_TREND_LINES
        )
    }
    ema = [10 * offset - 30 * (1 - 0.75**offset) for offset in range(6, 21)]
    expected = {
        "day_index": (14, EXPECTED_STDDEV),
        "day_of_week": (2.8, sqrt(182 / 15 - 2.8**2)),
        "is_weekend": (4 / 15, sqrt(4 * 11) / 15),
        "is_month_start": (5 / 15, sqrt(5 * 10) / 15),
        "is_month_end": (7 / 15, sqrt(7 * 8) / 15),
        "lag_revenue_1": (130, 10 * EXPECTED_STDDEV),
        "lag_revenue_2": (120, 10 * EXPECTED_STDDEV),
        "lag_revenue_3": (110, 10 * EXPECTED_STDDEV),
        "lag_revenue_7": (70, 10 * EXPECTED_STDDEV),
        "lag_orders_1": (1, 0),
        "lag_orders_3": (1, 0),
        "rolling_mean_revenue_7": (100, 10 * EXPECTED_STDDEV),
        "rolling_std_revenue_7": (10 * sqrt(28 / 6), 0),
        "rolling_mean_orders_7": (1, 0),
        "ema_revenue_7": (fmean(ema), pstdev(ema)),
        "revenue_trend_7d": (10, 0),
    }
    assert actual == {
        name: [15, approx(mean), approx(stddev or 1), not stddev]
        for name, (mean, stddev) in expected.items()
    }


def test_scaled_design_matrix(rows_of):
    rows = rows_of(models.scaled_design_matrix, LINEAR_TREND_LINES)
    assert [row[:4] for row in rows] == [
        ("lamp", day(n), "train" if n < 22 else "test", 10 * n) for n in range(7, 27)
    ]
    # The last day is Saturday, 13 January, 12 days after the midpoint of the training period.
    z_score = 12 / EXPECTED_STDDEV
    calendar_features = (
        z_score,
        2.2 / sqrt(182 / 15 - 2.8**2),
        11 / sqrt(44),
        -5 / sqrt(50),
        -7 / sqrt(56),
    )
    assert rows[-1][4:18] == approx(
        (*calendar_features, z_score, z_score, z_score, z_score, 0, 0, z_score, 0, 0),
        abs=1e-9,
    )
    assert rows[-1][19] == 0
