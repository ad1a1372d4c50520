"""Check that approximate aggregations stay within their error bounds relative to exact results."""

import numpy as np
import pytest

from tests.compare import assert_same_rows, run_sql
from tillcast.operators.estimates import (
    estimate_orders,
    estimate_period_orders,
    find_frequent_products,
)
from tillcast.queries import estimates
from tillcast.queries.shared_sql import (
    LEDGER,
    PRODUCT_SERIES,
    REVENUE_AND_QUANTITY,
    baseline,
)

ID_COUNTS_SQL = (
    "count(order_id) AS lines_with_id, count(DISTINCT order_id) AS approx_orders"
)


def assert_counts_close(result, exact, keys):
    actual = result.toArrow()
    assert_same_rows(actual.drop(["approx_orders"]), exact.drop(["approx_orders"]))
    sort_keys = [(key, "ascending") for key in keys]
    approx_counts, exact_counts = (
        table.sort_by(sort_keys)["approx_orders"].to_numpy()
        for table in (actual, exact)
    )
    assert np.all(
        np.abs(approx_counts - exact_counts) <= np.maximum(2, 0.05 * exact_counts)
    )
    assert np.array_equal(approx_counts == 0, exact_counts == 0)


def assert_quantile(estimate, sorted_values, quantile, slack):
    ranks = np.flatnonzero(np.isclose(sorted_values, estimate, rtol=0, atol=1e-7)) + 1
    assert (
        np.abs(ranks - quantile * len(sorted_values)).min()
        <= slack * len(sorted_values) + 1
    )


def test_product_orders(spark, data_dir):
    exact = run_sql(
        f"SELECT product, {REVENUE_AND_QUANTITY}, {ID_COUNTS_SQL} FROM {LEDGER} GROUP BY 1",
        data_dir,
    )
    assert_counts_close(
        estimates.approx_product_orders(spark, data_dir), exact, ["product"]
    )


def test_period_orders_are_computed_from_stored_sketches(spark, data_dir, output):
    sql = " UNION ALL ".join(
        f"""SELECT '{grain}' AS grain, date_trunc('{grain}', event_time)::DATE AS period_start, {ID_COUNTS_SQL}
            FROM order_ledger GROUP BY 2"""
        for grain in ("day", "week", "month", "year")
    )
    result = estimates.approx_period_orders(spark, data_dir, output)
    assert_counts_close(result, run_sql(sql, data_dir), ["grain", "period_start"])
    assert_same_rows(
        estimate_period_orders(spark.read.parquet(f"{output}/daily_sketches")), result
    )


def test_distinct_orders_when_cardinality_far_exceeds_sketch_size(spark):
    lines_df = spark.range(900_000).selectExpr(
        "'lamp' AS product", "string(id % 600000) AS order_id"
    )
    estimate = estimate_orders(
        lines_df.selectExpr("*", "1 AS revenue", "1 AS quantity"), ["product"]
    ).first()
    assert estimate.approx_orders == pytest.approx(600_000, rel=0.03)


def test_top_products(spark, data_dir):
    sql = """SELECT source, product, count(*) AS lines, (sum(count(*)) OVER (PARTITION BY source))::BIGINT AS total
             FROM order_ledger GROUP BY source, product"""
    rows_by_key = {
        (row.source, row.product): row
        for row in estimates.approx_top_products(spark, data_dir).collect()
    }
    for exact in run_sql(sql, data_dir).to_pandas().itertuples():
        if row := rows_by_key.pop((exact.source, exact.product), None):
            assert row.source_lines == exact.total
            assert exact.lines >= 0.008 * exact.total
            assert abs(row.approx_lines - exact.lines) <= 0.002 * exact.total
        else:
            assert exact.lines < 0.01 * exact.total
    assert not rows_by_key


def test_top_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 1000 < 10 THEN 'frequent' WHEN id % 1000 < 17 THEN 'almost' ELSE string(id) END"
    lines_df = spark.range(500_000).selectExpr(
        "'storefront' AS source", f"{product_expr} AS product"
    )
    (row,) = find_frequent_products(lines_df).collect()
    assert row.product == "frequent"
    assert row.approx_lines == pytest.approx(5_000, abs=1_000)


def test_price_quantiles(spark, data_dir):
    sql = "SELECT product, list(price::DOUBLE ORDER BY price) AS prices FROM order_ledger GROUP BY 1"
    prices_by_product = {
        row["product"]: row["prices"] for row in run_sql(sql, data_dir).to_pylist()
    }
    for row in estimates.approx_price_quantiles(spark, data_dir).collect():
        prices = prices_by_product.pop(row.product)
        assert (row.line_count, row.min_price, row.max_price) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        for estimate, quantile in (
            (row.price_p05, 0.05),
            (row.price_p50, 0.5),
            (row.price_p95, 0.95),
        ):
            assert_quantile(estimate, prices, quantile, slack=0.01)
    assert not prices_by_product


def test_baseline_error_bands(spark, data_dir):
    sql = f"""SELECT date_trunc('month', date)::DATE AS month, list_sort(list(abs(forecast_error))) AS errors
              FROM {baseline(PRODUCT_SERIES)} GROUP BY 1"""
    errors_by_month = {
        row["month"]: row["errors"] for row in run_sql(sql, data_dir).to_pylist()
    }
    for row in estimates.approx_baseline_error_bands(spark, data_dir).collect():
        errors = errors_by_month.pop(row.month_start)
        assert (row.product_days, row.mae) == (
            len(errors),
            pytest.approx(np.mean(errors)),
        )
        for estimate, quantile in (
            (row.error_p50, 0.5),
            (row.error_p90, 0.9),
            (row.error_p99, 0.99),
        ):
            assert_quantile(estimate, errors, quantile, slack=0.002)
    assert not errors_by_month
