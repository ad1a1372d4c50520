"""Product comparisons: weekly rankings, sales by channel and spelling variants."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    posexplode,
    sort_array,
    zeroifnull,
)

from tillcast.functions.dates import week_start
from tillcast.functions.numbers import safe_divide
from tillcast.functions.text import spelling_key
from tillcast.operators.ranking import top_n_per_key
from tillcast.operators.totals import (
    sum_revenue_and_quantity,
    aggregate_sales,
    sum_money,
)
from tillcast.storage.scratch import materialize


def compare_channels(orders: DataFrame) -> DataFrame:
    """Return each product's sales, distinct orders and realised unit price per channel.

    ``product_orders`` counts an order id once even if it occurs in several channels. Both distinct counts are
    derived from one shuffle of the ids, by product and order id, which collects each id's small set of channels.
    """
    order_channels = (
        orders.filter("order_id IS NOT NULL")
        .groupBy("product", "order_id")
        .agg(collect_set("source").alias("seen"))
    )
    order_counts = (
        order_channels.select(
            "product", posexplode(sort_array("seen")).alias("nth", "source")
        )
        .groupBy("product", "source")
        .agg(count("*").alias("ids"), count_if(col("nth") == 0).alias("first_seen"))
    )
    revenue = col("total_revenue")
    product_window = Window.partitionBy("product")
    return (
        orders.groupBy("product", "source")
        .agg(*sum_revenue_and_quantity())
        .join(order_counts, ["product", "source"], "left")
        .select(
            "product",
            "source",
            "total_revenue",
            "total_quantity",
            zeroifnull("ids").alias("total_orders"),
            zeroifnull(F.sum("first_seen").over(product_window)).alias(
                "product_orders"
            ),
            safe_divide(revenue, col("total_quantity")).alias("avg_unit_price"),
            safe_divide(revenue, F.sum(revenue).over(product_window)).alias(
                "revenue_share"
            ),
        )
    )


def weekly_best_sellers(orders: DataFrame, n: int = 10) -> DataFrame:
    """Return each week's top ``n`` products by revenue, with their rank in the previous week.

    To avoid ranking a full week, the previous rank is computed by counting the products that ranked at
    least as high, without shuffling them. Only the top ``n`` products per week are broadcast.
    """
    week = week_start("event_time").alias("week_start")
    weekly_totals = materialize(
        orders.groupBy(week, "product").agg(*sum_revenue_and_quantity())
    )
    top_products = materialize(
        top_n_per_key(
            weekly_totals, ["week_start"], n, desc("total_revenue"), "product"
        )
    )

    previous_totals = weekly_totals.selectExpr(
        "date_add(week_start, 7) AS week_start", "product", "total_revenue"
    )
    previous_top_totals = previous_totals.join(
        broadcast(top_products), ["week_start", "product"], "semi"
    )
    previous_ranks = (
        previous_totals.toDF("week_start", "rival", "rival_revenue")
        .join(broadcast(previous_top_totals), "week_start")
        .filter(
            "rival_revenue > total_revenue OR rival_revenue = total_revenue AND rival <= product"
        )
        .groupBy("week_start", "product")
        .agg(count("*").alias("previous_position"))
    )
    return top_products.join(
        broadcast(previous_ranks), ["week_start", "product"], "left"
    ).select(
        "week_start",
        "position",
        "product",
        "total_revenue",
        "total_quantity",
        "previous_position",
    )


def weekly_trend_leaders(product_series: DataFrame, n: int = 10) -> DataFrame:
    """Return each week's top ``n`` products by positive revenue slope, among those with all seven days.

    The seven-day least-squares slope is the sum of daily revenue weighted from -3 to 3, divided by 28.
    Ranking by the weighted sum keeps the comparison exact.
    """
    positive_trends = (
        product_series.groupBy("product", week_start("date").alias("week_start"))
        .agg(
            count("*").alias("days"),
            expr(
                "sum(daily_revenue * CAST(weekday(date) - 3 AS decimal(1, 0))) AS rise"
            ),
            sum_money("daily_revenue").alias("filled_revenue"),
        )
        .filter("days = 7 AND rise > 0")
    )
    return top_n_per_key(
        positive_trends, ["week_start"], n, desc("rise"), "product"
    ).selectExpr(
        "week_start",
        "position",
        "product",
        "double(rise) / 28 AS revenue_trend_7d",
        "filled_revenue",
    )


def find_spelling_variants(orders: DataFrame) -> DataFrame:
    """Return the products whose sales are split across several spellings, with the most frequent spelling."""
    products = aggregate_sales(orders, ["product"]).select(
        "product",
        spelling_key(col("product")).alias("variant_key"),
        "line_count",
        expr("total_revenue AS product_revenue"),
    )
    products = materialize(products)
    variant_groups = products.groupBy("variant_key").agg(
        count("*").alias("spellings"),
        expr("min_by(product, (-line_count, product)) AS main_product"),
        sum_money("product_revenue").alias("group_revenue"),
    )
    return products.join(variant_groups.filter("spellings > 1"), "variant_key").select(
        "product",
        "variant_key",
        "main_product",
        "line_count",
        "product_revenue",
        "group_revenue",
    )
