"""Gap-filled daily series: one row for every day from a series' first sale to its last."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    datediff,
    explode,
    expr,
    lead,
    least,
    lit,
)

from tillcast.operators.totals import (
    MONEY_TYPE,
    combine_daily_totals,
    aggregate,
    daily_totals,
    get_measure_columns,
)
from tillcast.tuning import repartition_by_series

# Maximum number of days to forward-fill in a gap; any remaining days are zero-filled.
FILL_LIMIT = 2


def date_ordered_window(keys: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date."""
    return Window.partitionBy(*keys).orderBy("date")


def full_series_window(keys: Sequence[str] = ()) -> WindowSpec:
    """Return an unbounded window per series, evaluated in the same pass as :func:`date_ordered_window`."""
    return date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def trailing_sum(
    value_expr: str, keys: Sequence[str], window_size: int, skip: int = 0
) -> Column:
    """Sum ``value_expr`` over up to ``window_size`` rows, ending ``skip`` rows before the current row.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums costs the same
    for any window size, and decimal arithmetic keeps the result exact.
    """

    def cumulative_sum(offset: int) -> Column:
        window = date_ordered_window(keys).rowsBetween(
            Window.unboundedPreceding, -offset
        )
        return coalesce(
            F.sum(expr(f"CAST({value_expr} AS {MONEY_TYPE})"))
            .over(window)
            .cast(MONEY_TYPE),
            lit(0),
        )

    if window_size < 1:
        raise ValueError(f"A window needs at least one day, not {window_size}")
    return cumulative_sum(skip) - cumulative_sum(skip + window_size)


def _with_gap_lengths(
    totals: DataFrame, keys: Sequence[str], fill_limit: int
) -> DataFrame:
    if fill_limit < 0:
        raise ValueError(f"fill_limit must not be negative, but is {fill_limit}")
    days_to_next_sale = datediff(lead("date").over(date_ordered_window(keys)), "date")
    gaps = totals.withColumn("gap_days", coalesce(days_to_next_sale - 1, lit(0)))
    return gaps.withColumn("carried_days", least("gap_days", lit(fill_limit)))


def fill_gaps(
    totals: DataFrame, keys: Sequence[str] = (), fill_limit: int = FILL_LIMIT
) -> DataFrame:
    """Fill missing dates in daily totals, forward-filling up to ``fill_limit`` days per gap and zero-filling the rest.

    The ``fill`` column marks each row as ``observed``, ``carried`` (forward-filled) or ``zero``.
    Each observed row is exploded to cover the gap that follows it, which avoids a calendar table join.
    """
    observed = _with_gap_lengths(repartition_by_series(totals, keys), keys, fill_limit)
    return observed.selectExpr("*", "explode(sequence(0, gap_days)) AS age").select(
        *keys,
        expr("date_add(date, age) AS date"),
        *(
            expr(f"if(age <= carried_days, {measure}, 0) AS {measure}")
            for measure in get_measure_columns(totals)
        ),
        expr(
            "if(age = 0, 'observed', if(age <= carried_days, 'carried', 'zero')) AS fill"
        ),
    )


def daily_series(
    orders: DataFrame, keys: Sequence[str] = (), fill_limit: int = FILL_LIMIT
) -> DataFrame:
    """Aggregate order lines into gap-filled daily series of orders, revenue and units."""
    return fill_gaps(daily_totals(orders, keys), keys, fill_limit)


def find_sales_gaps(
    totals: DataFrame, keys: Sequence[str] = (), fill_limit: int = FILL_LIMIT
) -> DataFrame:
    """Return the date ranges without sales and the revenue that forward-filling would impute for each."""
    gaps = _with_gap_lengths(totals, keys, fill_limit).filter("gap_days > 0")
    return gaps.select(
        *keys,
        expr("date_add(date, 1) AS gap_start"),
        expr("date_add(date, gap_days) AS gap_end"),
        expr("bigint(gap_days) AS gap_days"),
        expr("bigint(carried_days) AS carried_days"),
        expr("carried_days * double(daily_revenue) AS invented_revenue"),
    )


def profile_metrics() -> dict[str, Column]:
    """Return aggregate expressions for profiling a gap-filled series. Forward-filled days count as days with sales."""
    return {
        "first_date": F.min("date"),
        "last_date": F.max("date"),
        "total_days": count("date"),
        "days_with_sales": expr("count(if(daily_revenue > 0, date, NULL))"),
        "avg_daily_revenue": expr(
            "try_divide(double(sum(daily_revenue)), count(date))"
        ),
    }


def profile_levels(
    orders: DataFrame, levels: Sequence[str], fill_limit: int = FILL_LIMIT
) -> DataFrame:
    """Profile the overall total and every series of each level, such as ``source``, in a single scan.

    Order lines are pre-aggregated at the finest grain, so only the totals are duplicated for each level.
    """
    keys = ["level", "series"]
    level_map_args = [lit("total"), lit("all")]
    for level in levels:
        level_map_args += [lit(level), col(level)]
    totals = daily_totals(orders, levels).select(
        "*", explode(create_map(*level_map_args)).alias(*keys)
    )
    return aggregate(
        fill_gaps(combine_daily_totals(totals, keys), keys, fill_limit),
        keys,
        profile_metrics(),
    )
