"""Exponential moving averages (EMAs), as window and aggregate expressions.

The EMA is initialized to a series' first value ``x[0]`` and then follows the recurrence
``e[t] = decay * e[t-1] + (1 - decay) * x[t]``. In closed form, that is

    e[t] = (1 - decay) * sum(decay**(t - i) * x[i] for i <= t) + decay**(t + 1) * x[0]

and the sum is ``decay**t`` times a running sum of ``x[i] / decay**i``. Those terms would overflow
on a long series, so the running sum is reset for each block of days, and the previous block's final
value is carried over. Blocks are sized so that older weights have decayed to ``_NEGLIGIBLE_WEIGHT``.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from tillcast.operators.series import date_ordered_window

_NEGLIGIBLE_WEIGHT = 1e-100


def decay_factor(span: int) -> float:
    """Return the weight of the previous day's EMA (``1 - alpha``) for the given span."""
    if span < 2:
        raise ValueError(f"span must be at least 2, but is {span}")
    return 1 - 2 / (span + 1)


def _two_pass_ema_columns(
    keys: Sequence[str], value_col: str, output_col: str, span: int
) -> tuple[Column, Column]:
    """Return the within-block partial EMA and the full EMA, which reads the partial EMA from ``output_col``."""
    decay = decay_factor(span)
    block_days = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, decay))
    offset = f"pmod(unix_date(date), {block_days})"
    weight = f"pow({decay}D, {offset})"
    block_window = Window.partitionBy(
        *keys, expr(f"unix_date(date) - {offset}")
    ).orderBy("date")
    running_sum = expr(f"sum({value_col} / {weight})").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_ema = running_sum * expr(f"{weight} * {1 - decay}D")

    expanding_window = date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    preceding_window = date_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_block_ema = expr(
        f"last(if({offset} = {block_days - 1}, {output_col}, NULL), true)"
    ).over(preceding_window)
    carryover = coalesce(prev_block_ema * expr(f"{weight} * {decay}D"), lit(0))
    initial_term = first(value_col).over(expanding_window) * F.pow(
        decay, row_number().over(expanding_window)
    )
    # An EMA is bounded by its inputs. Clamping it keeps floating-point error out of a constant series.
    running_min = F.min(value_col).over(expanding_window)
    running_max = F.max(value_col).over(expanding_window)
    return partial_ema, least(
        greatest(col(output_col) + carryover + initial_term, running_min), running_max
    )


def with_emas(
    series_df: DataFrame, keys: Sequence[str], value_col: str, spans: Mapping[str, int]
) -> DataFrame:
    """Add EMAs of ``value_col`` to gap-filled series. ``spans`` maps each output column to its span."""
    partial_emas, emas = zip(
        *(
            _two_pass_ema_columns(keys, value_col, name, span)
            for name, span in spans.items()
        )
    )
    return series_df.withColumns(dict(zip(spans, partial_emas))).withColumns(
        dict(zip(spans, emas))
    )


def final_ema(value: Column, age: Column, total_days: Column, span: int) -> Column:
    """Aggregate a gap-filled series to the EMA on its last day. ``age`` is the number of days before that day."""
    decay = decay_factor(span)
    weight = when(age == total_days - 1, 1.0).otherwise(1 - decay) * F.pow(decay, age)
    return F.sum(weight * value)
