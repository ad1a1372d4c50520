"""DuckDB SQL equivalents of the regression preprocessing steps. Model fits are tested against NumPy instead."""

from tillcast.operators.design import PAST_ONLY, SAME_DAY
from tillcast.queries.series_sql import features
from tillcast.queries.shared_sql import DATE_WINDOW, PRODUCT_SERIES, SHOP_SERIES


def _format_per_feature(template: str) -> str:
    return ", ".join(template.format(name) for name in PAST_ONLY.features)


_DESIGN_ROWS = f"""(
    SELECT *, if(days_left < greatest(5, (total_days - 7 + 4) // 5), 'test', 'train') AS split
    FROM (SELECT * REPLACE ({", ".join(f"lag({name}) OVER ({DATE_WINDOW}) AS {name}" for name in PAST_ONLY.delayed)}),
                 count(*) OVER (PARTITION BY series) AS total_days,
                 max(date) OVER (PARTITION BY series) - date AS days_left
          FROM {features(PRODUCT_SERIES)})
    WHERE day_index >= 7 AND total_days >= 27
)"""

HISTORY_CHECK = """
WITH spans AS (
    SELECT source, product, max(event_time) AS last_date, max(event_time) - min(event_time) + 1 AS total_days
    FROM order_ledger GROUP BY ALL
), splits AS (SELECT *, if(total_days >= 27, greatest(5, (total_days - 7 + 4) // 5), NULL) AS test_rows FROM spans)
SELECT source, product, total_days, greatest(total_days - 7, 0) AS model_rows,
       CASE WHEN total_days < 20 THEN 'too_short' WHEN total_days < 27 THEN 'too_short_after_warmup'
            ELSE 'ok' END AS status,
       total_days - 7 - test_rows AS train_rows, test_rows, last_date + 1 - test_rows::INT AS first_test_date
FROM splits
"""

TARGET_PROFILE = f"""
SELECT series AS product, count(*) AS row_count, min(daily_revenue)::DOUBLE AS target_min,
       max(daily_revenue)::DOUBLE AS target_max, avg(daily_revenue)::DOUBLE AS target_mean,
       stddev_samp(daily_revenue) AS target_std
FROM {PRODUCT_SERIES} WHERE total_days >= 27 AND day_index >= 7 GROUP BY series
"""

DESIGN_MATRIX = f"""
SELECT date,
       if(max(date) OVER () - date < greatest(5, (count(*) OVER () + 4) // 5), 'test', 'train') AS split,
       daily_revenue AS label, {", ".join(f"{name}::DOUBLE AS {name}" for name in SAME_DAY.features)}
FROM {features(SHOP_SERIES)} WHERE day_index >= 7 QUALIFY count(*) OVER () >= 20
"""

FEATURE_SCALERS = f"""
WITH inputs AS (SELECT series, {_format_per_feature("{0}::DOUBLE AS {0}")} FROM {_DESIGN_ROWS} WHERE split = 'train')
SELECT series AS product, feature, count(*) AS train_rows, avg(value) AS train_mean,
       if(stddev_pop(value) < 1e-9, 1, stddev_pop(value)) AS train_scale, stddev_pop(value) < 1e-9 AS is_constant
FROM inputs UNPIVOT (value FOR feature IN ({_format_per_feature("{0}")})) GROUP BY series, feature
"""

SCALED_DESIGN_MATRIX = f"""
WITH design AS MATERIALIZED {_DESIGN_ROWS},
scalers AS (
    SELECT series, {_format_per_feature("avg({0}) AS mean_{0}, stddev_pop({0}) AS deviation_{0}")}
    FROM design WHERE split = 'train' GROUP BY series
)
SELECT series AS product, date, split, daily_revenue AS label,
       {_format_per_feature("({0} - mean_{0}) / if(deviation_{0} < 1e-9, 1, deviation_{0}) AS {0}")}
FROM design JOIN scalers USING (series)
"""
