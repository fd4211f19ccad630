"""Reference SQL for the non-approximate jobs in ``accuracy``."""

from shelfcast.plans.shared_sql import (
    HISTORY_CTES,
    POLICY_ROWS_CTE,
    VALID_FORECASTS_CTE,
)

_MEAN_LOSS = """count(*) AS n_rows,
    avg(greatest(quantile * (sales - forecast), (quantile - 1) * (sales - forecast))) AS loss"""

TRAILING_QUANTILE_FORECAST = f"""WITH {HISTORY_CTES}
SELECT id, item_id, store_id, date, sales::FLOAT AS sales, sell_price,
    list_sort(previous)[14]::DOUBLE AS pred_q50, list_sort(previous)[26]::DOUBLE AS pred_q90
FROM feature_rows"""

ROLLING_ORIGIN_LOSS = f"""WITH {HISTORY_CTES},
forecasts AS (
    SELECT *, list_sort(previous[1:28:stride])[place] AS forecast
    FROM feature_rows, (VALUES
        ('trailing_28', 5e-1, 1, 14), ('trailing_28', 9e-1, 1, 26),
        ('same_weekday', 5e-1, 7, 2), ('same_weekday', 9e-1, 7, 4)
    ) methods(method, quantile, stride, place)
    WHERE sales IS NOT NULL
)
SELECT fold, method, quantile, {_MEAN_LOSS} FROM forecasts GROUP BY ALL"""

PINBALL_LOSS = f"""WITH {VALID_FORECASTS_CTE}, {POLICY_ROWS_CTE},
members AS (
    SELECT *, unnest(['all', 'store', 'item']) AS level,
        unnest(['all', store_id, item_id]) AS member,
        if(policy = 'q50', 5e-1, 9e-1) AS quantile
    FROM policy_rows
)
SELECT level, member, quantile, {_MEAN_LOSS} FROM members GROUP BY ALL"""

SCALED_PINBALL_LOSS = f"""WITH {HISTORY_CTES}, {VALID_FORECASTS_CTE}, {POLICY_ROWS_CTE},
changes AS (
    SELECT *, abs(sales::DOUBLE - lag(sales) OVER series) AS change
    FROM series_days WHERE sales IS NOT NULL AND isfinite(sell_price)
    WINDOW series AS (PARTITION BY store_id, item_id ORDER BY date)
),
scales AS (
    SELECT store_id, item_id, max(cat_id) AS category, nullif(avg(change), 0) AS scale,
        if(scale IS NULL, NULL, greatest(sum(sales * sell_price), 0)) AS weight
    FROM changes GROUP BY 1, 2
),
losses AS (
    SELECT store_id, item_id, quantile, {_MEAN_LOSS}
    FROM (SELECT *, if(policy = 'q50', 5e-1, 9e-1) AS quantile FROM policy_rows) GROUP BY ALL
),
members AS (
    SELECT *, unnest(['all', 'store', 'category']) AS level,
        unnest(['all', store_id, coalesce(category, 'unknown')]) AS member
    FROM losses LEFT JOIN scales USING (store_id, item_id)
)
SELECT level, member, quantile, count(*) AS n_series, count(scale) AS scaled_series,
    avg(loss / scale) AS scaled_loss,
    sum(weight * loss / scale) / nullif(sum(weight), 0) AS weighted_loss
FROM members GROUP BY ALL"""

QUANTILE_CALIBRATION = """
SELECT coalesce(dept_id, 'unknown') AS dept_id, quantile, count(*) AS n_rows,
    avg((sales < forecast)::INT) AS share_below, avg((sales <= forecast)::INT) AS share_covered,
    avg((sales <= ceil(forecast))::INT) AS share_stocked
FROM (SELECT DISTINCT * FROM forecast_quantiles)
JOIN (SELECT DISTINCT * FROM issued_forecasts) USING (store_id, item_id, date)
LEFT JOIN sales_wide USING (store_id, item_id)
WHERE isfinite(forecast) AND isfinite(sales) GROUP BY 1, 2"""

QUANTILE_CROSSING_REPAIR = """WITH ranked AS (
    SELECT *, row_number() OVER (series_day ORDER BY quantile) AS place,
        list_sort(list(forecast) OVER series_day) AS ascending,
        forecast < max(forecast) OVER (series_day ORDER BY quantile) AS falls
    FROM (SELECT DISTINCT * FROM forecast_quantiles WHERE isfinite(forecast))
    WINDOW series_day AS (PARTITION BY store_id, item_id, date)
)
SELECT store_id, item_id, date, quantile, forecast, ascending[place] AS repaired FROM ranked
QUALIFY bool_or(falls) OVER (PARTITION BY store_id, item_id, date)"""
