"""Reference SQL queries for the results of the ``streams`` jobs after all input is processed."""

from shelfcast.plans.shared_sql import (
    HISTORY_CTES,
    ISSUED_LEDGER_CTES,
    VALID_FORECASTS_CTE,
    STOCKOUT_DAYS,
    TRAILING_FEATURES,
    LATEST_REPORTS_CTES,
)

STREAM_LATEST_SALES = f"""WITH {LATEST_REPORTS_CTES}
SELECT store_id, item_id, date, w.sales, w.report_id, count(*) AS versions
FROM winners w JOIN complete_reports USING (store_id, item_id, date) GROUP BY ALL"""

STREAM_PANEL_APPEND = f"""WITH {HISTORY_CTES}, {LATEST_REPORTS_CTES}
SELECT report_id, store_id, item_id, dept_id, cat_id, state_id, date, sales,
    d, wm_yr_wk, weekday, event_name_1, event_type_1, snap_ca, sell_price
FROM complete_reports JOIN sales_wide USING (store_id, item_id) JOIN day_calendar USING (date)
LEFT JOIN prices USING (store_id, item_id, wm_yr_wk)"""

STREAM_WEEKLY_STORE_SALES = f"""WITH {HISTORY_CTES}, {LATEST_REPORTS_CTES}
SELECT store_id, wm_yr_wk, count(*) AS item_days, sum(sales)::BIGINT AS units,
    coalesce(sum(sales * sell_price), 0) AS revenue, count(*) - count(sell_price) AS unpriced_days
FROM winners JOIN day_calendar USING (date) LEFT JOIN prices USING (store_id, item_id, wm_yr_wk)
GROUP BY ALL"""

STREAM_NEXT_DAY_FEATURES = f"""WITH {LATEST_REPORTS_CTES},
used AS (SELECT * FROM winners SEMI JOIN day_calendar USING (date)),
grid AS (
    SELECT *, forecast_date - range::INT AS date
    FROM (SELECT DISTINCT store_id, item_id FROM used),
        (SELECT max(date) + 1 AS forecast_date FROM used), range(1, 29)
),
recent AS (
    SELECT store_id, item_id, forecast_date, list(coalesce(sales, 0) ORDER BY date) AS previous
    FROM grid LEFT JOIN used USING (store_id, item_id, date) GROUP BY ALL
)
SELECT store_id, item_id, forecast_date, {TRAILING_FEATURES} FROM recent"""

STREAM_STOCK_LEDGER = f"""{ISSUED_LEDGER_CTES}
SELECT store_id, item_id, policy, max(date) AS last_date, count(*) AS item_days,
    last(closing ORDER BY date) AS closing_stock, sum(gain) AS profit,
    {STOCKOUT_DAYS} AS stockout_days
FROM ledger GROUP BY ALL"""

STREAM_FORECAST_MONITOR = f"""WITH {VALID_FORECASTS_CTE}
SELECT store_id, date - range::INT AS span_start, count(*) AS n_rows,
    avg(abs(sales - pred_q50) / 2) AS loss_q50,
    avg(greatest(0.9 * (sales - pred_q90), 0.1 * (pred_q90 - sales))) AS loss_q90,
    avg((sales <= pred_q90)::INT) AS coverage_q90
FROM scorable, range(7) GROUP BY ALL"""

STREAM_DEMAND_ALERTS = """
SELECT DISTINCT report_id, store_id, item_id, date, r.sales,
    greatest(ceil(pred_q90), 0)::BIGINT AS stock_level, r.sales - stock_level AS excess_units
FROM sales_reports r JOIN issued_forecasts USING (store_id, item_id, date)
WHERE isfinite(pred_q90) AND r.sales > greatest(ceil(pred_q90), 0)"""
