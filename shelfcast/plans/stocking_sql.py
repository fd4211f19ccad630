"""Reference SQL queries for the jobs in ``stocking``."""

from shelfcast.plans.shared_sql import (
    LEDGER_CTES,
    FINANCIAL_AGGREGATES,
    VALID_FORECASTS_CTE,
    SERVICE_LEVEL,
    DEFAULT_COST_COLUMNS,
)

_FORECAST_CTES = """
forecasts AS (SELECT DISTINCT * FROM forecast_quantiles WHERE isfinite(forecast)),
outcomes AS (
    SELECT DISTINCT store_id, item_id, date, sales, sell_price FROM issued_forecasts
    WHERE isfinite(sales) AND isfinite(sell_price)
)"""

_PRESCRIPTION_CTES = f"""WITH RECURSIVE {_FORECAST_CTES},
ratios AS (
    SELECT *,
        margin + (1 - margin) * (annual_holding_rate / 365 + daily_spoilage_rate) AS both_costs,
        margin / both_costs AS critical_ratio
    FROM cost_scenarios WHERE both_costs <> 0
),
prescribed AS (
    SELECT *, quantile < critical_ratio AS capped FROM ratios, forecasts
    QUALIFY row_number() OVER (
        PARTITION BY scenario_id, store_id, item_id, date
        ORDER BY capped, if(capped, -quantile, quantile)) = 1
)"""

_QUANTILE_LEDGER_CTES = f"""WITH RECURSIVE {_FORECAST_CTES},
runs AS (
    SELECT *, quantile AS run, {DEFAULT_COST_COLUMNS}
    FROM forecasts JOIN outcomes USING (store_id, item_id, date)
    WHERE quantile IN (0.5, 0.6, 0.75, 0.9, 0.99)
    QUALIFY count(*) OVER (PARTITION BY store_id, item_id, date) = 5
), {LEDGER_CTES}"""

NEWSVENDOR_CRITICAL_RATIO = """WITH latest AS (
    SELECT * FROM sell_prices WHERE isfinite(sell_price)
    QUALIFY row_number() OVER (PARTITION BY store_id, item_id ORDER BY wm_yr_wk DESC) = 1
)
SELECT scenario_id, store_id, item_id, wm_yr_wk, sell_price, sell_price * (1 - margin) AS cost,
    cost * annual_holding_rate / 365 AS daily_holding_unit_cost, sell_price - cost AS underage_cost,
    daily_holding_unit_cost + cost * daily_spoilage_rate AS overage_cost,
    underage_cost / nullif(underage_cost + overage_cost, 0) AS critical_ratio
FROM latest, cost_scenarios"""

ORDER_PRESCRIPTION = f"""{_PRESCRIPTION_CTES}
SELECT scenario_id, store_id, item_id, date, critical_ratio, quantile, forecast,
    greatest(ceil(forecast), 0)::BIGINT AS order_qty, capped
FROM prescribed"""

PRESCRIBED_POLICY_BACKTEST = f"""{_PRESCRIPTION_CTES},
runs AS (
    SELECT *, scenario_id AS run FROM prescribed JOIN outcomes USING (store_id, item_id, date)
), {LEDGER_CTES}
SELECT scenario_id, store_id, count(*) AS item_days, count(*) FILTER (capped) AS capped_days,
    sum(gain) AS profit, {SERVICE_LEVEL} AS service_level
FROM ledger GROUP BY ALL"""

QUANTILE_POLICY_FRONTIER = f"""{_QUANTILE_LEDGER_CTES}
SELECT store_id, quantile, {FINANCIAL_AGGREGATES}, {SERVICE_LEVEL} AS service_level FROM ledger GROUP BY ALL"""

BEST_QUANTILE_PER_SERIES = f"""{_QUANTILE_LEDGER_CTES},
trials AS (
    SELECT store_id, item_id, quantile, sum(gain) AS profit, {SERVICE_LEVEL} AS service_level
    FROM ledger GROUP BY ALL
),
compared AS (
    SELECT *, max(profit) OVER series AS highest,
        max(profit) FILTER (quantile = 0.9) OVER series AS profit_q90
    FROM trials WINDOW series AS (PARTITION BY store_id, item_id)
)
SELECT store_id, item_id, quantile AS best_quantile, profit, service_level, profit_q90
FROM compared WHERE profit >= highest - 1e-6
QUALIFY row_number() OVER (PARTITION BY store_id, item_id ORDER BY quantile) = 1"""

# Exhaustive search over all 513 candidate factors.
SAFETY_FACTOR_SEARCH = f"""WITH RECURSIVE {VALID_FORECASTS_CTE},
steps AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY store_id, item_id) AS path,
        row_number() OVER (PARTITION BY store_id, item_id ORDER BY date) AS n
    FROM scorable
),
ledger(path, factor, n, closing, in_stock, gain) AS (
    SELECT path, range / 64, 0::BIGINT, 0e0, 0, 0e0 FROM steps, range(513) WHERE n = 1
    UNION ALL
    SELECT path, factor, n, unsold - unsold * 1e-2, (sales <= available)::INT,
        sell_price * (25e-2 * sold - 75e-2 * unsold * (25e-2 / 365 + 1e-2))
    FROM (
        SELECT steps.*, factor,
            pred_q50 + factor * greatest(0, pred_q90 - pred_q50) AS forecast,
            greatest(closing, ceil(forecast)) AS available,
            least(available, sales) AS sold, available - sold AS unsold
        FROM ledger JOIN steps ON steps.path = ledger.path AND steps.n = ledger.n + 1
    )
),
trials AS (
    SELECT store_id, factor, 100 * sum(in_stock) >= 95 * count(*) AS reached,
        100 * avg(in_stock) AS service_level, sum(gain) AS profit
    FROM ledger JOIN steps USING (path, n) GROUP BY ALL
)
SELECT * FROM trials WHERE reached OR factor = 8
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY factor) = 1"""

SAFETY_STOCK_VALUE = """WITH stocked AS (
    SELECT DISTINCT store_id, item_id, date, sell_price, greatest(ceil(pred_q50), 0) AS base,
        greatest(ceil(pred_q90) - base, 0) AS safety
    FROM issued_forecasts WHERE isfinite(sell_price) AND isfinite(pred_q50) AND isfinite(pred_q90)
)
SELECT store_id, date, count(*) AS n_items, sum(base)::BIGINT AS base_units,
    sum(safety)::BIGINT AS safety_units, sum(safety * 0.75 * sell_price) AS safety_value
FROM stocked GROUP BY ALL"""
