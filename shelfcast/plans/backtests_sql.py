"""Reference SQL for the jobs in ``backtests``."""

from shelfcast.plans.shared_sql import (
    POLICY_PROFIT_AGGREGATES,
    HISTORY_CTES,
    ISSUED_LEDGER_CTES,
    LEDGER_CTES,
    FINANCIAL_AGGREGATES,
    POLICY_ROWS_CTE,
    VALID_FORECASTS_CTE,
    SEGMENTS_CTES,
    SERVICE_LEVEL,
    STOCKOUT_DAYS,
    DEFAULT_COST_COLUMNS,
    DEFAULT_LEDGER_CTES,
    LATEST_REPORTS_CTES,
)

_REPORT = f"""
totals AS (
    SELECT policy, count(date) AS item_days, coalesce(sum(gain), 0) AS profit,
        coalesce(sum(spoilage), 0) AS spoilage_cost, {STOCKOUT_DAYS} AS stockout_days,
        coalesce({SERVICE_LEVEL}, 0) AS service_level
    FROM (VALUES ('q50'), ('q90')) names(policy) LEFT JOIN ledger USING (policy) GROUP BY policy
),
report AS (
    SELECT totals.*, if(base = 0, 0, 100 * (profit - base) / abs(base)) AS uplift_pct
    FROM totals, (SELECT profit AS base FROM totals WHERE policy = 'q50')
)"""

_TRAILING_FORECASTS = """
    SELECT store_id, item_id, date, year, sales, sell_price,
        list_sort(previous)[14]::DOUBLE AS pred_q50, list_sort(previous)[26]::DOUBLE AS pred_q90
    FROM feature_rows WHERE sales IS NOT NULL"""

BACKTEST_TABLE_BUILD = f"""{ISSUED_LEDGER_CTES}
SELECT a.id, item_id, store_id, date, a.sales, a.sell_price, a.pred_q50, a.pred_q90,
    a.cost, a.cost * 25e-2 / 365 AS daily_holding_unit_cost,
    a.gain AS profit_q50, a.available AS inv_q50, b.gain AS profit_q90, b.available AS inv_q90
FROM ledger a JOIN ledger b USING (store_id, item_id, date)
WHERE a.policy = 'q50' AND b.policy = 'q90'"""

BACKTEST_REPORT = f"{ISSUED_LEDGER_CTES}, {_REPORT} SELECT * FROM report"

STOCK_LEDGER = f"""{ISSUED_LEDGER_CTES}
SELECT store_id, item_id, date, policy, opening, order_qty, available, sold, stockout, spoiled,
    closing, sold * sell_price AS revenue, sold * cost AS goods_cost, holding AS holding_cost,
    spoilage AS spoilage_cost, gain AS profit
FROM ledger"""

BACKTEST_HIERARCHY_TOTALS = f"""{ISSUED_LEDGER_CTES},
members AS (
    SELECT ledger.*, unnest(['all', 'state', 'store', 'category', 'department']) AS level,
        coalesce(unnest(['all', state_id, store_id, cat_id, dept_id]), 'unknown') AS member
    FROM ledger LEFT JOIN sales_wide USING (store_id, item_id)
)
SELECT level, member, policy, {FINANCIAL_AGGREGATES}, {SERVICE_LEVEL} AS service_level FROM members GROUP BY ALL"""

SEGMENT_BACKTEST = f"""{ISSUED_LEDGER_CTES}, {HISTORY_CTES}, {SEGMENTS_CTES},
totals AS (
    SELECT coalesce(revenue_class, 'unknown') AS revenue_class,
        coalesce(pattern, 'unknown') AS pattern, policy, {FINANCIAL_AGGREGATES}, {SERVICE_LEVEL} AS service_level
    FROM ledger LEFT JOIN segments USING (store_id, item_id) GROUP BY 1, 2, 3
)
SELECT own.*,
    if(base.profit = 0, 0, 100 * (own.profit - base.profit) / abs(base.profit)) AS uplift_pct
FROM totals own JOIN totals base USING (revenue_class, pattern) WHERE base.policy = 'q50'"""

STORE_PROFIT_CURVE = f"""{ISSUED_LEDGER_CTES}
SELECT *, sum(profit_q50) OVER so_far AS cum_profit_q50,
    sum(profit_q90) OVER so_far AS cum_profit_q90
FROM (SELECT store_id, date, count(*) // 2 AS n_items, {POLICY_PROFIT_AGGREGATES} FROM ledger GROUP BY ALL)
WINDOW so_far AS (PARTITION BY store_id ORDER BY date)"""

TOP_UPLIFT_ITEMS = f"""{ISSUED_LEDGER_CTES}
SELECT store_id, side,
    (row_number() OVER (
        PARTITION BY store_id, side ORDER BY direction * round(profit_q90 - profit_q50, 6), item_id
    ))::INT AS place,
    item_id, profit_q50, profit_q90
FROM (SELECT store_id, item_id, {POLICY_PROFIT_AGGREGATES} FROM ledger GROUP BY ALL),
    (VALUES ('best', -1), ('worst', 1)) sides(side, direction)
QUALIFY place <= 10"""

STOCKOUT_RUNS = f"""{ISSUED_LEDGER_CTES},
spells AS (
    SELECT *, count(*) FILTER (NOT stockout) OVER (PARTITION BY path ORDER BY n) AS spell
    FROM ledger
)
SELECT store_id, item_id, policy, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
    sum(sales - available) AS lost_units, sum((sales - available) * sell_price) AS lost_revenue
FROM spells WHERE stockout GROUP BY store_id, item_id, policy, spell"""

UNDERAGE_OVERAGE_COSTS = f"""{ISSUED_LEDGER_CTES}
SELECT item_id, policy, sum(margin * sell_price * sales) AS ideal_profit,
    sum(margin * sell_price * (sales - sold)) AS lost_margin,
    sum(holding) AS holding_cost, sum(spoilage) AS spoilage_cost,
    sum(sold) FILTER (sales > 0) / sum(sales) FILTER (sales > 0) AS fill_rate
FROM ledger GROUP BY ALL"""

BACKTEST_RESTATEMENT = f"""WITH RECURSIVE {VALID_FORECASTS_CTE}, {LATEST_REPORTS_CTES}, {POLICY_ROWS_CTE},
runs AS (
    SELECT p.* REPLACE (if(corrected, coalesce(w.sales::DOUBLE, p.sales), p.sales) AS sales),
        corrected, w.sales::DOUBLE <> p.sales AS changed, (policy, corrected) AS run, {DEFAULT_COST_COLUMNS}
    FROM policy_rows p LEFT JOIN winners w USING (store_id, item_id, date),
        (VALUES (false), (true)) versions(corrected)
), {LEDGER_CTES}
SELECT store_id, item_id, policy, count(*) FILTER (corrected AND changed) AS changed_days,
    sum(gain) FILTER (NOT corrected) AS profit_before, sum(gain) FILTER (corrected) AS profit_after,
    count(*) FILTER (stockout AND NOT corrected) AS stockouts_before,
    count(*) FILTER (stockout AND corrected) AS stockouts_after
FROM ledger GROUP BY ALL HAVING changed_days > 0"""

BASELINE_POLICY_BACKTEST = f"""WITH RECURSIVE {HISTORY_CTES},
scorable AS ({_TRAILING_FORECASTS} AND fold = 0), {DEFAULT_LEDGER_CTES}, {_REPORT}
SELECT * EXCLUDE (stockout_days) FROM report"""

FULL_HISTORY_BACKTEST = f"""WITH RECURSIVE {HISTORY_CTES},
scorable AS ({_TRAILING_FORECASTS}), {DEFAULT_LEDGER_CTES}
SELECT store_id, item_id, policy, year, {FINANCIAL_AGGREGATES}, {STOCKOUT_DAYS} AS stockout_days
FROM ledger GROUP BY ALL"""
