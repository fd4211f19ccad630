"""Reference SQL queries for the jobs in ``what_if``."""

from shelfcast.plans.shared_sql import (
    POLICY_PROFIT_AGGREGATES,
    ISSUED_LEDGER_CTES,
    LEDGER_CTES,
    POLICY_ROWS_CTE,
    VALID_FORECASTS_CTE,
    SERVICE_LEVEL,
)

_SCENARIO_LEDGER_CTES = f"""WITH RECURSIVE {VALID_FORECASTS_CTE}, {POLICY_ROWS_CTE},
runs AS (SELECT *, (scenario_id, policy) AS run FROM policy_rows, cost_scenarios), {LEDGER_CTES}"""

_UPLIFT = "if(profit_q50 = 0, 0, 100 * (profit_q90 - profit_q50) / abs(profit_q50)) AS uplift_pct"

WHAT_IF_ITEM_SCORECARD = f"""{_SCENARIO_LEDGER_CTES}
SELECT scenario_id, store_id, item_id, count(*) // 2 AS days, {POLICY_PROFIT_AGGREGATES}, {_UPLIFT},
    {SERVICE_LEVEL} FILTER (policy = 'q90') AS service_level_q90
FROM ledger GROUP BY scenario_id, store_id, item_id"""

WHAT_IF_SESSION = f"""{_SCENARIO_LEDGER_CTES}
SELECT scenario_id, item_id, count(*) // 2 AS item_days, {POLICY_PROFIT_AGGREGATES}, {_UPLIFT},
    {SERVICE_LEVEL} FILTER (policy = 'q90') AS service_level_q90
FROM ledger GROUP BY scenario_id, item_id"""

WHAT_IF_DAILY_DETAIL = f"""{ISSUED_LEDGER_CTES},
curves AS (SELECT *, sum(gain) OVER (PARTITION BY path ORDER BY n) AS so_far FROM ledger)
SELECT store_id, item_id, date, a.sales, a.pred_q50, a.pred_q90, b.available AS inv_q90,
    a.so_far AS cum_profit_q50, b.so_far AS cum_profit_q90
FROM curves a JOIN curves b USING (store_id, item_id, date)
WHERE a.policy = 'q50' AND b.policy = 'q90'"""

SCENARIO_BACKTEST = f"""{_SCENARIO_LEDGER_CTES},
totals AS (
    SELECT scenario_id, policy, count(date) AS item_days, coalesce(sum(gain), 0) AS profit,
        coalesce(sum(spoilage), 0) AS spoilage_cost, coalesce({SERVICE_LEVEL}, 0) AS service_level
    FROM (SELECT scenario_id, unnest(['q50', 'q90']) AS policy FROM cost_scenarios)
    LEFT JOIN ledger USING (scenario_id, policy) GROUP BY ALL
)
SELECT totals.*, if(base = 0, 0, 100 * (profit - base) / abs(base)) AS uplift_pct
FROM totals
JOIN (SELECT scenario_id, profit AS base FROM totals WHERE policy = 'q50') USING (scenario_id)"""

COST_GRID_SWEEP = f"""WITH RECURSIVE {VALID_FORECASTS_CTE}, {POLICY_ROWS_CTE},
rates AS (SELECT range::INT AS spoilage_permille, range / 1000 AS s FROM range(51)),
runs AS (
    SELECT *, (spoilage_permille, policy) AS run,
        0e0 AS margin, 0e0 AS annual_holding_rate, s AS daily_spoilage_rate
    FROM policy_rows, rates
), {LEDGER_CTES},
paths AS (
    SELECT spoilage_permille, policy, sum(sold * sell_price) AS sold_value,
        sum(unsold * sell_price) AS unsold_value, {SERVICE_LEVEL} AS service_level
    FROM ledger GROUP BY ALL
),
priced AS (
    SELECT *, m / 100 * sold_value - (1 - m / 100) * (h / 100 / 365 + s) * unsold_value AS gain
    FROM range(5, 61) margins(m), range(10, 51, 5) holdings(h),
        rates LEFT JOIN paths USING (spoilage_permille)
)
SELECT m::INT AS margin_pct, h::INT AS holding_pct, spoilage_permille,
    coalesce(sum(gain) FILTER (policy = 'q50'), 0) AS profit_q50,
    coalesce(sum(gain) FILTER (policy = 'q90'), 0) AS profit_q90, {_UPLIFT},
    coalesce(max(service_level) FILTER (policy = 'q90'), 0) AS service_level_q90
FROM priced GROUP BY m, h, spoilage_permille"""

BREAK_EVEN_MARGIN = f"""{ISSUED_LEDGER_CTES},
extras AS (
    SELECT store_id, item_id, sum(a.sell_price * (b.sold - a.sold)) AS revenue,
        sum(a.sell_price * (b.unsold - a.unsold) * (25e-2 / 365 + 1e-2)) AS carry
    FROM ledger a JOIN ledger b USING (store_id, item_id, date)
    WHERE a.policy = 'q50' AND b.policy = 'q90' GROUP BY ALL
)
SELECT store_id, item_id, if(abs(revenue) <= 1e-9, 0, revenue) AS extra_revenue,
    if(abs(carry) <= 1e-9, 0, carry) AS extra_carry,
    if(extra_revenue > 0 AND extra_carry > 0, carry / (revenue + carry), NULL) AS break_even_margin
FROM extras"""
