"""Reference SQL queries for the jobs in ``upkeep``.

Price list parsing is omitted because it cannot be expressed in plain SQL.
"""

from shelfcast.plans.shared_sql import (
    HISTORY_CTES,
    ISSUED_LEDGER_CTES,
    TRAILING_FEATURES,
    LATEST_REPORTS_CTES,
)

SALES_REPORT_UPSERT = f"""WITH {HISTORY_CTES}, {LATEST_REPORTS_CTES},
valid AS (
    SELECT * FROM winners SEMI JOIN day_calendar USING (date)
    SEMI JOIN sales_wide USING (store_id, item_id)
)
SELECT store_id, item_id, date, coalesce(valid.sales, series_days.sales) AS sales, report_id
FROM series_days FULL JOIN valid USING (store_id, item_id, date)"""

PRICE_CHANGE_MERGE = f"""WITH {HISTORY_CTES},
edits AS (
    SELECT * FROM price_changes WHERE withdrawn OR isfinite(sell_price)
    QUALIFY row_number() OVER (
        PARTITION BY store_id, item_id, wm_yr_wk ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT store_id, item_id, wm_yr_wk, coalesce(edits.sell_price, prices.sell_price) AS sell_price,
    change_id
FROM prices FULL JOIN edits USING (store_id, item_id, wm_yr_wk) WHERE withdrawn IS NOT TRUE"""

FEATURE_REFRESH = f"""WITH {HISTORY_CTES}, {LATEST_REPORTS_CTES},
recounted AS (
    SELECT store_id, item_id, date, sell_price,
        list(coalesce(w.sales, s.sales)) OVER earlier AS previous,
        bool_or(w.sales IS NOT NULL AND w.sales IS DISTINCT FROM s.sales) OVER earlier AS stale
    FROM series_days s LEFT JOIN winners w USING (store_id, item_id, date)
    WINDOW earlier AS (
        PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT store_id, item_id, date, {TRAILING_FEATURES}
FROM recounted WHERE stale AND list_count(previous) = 28 AND sell_price IS NOT NULL"""

LEDGER_MONTHLY_CLOSE = f"""{ISSUED_LEDGER_CTES}
SELECT store_id, item_id, policy, date_trunc('month', date)::DATE AS month_start,
    first(opening ORDER BY date) AS opening_stock, sum(order_qty) AS ordered_units,
    sum(sold) AS sold_units, sum(spoiled) AS spoiled_units,
    last(closing ORDER BY date) AS closing_stock, sum(gain) AS profit
FROM ledger GROUP BY ALL"""
