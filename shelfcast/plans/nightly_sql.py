"""Reference SQL for the point-in-time prices and sales available to each ``nightly`` run."""

from shelfcast.plans.shared_sql import HISTORY_CTES

MORNING_FACTS = f"""WITH {HISTORY_CTES},
valid AS (
    SELECT DISTINCT * FROM sales_reports
    SEMI JOIN day_calendar USING (date) SEMI JOIN sales_wide USING (store_id, item_id)
    WHERE sales IS NOT NULL
),
nights AS (
    SELECT date AS night, wm_yr_wk, date + INTERVAL 6 HOUR AS cutoff FROM day_calendar
    WHERE date > (SELECT max(date) FROM series_days) AND date <= (SELECT max(date) FROM valid)
),
prices_seen AS (
    SELECT * FROM nights JOIN (
        SELECT *, false AS withdrawn FROM prices
        UNION ALL BY NAME SELECT * FROM price_changes WHERE withdrawn OR isfinite(sell_price)
    ) USING (wm_yr_wk)
    SEMI JOIN sales_wide USING (store_id, item_id)
    WHERE changed_at IS NULL OR changed_at < cutoff
    QUALIFY row_number() OVER (
        PARTITION BY store_id, item_id, night ORDER BY changed_at DESC, change_id DESC) = 1
),
looks AS (
    SELECT night, date, row_number() OVER (PARTITION BY night ORDER BY date DESC) AS back
    FROM nights, (SELECT date FROM series_days UNION SELECT night FROM nights)
    WHERE date < night QUALIFY back <= 28
),
versions AS (
    SELECT store_id, item_id, date, sales FROM series_days
    UNION ALL BY NAME SELECT store_id, item_id, night AS date, 0 AS sales FROM sales_wide, nights
    UNION ALL BY NAME SELECT * FROM valid
),
sales_seen AS (
    SELECT * FROM prices_seen JOIN looks USING (night) JOIN versions USING (store_id, item_id, date)
    WHERE NOT withdrawn AND isfinite(sell_price) AND (reported_at IS NULL OR reported_at < cutoff)
    QUALIFY row_number() OVER (
        PARTITION BY store_id, item_id, night, date ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT store_id, item_id, night AS date, sell_price,
    (max(sales) FILTER (back = 1))::FLOAT AS sales_lag_1,
    if(count(sales) = 28, avg(sales), NULL) AS sales_roll_mean_28
FROM sales_seen GROUP BY store_id, item_id, night, sell_price"""
