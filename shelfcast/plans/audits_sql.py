"""Reference SQL for the jobs in ``audits``."""

from shelfcast.plans.shared_sql import (
    HISTORY_CTES,
    VALID_FORECASTS_CTE,
    TRAILING_FEATURES,
)

RAW_INPUT_AUDIT = f"""WITH {HISTORY_CTES}
SELECT 'undated_day_columns' AS check_name, count(*) AS findings
FROM (DESCRIBE sales_wide)
WHERE column_name NOT IN ('id', 'item_id', 'dept_id', 'cat_id', 'store_id', 'state_id')
    AND column_name NOT IN (SELECT d FROM day_calendar)
UNION ALL SELECT 'null_sales_cells', count(*) FROM cells WHERE sales IS NULL
UNION ALL SELECT 'negative_sales_cells', count(*) FROM cells WHERE sales < 0
UNION ALL SELECT 'unlabelled_series', count(*) FROM sales_wide
    WHERE dept_id IS NULL OR cat_id IS NULL OR state_id IS NULL
UNION ALL SELECT 'unpriced_series', count(*)
    FROM sales_wide ANTI JOIN prices USING (store_id, item_id)
UNION ALL SELECT 'repeated_price_rows', count(*) - (SELECT count(*) FROM prices) FROM sell_prices
UNION ALL SELECT 'missing_prices', count(*) FROM prices WHERE sell_price IS NULL
UNION ALL SELECT 'nonpositive_prices', count(*) FROM prices WHERE sell_price <= 0
UNION ALL SELECT 'orphan_prices', count(*)
    FROM prices ANTI JOIN sales_wide USING (store_id, item_id)"""

FEATURE_ROW_AUDIT = f"""WITH {HISTORY_CTES},
fates AS (
    SELECT store_id, 'undated' AS fate FROM panel WHERE date IS NULL
    UNION ALL
    SELECT store_id, CASE
        WHEN len(previous) < 28 THEN 'warm_up'
        WHEN list_count(previous) < 28 THEN 'gap'
        WHEN sell_price IS NULL THEN 'unpriced'
        ELSE 'kept' END
    FROM looking_back
)
SELECT store_id, count(*) AS panel_rows,
    count(*) FILTER (fate = 'undated') AS undated_rows,
    count(*) FILTER (fate = 'warm_up') AS warm_up_rows,
    count(*) FILTER (fate = 'gap') AS gap_rows,
    count(*) FILTER (fate = 'unpriced') AS unpriced_rows,
    count(*) FILTER (fate = 'kept') AS kept_rows
FROM fates GROUP BY store_id"""

FEATURE_DRIFT = f"""WITH {HISTORY_CTES},
inputs AS (SELECT fold = 0 AS late, sell_price, {TRAILING_FEATURES} FROM feature_rows),
rounded AS (
    SELECT input, late, round_even(number * 1e4, 0) / 1e4 AS value
    FROM inputs UNPIVOT (number FOR input IN (COLUMNS(* EXCLUDE (late)))) WHERE isfinite(number)
),
gaps AS (
    SELECT *, abs(
        sum(late::INT) OVER up_to / nullif(sum(late::INT) OVER whole, 0)
        - sum((NOT late)::INT) OVER up_to / nullif(sum((NOT late)::INT) OVER whole, 0)) AS gap
    FROM rounded WINDOW whole AS (PARTITION BY input), up_to AS (PARTITION BY input ORDER BY value)
)
SELECT input, count(*) FILTER (NOT late) AS train_rows, count(*) FILTER (late) AS holdout_rows,
    avg(value) FILTER (NOT late) AS train_mean, avg(value) FILTER (late) AS holdout_mean,
    max(gap) AS distance
FROM gaps GROUP BY input"""

UNPRICED_SALES_WEEKS = f"""WITH {HISTORY_CTES}
SELECT s.store_id, s.item_id, s.wm_yr_wk, if(p.item_id IS NULL, 'no_row', 'no_value') AS reason,
    count(*) AS selling_days, sum(sales)::BIGINT AS units
FROM series_days s LEFT JOIN prices p USING (store_id, item_id, wm_yr_wk)
WHERE sales > 0 AND p.sell_price IS NULL
GROUP BY ALL"""

SCORABLE_ROW_AUDIT = """WITH flagged AS (
    SELECT store_id, count(*) AS copies,
        isfinite(sales) IS NOT TRUE AS no_sales, isfinite(sell_price) IS NOT TRUE AS no_price,
        isfinite(pred_q50) IS NOT TRUE AS no_q50, isfinite(pred_q90) IS NOT TRUE AS no_q90
    FROM issued_forecasts GROUP BY store_id, item_id, date, sales, sell_price, pred_q50, pred_q90
)
SELECT store_id, sum(copies)::BIGINT AS rows_in, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (no_sales) AS missing_sales, count(*) FILTER (no_price) AS missing_price,
    count(*) FILTER (no_q50) AS missing_q50, count(*) FILTER (no_q90) AS missing_q90,
    count(*) FILTER (no_sales OR no_price OR no_q50 OR no_q90) AS dropped_rows,
    count(*) - dropped_rows AS kept_rows
FROM flagged GROUP BY store_id"""

SCORABLE_ITEMS = f"""WITH {VALID_FORECASTS_CTE}
SELECT item_id, count(DISTINCT store_id) AS stores, count(*) AS item_days,
    min(date) AS first_date, max(date) AS last_date
FROM scorable GROUP BY item_id"""
