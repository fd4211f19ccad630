"""Reference SQL queries for the jobs in ``preparation``."""

from shelfcast.plans.shared_sql import (
    HISTORY_CTES,
    TRAILING_FEATURES,
    LATEST_REPORTS_CTES,
)

_PANEL_COLUMNS = """id, item_id, dept_id, cat_id, store_id, state_id, d, sales::FLOAT AS sales,
    date, wm_yr_wk, weekday, month, year, event_name_1, event_type_1, snap_ca, sell_price"""

_LABELLED_PANEL_CTES = f"""WITH {HISTORY_CTES},
labelled AS (
    SELECT * REPLACE (
        coalesce(dept_id, 'unknown') AS dept_id,
        coalesce(cat_id, 'unknown') AS cat_id,
        coalesce(state_id, 'unknown') AS state_id,
        coalesce(event_name_1, 'unknown') AS event_name_1,
        coalesce(event_type_1, 'unknown') AS event_type_1)
    FROM feature_rows
)"""

DAILY_PANEL_BUILD = f"WITH {HISTORY_CTES} SELECT {_PANEL_COLUMNS} FROM panel"

STORE_CATEGORY_PANEL = (
    f"{DAILY_PANEL_BUILD} WHERE store_id = 'CA_1' AND cat_id = 'FOODS'"
)

FEATURE_TABLE_BUILD = (
    f"{_LABELLED_PANEL_CTES} SELECT {_PANEL_COLUMNS}, {TRAILING_FEATURES} FROM labelled"
)

CATEGORY_CODES = f"""{_LABELLED_PANEL_CTES}
SELECT column_name, label,
    row_number() OVER (PARTITION BY column_name ORDER BY label) - 1 AS code, count(*) AS n_rows
FROM labelled UNPIVOT (label FOR column_name IN (
    item_id, dept_id, cat_id, store_id, state_id, weekday, event_name_1, event_type_1))
GROUP BY column_name, label"""

TRAINING_MATRIX = f"""{_LABELLED_PANEL_CTES}
SELECT store_id, item_id, date, if(fold = 0, 'holdout', 'train') AS split, sales::FLOAT AS label,
    (dense_rank() OVER (ORDER BY weekday) - 1)::INT AS weekday_code, month, year,
    (dense_rank() OVER (ORDER BY event_name_1) - 1)::INT AS event_name_code,
    (dense_rank() OVER (ORDER BY event_type_1) - 1)::INT AS event_type_code,
    snap_ca, sell_price, {TRAILING_FEATURES}
FROM labelled"""

REPORTS_DENSE_PANEL = f"""WITH {HISTORY_CTES}, {LATEST_REPORTS_CTES},
valid AS (
    SELECT * FROM winners SEMI JOIN day_calendar USING (date)
    SEMI JOIN sales_wide USING (store_id, item_id)
),
grid AS (
    SELECT store_id, item_id, date, d FROM sales_wide, day_calendar
    WHERE date > (SELECT max(date) FROM series_days) AND date <= (SELECT max(date) FROM valid)
)
SELECT grid.*, coalesce(sales, 0) AS sales, report_id IS NOT NULL AS reported
FROM grid LEFT JOIN valid USING (store_id, item_id, date)"""
