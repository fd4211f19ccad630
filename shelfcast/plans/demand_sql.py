"""Reference SQL for the non-approximate jobs in ``demand``."""

from shelfcast.plans.shared_sql import HISTORY_CTES, SEGMENTS_CTES

PRICE_ELASTICITY = f"""WITH {HISTORY_CTES},
fits AS (
    SELECT store_id, item_id, count(*) AS days, count(DISTINCT sell_price) AS different,
        regr_slope(ln(sales), ln(sell_price)) AS slope
    FROM series_days WHERE sales > 0 AND sell_price > 0 AND isfinite(sell_price) GROUP BY ALL
)
SELECT store_id, item_id, coalesce(days, 0) AS n_days, coalesce(different, 0) AS n_prices,
    CASE WHEN different >= 2 THEN if(abs(slope) <= 1e-9, 0, slope) END AS elasticity
FROM sales_wide LEFT JOIN fits USING (store_id, item_id)"""

EVENT_DEMAND_LIFT = f"""WITH {HISTORY_CTES}
SELECT coalesce(cat_id, 'unknown') AS cat_id, event_name_1, count(*) AS item_days,
    sum(sales)::BIGINT AS units, sum(list_avg(previous)) AS baseline_units,
    if(baseline_units > 1e-6, units / baseline_units, NULL) AS lift
FROM looking_back
WHERE event_name_1 IS NOT NULL AND sales IS NOT NULL AND list_count(previous) = 28
GROUP BY 1, 2"""

BENEFIT_DAY_LIFT = f"""WITH {HISTORY_CTES},
flagged AS (
    SELECT *, CASE state_id WHEN 'CA' THEN snap_ca WHEN 'KX' THEN snap_kx WHEN 'VR' THEN snap_vr
        END = 1 AS benefit
    FROM series_days WHERE sales IS NOT NULL AND state_id IN ('CA', 'KX', 'VR')
)
SELECT store_id, coalesce(cat_id, 'unknown') AS cat_id,
    count(*) FILTER (benefit) AS benefit_days, count(*) FILTER (NOT benefit) AS ordinary_days,
    avg(sales) FILTER (benefit) AS benefit_mean, avg(sales) FILTER (NOT benefit) AS ordinary_mean,
    benefit_mean / nullif(ordinary_mean, 0) AS lift
FROM flagged GROUP BY 1, 2"""

PROMOTION_LIFT = f"""WITH {HISTORY_CTES},
weeks AS (
    SELECT store_id, item_id, coalesce(dept_id, 'unknown') AS department, sell_price AS price,
        wm_yr_wk, count(*) AS days, sum(sales) AS sold,
        row_number() OVER (PARTITION BY store_id, item_id ORDER BY wm_yr_wk) AS n
    FROM series_days WHERE sales IS NOT NULL AND isfinite(sell_price) AND sell_price > 0
    GROUP BY 1, 2, 3, 4, 5
),
regular_prices AS (
    SELECT own.*, max(other.price) AS regular
    FROM weeks own JOIN weeks other USING (store_id, item_id)
    WHERE own.n - other.n BETWEEN 0 AND 8 GROUP BY ALL
),
cuts AS (SELECT *, round(100 * (1 - price / regular))::INT AS cut FROM regular_prices),
usual_sales AS (
    SELECT own.*, sum(other.sold) / sum(other.days) AS usual
    FROM cuts own JOIN cuts other USING (store_id, item_id)
    WHERE own.n - other.n BETWEEN 1 AND 8 AND other.cut < 5 GROUP BY ALL
),
promotions AS (SELECT *, days * usual AS baseline FROM usual_sales WHERE cut >= 5)
SELECT department AS dept_id, cut // 5 * 5 AS discount_pct, count(*) AS item_weeks,
    sum(sold)::BIGINT AS units, sum(baseline) AS baseline_units,
    sum(sold * price - (sold - baseline) * 75e-2 * regular - baseline * regular) AS extra_margin,
    if(baseline_units > 1e-6, units / baseline_units, NULL) AS lift
FROM promotions GROUP BY 1, 2"""

SUSPECTED_STOCKOUTS = f"""WITH {HISTORY_CTES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, item_id ORDER BY date) AS n
    FROM looking_back
),
blank_days AS (
    SELECT *, n - row_number() OVER (PARTITION BY store_id, item_id ORDER BY date) AS spell
    FROM numbered WHERE sales = 0 AND sell_price IS NOT NULL
),
spells AS (
    SELECT store_id, item_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
        arg_min(previous, date) AS earlier
    FROM blank_days GROUP BY store_id, item_id, spell
)
SELECT * EXCLUDE (earlier),
    ((len([units FOR units IN earlier IF units = 0]) + 1) / 30) ** days AS chance,
    days * list_avg(earlier) AS missed_units
FROM spells WHERE list_count(earlier) = 28 AND missed_units > 0 AND chance < 1e-4"""

SERIES_SEGMENTS = f"WITH {HISTORY_CTES}, {SEGMENTS_CTES} SELECT * FROM segments"
