"""Common table expressions (CTEs) shared by the reference queries, in DuckDB SQL.

The queries favor clarity over performance and are independent of the Spark implementation.
They read from views named after the input tables.
"""

# ``panel`` has all unpivoted sales rows, and ``series_days`` keeps those with a date.
# ``looking_back`` adds the preceding 28 sales values as ``previous``, and ``feature_rows``
# keeps the rows with the full lookback window and price needed for a forecast.
HISTORY_CTES = """
cells AS (
    SELECT * FROM sales_wide UNPIVOT INCLUDE NULLS (
        sales FOR d IN (COLUMNS(* EXCLUDE (id, item_id, dept_id, cat_id, store_id, state_id))))
),
prices AS (
    SELECT DISTINCT store_id, item_id, wm_yr_wk,
        if(isnan(sell_price), NULL, sell_price) AS sell_price
    FROM sell_prices
),
panel AS (
    SELECT * FROM cells LEFT JOIN day_calendar USING (d)
    LEFT JOIN prices USING (store_id, item_id, wm_yr_wk)
),
series_days AS (SELECT * FROM panel WHERE date IS NOT NULL),
looking_back AS (
    SELECT *, coalesce(list(sales) OVER (
        PARTITION BY store_id, item_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
    ), []) AS previous
    FROM series_days
),
feature_rows AS (
    SELECT *, ((max(date) OVER () - date) // 28)::INT AS fold
    FROM looking_back WHERE list_count(previous) = 28 AND sell_price IS NOT NULL
)"""

TRAILING_FEATURES = """
    previous[28]::FLOAT AS sales_lag_1,
    previous[22]::FLOAT AS sales_lag_7,
    previous[1]::FLOAT AS sales_lag_28,
    list_avg(previous[22:]) AS sales_roll_mean_7,
    list_stddev_samp(previous[22:]) AS sales_roll_std_7,
    list_max(previous[22:])::DOUBLE AS sales_roll_max_7,
    list_avg(previous) AS sales_roll_mean_28,
    list_stddev_samp(previous) AS sales_roll_std_28,
    list_max(previous)::DOUBLE AS sales_roll_max_28"""

# Depends on ``HISTORY_CTES``.
SEGMENTS_CTES = """
habits AS (
    SELECT store_id, item_id, round(sum(sales * sell_price), 2) AS revenue,
        count(*) / nullif(count(*) FILTER (sales > 0), 0) AS sale_interval,
        var_pop(sales) FILTER (sales > 0) / (avg(sales) FILTER (sales > 0)) ** 2 AS size_variation
    FROM series_days WHERE sales IS NOT NULL AND isfinite(sell_price) GROUP BY ALL
),
shares AS (
    SELECT *,
        round((sum(greatest(revenue, 0)) OVER (store ORDER BY revenue DESC, item_id) - revenue)
        / sum(greatest(revenue, 0)) OVER store, 9) AS share_ahead
    FROM habits WINDOW store AS (PARTITION BY store_id)
),
segments AS (
    SELECT * EXCLUDE (share_ahead),
        CASE WHEN revenue <= 0 THEN 'C' WHEN share_ahead < 8e-1 THEN 'A'
            WHEN share_ahead < 95e-2 THEN 'B' ELSE 'C' END AS revenue_class,
        CASE WHEN sale_interval IS NULL THEN 'no_sales'
            WHEN sale_interval > 132e-2 THEN if(size_variation > 49e-2, 'lumpy', 'intermittent')
            ELSE if(size_variation > 49e-2, 'erratic', 'smooth') END AS pattern
    FROM shares
)"""

VALID_FORECASTS_CTE = """
scorable AS (
    SELECT DISTINCT * FROM issued_forecasts
    WHERE isfinite(sales) AND isfinite(sell_price) AND isfinite(pred_q50) AND isfinite(pred_q90)
)"""

LATEST_REPORTS_CTES = """
complete_reports AS (
    SELECT DISTINCT * FROM sales_reports
    WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL
),
winners AS (
    SELECT * FROM complete_reports
    QUALIFY row_number() OVER (
        PARTITION BY store_id, item_id, date ORDER BY reported_at DESC, report_id DESC) = 1
)"""

# Unpivots each ``scorable`` row into one row per policy, with that policy's ``forecast``.
POLICY_ROWS_CTE = """
policy_rows AS (
    SELECT *, 'q50' AS policy, pred_q50 AS forecast FROM scorable
    UNION ALL
    SELECT *, 'q90', pred_q90 FROM scorable
)"""

DEFAULT_COST_COLUMNS = (
    "25e-2 AS margin, 25e-2 AS annual_holding_rate, 1e-2 AS daily_spoilage_rate"
)

# Computes the inventory ``ledger`` per series and ``run``.
# Requires a ``runs`` CTE with forecast and cost columns.
LEDGER_CTES = """
steps AS MATERIALIZED (
    SELECT *,
        dense_rank() OVER (ORDER BY run, store_id, item_id) AS path,
        row_number() OVER (PARTITION BY run, store_id, item_id ORDER BY date) AS n
    FROM runs
),
stock(path, n, opening) AS (
    SELECT path, n, 0e0 FROM steps WHERE n = 1
    UNION ALL
    SELECT path, n + 1, unsold - unsold * daily_spoilage_rate
    FROM (
        SELECT *, greatest(greatest(opening, ceil(forecast)) - sales, 0) AS unsold
        FROM stock JOIN steps USING (path, n)
    )
),
ledger AS (
    SELECT *,
        greatest(0, ceil(forecast) - opening) AS order_qty,
        opening + order_qty AS available,
        least(available, sales) AS sold,
        sales > available AS stockout,
        available - sold AS unsold,
        unsold * daily_spoilage_rate AS spoiled,
        unsold - spoiled AS closing,
        sell_price * (1 - margin) AS cost,
        unsold * cost * annual_holding_rate / 365 AS holding,
        spoiled * cost AS spoilage,
        sold * sell_price - sold * cost - holding - spoilage AS gain
    FROM steps JOIN stock USING (path, n)
)"""

DEFAULT_LEDGER_CTES = f"""{POLICY_ROWS_CTE},
runs AS (SELECT *, policy AS run, {DEFAULT_COST_COLUMNS} FROM policy_rows), {LEDGER_CTES}"""

ISSUED_LEDGER_CTES = f"WITH RECURSIVE {VALID_FORECASTS_CTE}, {DEFAULT_LEDGER_CTES}"

# Aggregates over ledger rows.
FINANCIAL_AGGREGATES = (
    "count(*) AS item_days, sum(gain) AS profit, sum(spoilage) AS spoilage_cost"
)
STOCKOUT_DAYS = "count(*) FILTER (stockout)"
SERVICE_LEVEL = "100 * avg((NOT stockout)::INT)"
POLICY_PROFIT_AGGREGATES = """
    sum(gain) FILTER (policy = 'q50') AS profit_q50,
    sum(gain) FILTER (policy = 'q90') AS profit_q90"""
