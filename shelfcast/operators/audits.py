"""Data quality audits that count input issues and the rows each stage drops because of them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from shelfcast.functions.trailing import LOOKBACK, series_window, trailing_sum
from shelfcast.functions.values import all_finite, nan_as_null
from shelfcast.operators.ledger import POLICIES, filter_scorable_rows
from shelfcast.operators.panel import build_day_table, with_cells
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY, SERIES_LABELS, SERIES_WEEK_KEY


def raw_input_audit(
    sales: DataFrame, calendar: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return one row per data quality check on the raw tables, with its number of findings."""
    days = build_day_table(sales, calendar)
    date_checks = days.agg(count_if(isnull("date")).alias("undated_day_columns"))

    sales_checks = with_cells(sales).agg(
        F.sum(size(F.filter("cells", isnull))).alias("null_sales_cells"),
        F.sum(size(F.filter("cells", lambda units: units < 0))).alias(
            "negative_sales_cells"
        ),
        count_if(exists(array(*SERIES_LABELS), isnull)).alias("unlabelled_series"),
    )

    priced_series = (
        prices.groupBy(*SERIES_WEEK_KEY)
        .agg(
            count("*").alias("copies"), F.max(nan_as_null("sell_price")).alias("price")
        )
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("weeks"),
            F.sum(col("copies") - 1).alias("repeated"),
            count_if(isnull("price")).alias("missing"),
            count_if(col("price") <= 0).alias("nonpositive"),
        )
    )
    sales_series = sales.groupBy(*SERIES_KEY).agg(count("*").alias("listings"))
    price_checks = priced_series.join(sales_series, SERIES_KEY, "full").agg(
        F.sum(when(isnull("weeks"), col("listings"))).alias("unpriced_series"),
        F.sum("repeated").alias("repeated_price_rows"),
        F.sum("missing").alias("missing_prices"),
        F.sum("nonpositive").alias("nonpositive_prices"),
        F.sum(when(isnull("listings"), col("weeks"))).alias("orphan_prices"),
    )

    def unpivot(counts: DataFrame) -> DataFrame:
        return counts.unpivot([], None, "check_name", "findings")

    return (
        unpivot(date_checks)
        .union(unpivot(sales_checks))
        .union(unpivot(price_checks))
        .fillna(0)
    )


def feature_row_audit(panel: DataFrame) -> DataFrame:
    """Count panel rows kept as feature rows per store, and dropped rows by first failed check."""
    reasons = {
        "undated_rows": isnull("date"),
        "warm_up_rows": count("date").over(series_window()) <= LOOKBACK,
        "gap_rows": trailing_sum(isnotnull("sales")) < LOOKBACK,
        "unpriced_rows": isnull("sell_price"),
        "kept_rows": lit(True),
    }
    first_reason = coalesce(*(when(cond, i) for i, cond in enumerate(reasons.values())))
    counts = [
        count_if(col("reason") == i).alias(name) for i, name in enumerate(reasons)
    ]
    return (
        panel.withColumn("reason", first_reason)
        .groupBy("store_id")
        .agg(count("*").alias("panel_rows"), *counts)
    )


def unpriced_sales_weeks(series_days: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the weeks in which a series had sales but no price row, or a null or NaN price."""
    weeks = (
        series_days.filter((col("sales") > 0) & isnull("sell_price"))
        .groupBy(*SERIES_WEEK_KEY)
        .agg(count("*").alias("selling_days"), F.sum("sales").alias("units"))
    )
    null_prices = (
        prices.filter(isnull(nan_as_null("sell_price")))
        .select(*SERIES_WEEK_KEY)
        .distinct()
    )
    return (
        weeks.join(
            null_prices.withColumn("reason", lit("no_value")), SERIES_WEEK_KEY, "left"
        )
        .fillna({"reason": "no_row"})
        .select(*SERIES_WEEK_KEY, "reason", "selling_days", "units")
    )


def scorable_row_audit(predictions: DataFrame) -> DataFrame:
    """Count the forecast rows a backtest keeps and drops per store, and their missing values."""
    required = {"sales": "sales", "price": "sell_price", **POLICIES}
    missing_flags = {
        f"missing_{name}": ~all_finite(column) for name, column in required.items()
    }
    is_complete = all_finite(*required.values())
    flags = {**missing_flags, "dropped_rows": ~is_complete, "kept_rows": is_complete}
    return (
        predictions.groupBy(
            *SERIES_DAY_KEY, *(flag.alias(name) for name, flag in flags.items())
        )
        .agg(count("*").alias("copies"))
        .groupBy("store_id")
        .agg(
            F.sum("copies").alias("rows_in"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
            *(count_if(name).alias(name) for name in flags),
        )
    )


def scorable_items(predictions: DataFrame) -> DataFrame:
    """Return the store count, item-day count and date range of each item with scorable rows."""
    return (
        filter_scorable_rows(predictions)
        .groupBy("item_id")
        .agg(
            count_distinct("store_id").alias("stores"),
            count("*").alias("item_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
