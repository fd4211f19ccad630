"""Transformations for the sales report stream and its micro-batches."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    map_from_entries,
    struct,
    zeroifnull,
)

from shelfcast.functions.trailing import LOOKBACK
from shelfcast.operators.features import with_trailing_features
from shelfcast.operators.feeds import (
    REPORT_FACTS,
    REPORT_ORDER,
    complete_reports,
    distinct_prices,
)
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY, SERIES_WEEK_KEY
from shelfcast.streaming.runtime import deduplicate_stream


def aggregate_latest_reports(reports_df: DataFrame) -> DataFrame:
    """Return a stream of the latest report and the distinct report count for each series-day."""
    complete_df = complete_reports(reports_df.select(*REPORT_FACTS, *REPORT_ORDER))
    latest_report = F.max(struct(*REPORT_ORDER, "sales"))
    return (
        deduplicate_stream(complete_df, ["report_id"])
        .groupBy(*SERIES_DAY_KEY)
        .agg(latest_report.alias("winner"), count("*").alias("versions"))
        .select(*SERIES_DAY_KEY, "winner.sales", "winner.report_id", "versions")
    )


def get_prices_for_weeks(prices_df: DataFrame, weeks: list[int]) -> DataFrame:
    """Return distinct prices for the given weeks, so a batch avoids a full table scan."""
    return distinct_prices(prices_df.filter(col("wm_yr_wk").isin(weeks)))


def compute_weekly_totals(
    latest_reports_df: DataFrame, prices_df: DataFrame
) -> DataFrame:
    """Aggregate units and revenue per store and retail week, given one report per series-day."""
    revenue = F.sum(col("sales") * col("sell_price"))
    return (
        latest_reports_df.join(prices_df, SERIES_WEEK_KEY, "left")
        .groupBy("store_id", "wm_yr_wk")
        .agg(
            count("*").alias("item_days"),
            F.sum("sales").alias("units"),
            zeroifnull(revenue).alias("revenue"),
            count_if(isnull("sell_price")).alias("unpriced_days"),
        )
    )


def prune_report_history(
    latest_reports_df: DataFrame, forecast_date: datetime.date
) -> DataFrame:
    """Keep reports in the lookback window, plus each series' last report so no series is dropped.

    The forecast date only moves forward, so the result has at most 28 rows per series.
    """
    is_last = col("date") == F.max("date").over(Window.partitionBy(*SERIES_KEY))
    should_retain = is_last | (datediff(lit(forecast_date), "date") <= LOOKBACK)
    return (
        latest_reports_df.withColumn("needed", should_retain)
        .filter("needed")
        .drop("needed")
    )


def compute_features_for_date(
    latest_reports_df: DataFrame, forecast_date: datetime.date
) -> DataFrame:
    """Compute trailing features per series for one date. Unreported days count as zero sales."""

    def get_lagged_sales(days: int) -> Column:
        return expr(
            f"float(zeroifnull(try_element_at(reported, forecast_date - {days})))"
        )

    return (
        latest_reports_df.groupBy(*SERIES_KEY)
        .agg(map_from_entries(collect_list(struct("date", "sales"))).alias("reported"))
        .withColumn("forecast_date", lit(forecast_date))
        .transform(with_trailing_features, earlier_sales=get_lagged_sales)
        .drop("reported")
    )
