"""Jobs that analyse demand drivers over the full sales history."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.costs import DEFAULT_COSTS, Costs
from shelfcast.operators import demand, elasticity, lost_sales, segments
from shelfcast.operators.panel import series_days
from shelfcast.plans.preparation import load_priced_history
from shelfcast.schemas import SERIES_KEY
from shelfcast.sources.tables import Folders, RetailTables

__all__ = [
    "price_elasticity",
    "department_price_elasticity",
    "event_demand_lift",
    "benefit_day_lift",
    "promotion_lift",
    "suspected_stockouts",
    "lost_sales_estimate",
    "series_segments",
    "approx_demand_quantiles",
    "approx_active_items",
]


def price_elasticity(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the price elasticity of demand per series and report the sample size."""
    tables = RetailTables(spark, data_dir)
    elasticity_df = elasticity.series_elasticity(
        series_days(tables.sales, tables.calendar, tables.prices)
    )
    return (
        tables.sales.select(*SERIES_KEY)
        .join(elasticity_df, SERIES_KEY, "left")
        .fillna(0, ["n_days", "n_prices"])
    )


def department_price_elasticity(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Fit a pooled elasticity per department, for slow movers with insufficient history."""
    return elasticity.department_elasticity(load_priced_history(spark, data_dir))


def event_demand_lift(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Measure demand lift over the trailing baseline per calendar event and category."""
    tables = RetailTables(spark, data_dir)
    return demand.event_lift(series_days(tables.sales, tables.calendar))


def benefit_day_lift(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare demand on SNAP food benefit days with other days, per store and category."""
    tables = RetailTables(spark, data_dir)
    benefit_cols = demand.benefit_columns_by_state(tables.calendar)
    return demand.benefit_day_lift(
        series_days(tables.sales, tables.calendar), benefit_cols
    )


def promotion_lift(
    spark: SparkSession, data_dir: Folders, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Measure promotional sales lift and incremental margin per department and discount depth."""
    return demand.promotion_lift(load_priced_history(spark, data_dir), costs)


def suspected_stockouts(
    spark: SparkSession, data_dir: Folders, max_chance: float = 1e-4
) -> DataFrame:
    """Find runs of zero sales that are likely stockouts, where sales understate demand."""
    return demand.suspected_stockouts(load_priced_history(spark, data_dir), max_chance)


def lost_sales_estimate(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Confirm stockouts against stock counts and estimate the lost sales."""
    tables = RetailTables(spark, data_dir)
    daily_stock_df = lost_sales.counted_days(
        tables.sales, tables.calendar, tables.stock_counts
    )
    return lost_sales.estimate_lost_sales(daily_stock_df)


def series_segments(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Classify each series by ABC revenue class and demand pattern (frequency and variability)."""
    return segments.series_segments(load_priced_history(spark, data_dir))


def approx_demand_quantiles(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate demand quantiles per store, department and weekday, for stocking new items."""
    return demand.demand_quantiles(load_priced_history(spark, data_dir))


def approx_active_items(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the number of distinct items sold per month at store, state and chain level."""
    tables = RetailTables(spark, data_dir)
    return demand.active_items(series_days(tables.sales, tables.calendar))
