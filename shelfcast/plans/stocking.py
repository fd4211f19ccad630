"""Jobs that set stock levels using the newsvendor model or a search over candidate policies."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.costs import DEFAULT_COSTS, Costs
from shelfcast.operators import policy_search, prescription
from shelfcast.plans.backtests import load_issued_series
from shelfcast.sources.tables import Folders, RetailTables

__all__ = [
    "newsvendor_critical_ratio",
    "order_prescription",
    "prescribed_policy_backtest",
    "quantile_policy_frontier",
    "best_quantile_per_series",
    "safety_factor_search",
    "safety_stock_value",
]


def newsvendor_critical_ratio(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the underage cost, overage cost and critical ratio per series and scenario."""
    tables = RetailTables(spark, data_dir)
    return prescription.critical_ratios(tables.prices, tables.scenarios)


def order_prescription(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Recommend daily stock levels from the forecast quantile at each scenario's critical ratio."""
    tables = RetailTables(spark, data_dir)
    return prescription.prescribe_orders(tables.quantile_forecasts, tables.scenarios)


def prescribed_policy_backtest(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Backtest the recommended stock levels per scenario and store."""
    tables = RetailTables(spark, data_dir)
    actuals = tables.predictions_with([])
    return prescription.prescribed_backtest(
        actuals, tables.quantile_forecasts, tables.scenarios
    )


def quantile_policy_frontier(
    spark: SparkSession, data_dir: Folders, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Compare each store's profit, spoilage and service level across five quantiles."""
    tables = RetailTables(spark, data_dir)
    actuals = tables.predictions_with([])
    return policy_search.quantile_frontier(
        actuals, tables.quantile_forecasts, costs=costs
    )


def best_quantile_per_series(
    spark: SparkSession, data_dir: Folders, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Select the most profitable quantile per series and compare it with the q90 policy."""
    tables = RetailTables(spark, data_dir)
    actuals = tables.predictions_with([])
    return policy_search.best_quantile(actuals, tables.quantile_forecasts, costs=costs)


def safety_factor_search(
    spark: SparkSession,
    data_dir: Folders,
    costs: Costs = DEFAULT_COSTS,
    target_pct: float = 95.0,
) -> DataFrame:
    """Find the minimum safety factor that meets the target service level for each store."""
    return policy_search.find_min_safety_factor(
        load_issued_series(spark, data_dir), target_pct, costs
    )


def safety_stock_value(
    spark: SparkSession, data_dir: Folders, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Compute the value of safety stock (q90 stock in excess of q50) per store and day."""
    return prescription.safety_stock_value(
        RetailTables(spark, data_dir).predictions, costs
    )
