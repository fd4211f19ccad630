"""Jobs that backtest the median (``q50``) and 90th percentile (``q90``) stocking policies."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.costs import DEFAULT_COSTS, Costs
from shelfcast.operators import backtest, baselines, bootstrap, ledger
from shelfcast.operators.feeds import winning_reports
from shelfcast.operators.ledger import POLICIES, Policies
from shelfcast.operators.panel import filter_by_values, series_labels
from shelfcast.operators.segments import series_segments
from shelfcast.plans.preparation import load_priced_history, build_raw_panel
from shelfcast.sources.folders import resolve_output_folder
from shelfcast.sources.parquet import replace_table, table_path
from shelfcast.sources.tables import Folders, RetailTables

__all__ = [
    "backtest_table_build",
    "backtest_report",
    "stock_ledger",
    "backtest_hierarchy_totals",
    "segment_backtest",
    "uplift_confidence_interval",
    "store_profit_curve",
    "top_uplift_items",
    "stockout_runs",
    "underage_overage_costs",
    "backtest_restatement",
    "baseline_policy_backtest",
    "full_history_backtest",
]

BACKTEST_TABLE = "backtest"


def backtest_table_build(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Write the forecasts with daily inventory and profit under both policies."""
    predictions = RetailTables(spark, data_dir).predictions
    ledger.log_dropped_rows(predictions)
    backtest_df = ledger.build_backtest_table(predictions, costs=costs)
    return replace_table(
        backtest_df,
        table_path(resolve_output_folder(spark, output_dir), BACKTEST_TABLE),
    )


def backtest_report(
    spark: SparkSession,
    data_dir: Folders,
    costs: Costs = DEFAULT_COSTS,
    policies: Policies = POLICIES,
) -> DataFrame:
    """Report each policy's profit, spoilage cost, service level and uplift over the first."""
    predictions = RetailTables(spark, data_dir).predictions_with(policies.values())
    ledger.log_dropped_rows(predictions, policies)
    return backtest.policy_report(
        ledger.pack_scorable_series(predictions, policies), policies, costs
    )


def stock_ledger(
    spark: SparkSession,
    data_dir: Folders,
    costs: Costs = DEFAULT_COSTS,
    policies: Policies = POLICIES,
) -> DataFrame:
    """Build the full daily stock ledger per policy. Any forecast column can define a policy."""
    predictions = RetailTables(spark, data_dir).predictions_with(policies.values())
    ledger_df = ledger.stock_ledger(
        ledger.pack_scorable_series(predictions, policies), policies, costs
    )
    return ledger_df.drop(
        "day_no", "sales", "sell_price", "forecast", *policies.values()
    )


def backtest_hierarchy_totals(
    spark: SparkSession, data_dir: Folders, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Aggregate both policies' results at chain, state, store, category and department level."""
    labels = series_labels(RetailTables(spark, data_dir).sales)
    return backtest.hierarchy_totals(load_issued_series(spark, data_dir), labels, costs)


def segment_backtest(
    spark: SparkSession, data_dir: Folders, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Compare ``q90`` with ``q50`` by revenue class and demand pattern."""
    segments = series_segments(load_priced_history(spark, data_dir))
    return backtest.segment_totals(load_issued_series(spark, data_dir), segments, costs)


def uplift_confidence_interval(
    spark: SparkSession,
    data_dir: Folders,
    costs: Costs = DEFAULT_COSTS,
    resamples: int = 400,
    confidence: float = 0.95,
) -> DataFrame:
    """Bootstrap a confidence interval for the ``q90`` uplift, for the chain and each store."""
    return bootstrap.uplift_interval(
        load_issued_series(spark, data_dir), resamples, confidence, costs
    )


def store_profit_curve(
    spark: SparkSession, data_dir: Folders, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Compute each store's daily and cumulative profit under both policies."""
    return backtest.store_profit_curve(load_issued_series(spark, data_dir), costs)


def top_uplift_items(
    spark: SparkSession,
    data_dir: Folders,
    costs: Costs = DEFAULT_COSTS,
    places: int = 10,
) -> DataFrame:
    """Return each store's top and bottom ``places`` items by ``q90`` profit uplift."""
    return backtest.top_uplift_items(load_issued_series(spark, data_dir), places, costs)


def stockout_runs(
    spark: SparkSession, data_dir: Folders, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """List runs of consecutive stockout days per policy, with lost demand and revenue."""
    return backtest.stockout_runs(load_issued_series(spark, data_dir), costs)


def underage_overage_costs(
    spark: SparkSession, data_dir: Folders, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Split each item's shortfall from ideal profit into underage and overage costs."""
    return backtest.underage_overage_costs(load_issued_series(spark, data_dir), costs)


def backtest_restatement(
    spark: SparkSession, data_dir: Folders, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Compare each affected series' profit and stockouts before and after sales corrections."""
    latest_reports = winning_reports(RetailTables(spark, data_dir).reports)
    return backtest.restatement(
        load_issued_series(spark, data_dir), latest_reports, costs
    )


def baseline_policy_backtest(
    spark: SparkSession, data_dir: Folders, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Backtest trailing-quantile forecasts on the last 28 days, as a baseline for models."""
    tables = RetailTables(spark, data_dir)
    forecasts = baselines.holdout_trailing_quantiles(
        tables.sales, tables.calendar, tables.prices
    )
    return backtest.policy_report(_series_with_sales(forecasts), costs=costs).drop(
        "stockout_days"
    )


def full_history_backtest(
    spark: SparkSession, data_dir: Folders, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Backtest trailing-quantile stocking over each series' full history, aggregated by year."""
    forecasts = baselines.trailing_quantiles(
        build_raw_panel(spark, data_dir), carry=["year"]
    )
    return backtest.yearly_totals(_series_with_sales(forecasts, "year"), costs)


def load_issued_series(
    spark: SparkSession, data_dir: Folders, item: str | None = None
) -> DataFrame:
    """Load scorable issued forecasts as one packed row per series, optionally filtered by item."""
    return ledger.pack_scorable_series(
        filter_by_values(RetailTables(spark, data_dir).predictions, item_id=item)
    )


def _series_with_sales(forecasts: DataFrame, *carry: str) -> DataFrame:
    columns = ["sales", "sell_price", *POLICIES.values(), *carry]
    return ledger.pack_days(forecasts.dropna(subset="sales"), columns)
