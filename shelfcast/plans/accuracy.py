"""Jobs that generate baseline forecasts, and evaluate and repair issued forecasts."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import accuracy, baselines, quantiles
from shelfcast.operators.ledger import filter_scorable_rows
from shelfcast.operators.panel import series_labels
from shelfcast.plans.preparation import load_priced_history, build_raw_panel
from shelfcast.sources.folders import resolve_output_folder
from shelfcast.sources.parquet import replace_table, table_path
from shelfcast.sources.tables import PREDICTIONS_TABLE, Folders, RetailTables

__all__ = [
    "trailing_quantile_forecast",
    "rolling_origin_loss",
    "pinball_loss",
    "scaled_pinball_loss",
    "approx_residual_offsets",
    "quantile_calibration",
    "quantile_crossing_repair",
]


def trailing_quantile_forecast(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Write daily quantile forecasts based on the previous 28 days of sales, for backtesting."""
    forecasts = baselines.trailing_quantiles(build_raw_panel(spark, data_dir))
    return replace_table(
        forecasts,
        table_path(resolve_output_folder(spark, output_dir), PREDICTIONS_TABLE),
    )


def rolling_origin_loss(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare two baseline forecasts by pinball loss on each 28-day fold of the history."""
    return baselines.rolling_origin_loss(build_raw_panel(spark, data_dir))


def pinball_loss(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the pinball loss of issued forecasts at chain, store and item level."""
    return accuracy.pinball_by_level(
        filter_scorable_rows(RetailTables(spark, data_dir).predictions)
    )


def scaled_pinball_loss(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute pinball loss scaled per series, so that slow and fast movers are comparable."""
    scorable_df = filter_scorable_rows(RetailTables(spark, data_dir).predictions)
    return accuracy.scaled_pinball(scorable_df, load_priced_history(spark, data_dir))


def approx_residual_offsets(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the offsets that would bring each store's forecasts to their nominal coverage."""
    return accuracy.residual_offsets(
        filter_scorable_rows(RetailTables(spark, data_dir).predictions)
    )


def quantile_calibration(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare empirical and nominal coverage per department and forecast quantile."""
    tables = RetailTables(spark, data_dir)
    actuals = tables.predictions_with([])
    return accuracy.calibration(
        tables.quantile_forecasts, actuals, series_labels(tables.sales)
    )


def quantile_crossing_repair(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Sort crossing quantile forecasts so that a higher quantile never stocks less."""
    return quantiles.repair_crossings(RetailTables(spark, data_dir).quantile_forecasts)
