"""Data quality jobs that validate the inputs and report the rows dropped by other jobs."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.trailing import trailing_feature_names
from shelfcast.operators import audits
from shelfcast.operators.drift import distribution_shift
from shelfcast.operators.panel import series_days
from shelfcast.operators.periods import HOLDOUT, Periods, in_fold
from shelfcast.plans.preparation import build_raw_panel, load_or_build_features
from shelfcast.sources.tables import Folders, RetailTables

__all__ = [
    "raw_input_audit",
    "feature_row_audit",
    "feature_drift",
    "unpriced_sales_weeks",
    "scorable_row_audit",
    "scorable_items",
]


def raw_input_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count missing values, duplicate keys and unmatched join keys in the three raw tables."""
    tables = RetailTables(spark, data_dir)
    return audits.raw_input_audit(tables.sales, tables.calendar, tables.prices)


def feature_row_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count, per store, the panel rows kept in the feature table and those dropped, by reason."""
    return audits.feature_row_audit(build_raw_panel(spark, data_dir))


def feature_drift(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Measure distribution drift in price and sales features over the last 28 days."""
    features_df = Periods.of(load_or_build_features(spark, data_dir, output_dir)).rows
    feature_cols = ["sell_price", *trailing_feature_names()]
    return distribution_shift(features_df, feature_cols, in_fold(HOLDOUT))


def unpriced_sales_weeks(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find weeks in which an item has sales but no price. Training excludes these sales."""
    tables = RetailTables(spark, data_dir)
    daily_sales_df = series_days(tables.sales, tables.calendar, tables.prices)
    return audits.unpriced_sales_weeks(daily_sales_df, tables.prices)


def scorable_row_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count, per store, forecast rows kept and dropped by backtests, and their missing values."""
    return audits.scorable_row_audit(RetailTables(spark, data_dir).predictions)


def scorable_items(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the items whose forecasts are complete enough to analyse."""
    return audits.scorable_items(RetailTables(spark, data_dir).predictions)
