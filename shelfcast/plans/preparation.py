"""Jobs that transform the raw tables into the daily panel and model features."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import features, feeds
from shelfcast.operators.panel import (
    build_panel,
    repartition_by_series,
    filter_by_values,
    series_days,
)
from shelfcast.schemas import SNAP_COLUMN
from shelfcast.sources import recipes
from shelfcast.sources.csv_files import DEFAULT_CSV_FORMAT, CsvFormat
from shelfcast.sources.folders import resolve_output_folder
from shelfcast.sources.parquet import (
    recover_partition_replacement,
    read_if_complete,
    table_path,
)
from shelfcast.sources.tables import Folders, RetailTables

__all__ = [
    "daily_panel_build",
    "store_category_panel",
    "feature_table_build",
    "category_codes",
    "training_matrix",
    "reports_dense_panel",
]

log = logging.getLogger(__name__)

PANEL_TABLE = "panel"
SLICE_TABLE = "panel_slice"
FEATURES_TABLE = "features"

# Sales corrections only affect recent weeks, so a refresh rewrites only a few partitions.
FEATURE_PARTITIONS = ["year", "month"]


def daily_panel_build(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    benefit_column: str = SNAP_COLUMN,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
) -> DataFrame:
    """Build and write the daily panel for all stores from the sales, calendar and price CSVs.

    Raw tables in other formats are first converted to CSV in the output's ``raw`` folder.
    """
    folder = resolve_output_folder(spark, output_dir)
    tables = RetailTables(spark, data_dir, csv_format)
    lineage = _get_lineage(tables, None, None)
    if not tables.path("sales_wide").endswith(".csv"):
        tables = tables.landed_as_csv(f"{folder}/raw")
    panel = build_panel(tables.sales, tables.calendar, tables.prices, benefit_column)
    return recipes.store(panel, table_path(folder, PANEL_TABLE), lineage)


def store_category_panel(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    store: str | None = "CA_1",
    category: str | None = "FOODS",
    benefit_column: str = SNAP_COLUMN,
) -> DataFrame:
    """Write the daily panel for one store and category to ``panel_slice``.

    Pass None to disable either filter. If both are None, the full panel is written to ``panel``.
    """
    tables = RetailTables(spark, data_dir)
    sales = filter_by_values(tables.sales, store_id=store, cat_id=category)
    prices = filter_by_values(tables.prices, store_id=store)
    panel = build_panel(sales, tables.calendar, prices, benefit_column)
    path = _panel_path(resolve_output_folder(spark, output_dir), store, category)
    return recipes.store(panel, path, _get_lineage(tables, store, category))


def feature_table_build(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Write lag and rolling features, building the panel first if it is missing or stale."""
    folder = resolve_output_folder(spark, output_dir)
    tables = RetailTables(spark, data_dir)
    panel = repartition_by_series(load_or_build_panel(tables, folder))
    features_df = _store_features(panel, folder, _features_recipe(tables, folder))
    log.info(
        "The feature table has %d rows and %d columns",
        features_df.count(),
        len(features_df.columns),
    )
    return features_df


def category_codes(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Build integer label encodings for the feature table's categorical columns."""
    return features.build_label_encodings(
        features.build_features(build_raw_panel(spark, data_dir))
    )


def training_matrix(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Return the label and numeric features, split into training and holdout rows."""
    return features.training_matrix(load_or_build_features(spark, data_dir, output_dir))


def reports_dense_panel(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Gap-fill the sparse report feed after the history ends, so row lags equal day lags."""
    tables = RetailTables(spark, data_dir)
    return feeds.dense_panel(tables.sales, tables.calendar, tables.reports)


def build_raw_panel(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Build the daily panel from the raw tables without writing it."""
    tables = RetailTables(spark, data_dir)
    return build_panel(tables.sales, tables.calendar, tables.prices)


def load_priced_history(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Load one row per series and date, with integer sales and the weekly price if available."""
    tables = RetailTables(spark, data_dir)
    return series_days(tables.sales, tables.calendar, tables.prices)


def load_or_build_panel(
    tables: RetailTables,
    folder: str,
    store: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Load the stored panel or slice if its lineage matches the inputs; otherwise build it."""
    spark = tables.spark
    path = _panel_path(folder, store, category)
    if _matches_recipe(tables, path, _get_lineage(tables, store, category)):
        return spark.read.parquet(path)
    log.info("Running the panel stage")
    return store_category_panel(spark, tables.folders, folder, store, category)


def load_or_build_features(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None,
    store: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Load the feature table, building it from the panel or raw tables if missing or stale."""
    folder = resolve_output_folder(spark, output_dir)
    tables = RetailTables(spark, data_dir)
    path = table_path(folder, FEATURES_TABLE)
    recover_partition_replacement(spark, path, FEATURE_PARTITIONS)
    lineage = _features_recipe(tables, folder, store, category)
    features_df = (
        read_if_complete(spark, path)
        if _matches_recipe(tables, path, lineage)
        else None
    )
    if features_df is not None:
        return _restore_column_order(features_df)
    if "panel" in lineage or (store, category) != (None, None):
        panel = repartition_by_series(
            load_or_build_panel(tables, folder, store, category)
        )
        return _store_features(panel, folder, lineage)
    return _store_features(build_raw_panel(spark, data_dir), folder, lineage)


def _panel_path(folder: str, store: str | None, category: str | None) -> str:
    return table_path(
        folder, PANEL_TABLE if (store, category) == (None, None) else SLICE_TABLE
    )


def _get_lineage(tables: RetailTables, store: str | None, category: str | None) -> dict:
    """Return the raw data version, if known, and the store and category filters."""
    version_info = {"raw": tables.raw_version} if tables.raw_version else {}
    return {**version_info, "store": store, "category": category}


def _matches_recipe(tables: RetailTables, path: str, lineage: dict) -> bool:
    """Check whether the stored table matches the given lineage.

    A table without lineage metadata is accepted if there are no raw tables to rebuild it from.
    """
    return recipes.is_current(
        tables.spark, path, lineage, trust_unmarked=not tables.raw_version
    )


def _features_recipe(
    tables: RetailTables,
    folder: str,
    store: str | None = None,
    category: str | None = None,
) -> dict:
    lineage = _get_lineage(tables, store, category)
    panel_path = _panel_path(folder, store, category)
    if _matches_recipe(tables, panel_path, lineage):
        return {
            **lineage,
            "panel": recipes.fingerprint_tables(tables.spark, panel_path),
        }
    return lineage


def _store_features(panel: DataFrame, folder: str, lineage: dict) -> DataFrame:
    log.info("Running the features stage")
    features_df = features.build_features(panel)
    return recipes.store(
        features_df, table_path(folder, FEATURES_TABLE), lineage, FEATURE_PARTITIONS
    )


def _restore_column_order(df: DataFrame) -> DataFrame:
    """Move the partition columns back after ``weekday``, since Spark places them last on read."""
    columns = [name for name in df.columns if name not in FEATURE_PARTITIONS]
    insert_at = columns.index("weekday") + 1 if "weekday" in columns else len(columns)
    return df.select(*columns[:insert_at], "month", "year", *columns[insert_at:])
