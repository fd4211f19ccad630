"""Job input tables, resolved by name from one or more folders."""

import re
from collections.abc import Iterable, Sequence
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas
from shelfcast.schemas import InputError, Schema
from shelfcast.session import run_concurrently
from shelfcast.sources import folders
from shelfcast.sources.csv_files import (
    DEFAULT_CSV_FORMAT,
    CsvFormat,
    read_csv,
    write_csv,
)
from shelfcast.sources.parquet import is_complete, table_path
from shelfcast.sources.recipes import fingerprint_tables

Folders = str | Sequence[str]

# Forecast tables written by this library's jobs. When present, they override the external feeds.
PREDICTIONS_TABLE = "predictions"
QUANTILES_TABLE = "predicted_quantiles"
_FALLBACK_TABLES = {
    "issued_forecasts": PREDICTIONS_TABLE,
    "forecast_quantiles": QUANTILES_TABLE,
}


class RetailTables:
    """Reads ``<name>.parquet`` or ``<name>.csv`` from the first folder that contains it.

    List a forecasting job's output folder before the raw data to use its forecasts in a downstream
    job. Instead of a folder, an entry such as ``day_calendar=/data/days.csv`` maps a single table
    name to an explicit path.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: Folders,
        csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
    ):
        self.spark = spark
        is_sequence = isinstance(data_dir, (list, tuple))
        self.folders = [
            str(folder).rstrip("/")
            for folder in (data_dir if is_sequence else [data_dir])
        ]
        self.csv_format = csv_format

    @cached_property
    def sales(self) -> DataFrame:
        """Sales history: one row per series, with six ID columns and one column per day."""
        return self._read("sales_wide", schemas.SALES_IDS, other_columns="int")

    @cached_property
    def calendar(self) -> DataFrame:
        """One row per day, where ``d`` is the name of that day's sales column."""
        return self._read("day_calendar", schemas.CALENDAR)

    @cached_property
    def prices(self) -> DataFrame:
        """Shelf price per series and retail week."""
        return self._read("sell_prices", schemas.PRICES).select(*schemas.PRICES)

    @cached_property
    def predictions(self) -> DataFrame:
        """Demand, price and one forecast column per quantile, for each series-day."""
        required = [name for name in schemas.PREDICTIONS if name != "id"]
        return self._read("issued_forecasts", schemas.PREDICTIONS, required)

    def predictions_with(self, forecast_columns: Iterable[str]) -> DataFrame:
        """Read the predictions, requiring ``forecast_columns`` instead of the default two."""
        forecast_types = dict.fromkeys(forecast_columns, "double")
        required = [*schemas.SERIES_DAY_KEY, "sales", "sell_price", *forecast_types]
        return self._read(
            "issued_forecasts", {**forecast_types, **schemas.PREDICTIONS}, required
        )

    @cached_property
    def quantile_forecasts(self) -> DataFrame:
        """One forecast per series-day and quantile."""
        schema = schemas.QUANTILE_FORECASTS
        return self._read("forecast_quantiles", schema).select(*schema)

    @cached_property
    def scenarios(self) -> DataFrame:
        """Cost scenarios saved by planners."""
        return self._read("cost_scenarios", schemas.SCENARIOS).select(
            *schemas.SCENARIOS
        )

    @cached_property
    def reports(self) -> DataFrame:
        """Daily sales reports from stores, including corrections."""
        return self._read("sales_reports", schemas.SALES_REPORTS)

    @cached_property
    def price_changes(self) -> DataFrame:
        """Updates and withdrawals of weekly prices."""
        return self._read("price_changes", schemas.PRICE_CHANGES)

    @cached_property
    def stock_counts(self) -> DataFrame:
        """Closing stock counts from stores, including corrections."""
        return self._read("stock_counts", schemas.STOCK_COUNTS)

    @cached_property
    def price_list_lines(self) -> DataFrame:
        """The stores' CSV price lists, one row per line of text."""
        return self._read("price_csv_lines", schemas.PRICE_LIST_LINES)

    def path(self, name: str) -> str:
        """Resolve a table's path, or raise an ``InputError`` listing the folders searched."""
        for folder in self.folders:
            if path := self._path_in(folder, name):
                return path
        raise InputError(
            f"Can't load {name}: no {name}.parquet or {name}.csv in {', '.join(self.folders)}"
        )

    @cached_property
    def raw_version(self) -> str | None:
        """Combined fingerprint of sales, calendar and prices, or None if any table is missing."""
        try:
            paths = [
                self.path(name)
                for name in ("sales_wide", "day_calendar", "sell_prices")
            ]
        except InputError:
            return None
        return fingerprint_tables(self.spark, *paths)

    def landed_as_csv(self, folder: str) -> "RetailTables":
        """Export sales, calendar and prices as CSV, and return a reader for the exported tables."""
        raw_tables = {
            "sales_wide": self.sales,
            "day_calendar": self.calendar,
            "sell_prices": self.prices,
        }
        run_concurrently(
            self.spark,
            lambda name: write_csv(raw_tables[name], f"{folder}/{name}.csv"),
            raw_tables,
        )
        return RetailTables(
            self.spark, folder, CsvFormat(line_breaks=True, same_header=True)
        )

    def _path_in(self, folder: str, name: str) -> str | None:
        candidates = [table_path(folder, name), f"{folder}/{name}.csv"]
        if override_match := re.fullmatch(r"(\w+)=(.+)", folder):
            candidates = [override_match[2]] if override_match[1] == name else []
        elif name in _FALLBACK_TABLES:
            forecast_path = table_path(folder, _FALLBACK_TABLES[name])
            if is_complete(self.spark, forecast_path):
                return forecast_path
            if folders.exists(self.spark, forecast_path):
                raise InputError(f"Can't load {name}: {forecast_path} is half-written")
        return next(
            (path for path in candidates if folders.exists(self.spark, path)), None
        )

    def _read(
        self,
        name: str,
        schema: Schema,
        required: Iterable[str] | None = None,
        other_columns: str = "string",
    ) -> DataFrame:
        def get_column_type(column: str) -> str:
            is_snap_flag = column.lower().startswith(schemas.SNAP_PREFIX)
            return schema.get(column.lower(), "int" if is_snap_flag else other_columns)

        path = self.path(name)
        try:
            if path.endswith(".csv"):
                df = read_csv(self.spark, path, get_column_type, self.csv_format)
            else:
                df = self.spark.read.parquet(path)
        except (PySparkException, Py4JJavaError) as error:
            raise InputError(
                f"Can't load {name}: {path} isn't a readable table"
            ) from error
        schemas.require_columns(df, required or schema, path)
        return schemas.cast_to_schema(df, schema)
