"""Unpivot the wide sales table to one row per series and day."""

import datetime
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    isnan,
    isnotnull,
    map_from_entries,
    posexplode_outer,
    struct,
    try_element_at,
)

from shelfcast.operators.relations import latest_per_key
from shelfcast.schemas import (
    SNAP_COLUMN,
    CALENDAR,
    SALES_IDS,
    SERIES_KEY,
    SERIES_LABELS,
    quote_identifier,
    require_columns,
)

SERIES_DAYS_PER_TASK = 1_000_000

# One digit plus a comma delimiter.
_MIN_CSV_CELL_BYTES = 2


def day_columns(sales: DataFrame) -> list[str]:
    """Return the day column names of a wide sales table (all non-ID columns)."""
    return [name for name in sales.columns if name not in SALES_IDS]


def filter_by_values(df: DataFrame, **filters: str | None) -> DataFrame:
    """Filter rows by exact match on the given columns, ignoring filters set to None."""
    for column, value in filters.items():
        if value is not None:
            df = df.filter(col(column) == value)
    return df


def series_labels(sales: DataFrame) -> DataFrame:
    """Return one row per series, with its department, category and state."""
    return latest_per_key(
        sales.select(*SERIES_KEY, "id", *SERIES_LABELS), SERIES_KEY, ["id"]
    ).drop("id")


def with_cells(sales: DataFrame) -> DataFrame:
    """Combine the day columns into a ``cells`` array, preserving column order."""
    array_expr = f"array({', '.join(map(quote_identifier, day_columns(sales)))})"
    return sales.selectExpr(
        *SALES_IDS, f"concat({array_expr}, cast(array() AS array<int>)) AS cells"
    )


def build_day_table(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each day column's name and index in ``cells``, left-joined to the calendar."""
    names = day_columns(sales)
    days = pa.table(
        {
            "cell_no": pa.array(range(len(names)), pa.int32()),
            "d": pa.array(names, pa.string()),
        }
    )
    return sales.sparkSession.createDataFrame(days).join(calendar, "d", "left")


def column_dates(sales: DataFrame, calendar: DataFrame) -> dict[str, datetime.date]:
    """Map dated day columns to dates, oldest first. The collect is bounded by the column count."""
    dated_rows = (
        build_day_table(sales, calendar)
        .filter(isnotnull("date"))
        .select("date", "d")
        .collect()
    )
    return {row.d: row.date for row in sorted(dated_rows)}


def select_day_columns(sales: DataFrame, days: Sequence[str]) -> DataFrame:
    """Select the IDs and the given day columns, so the rest are pruned from the scan."""
    return sales.selectExpr(*SALES_IDS, *map(quote_identifier, days))


def day_columns_from(
    dates: dict[str, datetime.date], start: datetime.date, lookback: int
) -> list[str]:
    """Return the day column names from ``start`` onward, plus up to ``lookback`` preceding ones."""
    start_idx = sum(date < start for date in dates.values())
    return list(dates)[max(start_idx - lookback, 0) :]


def series_days(
    sales: DataFrame, calendar: DataFrame, prices: DataFrame | None = None
) -> DataFrame:
    """Unpivot the dated day columns, joining the calendar and, optionally, prices."""
    return _unpivot(
        sales, build_day_table(sales, calendar).filter(isnotnull("date")), prices
    )


def build_panel(
    sales: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    benefit_column: str = SNAP_COLUMN,
) -> DataFrame:
    """Return one row per series and day column, with calendar attributes and the weekly price.

    Null sales are preserved. Days missing from the calendar have null calendar columns.
    Missing or NaN prices become null and are not filled from other weeks.
    """
    require_columns(calendar, [*CALENDAR, benefit_column], "the calendar")
    return _unpivot(sales, build_day_table(sales, calendar), prices).select(
        *SALES_IDS,
        "d",
        col("sales").cast("float"),
        *(name for name in CALENDAR if name != "d"),
        benefit_column,
        "sell_price",
    )


def repartition_by_series(panel: DataFrame) -> DataFrame:
    """Repartition a stored panel by series so that each partition can be sorted in memory.

    The data compresses so well that AQE would otherwise assign millions of rows to one task.
    """
    n_partitions = _partition_count_for_days(panel.sparkSession, panel.count())
    return panel.repartition(n_partitions, *SERIES_KEY)


def _unpivot(sales: DataFrame, days: DataFrame, prices: DataFrame | None) -> DataFrame:
    """Unpivot sales, shuffling and joining prices at one row per series before exploding.

    The output is partitioned by series, so downstream per-series windows and aggregations need no
    further shuffle. ``days`` has one row per day column, so it is small enough to broadcast.
    """
    n_partitions = _estimate_partition_count(sales)
    series = with_cells(sales).repartition(n_partitions, *SERIES_KEY)
    if prices is not None:
        # Force a sort-merge join: prices compress so well that Spark would wrongly broadcast them.
        weekly_prices = (
            _weekly_prices(prices, days)
            .repartition(n_partitions, *SERIES_KEY)
            .hint("merge")
        )
        # The join expands a small table to the session's partition count, so restore ours.
        # In all other cases the repartition adds no cost.
        series = series.join(weekly_prices, SERIES_KEY, "left").repartition(
            n_partitions, *SERIES_KEY
        )
    exploded = series.select("*", posexplode_outer("cells").alias("cell_no", "sales"))
    panel = exploded.join(broadcast(days), "cell_no")
    if prices is not None:
        panel = panel.withColumn(
            "sell_price", try_element_at("weekly_prices", "wm_yr_wk")
        )
    return panel.drop("cells", "cell_no", "weekly_prices")


def _estimate_partition_count(sales: DataFrame) -> int:
    """Estimate partitions from the exploded row count, since AQE only sees the packed rows."""
    if all(file.endswith(".parquet") for file in sales.inputFiles()[:1]):
        n_cells = sales.count() * len(
            day_columns(sales)
        )  # The count comes from Parquet footers.
    else:
        stats = (
            sales._jdf.queryExecution().optimizedPlan().collectLeaves().head().stats()
        )
        n_cells = stats.sizeInBytes() // _MIN_CSV_CELL_BYTES
    return _partition_count_for_days(sales.sparkSession, n_cells)


def _partition_count_for_days(spark: SparkSession, n_days: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(n_days / (cores * SERIES_DAYS_PER_TASK)), 1)


def _weekly_prices(prices: DataFrame, days: DataFrame) -> DataFrame:
    """Map the weeks in ``days`` to prices for each series, deduplicating before the shuffle."""
    entries = collect_set(struct("wm_yr_wk", "sell_price"))
    return (
        prices.filter(isnotnull("sell_price") & ~isnan("sell_price"))
        .join(broadcast(days.select("wm_yr_wk")), "wm_yr_wk", "left_semi")
        .groupBy(*SERIES_KEY)
        .agg(map_from_entries(entries).alias("weekly_prices"))
    )
