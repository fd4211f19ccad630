"""Structured Streaming jobs that incrementally update tables from the input feeds.

A feed is a landing folder for Parquet files. Each job processes the available files and returns
its output table. Rerunning with the same output folder processes only new files.
Results are independent of arrival order, micro-batch size and restarts.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, isnotnull, isnull, lit

from shelfcast import schemas
from shelfcast.functions.costs import DEFAULT_COSTS, Costs
from shelfcast.operators import feeds
from shelfcast.operators.accuracy import sliding_accuracy
from shelfcast.operators.ledger import POLICIES, is_scorable
from shelfcast.operators.panel import series_labels
from shelfcast.operators.relations import (
    cached,
    distinct_values,
    lookup_join,
    salted_join,
)
from shelfcast.schemas import (
    SALES_REPORTS,
    SERIES_KEY,
    SERIES_DAY_KEY,
    SERIES_WEEK_KEY,
    omit_columns,
)
from shelfcast.sources.folders import resolve_output_folder
from shelfcast.sources.parquet import staged
from shelfcast.sources.tables import Folders, RetailTables
from shelfcast.sources.versioned import VersionedTable, month_of
from shelfcast.streaming import alerts
from shelfcast.streaming import reports as from_reports
from shelfcast.streaming.positions import StockPositions
from shelfcast.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamRun,
    deduplicate_stream,
)
from shelfcast.streaming.sinks import AppendOnlyTable

__all__ = [
    "stream_latest_sales",
    "stream_panel_append",
    "stream_weekly_store_sales",
    "stream_next_day_features",
    "stream_stock_ledger",
    "stream_forecast_monitor",
    "stream_demand_alerts",
]

LATEST_REPORTS_SCHEMA = omit_columns(SALES_REPORTS, "note")
REJECTED_REPORTS_SCHEMA = {**SALES_REPORTS, "reason": "string"}
ENRICHED_REPORTS_SCHEMA = {
    "report_id": "bigint",
    **dict.fromkeys([*SERIES_KEY, *schemas.SERIES_LABELS], "string"),
    "date": "date",
    "sales": "int",
    **omit_columns(schemas.CALENDAR, "date", "month", "year"),
    schemas.SNAP_COLUMN: "int",
    "sell_price": "double",
}


def stream_latest_sales(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest sales per series and date into ``latest_sales`` as corrections arrive.

    Reports missing a store, item, date or sales value are quarantined in ``incomplete_reports``.
    """
    folder = resolve_output_folder(spark, output_dir)
    tables = RetailTables(spark, data_dir)
    with StreamRun(spark, folder, pace) as run:
        reports = _read_reports(run, tables)
        latest_sales = from_reports.aggregate_latest_reports(reports)
        month = month_of("date")
        sales_table = _upsert_aggregate(
            run, "latest_sales", latest_sales, SERIES_DAY_KEY, month, "versions"
        )
        incomplete_df = deduplicate_stream(
            feeds.incomplete_reports(reports), ["report_id"]
        )
        quarantine = AppendOnlyTable(
            spark, f"{folder}/incomplete_reports", REJECTED_REPORTS_SCHEMA
        )
        run.start("incomplete_reports", incomplete_df, "append", quarantine.append)
    return sales_table.read()


def stream_panel_append(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append deduplicated reports to ``report_panel``, enriched with labels, calendar and price.

    Invalid reports are quarantined in ``invalid_reports`` with a rejection reason.
    """
    folder = resolve_output_folder(spark, output_dir)
    tables = RetailTables(spark, data_dir)
    panel_table = AppendOnlyTable(
        spark, f"{folder}/report_panel", ENRICHED_REPORTS_SCHEMA
    )
    quarantine = AppendOnlyTable(
        spark, f"{folder}/invalid_reports", REJECTED_REPORTS_SCHEMA
    )
    calendar = tables.calendar
    labels = staged(series_labels(tables.sales))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(
            feeds.screened_reports(batch_df, calendar, labels)
        ) as checked_df:
            quarantine.append(checked_df.filter(isnotnull("reason")), batch_id)
            valid_df = checked_df.filter(isnull("reason"))
            prices = from_reports.get_prices_for_weeks(
                tables.prices, distinct_values(valid_df, "wm_yr_wk")
            )
            panel_table.append(
                salted_join(valid_df, prices, SERIES_WEEK_KEY, "left"), batch_id
            )

    with StreamRun(spark, folder, pace) as run:
        deduplicated_df = deduplicate_stream(_read_reports(run, tables), ["report_id"])
        run.start("report_panel", deduplicated_df, "append", process_batch)
    return panel_table.read()


def stream_weekly_store_sales(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain units sold and revenue per store and retail week in ``weekly_store_sales``.

    Corrections must replace earlier values, so the latest reports are also stored, partitioned
    by week. Each micro-batch recomputes totals only for the affected weeks.
    """
    folder = resolve_output_folder(spark, output_dir)
    tables = RetailTables(spark, data_dir)
    week_col = "wm_yr_wk"
    week_lookup = tables.calendar.select("date", "wm_yr_wk")
    path = f"{folder}/weekly_winners"
    reports_schema = {**LATEST_REPORTS_SCHEMA, week_col: "bigint"}
    reports_table = VersionedTable(
        spark, path, reports_schema, SERIES_DAY_KEY, week_col, feeds.REPORT_ORDER
    )

    def compute_totals(weeks: list[int]) -> DataFrame:
        prices = from_reports.get_prices_for_weeks(tables.prices, weeks)
        return from_reports.compute_weekly_totals(reports_table.read(weeks), prices)

    totals_schema = dict(compute_totals([]).dtypes)
    totals_table = VersionedTable(
        spark,
        f"{folder}/weekly_store_sales",
        totals_schema,
        ["store_id", week_col],
        week_col,
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        reports_with_week = lookup_join(
            feeds.winning_reports(batch_df), week_lookup, ["date"]
        )
        totals_table.replace_partitions(
            compute_totals(reports_table.add(reports_with_week))
        )

    with StreamRun(spark, folder, pace) as run:
        run.start(
            "weekly_store_sales",
            _read_reports(run, tables).drop("note"),
            "append",
            process_batch,
        )
    return totals_table.read()


def stream_next_day_features(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain features for every reporting series for the day after the latest report date.

    Results are written to ``next_day_features``. Only four weeks of deduplicated reports are
    retained between micro-batches.
    """
    folder = resolve_output_folder(spark, output_dir)
    tables = RetailTables(spark, data_dir)
    history_table = VersionedTable(
        spark, f"{folder}/recent_winners", LATEST_REPORTS_SCHEMA, SERIES_DAY_KEY
    )
    schema = dict(
        from_reports.compute_features_for_date(
            history_table.read([]), datetime.date.max
        ).dtypes
    )
    features_table = VersionedTable(
        spark, f"{folder}/next_day_features", schema, SERIES_KEY
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        latest_reports = feeds.winning_reports(
            batch_df.unionByName(history_table.read())
        )
        valid_df = lookup_join(
            latest_reports, tables.calendar.select("date"), ["date"], "left_semi"
        )
        with cached(valid_df) as latest_reports:
            forecast_date = latest_reports.agg(date_add(F.max("date"), 1)).first()[0]
            if forecast_date:
                history_table.replace_partitions(
                    from_reports.prune_report_history(latest_reports, forecast_date)
                )
                features_table.replace_partitions(
                    from_reports.compute_features_for_date(
                        history_table.read(), forecast_date
                    )
                )

    with StreamRun(spark, folder, pace) as run:
        run.start(
            "next_day_features",
            _read_reports(run, tables).drop("note"),
            "append",
            process_batch,
        )
    return features_table.read()


def stream_stock_ledger(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Maintain stock and cumulative profit per series for both policies in ``stock_positions``.

    New days are applied incrementally to the current position. A late-arriving day also triggers
    a replay of that series' subsequent days from the ``stock_days`` log.
    """
    folder = resolve_output_folder(spark, output_dir)
    tables = RetailTables(spark, data_dir)
    positions = StockPositions(spark, folder, costs)
    with StreamRun(spark, folder, pace) as run:
        run.start(
            "stock_positions", _read_predictions(run, tables), "append", positions.book
        )
    return positions.read()


def stream_forecast_monitor(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain per-store loss and coverage over 7-day sliding windows in ``forecast_monitor``."""
    folder = resolve_output_folder(spark, output_dir)
    tables = RetailTables(spark, data_dir)
    with StreamRun(spark, folder, pace) as run:
        predictions = _read_predictions(run, tables).filter(is_scorable())
        predictions = deduplicate_stream(
            predictions.select(*SERIES_DAY_KEY, "sales", *POLICIES.values()),
            SERIES_DAY_KEY,
        )
        key = ["store_id", "span_start"]
        month = month_of("span_start")
        metrics_table = _upsert_aggregate(
            run, "forecast_monitor", sliding_accuracy(predictions), key, month, "n_rows"
        )
    return metrics_table.read()


def stream_demand_alerts(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append reports whose sales exceed that day's q90 stock level to ``demand_alerts``.

    A report and its forecast can arrive in either order with unbounded delay, so both are logged.
    """
    folder = resolve_output_folder(spark, output_dir)
    tables = RetailTables(spark, data_dir)
    arrival_log = alerts.open_arrival_log(spark, f"{folder}/alert_arrivals")
    alerts_table = AppendOnlyTable(
        spark, f"{folder}/demand_alerts", alerts.ALERTS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.withColumn("batch_no", lit(batch_id))) as new_arrivals:
            alerts_table.append(
                alerts.log_batch_and_get_alerts(arrival_log, new_arrivals, batch_id),
                batch_id,
            )

    with StreamRun(spark, folder, pace) as run:
        arrivals = alerts.build_arrival_stream(
            _read_reports(run, tables), _read_predictions(run, tables)
        )
        run.start("demand_alerts", arrivals, "append", process_batch)
    return alerts_table.read()


def _read_reports(run: StreamRun, tables: RetailTables) -> DataFrame:
    return run.read(tables.path("sales_reports"), SALES_REPORTS)


def _read_predictions(run: StreamRun, tables: RetailTables) -> DataFrame:
    return run.read(tables.path("issued_forecasts"), schemas.PREDICTIONS)


def _upsert_aggregate(
    run: StreamRun,
    name: str,
    aggregate_df: DataFrame,
    key: list[str],
    partition_expr: str,
    version_col: str,
) -> VersionedTable:
    """Upsert a streaming aggregate's updates, keeping the highest ``version_col`` row per key."""
    schema = dict(aggregate_df.dtypes)
    table = VersionedTable(
        run.spark, f"{run.folder}/{name}", schema, key, partition_expr, [version_col]
    )
    run.start(name, aggregate_df, "update", lambda batch_df, _: table.add(batch_df))
    return table
