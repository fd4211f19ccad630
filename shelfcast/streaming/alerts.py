"""Join streaming sales reports with forecasts to generate alerts.

A stream-stream join without a watermark would keep both feeds in state indefinitely and send all
reports for a series-day to one task. Each batch is joined with an arrival log instead. The log is
partitioned by month, which allows partition pruning, and skewed join keys can be salted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from shelfcast.functions.values import all_finite, to_stock_units
from shelfcast.operators.feeds import REPORT_FACTS, complete_reports
from shelfcast.operators.relations import lookup_join, salted_join
from shelfcast.schemas import SALES_REPORTS, SERIES_DAY_KEY, omit_columns
from shelfcast.sources.versioned import VersionedTable, month_of
from shelfcast.streaming.runtime import deduplicate_stream

ARRIVALS_SCHEMA = {
    **omit_columns(SALES_REPORTS, "reported_at", "note"),
    "stock_level": "bigint",
}
ALERTS_SCHEMA = {**ARRIVALS_SCHEMA, "excess_units": "bigint"}

_ARRIVAL_KEY = ["report_id", *SERIES_DAY_KEY]


def build_arrival_stream(reports_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Union reports that could trigger an alert with forecast stock levels, and deduplicate."""
    positive_sales_df = complete_reports(
        reports_df.select("report_id", *REPORT_FACTS)
    ).filter(col("sales") > 0)
    stock_level = to_stock_units("pred_q90").alias("stock_level")
    levels_df = predictions_df.filter(all_finite("pred_q90")).select(
        *SERIES_DAY_KEY, stock_level
    )
    arrivals_df = positive_sales_df.unionByName(levels_df, allowMissingColumns=True)
    return deduplicate_stream(arrivals_df, _ARRIVAL_KEY)


def open_arrival_log(spark: SparkSession, path: str) -> VersionedTable:
    """Return the arrival log, which stores every record with its micro-batch number."""
    schema = {**ARRIVALS_SCHEMA, "batch_no": "bigint"}
    return VersionedTable(
        spark, path, schema, _ARRIVAL_KEY, month_of("date"), ["batch_no"]
    )


def log_batch_and_get_alerts(
    log: VersionedTable, batch_df: DataFrame, batch_no: int
) -> DataFrame:
    """Log a batch and return the alerts whose report, stock level or both arrived in it."""
    logged_df = _read_matching_series_days(batch_df, log, log.add(batch_df), batch_no)
    reports_df = logged_df.dropna(subset="report_id").drop("stock_level")
    levels_df = logged_df.dropna(subset="stock_level").select(
        *SERIES_DAY_KEY, "stock_level", col("batch_no").alias("level_batch")
    )
    return (
        salted_join(reports_df, levels_df, SERIES_DAY_KEY, "inner")
        .filter(greatest("batch_no", "level_batch") == batch_no)
        .withColumn("excess_units", col("sales") - col("stock_level"))
        .filter(col("excess_units") > 0)
    )


def _read_matching_series_days(
    batch_df: DataFrame, log: VersionedTable, months: list[int], batch_no: int
) -> DataFrame:
    """Read log rows for the batch's series-days, skipping the join if no other batch overlaps."""
    in_date_range = col("date").between(
        *batch_df.agg(F.min("date"), F.max("date")).first()
    )
    is_overlapping = in_date_range & (col("batch_no") != batch_no)
    if log.read(months, lambda df: df.filter(is_overlapping).limit(1)).isEmpty():
        return log.read(months, lambda df: df.filter(in_date_range))
    keys_df = batch_df.select(*SERIES_DAY_KEY).distinct()
    return log.read(
        months,
        lambda df: lookup_join(
            df.filter(in_date_range), keys_df, SERIES_DAY_KEY, "left_semi"
        ),
    )
