"""Incrementally recompute the feature rows affected by late-arriving sales recounts."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct

from shelfcast.functions.trailing import LOOKBACK, trailing_sum
from shelfcast.operators.features import build_features
from shelfcast.operators.feeds import valid_winners
from shelfcast.operators.panel import (
    column_dates,
    build_day_table,
    day_columns_from,
    select_day_columns,
    series_days,
)
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY
from shelfcast.sources.parquet import staged


def recompute_features(
    sales: DataFrame, calendar: DataFrame, prices: DataFrame, reports: DataFrame
) -> DataFrame:
    """Recompute features from corrected sales for each recounted day and the 28 days after it.

    ``stale`` flags rows whose lags and rolling statistics include a recount that differs from the
    sales history. Other rows are included because their own sales were recounted, or because a
    recount that matches the history may revert an earlier one. Only recounted series are
    unpivoted, starting from the lookback window of the earliest recount.
    """
    recounts = valid_winners(reports, build_day_table(sales, calendar), sales)
    recounts = staged(recounts.select(*SERIES_DAY_KEY, col("sales").alias("recount")))
    min_date = recounts.agg(F.min("date")).first()[0] or datetime.date.max
    pruned_sales = select_day_columns(
        sales, day_columns_from(column_dates(sales, calendar), min_date, LOOKBACK)
    )

    is_recounted = isnotnull("recount")
    is_restated = is_recounted & ~col("recount").eqNullSafe(col("sales"))
    recount_cols = {
        "stale": trailing_sum(is_restated) > 0,
        "reached": is_recounted | (trailing_sum(is_recounted) > 0),
        "sales": coalesce("recount", "sales").cast("float"),
    }
    panel = series_days(
        pruned_sales.join(recounts, SERIES_KEY, "left_semi"), calendar, prices
    )
    panel = panel.join(recounts, SERIES_DAY_KEY, "left").withColumns(recount_cols)
    return build_features(panel).filter("reached").drop("reached", "recount")


def find_changed_rows(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows of ``updates`` that are new or changed relative to ``existing``."""
    updates = updates.select(*existing.columns)
    new_row, old_row = (
        struct(*(df[name] for name in existing.columns)) for df in (updates, existing)
    )
    key_conditions = [
        updates[name].eqNullSafe(existing[name]) for name in SERIES_DAY_KEY
    ]
    # Use between() because equality would make Spark hash and sort both sides by every column.
    return updates.join(
        existing, [*key_conditions, new_row.between(old_row, old_row)], "left_anti"
    )


def upsert_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing`` on the series-day key."""
    unchanged = existing.join(updates, SERIES_DAY_KEY, "left_anti")
    return unchanged.unionByName(updates).select(*existing.columns)
