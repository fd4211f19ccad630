"""Estimate true demand from sales censored by stockouts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    expr,
    sort_array,
    when,
)

from shelfcast.operators.panel import column_dates, select_day_columns, series_days
from shelfcast.operators.relations import distinct_values, latest_per_key
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY, STOCK_COUNTS
from shelfcast.session import ship_library

# Keep the latest stock count per series-day, breaking ties by the highest ID.
COUNT_ORDER = ["counted_at", "count_id"]

_BISECTION_STEPS = 64
_TERM_BATCH_SIZE = 32


def counted_days(
    sales: DataFrame, calendar: DataFrame, stock_counts: DataFrame
) -> DataFrame:
    """Return series-days with non-negative sales and stock counts, adding a ``sold_out`` flag.

    Only the day columns for dates with a stock count are read.
    """
    dates = column_dates(sales, calendar)
    valid_counts = stock_counts.filter(
        (col("on_hand") >= 0) & col("date").isin(list(dates.values()))
    )
    count_dates = set(distinct_values(valid_counts, "date"))
    days = series_days(
        select_day_columns(sales, [d for d in dates if dates[d] in count_dates]),
        calendar,
    )
    latest_counts = latest_per_key(
        valid_counts.select(*STOCK_COUNTS), SERIES_DAY_KEY, COUNT_ORDER
    )
    return (
        days.filter(col("sales") >= 0)
        .join(latest_counts, SERIES_DAY_KEY)
        .select(*SERIES_DAY_KEY, "sales", (col("on_hand") == 0).alias("sold_out"))
    )


def estimate_lost_sales(days: DataFrame) -> DataFrame:
    """Fit a Poisson ``demand_rate`` per series, treating sales on stockout days as right-censored.

    ``lost_units`` is the expected unmet demand on those days. Both columns are null for a series
    that sold out every day, because its demand has no upper bound.
    """
    ship_library(days.sparkSession)
    totals = days.groupBy(*SERIES_KEY).agg(
        count("*").alias("counted_days"),
        count_if("sold_out").alias("sold_out_days"),
        F.sum("sales").alias("units"),
        collect_list(when(col("sold_out"), col("sales"))).alias("limits"),
    )
    in_stock_days = col("counted_days") - col("sold_out_days")
    rate = arrow_udf(_fit_censored_poisson_rate, "double")(
        in_stock_days, "units", sort_array("limits")
    )
    shortfall = expr("greatest(demand_rate * counted_days - units, 0)")
    lost_units = when(col("sold_out_days") == 0, 0.0).when(in_stock_days > 0, shortfall)
    return (
        totals.withColumn("demand_rate", rate)
        .withColumn("lost_units", lost_units)
        .drop("limits")
    )


def _fit_censored_poisson_rate(
    open_days: pa.Array, units: pa.Array, limits: pa.Array
) -> pa.Array:
    """Find the maximum likelihood rate for each series by vectorized bisection.

    At the optimum, the rate times the number of in-stock days (``open_days``) equals the sales on
    those days plus each stockout day's sales weighted by the probability that they met all demand.
    """
    n_days = np.maximum(open_days.to_numpy(), 1)
    series_idx = np.repeat(np.arange(len(n_days)), limits.value_lengths().to_numpy())
    censored_sales = limits.flatten().to_numpy().astype(float)
    uncensored_units = units.to_numpy() - np.bincount(
        series_idx, censored_sales, len(n_days)
    )
    low = uncensored_units / n_days
    high = units.to_numpy() / n_days
    for _ in range(_BISECTION_STEPS):
        rate = (low + high) / 2
        weighted_units = np.bincount(
            series_idx,
            censored_sales * _poisson_hazard(censored_sales, rate[series_idx]),
            len(n_days),
        )
        too_low = rate * n_days < uncensored_units + weighted_units
        low = np.where(too_low, rate, low)
        high = np.where(too_low, high, rate)
    return pa.array(high, mask=open_days.to_numpy() == 0)


def _poisson_hazard(sales: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Compute P(demand = sales) / P(demand >= sales), normalizing the tail by its first term."""
    tail = np.ones(len(sales))
    term = np.ones(len(sales))
    active = np.arange(len(sales))
    offsets = np.arange(1, _TERM_BATCH_SIZE + 1)
    while len(active):
        # Cap the ratio to avoid overflow. The hazard is negligible above the cap anyway.
        ratios = np.minimum(rate[active, None] / (sales[active, None] + offsets), 1e6)
        terms = term[active, None] * ratios.cumprod(axis=1)
        tail[active] += terms.sum(axis=1)
        term[active] = terms[:, -1]
        active = active[(term[active] > 1e-17 * tail[active]) & (tail[active] < 1e30)]
        offsets += _TERM_BATCH_SIZE
    return 1 / tail
