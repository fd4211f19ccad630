"""Lag and trailing window expressions for daily series.

Frames are row-based, so the input must have one row per series and day. The current day's sales
are always excluded. Each window partition holds one series, so its size is bounded by the number
of days regardless of store size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnotnull, lag, lit, sqrt, when

from shelfcast.schemas import SERIES_KEY

LAGS = (1, 7, 28)
WINDOWS = (7, 28)
LOOKBACK = max(*LAGS, *WINDOWS)


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("date")


def trailing_window(days: int) -> WindowSpec:
    """Return a window over the series' previous ``days`` rows, excluding the current row."""
    return series_window().rowsBetween(-days, -1)


def trailing_sum(int_value: Column, days: int = LOOKBACK) -> Column:
    """Sum integers over the series' previous ``days`` rows, treating null as 0 and true as 1.

    Uses the difference of two running sums because Spark recomputes a sliding frame for every row.
    """

    def running_sum(offset: int) -> Column:
        frame = series_window().rowsBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum(int_value.cast("bigint")).over(frame), lit(0))

    return running_sum(-1) - running_sum(-1 - days)


def trailing_feature_names(
    lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS
) -> list[str]:
    """Return feature names for sales lags and rolling mean, sample standard deviation and max."""
    rolling_names = [
        f"sales_roll_{name}_{n}" for n in windows for name in ("mean", "std", "max")
    ]
    return [*(f"sales_lag_{k}" for k in lags), *rolling_names]


def lag_sales(days: int) -> Column:
    """Return ``sales`` lagged by ``days`` rows within each series."""
    return expr(
        f"lag(sales, {days}) OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY date)"
    )


def null_as_nan(sales: Column) -> Column:
    """Replace null sales with NaN so that Spark's generated code can skip null checks."""
    return coalesce(sales.cast("double"), lit(math.nan))


def lag_sales_or_nan(days: int) -> Column:
    """Return ``sales_or_nan`` lagged by ``days`` rows within each series, defaulting to NaN."""
    return lag("sales_or_nan", days, math.nan).over(series_window())


def row_statistics(columns: Sequence[str]) -> list[Column]:
    """Return the row-wise mean, sample standard deviation and maximum of the given columns.

    All three are null if any input is null. The sums used for the standard deviation are exact for
    integer values up to millions of units per day.
    """
    n = len(columns)
    values = [f"double({name})" for name in columns]
    total = expr(" + ".join(values))
    sum_sq = expr(" + ".join(f"{v} * {v}" for v in values))
    variance = F.abs(n * sum_sq - total * total) / max(n * (n - 1), 1)
    max_value = expr(f"greatest(null, {', '.join(values)})")
    return [total / n, sqrt(variance), when(isnotnull(total), max_value)]
