"""Forecast accuracy metrics, measured against actual demand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    nullifzero,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from shelfcast.functions.metrics import QUANTILES, forecast_column, pinball_loss, share
from shelfcast.functions.trailing import lag_sales
from shelfcast.functions.values import all_finite, label, ceil_as_double
from shelfcast.operators.quantiles import forecast_curves, with_outcomes
from shelfcast.operators.relations import explode_levels, explode_rows
from shelfcast.schemas import SERIES_KEY

SPAN_DAYS = 7


def pinball_by_level(
    df: DataFrame, quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Compute the mean pinball loss of scorable rows at chain, store and item level."""
    losses = [
        avg(pinball_loss(col("sales"), col(forecast_column(q)), q)) for q in quantiles
    ]
    scores = [
        {"quantile": q, "n_rows": col("n_rows"), "loss": col("losses")[i]}
        for i, q in enumerate(quantiles)
    ]
    return (
        df.select("*", explode_levels({"store": "store_id", "item": "item_id"}))
        .groupBy("level", "member")
        .agg(count("*").alias("n_rows"), array(*losses).alias("losses"))
        .select("level", "member", explode_rows(*scores))
    )


def scaled_pinball(
    df: DataFrame, series_days: DataFrame, quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Compute the scaled pinball loss at chain, store and category level.

    Unscaled loss is dominated by fast movers. To make assortments comparable, each series' mean
    loss is divided by the mean absolute sales change between its consecutive priced days in the
    history (Hyndman and Koehler, 2006). ``weighted_loss`` weights series by revenue on those days.
    A series with no history or constant sales has no scale and only counts toward ``n_series``.
    """
    sales = col("sales").cast("double")
    history = (
        series_days.filter(all_finite("sales", "sell_price"))
        .withColumn("change", F.abs(sales - lag_sales(1)))
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("cat_id").alias("cat_id"),
            nullifzero(avg("change")).alias("scale"),
            greatest(F.sum(sales * col("sell_price")), lit(0.0)).alias("revenue"),
        )
    )
    losses = [avg(pinball_loss(sales, col(forecast_column(q)), q)) for q in quantiles]
    scaled_losses = [
        {"quantile": q, "loss": col("losses")[i] / col("scale")}
        for i, q in enumerate(quantiles)
    ]
    weight = when(isnotnull("scale"), col("revenue"))
    return (
        df.groupBy(*SERIES_KEY)
        .agg(array(*losses).alias("losses"))
        .join(history, SERIES_KEY, "left")
        .withColumn("cat_id", label("cat_id"))
        .select("*", explode_levels({"store": "store_id", "category": "cat_id"}))
        .select("*", explode_rows(*scaled_losses))
        .groupBy("level", "member", "quantile")
        .agg(
            count("*").alias("n_series"),
            count("scale").alias("scaled_series"),
            avg("loss").alias("scaled_loss"),
            try_divide(F.sum(weight * col("loss")), F.sum(weight)).alias(
                "weighted_loss"
            ),
        )
    )


def residual_offsets(
    df: DataFrame, quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Compute the per-store offset that brings each quantile forecast to its nominal coverage.

    The offset is the same quantile of the residuals, estimated with a mergeable sketch whose rank
    error is at most 1/10,000 of the store's rows.
    """
    shifts = [
        percentile_approx(col("sales") - col(forecast_column(q)), q) for q in quantiles
    ]
    offsets = [
        {"quantile": q, "n_rows": col("n_rows"), "forecast_shift": col("shifts")[i]}
        for i, q in enumerate(quantiles)
    ]
    return (
        df.groupBy("store_id")
        .agg(count("*").alias("n_rows"), array(*shifts).alias("shifts"))
        .select("store_id", explode_rows(*offsets))
    )


def calibration(
    forecasts: DataFrame, predictions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute empirical forecast coverage per department and quantile.

    Reports how often sales were below the forecast, at or below it, and at or below the stock level
    (the forecast rounded up). Sales are discrete, so a calibrated forecast of quantile ``q`` has
    ``share_below <= q`` and ``q <= share_covered``, and need not match ``q`` exactly.
    """
    sales = col("sales")
    forecast = col("forecast")
    hits = {
        "share_below": sales < forecast,
        "share_covered": sales <= forecast,
        "share_stocked": sales <= ceil_as_double(forecast),
    }
    return (
        with_outcomes(forecast_curves(forecasts), predictions, ["sales"])
        .select(*SERIES_KEY, "sales", inline("curve"))
        .groupBy(*SERIES_KEY, "quantile")
        .agg(
            count("*").alias("n_rows"),
            *(count_if(hit).alias(n) for n, hit in hits.items()),
        )
        .join(labels, SERIES_KEY, "left")
        .groupBy(label("dept_id"), "quantile")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *((F.sum(name) / F.sum("n_rows")).alias(name) for name in hits),
        )
    )


def sliding_accuracy(df: DataFrame, span_days: int = SPAN_DAYS) -> DataFrame:
    """Compute per-store loss and coverage over sliding date windows. Supports streaming input."""
    sales = col("sales")
    window_starts = sequence(date_sub("date", span_days - 1), "date")
    return (
        df.withColumn("span_start", explode(window_starts))
        .groupBy("store_id", "span_start")
        .agg(
            count("*").alias("n_rows"),
            avg(pinball_loss(sales, col("pred_q50"), 0.5)).alias("loss_q50"),
            avg(pinball_loss(sales, col("pred_q90"), 0.9)).alias("loss_q90"),
            share(sales <= col("pred_q90")).alias("coverage_q90"),
        )
    )
