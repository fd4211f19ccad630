"""Evaluation metrics for forecasts and stocking policies."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, when

QUANTILES = (0.5, 0.9)


def quantile_name(quantile: float) -> str:
    """Format a quantile as an exact percentile label: ``q50`` for 0.5, ``q97_5`` for 0.975."""
    percent = (Decimal(str(quantile)) * 100).normalize()
    return f"q{percent:f}".replace(".", "_")


def forecast_column(quantile: float) -> str:
    """Return the forecast column name for a quantile, such as ``pred_q90``."""
    return f"pred_{quantile_name(quantile)}"


def pinball_loss(actual: Column, forecast: Column, quantile: float | Column) -> Column:
    """Return the pinball loss, whose mean is minimized at the true ``quantile`` of demand."""
    error = actual.cast("double") - forecast
    return greatest(quantile * error, (quantile - 1) * error)


def share(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows that meet the condition."""
    return avg(condition.cast("double"))


def service_level(stockout_days: Column, item_days: Column) -> Column:
    """Return the percentage of item-days without a stockout, or 0 if there are no item-days."""
    return when(item_days > 0, 100 * (1 - stockout_days / item_days)).otherwise(0.0)


def uplift_pct(profit: Column, baseline: Column) -> Column:
    """Return the profit uplift as a percentage of ``abs(baseline)``, or 0 if the baseline is 0."""
    return when(baseline != 0, 100 * (profit - baseline) / F.abs(baseline)).otherwise(
        0.0
    )
