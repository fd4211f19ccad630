"""Select stocking policies by backtesting candidate quantiles and safety factors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    transform,
    when,
)

from shelfcast.functions.costs import DEFAULT_COSTS, Costs
from shelfcast.functions.metrics import forecast_column, quantile_name
from shelfcast.functions.stock import totals_by_safety_factor
from shelfcast.operators.ledger import pack_scorable_series
from shelfcast.operators.quantiles import QUANTILE_GRID, as_columns, with_outcomes
from shelfcast.operators.relations import lookup_join, explode_rows
from shelfcast.operators.totals import aggregate_totals, policy_metrics, series_totals
from shelfcast.schemas import SERIES_KEY
from shelfcast.sources.folders import checkpoint_df
from shelfcast.sources.parquet import staged

# Profits within this tolerance are treated as tied, and the lower quantile is selected.
PROFIT_TOLERANCE = 1e-6

# The safety factor grid runs from 0 to 8 in steps of 1/64. The coarse pass uses every 16th step.
STEPS_PER_UNIT = 64
LAST_STEP = 8 * STEPS_PER_UNIT
COARSE_STRIDE = 16


def quantile_frontier(
    predictions: DataFrame,
    forecasts: DataFrame,
    quantiles: Sequence[float] = QUANTILE_GRID,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Compute profit, spoilage cost and service level per store and stocking quantile."""
    totals = _totals_per_quantile(predictions, forecasts, quantiles, costs)
    return (
        aggregate_totals(totals, ["store_id"], map(quantile_name, quantiles))
        .select("store_id", _explode_quantiles(quantiles, costs))
        .select(
            "store_id",
            "quantile",
            "item_days",
            "profit",
            "spoilage_cost",
            "service_level",
        )
    )


def best_quantile(
    predictions: DataFrame,
    forecasts: DataFrame,
    quantiles: Sequence[float] = QUANTILE_GRID,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Return the most profitable quantile per series, with the ``q90`` profit for comparison."""
    quantiles = sorted({*quantiles, 0.9})
    trials = _totals_per_quantile(predictions, forecasts, quantiles, costs).select(
        *SERIES_KEY,
        policy_metrics("q90", costs)["profit"].alias("profit_q90"),
        _explode_quantiles(quantiles, costs),
    )
    metric_cols = ["profit", "service_level", "profit_q90"]
    return (
        trials.withColumn(
            "highest", F.max("profit").over(Window.partitionBy(*SERIES_KEY))
        )
        .filter(col("profit") >= col("highest") - PROFIT_TOLERANCE)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("quantile").alias("best_quantile"),
            *(min_by(name, "quantile").alias(name) for name in metric_cols),
        )
    )


def find_min_safety_factor(
    series: DataFrame, target_pct: float = 95, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Find the smallest safety factor ``k`` that meets the target service level for each store.

    The order-up-to level is ``pred_q50 + k * max(0, pred_q90 - pred_q50)``. Service level is
    non-decreasing in ``k``, so a coarse-to-fine grid search is exact and takes 49 simulations per
    series instead of 513. Stores that never meet the target get the largest factor.
    """
    series = checkpoint_df(series)
    coarse_steps = sequence(lit(0), lit(LAST_STEP), lit(COARSE_STRIDE))
    upper_bounds = _find_first_step_meeting_target(
        series, coarse_steps, target_pct, costs
    )
    upper_bounds = staged(upper_bounds.select("store_id", col("step").alias("top")))
    fine_steps = sequence(greatest(col("top") - COARSE_STRIDE + 1, lit(0)), "top")
    return (
        _find_first_step_meeting_target(
            lookup_join(series, upper_bounds, ["store_id"]),
            fine_steps,
            target_pct,
            costs,
        )
        .withColumns(
            {"factor": col("step") / STEPS_PER_UNIT, **policy_metrics("totals", costs)}
        )
        .select("store_id", "factor", "reached", "service_level", "profit")
    )


def _find_first_step_meeting_target(
    series: DataFrame, steps: Column, target_pct: float, costs: Costs
) -> DataFrame:
    """Return each store's totals at the first step meeting the target, or the last if none does."""
    days = col("days")
    factors = transform(steps, lambda step: step / STEPS_PER_UNIT)
    totals = totals_by_safety_factor(
        days, days["pred_q50"], days["pred_q90"], factors, costs.daily_spoilage_rate
    )
    trials = series.withColumns({"step": steps, "totals": totals}).select(
        "store_id", inline(arrays_zip("step", "totals"))
    )
    item_days = col("totals.item_days")
    meets_target = (
        100 * (item_days - col("totals.stockout_days")) >= target_pct * item_days
    )
    sort_key = struct(
        meets_target, when(meets_target, -col("step")).otherwise(col("step"))
    )
    best_trial = max_by(
        struct("step", meets_target.alias("reached"), "totals"), sort_key
    )
    return (
        aggregate_totals(trials, ["store_id", "step"], ["totals"])
        .groupBy("store_id")
        .agg(best_trial.alias("chosen"))
        .select("store_id", "chosen.*")
    )


def _totals_per_quantile(
    predictions: DataFrame,
    forecasts: DataFrame,
    quantiles: Sequence[float],
    costs: Costs,
) -> DataFrame:
    """Backtest each quantile as a policy, using only days with forecasts for all quantiles."""
    policies = {quantile_name(q): forecast_column(q) for q in quantiles}
    series_days = with_outcomes(as_columns(forecasts, quantiles), predictions)
    return series_totals(pack_scorable_series(series_days, policies), policies, costs)


def _explode_quantiles(quantiles: Sequence[float], costs: Costs) -> Column:
    return explode_rows(
        *({"quantile": q, **policy_metrics(quantile_name(q), costs)} for q in quantiles)
    )
