"""Newsvendor model: stock to the demand quantile given by the critical ratio."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    element_at,
    get,
    greatest,
    inline,
    lit,
    max_by,
    size,
    transform,
    try_divide,
    zeroifnull,
)

from shelfcast.functions.costs import DEFAULT_COSTS, Costs
from shelfcast.functions.stock import totals_by_spoilage
from shelfcast.functions.values import all_finite, to_stock_units
from shelfcast.operators.ledger import pack_days, pack_scorable_series
from shelfcast.operators.quantiles import forecast_curves, with_outcomes
from shelfcast.operators.relations import with_settings
from shelfcast.operators.totals import policy_metrics, series_totals, sum_policy_totals
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY, SERIES_WEEK_KEY


def critical_ratios(prices: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compute underage, overage and critical ratio per scenario at each series' latest price."""
    latest_prices = (
        prices.filter(all_finite("sell_price"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("wm_yr_wk").alias("wm_yr_wk"),
            max_by("sell_price", "wm_yr_wk").alias("sell_price"),
        )
    )
    costs = Costs.from_columns()
    price = col("sell_price")
    underage = price - costs.unit_cost(price)
    overage = costs.holding_cost(price) + costs.spoilage_cost(price)
    return _cross_join_scenarios(latest_prices, scenarios).select(
        "scenario_id",
        *SERIES_WEEK_KEY,
        "sell_price",
        costs.unit_cost(price).alias("cost"),
        costs.holding_cost(price).alias("daily_holding_unit_cost"),
        underage.alias("underage_cost"),
        overage.alias("overage_cost"),
        try_divide(underage, underage + overage).alias("critical_ratio"),
    )


def prescribe_orders(forecasts: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Return the units to stock and the selected quantile per scenario and series-day.

    Selects the smallest available quantile at or above the critical ratio. If there is none, the
    largest is used and the row is flagged as ``capped``.
    """
    return (
        _cross_join_scenarios(
            forecast_curves(forecasts), _with_critical_ratio(scenarios)
        )
        .withColumn("chosen", _select_quantile(col("curve")))
        .select(
            "scenario_id",
            *SERIES_DAY_KEY,
            "critical_ratio",
            "chosen.*",
            to_stock_units("chosen.forecast").alias("order_qty"),
            _is_capped(col("chosen")).alias("capped"),
        )
    )


def prescribed_backtest(
    predictions: DataFrame, forecasts: DataFrame, scenarios: DataFrame
) -> DataFrame:
    """Backtest the prescribed daily stock levels, aggregating by scenario and store."""
    series_days = with_outcomes(forecast_curves(forecasts), predictions)
    series = pack_days(series_days, ["sales", "sell_price", "curve"])
    totals = totals_by_spoilage(
        col("days"), col("chosen.forecast"), array("daily_spoilage_rate")
    )
    metrics = policy_metrics("totals", Costs.from_columns())
    return (
        _cross_join_scenarios(series, _with_critical_ratio(scenarios))
        .withColumn("chosen", transform("days.curve", _select_quantile))
        .withColumns(
            {"totals": totals[0], "capped": size(F.filter("chosen", _is_capped))}
        )
        .groupBy(*scenarios.columns, "store_id")
        .agg(sum_policy_totals("totals"), F.sum("capped").alias("capped_days"))
        .withColumns(metrics)
        .select(
            "scenario_id",
            "store_id",
            "item_days",
            "capped_days",
            "profit",
            "service_level",
        )
    )


def purchase_orders(
    future_df: DataFrame,
    history_df: DataFrame,
    forecast_col: str,
    costs: Costs = DEFAULT_COSTS,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute whole-unit orders that bring stock up to ``forecast_col`` for each future row.

    ``on_hand`` is the closing stock from simulating the same policy over ``history_df``. Columns
    in ``extra_cols`` are passed through to the output.
    """
    policy = {"shelf": forecast_col}
    history_totals = series_totals(
        pack_scorable_series(history_df, policy), policy, costs
    )
    on_hand = zeroifnull("shelf.closing_stock")
    order_qty = to_stock_units(to_stock_units(forecast_col) - on_hand)
    return future_df.join(history_totals, SERIES_KEY, "left").select(
        *SERIES_DAY_KEY,
        col(forecast_col).alias("forecast"),
        to_stock_units(forecast_col).alias("stock_level"),
        on_hand.alias("on_hand"),
        order_qty.alias("order_qty"),
        (order_qty * costs.unit_cost(col("sell_price"))).alias("order_cost"),
        *extra_cols,
    )


def safety_stock_value(
    predictions: DataFrame, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Compute safety stock (``q90`` units in excess of ``q50``) and its cost per store and day."""
    base_units = to_stock_units("pred_q50")
    safety_units = greatest(to_stock_units("pred_q90") - base_units, lit(0))
    return (
        predictions.filter(all_finite("sell_price", "pred_q50", "pred_q90"))
        .dropDuplicates(SERIES_DAY_KEY)
        .groupBy("store_id", "date")
        .agg(
            count("*").alias("n_items"),
            F.sum(base_units).alias("base_units"),
            F.sum(safety_units).alias("safety_units"),
            F.sum(safety_units * costs.unit_cost(col("sell_price"))).alias(
                "safety_value"
            ),
        )
    )


def _cross_join_scenarios(df: DataFrame, scenarios: DataFrame) -> DataFrame:
    return with_settings(df, scenarios, "scenarios").select(
        *df.columns, inline("scenarios")
    )


def _with_critical_ratio(scenarios: DataFrame) -> DataFrame:
    """Add ``critical_ratio``, dropping scenarios whose underage and overage costs sum to zero."""
    costs = Costs.from_columns()
    valid_scenarios = scenarios.filter(costs.margin + costs.overage_rate != 0)
    return valid_scenarios.withColumn("critical_ratio", costs.critical_ratio)


def _select_quantile(curve: Column) -> Column:
    candidates = F.filter(curve, lambda point: ~_is_capped(point))
    return coalesce(get(candidates, 0), element_at(curve, -1))


def _is_capped(point: Column) -> Column:
    return point["quantile"] < col("critical_ratio")
