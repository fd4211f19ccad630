"""Daily stock ledger: simulated orders, sales and losses for each stocking policy.

A *policy* is a forecast column used as the order-up-to level. Ledgers are computed on *packed*
series: one row per series, with a ``days`` array sorted by date. Packing is the only shuffle of
the input. Row size is bounded by the calendar length, so a large store only adds more rows.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    isnotnull,
    lit,
    map_from_entries,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from shelfcast.functions.costs import DEFAULT_COSTS, Costs
from shelfcast.functions.stock import daily_progress, ledger_entries, opening_stock
from shelfcast.functions.values import all_finite
from shelfcast.operators.relations import explode_rows
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY, require_columns

log = logging.getLogger(__name__)

Policies = Mapping[str, str]

# Maps policy names to forecast columns. The first policy is the baseline for comparisons.
POLICIES: Policies = {"q50": "pred_q50", "q90": "pred_q90"}


def is_scorable(policies: Policies = POLICIES) -> Column:
    """True if sales, price and all forecasts are finite, so every policy scores the same rows."""
    return all_finite(*_numeric_columns(policies))


def filter_scorable_rows(
    predictions: DataFrame, policies: Policies = POLICIES
) -> DataFrame:
    """Return the scorable predictions, deduplicated by series-day."""
    _require_prediction_columns(predictions, policies)
    return predictions.filter(is_scorable(policies)).dropDuplicates(SERIES_DAY_KEY)


def log_dropped_rows(predictions: DataFrame, policies: Policies = POLICIES) -> int:
    """Log and return the number of series-days with rows that a backtest cannot score."""
    _require_prediction_columns(predictions, policies)
    n_dropped = (
        predictions.filter(~is_scorable(policies))
        .select(*SERIES_DAY_KEY)
        .distinct()
        .count()
    )
    if n_dropped:
        log.warning(
            "Left out %d incomplete rows that lack sales, a price or a forecast",
            n_dropped,
        )
    return n_dropped


def pack_days(
    df: DataFrame, columns: Sequence[str], has_copies: bool = False
) -> DataFrame:
    """Pack series-days into one row per series, deduplicating map-side if ``has_copies``."""
    day = struct(*dict.fromkeys(["date", *columns]))
    days = collect_set(day) if has_copies else collect_list(day)
    return df.groupBy(*SERIES_KEY).agg(sort_array(days).alias("days"))


def pack_scorable_series(
    predictions: DataFrame,
    policies: Policies = POLICIES,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Pack the scorable predictions into one row per series, including any ``extra_cols``."""
    _require_prediction_columns(predictions, policies)
    scorable = predictions.filter(is_scorable(policies))
    return pack_days(
        scorable, [*_numeric_columns(policies), *extra_cols], has_copies=True
    )


def stock_ledger(
    series: DataFrame,
    policies: Policies = POLICIES,
    costs: Costs = DEFAULT_COSTS,
    starting_stock: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per series-day and policy, with the daily columns and ledger entries.

    ``day_no`` is the zero-based row index within a series. Stock starts at zero unless the policy
    has an entry in ``starting_stock``. Gaps between dates cause no spoilage.
    """
    days = with_opening_stock(series, policies, costs, starting_stock or {})
    policy_rows = [
        {"policy": name, "forecast": col(column), "opening": col(f"opening_{name}")}
        for name, column in policies.items()
    ]
    return (
        days.select("*", explode_rows(*policy_rows))
        .withColumns(ledger_entries(col("opening"), col("forecast"), costs))
        .drop(*(f"opening_{name}" for name in policies))
    )


def daily_results(
    series: DataFrame, policies: Policies = POLICIES, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Return ``profit_<policy>`` and available stock ``inv_<policy>`` for each series-day."""
    result_cols = {}
    for name, column in policies.items():
        entries = ledger_entries(col(f"opening_{name}"), col(column), costs)
        result_cols |= {
            f"profit_{name}": entries["profit"],
            f"inv_{name}": entries["available"],
        }
    days = with_opening_stock(series, policies, costs, {})
    return days.withColumns(result_cols).drop(
        "day_no", *(f"opening_{name}" for name in policies)
    )


def build_backtest_table(
    predictions: DataFrame, policies: Policies = POLICIES, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Add unit costs and each policy's profit and stock to the scorable predictions."""
    extra_cols = [name for name in predictions.columns if name not in SERIES_KEY]
    price = col("sell_price")
    return daily_results(
        pack_scorable_series(predictions, policies, extra_cols), policies, costs
    ).select(
        *predictions.columns,
        costs.unit_cost(price).alias("cost"),
        costs.holding_cost(price).alias("daily_holding_unit_cost"),
        *(f"{metric}_{name}" for name in policies for metric in ("profit", "inv")),
    )


def daily_detail(series: DataFrame, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Return demand, forecasts, ``q90`` stock and cumulative profits for each series-day."""
    days = col("days")
    rate = costs.daily_spoilage_rate
    arrays = {
        name: daily_progress(days, days[column], rate)
        for name, column in POLICIES.items()
    }
    stock = ledger_entries(col("q90.opening"), col("pred_q90"), costs)["available"]
    profits = [
        costs.profit(col(p)["sold_value"], col(p)["unsold_value"]).alias(
            f"cum_profit_{p}"
        )
        for p in POLICIES
    ]
    passthrough_cols = [*SERIES_DAY_KEY, "sales", *POLICIES.values()]
    return _explode_days(series, arrays).select(
        *passthrough_cols, stock.alias("inv_q90"), *profits
    )


def close_period(
    series: DataFrame,
    previous_period: DataFrame | None,
    policies: Policies = POLICIES,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Aggregate one period per series and policy, starting from the previous ``closing_stock``.

    A series with stock but no days in this period carries its stock forward, with ``booked`` set
    to false. The result can therefore be passed as ``previous_period`` for the next period.
    """
    key = [*SERIES_KEY, "policy"]
    starting_stock = {}
    if previous_period is not None:
        stock_by_policy = map_from_entries(
            collect_list(struct("policy", "closing_stock"))
        )
        series = series.join(
            previous_period.groupBy(*SERIES_KEY).agg(stock_by_policy.alias("shelves")),
            SERIES_KEY,
            "left",
        )
        starting_stock = {p: coalesce(col("shelves")[p], lit(0.0)) for p in policies}
    period_totals = (
        stock_ledger(series, policies, costs, starting_stock)
        .groupBy(*key)
        .agg(
            min_by("opening", "date").alias("opening_stock"),
            F.sum("order_qty").alias("ordered_units"),
            F.sum("sold").alias("sold_units"),
            F.sum("spoiled").alias("spoiled_units"),
            max_by("closing", "date").alias("closing_stock"),
            F.sum("profit").alias("profit"),
        )
    )
    if previous_period is not None:
        period_totals = (
            period_totals.join(
                previous_period.select(*key, col("closing_stock").alias("kept")),
                key,
                "full",
            )
            .withColumn("closing_stock", coalesce("closing_stock", "kept"))
            .drop("kept")
        )
    return period_totals.withColumn("booked", isnotnull("opening_stock"))


def with_opening_stock(
    series: DataFrame,
    policies: Policies,
    costs: Costs,
    starting_stock: Mapping[str, Column],
) -> DataFrame:
    """Explode packed series into daily rows with each policy's stock before ordering."""
    days = col("days")
    rate = costs.daily_spoilage_rate
    arrays = {
        f"opening_{name}": opening_stock(
            days, days[column], rate, starting_stock.get(name, 0.0)
        )
        for name, column in policies.items()
    }
    return _explode_days(series, arrays)


def _explode_days(series: DataFrame, arrays: Mapping[str, Column]) -> DataFrame:
    """Explode to one row per series-day, with the matching element from each of ``arrays``."""
    series_cols = [name for name in series.columns if name != "days"]
    return (
        series.withColumns(arrays)
        .select(
            *series_cols,
            posexplode(arrays_zip("days", *arrays)).alias("day_no", "today"),
        )
        .select(
            *series_cols,
            "day_no",
            "today.days.*",
            *(col("today")[c].alias(c) for c in arrays),
        )
    )


def _numeric_columns(policies: Policies) -> list[str]:
    return ["sales", "sell_price", *policies.values()]


def _require_prediction_columns(predictions: DataFrame, policies: Policies) -> None:
    require_columns(
        predictions, [*SERIES_DAY_KEY, *_numeric_columns(policies)], "the predictions"
    )
