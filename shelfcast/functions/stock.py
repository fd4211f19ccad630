"""Inventory simulation under an order-up-to policy.

Each morning, stock is replenished up to the ceiling of the forecast with zero lead time. Unmet
demand is lost. A fraction of unsold stock spoils overnight and the rest carries over to the next
day, so stock levels are fractional.

Each day's stock depends on the previous day's through ``max`` and ``min``, which window aggregates
cannot express. Spark's ``aggregate`` can, but it is interpreted and increases backtest runtime by
more than 50%. The recurrence is therefore an Arrow UDF over date-ordered arrays, one per series,
vectorized across thousands of series.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, greatest, least, lit

from shelfcast.functions.costs import Amount, Costs
from shelfcast.functions.values import ceil_as_double
from shelfcast.schemas import to_ddl
from shelfcast.session import ship_library

# Simulation totals. Values are at retail price, so any margin or holding rate can be applied later.
TOTALS_FIELDS = {
    "item_days": "bigint",
    "stockout_days": "bigint",
    "sold_value": "double",
    "unsold_value": "double",
    "closing_stock": "double",
}

# Daily simulation state: opening stock and cumulative values up to and including that day.
PROGRESS_FIELDS = dict.fromkeys(["opening", "sold_value", "unsold_value"], "double")

# Trials simulated per batch, sized so that the working arrays fit in one core's CPU cache.
_TRIAL_BATCH_SIZE = 8192


def ledger_entries(
    opening: Column, forecast: Column, costs: Costs
) -> dict[str, Column]:
    """Return daily stock movement and financial columns. Requires ``sales`` and ``sell_price``."""
    demand = col("sales").cast("double")
    price = col("sell_price")
    available = greatest(opening, ceil_as_double(forecast))
    sold = least(available, demand)
    unsold = available - sold
    spoiled = unsold * costs.daily_spoilage_rate
    return {
        "opening": opening,
        "order_qty": available - opening,
        "available": available,
        "sold": sold,
        "stockout": demand > available,
        "spoiled": spoiled,
        "closing": unsold - spoiled,
        "revenue": sold * price,
        "goods_cost": sold * costs.unit_cost(price),
        "holding_cost": unsold * costs.holding_cost(price),
        "spoilage_cost": unsold * costs.spoilage_cost(price),
        "profit": costs.profit(sold * price, unsold * price),
    }


def opening_stock(
    days: Column, forecasts: Column, spoilage_rate: Amount, start: Amount
) -> Column:
    """Return the stock level before each day's order, as an array aligned with ``days``."""
    rate = lit(spoilage_rate).cast("double")
    start = lit(start).cast("double")
    return _make_arrow_udf(_opening_stock, "array<double>")(
        days["sales"], forecasts, rate, start
    )


def daily_progress(days: Column, forecasts: Column, spoilage_rate: Amount) -> Column:
    """Simulate from zero stock and return ``PROGRESS_FIELDS`` structs aligned with ``days``."""
    udf = _make_arrow_udf(_daily_progress, f"array<struct<{to_ddl(PROGRESS_FIELDS)}>>")
    return udf(
        days["sales"], days["sell_price"], forecasts, lit(spoilage_rate).cast("double")
    )


def totals_by_spoilage(
    days: Column, forecasts: Column, spoilage_rates: Column
) -> Column:
    """Simulate from zero stock and return one ``TOTALS_FIELDS`` struct per spoilage rate."""
    udf = _make_arrow_udf(
        _totals_by_spoilage, f"array<struct<{to_ddl(TOTALS_FIELDS)}>>"
    )
    return udf(days["sales"], days["sell_price"], forecasts, spoilage_rates)


def totals_by_safety_factor(
    days: Column, base: Column, upper: Column, factors: Column, spoilage_rate: float
) -> Column:
    """Simulate from zero stock and return one ``TOTALS_FIELDS`` struct per safety factor.

    The order-up-to level is ``base + factor * max(0, upper - base)``, rounded up.
    """
    udf = _make_arrow_udf(
        _totals_by_safety_factor, f"array<struct<{to_ddl(TOTALS_FIELDS)}>>"
    )
    rate = lit(float(spoilage_rate))
    return udf(days["sales"], days["sell_price"], base, upper, factors, rate)


def _make_arrow_udf(func, return_type: str):
    ship_library(SparkSession.active())
    return arrow_udf(func, return_type)


def _opening_stock(
    demand: pa.Array, forecasts: pa.Array, rate: pa.Array, start: pa.Array
) -> pa.Array:
    offsets = _list_offsets(demand)
    sales = _flatten_values(demand)
    forecast = _flatten_values(forecasts)
    stock = start.to_numpy().copy()
    rates = rate.to_numpy()
    opening = np.empty(len(sales))
    for active, day_idx in _iter_day_indices(offsets[:-1], offsets[1:]):
        opening[day_idx] = stock[active]
        _, _, stock[active] = _simulate_day(
            stock[active], forecast[day_idx], sales[day_idx], rates[active]
        )
    return pa.ListArray.from_arrays(offsets, opening)


def _daily_progress(
    demand: pa.Array, prices: pa.Array, forecasts: pa.Array, rate: pa.Array
) -> pa.Array:
    offsets = _list_offsets(demand)
    rates = rate.to_numpy()
    sales = _flatten_values(demand)
    price = _flatten_values(prices)
    forecast = _flatten_values(forecasts)
    stock = np.zeros(len(rates))
    running_totals = np.zeros((2, len(rates)))
    progress = np.empty((len(PROGRESS_FIELDS), len(sales)))
    for active, day_idx in _iter_day_indices(offsets[:-1], offsets[1:]):
        opening = stock[active]
        sold, unsold, stock[active] = _simulate_day(
            opening, forecast[day_idx], sales[day_idx], rates[active]
        )
        running_totals[:, active] += [sold * price[day_idx], unsold * price[day_idx]]
        progress[:, day_idx] = [opening, *running_totals[:, active]]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(progress, list(PROGRESS_FIELDS))
    )


def _totals_by_spoilage(
    demand: pa.Array, prices: pa.Array, forecasts: pa.Array, rates: pa.Array
) -> pa.Array:
    forecast = _flatten_values(forecasts)
    return _simulate_trials(
        demand,
        prices,
        _list_offsets(rates),
        _flatten_values(rates),
        lambda _, day_idx: forecast[day_idx],
    )


def _totals_by_safety_factor(
    demand: pa.Array,
    prices: pa.Array,
    base: pa.Array,
    upper: pa.Array,
    factors: pa.Array,
    rate: pa.Array,
) -> pa.Array:
    base_forecast = _flatten_values(base)
    factor = _flatten_values(factors)
    trial_offsets = _list_offsets(factors)
    spread = np.maximum(_flatten_values(upper) - base_forecast, 0)
    rates = np.repeat(rate.to_numpy(), np.diff(trial_offsets))
    return _simulate_trials(
        demand,
        prices,
        trial_offsets,
        rates,
        lambda active, day_idx: base_forecast[day_idx]
        + factor[active] * spread[day_idx],
    )


def _simulate_trials(
    demand, prices, trial_offsets: np.ndarray, rates: np.ndarray, forecast_fn
) -> pa.Array:
    """Compute ``TOTALS_FIELDS`` per trial. Trials of series ``i`` start at ``trial_offsets[i]``."""
    offsets = _list_offsets(demand)
    sales = _flatten_values(demand)
    price = _flatten_values(prices)
    starts, ends = (
        np.repeat(bounds, np.diff(trial_offsets))
        for bounds in (offsets[:-1], offsets[1:])
    )
    stock, sold_value, unsold_value = np.zeros((3, len(rates)))
    stockouts = np.zeros(len(rates), np.int64)
    for active, day_idx in _iter_day_indices(starts, ends):
        day_demand = sales[day_idx]
        unit_price = price[day_idx]
        sold, unsold, stock[active] = _simulate_day(
            stock[active], forecast_fn(active, day_idx), day_demand, rates[active]
        )
        stockouts[active] += sold < day_demand
        sold_value[active] += sold * unit_price
        unsold_value[active] += unsold * unit_price
    totals = [ends - starts, stockouts, sold_value, unsold_value, stock]
    return pa.ListArray.from_arrays(
        trial_offsets, pa.StructArray.from_arrays(totals, list(TOTALS_FIELDS))
    )


def _simulate_day(opening, forecast, demand, spoilage_rate):
    """Return a day's units sold, units unsold and closing stock."""
    available = np.maximum(opening, np.ceil(forecast))
    sold = np.minimum(available, demand)
    unsold = available - sold
    return sold, unsold, unsold - unsold * spoilage_rate


def _iter_day_indices(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each batch and day, yield active trial indices and their offsets in the flat arrays."""
    lengths = ends - starts
    for batch_start in range(0, len(starts), _TRIAL_BATCH_SIZE):
        active = np.arange(
            batch_start, min(batch_start + _TRIAL_BATCH_SIZE, len(starts))
        )
        for day in range(lengths[active].max()):
            active = active[lengths[active] > day]
            yield active, starts[active] + day


def _list_offsets(list_array: pa.Array) -> np.ndarray:
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def _flatten_values(list_array: pa.Array) -> np.ndarray:
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64, copy=False)
    )
