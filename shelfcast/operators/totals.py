"""Backtest totals per series, for reports that don't need daily granularity.

A *totals* table has one struct column per policy, with the fields in ``TOTALS_FIELDS``. Margin and
holding rate don't affect what is stocked or sold, so totals are valued at selling price and
aggregated before costs are applied. Only a different spoilage rate requires a new simulation.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    inline,
    lit,
    struct,
    zeroifnull,
)

from shelfcast.functions.costs import DEFAULT_COSTS, Costs
from shelfcast.functions.metrics import service_level, uplift_pct
from shelfcast.functions.stock import TOTALS_FIELDS, totals_by_spoilage
from shelfcast.operators.ledger import POLICIES, Policies
from shelfcast.operators.relations import explode_rows


def totals_at_rates(
    series: DataFrame, spoilage_rates: Column, policies: Policies = POLICIES
) -> DataFrame:
    """Simulate packed series at an array of spoilage rates, with one row per series and rate."""
    days = col("days")
    totals_by_policy = {
        name: totals_by_spoilage(days, days[forecast_col], spoilage_rates)
        for name, forecast_col in policies.items()
    }
    passthrough_cols = [name for name in series.columns if name != "days"]
    return series.withColumns(
        {"daily_spoilage_rate": spoilage_rates, **totals_by_policy}
    ).select(
        *passthrough_cols, inline(arrays_zip("daily_spoilage_rate", *totals_by_policy))
    )


def series_totals(
    series: DataFrame, policies: Policies = POLICIES, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Simulate packed series under one set of costs, returning one row per series."""
    spoilage_rates = array(lit(float(costs.daily_spoilage_rate)))
    return totals_at_rates(series, spoilage_rates, policies).drop("daily_spoilage_rate")


def sum_policy_totals(policy: str) -> Column:
    """Return an aggregate that sums each field of the ``policy`` struct, keeping its name."""
    return struct(
        *(F.sum(col(policy)[field]).alias(field) for field in TOTALS_FIELDS)
    ).alias(policy)


def aggregate_totals(
    totals: DataFrame, group_cols: Sequence[str], policies: Iterable[str] = POLICIES
) -> DataFrame:
    """Sum totals per group. If ``group_cols`` is empty, the result always has exactly one row."""
    return totals.groupBy(*group_cols).agg(*map(sum_policy_totals, policies))


def policy_metrics(policy: str, costs: Costs = DEFAULT_COSTS) -> dict[str, Column]:
    """Compute financial and service metrics from the ``policy`` totals, treating nulls as zero."""
    totals = {field: zeroifnull(col(policy)[field]) for field in TOTALS_FIELDS}
    return {
        "item_days": totals["item_days"],
        "profit": costs.profit(totals["sold_value"], totals["unsold_value"]),
        "spoilage_cost": costs.spoilage_cost(totals["unsold_value"]),
        "stockout_days": totals["stockout_days"],
        "service_level": service_level(totals["stockout_days"], totals["item_days"]),
        "closing_stock": totals["closing_stock"],
    }


def unpivot_policies(
    totals: DataFrame, policies: Iterable[str] = POLICIES, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Unpivot to one row of ``policy_metrics`` per policy, with uplift over the first policy."""
    metrics_by_policy = {name: policy_metrics(name, costs) for name in policies}
    baseline_profit = next(iter(metrics_by_policy.values()))["profit"]
    rows = [
        {
            "policy": name,
            **metrics,
            "uplift_pct": uplift_pct(metrics["profit"], baseline_profit),
        }
        for name, metrics in metrics_by_policy.items()
    ]
    return totals.select("*", explode_rows(*rows)).drop(*metrics_by_policy)


def compare_policy_totals(totals: DataFrame, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Return both policies' profits side by side, plus the ``q90`` uplift and service level."""
    q50_metrics = policy_metrics("q50", costs)
    q90_metrics = policy_metrics("q90", costs)
    comparison = {
        "days": q90_metrics["item_days"],
        "profit_q50": q50_metrics["profit"],
        "profit_q90": q90_metrics["profit"],
        "uplift_pct": uplift_pct(q90_metrics["profit"], q50_metrics["profit"]),
        "service_level_q90": q90_metrics["service_level"],
    }
    return totals.withColumns(comparison).drop(*POLICIES)
