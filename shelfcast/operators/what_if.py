"""Backtests under alternative cost scenarios.

A *scenario* is a row with the three columns of ``Costs``. Each series is simulated only once per
distinct spoilage rate, regardless of the number of scenarios.
"""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    inline,
    lit,
    sequence,
    when,
)

from shelfcast.functions.costs import DEFAULT_COSTS, Costs
from shelfcast.functions.values import snap_to_zero
from shelfcast.operators.ledger import POLICIES
from shelfcast.operators.relations import with_settings
from shelfcast.operators.totals import (
    aggregate_totals,
    unpivot_policies,
    series_totals,
    compare_policy_totals,
    totals_at_rates,
)
from shelfcast.schemas import SERIES_KEY

SPOILAGE_RATE_COLUMN = "daily_spoilage_rate"
COMPARISON_COLUMNS = ["profit_q50", "profit_q90", "uplift_pct", "service_level_q90"]

# Cost parameter ranges available to planners, as (start, inclusive stop, step).
COST_GRID = {
    "margin_pct": (5, 60, 1),
    "holding_pct": (10, 50, 5),
    "spoilage_permille": (0, 50, 1),
}


def single_scenario(
    spark: SparkSession, costs: Costs, scenario_id: str = "custom"
) -> DataFrame:
    """Build a single-row scenario table from ``costs``."""
    cost_cols = [
        lit(float(value)).alias(name)
        for name, value in dataclasses.asdict(costs).items()
    ]
    return spark.range(1).select(lit(scenario_id).alias("scenario_id"), *cost_cols)


def build_cost_grid(spark: SparkSession) -> DataFrame:
    """Build one scenario for each parameter combination in ``COST_GRID``."""
    grid = spark.range(1, numPartitions=1)
    for name, range_args in COST_GRID.items():
        grid = grid.withColumn(name, explode(sequence(*map(lit, range_args))))
    return grid.select(
        *COST_GRID,
        (col("margin_pct") / 100).alias("margin"),
        (col("holding_pct") / 100).alias("annual_holding_rate"),
        (col("spoilage_permille") / 1000).alias(SPOILAGE_RATE_COLUMN),
    )


def item_scorecard(series: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Compare the two policies for every series under every scenario."""
    series_with_scenarios = with_settings(series, scenarios, "scenarios")
    matching_scenarios = F.filter(
        "scenarios",
        lambda scenario: scenario[SPOILAGE_RATE_COLUMN] == col(SPOILAGE_RATE_COLUMN),
    )
    return (
        totals_at_rates(
            series_with_scenarios,
            array_distinct(col("scenarios")[SPOILAGE_RATE_COLUMN]),
        )
        .select(*SERIES_KEY, *POLICIES, inline(matching_scenarios))
        .transform(compare_policy_totals, Costs.from_columns())
        .select("scenario_id", *SERIES_KEY, "days", *COMPARISON_COLUMNS)
    )


def item_report(series: DataFrame, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Compare the two policies for every item, aggregated across stores."""
    totals = aggregate_totals(series_totals(series, costs=costs), ["item_id"])
    return compare_policy_totals(totals, costs).selectExpr(
        "item_id", "days AS item_days", *COMPARISON_COLUMNS
    )


def scenario_report(series: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Report chain-wide metrics per scenario and policy."""
    report = unpivot_policies(
        _chain_totals(series, scenarios), costs=Costs.from_columns()
    )
    metric_cols = [
        "item_days",
        "profit",
        "spoilage_cost",
        "service_level",
        "uplift_pct",
    ]
    return report.select("scenario_id", "policy", *metric_cols)


def cost_grid_sweep(series: DataFrame) -> DataFrame:
    """Compare the two policies for the whole chain at every point of the cost grid."""
    totals = _chain_totals(series, build_cost_grid(series.sparkSession))
    return compare_policy_totals(totals, Costs.from_columns()).select(
        *COST_GRID, *COMPARISON_COLUMNS
    )


def break_even_margin(series: DataFrame, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Compute the margin per series at which extra ``q90`` sales offset the extra carrying cost.

    Profit is linear in the margin, so the solution is closed-form. The margin is null unless
    ``q90`` has both higher revenue and higher carrying cost than ``q50``.
    """
    extra_revenue = snap_to_zero(col("q90.sold_value") - col("q50.sold_value"))
    extra_unsold_value = col("q90.unsold_value") - col("q50.unsold_value")
    extra_carrying_cost = snap_to_zero(extra_unsold_value * costs.nightly_rate)
    return series_totals(series, costs=costs).select(
        *SERIES_KEY,
        extra_revenue.alias("extra_revenue"),
        extra_carrying_cost.alias("extra_carry"),
        when(
            (extra_revenue > 0) & (extra_carrying_cost > 0),
            extra_carrying_cost / (extra_revenue + extra_carrying_cost),
        ).alias("break_even_margin"),
    )


def _chain_totals(series: DataFrame, scenarios: DataFrame) -> DataFrame:
    series_with_rates = with_settings(
        series, scenarios.select(SPOILAGE_RATE_COLUMN).distinct(), "rates"
    )
    totals_by_rate = aggregate_totals(
        totals_at_rates(series_with_rates, col("rates")[SPOILAGE_RATE_COLUMN]),
        [SPOILAGE_RATE_COLUMN],
    )
    return scenarios.join(totals_by_rate, SPOILAGE_RATE_COLUMN, "left")
