"""Jobs that compare the two stocking policies under alternative cost scenarios."""

import dataclasses

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from shelfcast.functions.costs import DEFAULT_COSTS, Costs
from shelfcast.operators import ledger, what_if
from shelfcast.operators.panel import filter_by_values
from shelfcast.plans.backtests import load_issued_series
from shelfcast.session import run_concurrently
from shelfcast.sources.folders import create_temp_folder
from shelfcast.sources.parquet import staged
from shelfcast.sources.tables import Folders, RetailTables
from shelfcast.streaming.sinks import AppendOnlyTable

__all__ = [
    "what_if_item_scorecard",
    "what_if_daily_detail",
    "what_if_session",
    "scenario_backtest",
    "cost_grid_sweep",
    "break_even_margin",
]


def what_if_item_scorecard(
    spark: SparkSession,
    data_dir: Folders,
    costs: Costs | None = None,
    item: str | None = None,
) -> DataFrame:
    """Build a scorecard for each series, optionally filtered to one item.

    Uses ``costs`` if provided; otherwise evaluates every saved scenario.
    """
    series = load_issued_series(spark, data_dir, item)
    if costs is None:
        return what_if.item_scorecard(series, RetailTables(spark, data_dir).scenarios)
    return what_if.item_scorecard(series, what_if.single_scenario(spark, costs))


def what_if_daily_detail(
    spark: SparkSession,
    data_dir: Folders,
    costs: Costs = DEFAULT_COSTS,
    item: str | None = None,
) -> DataFrame:
    """Return daily demand, forecasts, stock and profit per series, optionally for one item."""
    return ledger.daily_detail(load_issued_series(spark, data_dir, item), costs)


def what_if_session(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute chain-wide results per item for each saved scenario, loading the forecasts once.

    Each scenario is a separate ``WhatIfDesk`` request, as in a planner's interactive session.
    """
    scenarios = RetailTables(spark, data_dir).scenarios.toLocalIterator()
    with WhatIfDesk(spark, data_dir) as analyzer:
        schema = {"scenario_id": "string", **dict(analyzer.item_report().dtypes)}
        results_table = AppendOnlyTable(
            spark, f"{create_temp_folder(spark)}/answers", schema
        )

        def evaluate_scenario(indexed_scenario: tuple[int, Row]) -> None:
            batch_id, scenario = indexed_scenario
            report = analyzer.item_report(
                Costs(*(scenario[f.name] for f in dataclasses.fields(Costs)))
            )
            results_table.append(
                report.withColumn("scenario_id", lit(scenario.scenario_id)), batch_id
            )

        run_concurrently(spark, evaluate_scenario, enumerate(scenarios))
    return results_table.read()


def scenario_backtest(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Run the chain-wide backtest for every saved cost scenario."""
    scenarios = RetailTables(spark, data_dir).scenarios
    return what_if.scenario_report(load_issued_series(spark, data_dir), scenarios)


def cost_grid_sweep(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute chain-wide profit over a grid of margins, holding rates and spoilage rates."""
    return what_if.cost_grid_sweep(load_issued_series(spark, data_dir))


def break_even_margin(
    spark: SparkSession, data_dir: Folders, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Find the margin above which the q90 policy is more profitable than q50, per series."""
    return what_if.break_even_margin(load_issued_series(spark, data_dir), costs)


class WhatIfDesk:
    """Runs repeated what-if queries against forecasts that are loaded once and cached.

    Intended for use in a notebook or dashboard::

        with WhatIfDesk(spark, "/data/run") as analyzer:
            analyzer.scorecard(Costs(margin=0.4), item="FOODS_A_0001").show()
    """

    def __init__(self, spark: SparkSession, data_dir: Folders):
        self.spark = spark
        # Stage a snapshot to truncate lineage, so source changes and executor loss
        # don't affect the results.
        self.series = staged(load_issued_series(spark, data_dir)).persist()

    def __enter__(self) -> "WhatIfDesk":
        return self

    def __exit__(self, *_) -> None:
        self.series.unpersist()

    def items(self) -> DataFrame:
        """Return the distinct item IDs in the loaded forecasts."""
        return self.series.select("item_id").distinct()

    def item_report(
        self, costs: Costs = DEFAULT_COSTS, item: str | None = None
    ) -> DataFrame:
        """Return profit for both policies, uplift, service level and day count per item."""
        return what_if.item_report(filter_by_values(self.series, item_id=item), costs)

    def scorecard(
        self, costs: Costs = DEFAULT_COSTS, item: str | None = None
    ) -> DataFrame:
        """Return profit for both policies, uplift, service level and day count per series."""
        scenario = what_if.single_scenario(self.spark, costs)
        return what_if.item_scorecard(
            filter_by_values(self.series, item_id=item), scenario
        )

    def daily_detail(
        self, costs: Costs = DEFAULT_COSTS, item: str | None = None
    ) -> DataFrame:
        """Return the daily metrics underlying the scorecard, one row per series and date."""
        return ledger.daily_detail(filter_by_values(self.series, item_id=item), costs)
