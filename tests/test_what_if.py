import pytest
from pyspark.sql.functions import col, max_by

from shelfcast import schemas
from shelfcast.functions.costs import Costs
from shelfcast.operators.relations import SETTINGS_PER_BATCH
from shelfcast.plans import audits, stocking, stocking_sql, what_if, what_if_sql
from shelfcast.schemas import InputError
from tests.support import tables as build
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import assert_same_rows, run_sql

HIGH_COSTS = Costs(0.05, 0.5, 0.05)


def test_scorecard_with_explicit_costs_and_item_matches_saved_scenario(spark, awkward):
    expected_df = what_if.what_if_item_scorecard(spark, awkward)
    expected_df = expected_df.filter("scenario_id = 'été, chaud' AND item_id = 'apple'")
    actual_df = what_if.what_if_item_scorecard(spark, awkward, HIGH_COSTS, "apple")
    assert actual_df.count() == 4
    assert_same_rows(actual_df.drop("scenario_id"), expected_df.drop("scenario_id"))


def test_what_if_session_serves_queries_from_cached_forecasts(spark, awkward):
    with what_if.WhatIfDesk(spark, awkward) as session:
        assert_same_rows(
            session.items(), audits.scorable_items(spark, awkward).select("item_id")
        )
        daily_by_store = session.daily_detail(HIGH_COSTS, "apple").groupBy("store_id")
        totals_df = daily_by_store.agg(
            max_by("cum_profit_q90", "date").alias("profit_q90")
        )
        assert_same_rows(
            totals_df,
            session.scorecard(HIGH_COSTS, "apple").select("store_id", "profit_q90"),
        )
        assert session.series.is_cached
    assert not session.series.is_cached


def test_what_if_session_does_not_reread_source(spark, awkward, tmp_path):
    folder = build.write_tables(
        tmp_path, issued_forecasts=make_edge_case_tables()["issued_forecasts"]
    )
    expected_df = what_if.what_if_session(spark, awkward).filter(
        "scenario_id = 'été, chaud'"
    )
    with what_if.WhatIfDesk(spark, folder) as session:
        (tmp_path / "issued_forecasts.parquet").unlink()
        assert_same_rows(
            session.item_report(HIGH_COSTS), expected_df.drop("scenario_id")
        )


def test_q50_and_q90_profits_match_at_break_even_margin(spark, small):
    series = (
        what_if.break_even_margin(spark, small)
        .dropna()
        .orderBy("store_id", "item_id")
        .first()
    )
    costs = Costs(margin=series.break_even_margin)
    scorecard_df = what_if.what_if_item_scorecard(spark, small, costs, series.item_id)
    store_row = scorecard_df.filter(col("store_id") == series.store_id).first()
    assert store_row.profit_q90 == pytest.approx(store_row.profit_q50)


def test_missing_or_corrupt_predictions_raise_descriptive_error(spark, tmp_path):
    with pytest.raises(
        InputError, match=f"Can't load issued_forecasts: no .* in {tmp_path}"
    ):
        what_if.what_if_item_scorecard(spark, tmp_path)
    # Simulate a corrupt Parquet file.
    (tmp_path / "issued_forecasts.parquet").write_text("not a table")
    with pytest.raises(InputError, match="isn't a readable table"):
        what_if.what_if_item_scorecard(spark, tmp_path)


@pytest.mark.parametrize("count", [0, 2 * SETTINGS_PER_BATCH + 5])
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (what_if.what_if_item_scorecard, what_if_sql.WHAT_IF_ITEM_SCORECARD),
        (what_if.scenario_backtest, what_if_sql.SCENARIO_BACKTEST),
        (stocking.order_prescription, stocking_sql.ORDER_PRESCRIPTION),
    ],
    ids=["scorecard", "totals", "orders"],
)
def test_job_matches_sql_for_any_scenario_count(spark, tmp_path, job, statement, count):
    scenarios = [(f"trial {n}", 0.1, 0.2, n / 5000) for n in range(count)]
    tables = make_edge_case_tables() | {
        "cost_scenarios": build.table(schemas.SCENARIOS, scenarios)
    }
    folder = build.write_tables(tmp_path, **tables)
    assert_same_rows(job(spark, folder), run_sql(folder, statement))
