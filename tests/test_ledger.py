import logging
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from shelfcast.functions.costs import Costs
from shelfcast.operators import ledger
from shelfcast.operators.totals import unpivot_policies, series_totals
from shelfcast.plans import backtests, what_if
from shelfcast.schemas import InputError
from tests.support import tables as build
from tests.support.compare import assert_same_rows

# Rows of (day, sales, price, pred_q50, pred_q90). They cover rounding up, demand equal to stock,
# stock carried above the target, a negative forecast and a fractional sale.
FIVE_DAYS = [
    (1, 3.0, 4.0, 2.2, 4.1),
    (2, 0.0, 4.0, 1.5, 5.0),
    (3, 1.0, 4.0, 0.4, 1.2),
    (4, 4.0, 4.0, -0.3, 3.0),
    (5, 2.0, 4.0, 2.0, 2.0),
]


def make_predictions(spark, days=FIVE_DAYS, stores=("CA_1",)):
    return spark.createDataFrame(
        build.predictions([(s, "pear", *d) for s in stores for d in days])
    )


def collect_by_date(df, column):
    return [row[column] for row in df.orderBy("store_id", "date").collect()]


def test_daily_stock_and_profit_match_worked_example(spark):
    pdf = (
        ledger.build_backtest_table(make_predictions(spark))
        .toPandas()
        .sort_values("date")
    )
    expected = {
        "inv_q50": [3, 2, 1.98, 0.9702, 2],
        "inv_q90": [5, 5, 4.95, 3.9105, 2],
        "profit_q50": [3, -0.064110, 0.968586, 0.9702, 2],
        "profit_q90": [2.935890, -0.160274, 0.873384, 3.9105, 2],
    }
    for column, values in expected.items():
        assert list(pdf[column]) == pytest.approx(values, abs=1e-6)


def test_stock_is_tracked_independently_per_store(spark):
    df = ledger.build_backtest_table(make_predictions(spark, stores=("CA_1", "CA_2")))
    assert collect_by_date(df, "inv_q50") == pytest.approx([3, 2, 1.98, 0.9702, 2] * 2)


@pytest.mark.parametrize("missing", [None, math.nan, math.inf])
def test_incomplete_day_is_dropped_for_all_policies_without_spoilage(
    spark, missing, caplog
):
    days = [*FIVE_DAYS[:2], *[(3, 1.0, 4.0, 0.4, missing)] * 2, *FIVE_DAYS[3:]]
    predictions = make_predictions(spark, days)
    assert collect_by_date(
        ledger.build_backtest_table(predictions), "inv_q50"
    ) == pytest.approx([3, 2, 1.98, 2])
    with caplog.at_level(logging.WARNING):
        assert ledger.log_dropped_rows(predictions) == 1
    assert "Left out 1 incomplete rows" in caplog.text


def test_forecast_outside_bigint_range_does_not_overflow(spark):
    df = ledger.build_backtest_table(
        make_predictions(spark, [(1, 0.0, 1.0, 1e30, -1e30)])
    )
    assert df.select("inv_q50", "inv_q90").first() == (1e30, 0)


def test_any_forecast_column_can_be_used_as_policy(spark, tmp_path):
    table = build.predictions([("CA_1", "pear", *day) for day in FIVE_DAYS])
    table = table.drop_columns(["id", "pred_q50"]).rename_columns({"pred_q90": "hunch"})
    folder = build.write_tables(tmp_path, issued_forecasts=table)
    ledger_df = backtests.stock_ledger(
        spark, folder, policies={"manager": "hunch", "seer": "sales"}
    )
    assert collect_by_date(
        ledger_df.where("policy = 'manager'"), "available"
    ) == pytest.approx([5, 5, 4.95, 3.9105, 2])
    assert collect_by_date(ledger_df.where("policy = 'seer'"), "closing") == [0] * 5


@pytest.mark.parametrize(
    "job", [backtests.backtest_report, backtests.backtest_table_build]
)
def test_error_lists_all_missing_columns(spark, tmp_path, job):
    table = build.predictions([]).drop_columns(["sell_price", "pred_q90"])
    with pytest.raises(InputError, match="sell_price, pred_q90"):
        job(spark, build.write_tables(tmp_path, issued_forecasts=table))


def test_backtest_overwrites_previous_output(spark, small, awkward, tmp_path):
    backtests.backtest_table_build(spark, small, tmp_path)
    backtests.backtest_table_build(spark, awkward, tmp_path)
    stored_df = spark.read.parquet(str(tmp_path / "backtest.parquet"))
    assert_same_rows(stored_df, backtests.backtest_table_build(spark, awkward))


DAY_STRATEGY = st.tuples(
    st.integers(-3, 20), st.floats(0, 9), st.floats(-3, 20), st.floats(0, 9)
)
HISTORY_STRATEGY = st.lists(DAY_STRATEGY, min_size=1, max_size=25)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(HISTORY_STRATEGY, min_size=3, max_size=12), st.floats(0, 0.05))
def test_ledger_invariants_hold_for_any_series(spark, histories, spoilage):
    costs = Costs(daily_spoilage_rate=spoilage)
    rows = [
        ("CA_1", str(item), n, float(sales), price, q50, q50 + spread)
        for item, days in enumerate(histories)
        for n, (sales, price, q50, spread) in enumerate(days)
    ]
    reversed_with_duplicates = build.predictions(rows[::-1] + rows[::3])
    series = ledger.pack_scorable_series(
        spark.createDataFrame(reversed_with_duplicates)
    )
    ledger_pdf = ledger.stock_ledger(series, costs=costs).toPandas()
    ledger_pdf = ledger_pdf.sort_values(["policy", "item_id", "date"])
    grouped = ledger_pdf.groupby(["policy", "item_id"])

    assert list(ledger_pdf.opening + ledger_pdf.order_qty) == pytest.approx(
        list(ledger_pdf.sold + ledger_pdf.spoiled + ledger_pdf.closing)
    )
    assert list(ledger_pdf.opening) == list(grouped.closing.shift(fill_value=0))
    assert (ledger_pdf.closing >= 0).all() and (ledger_pdf.order_qty >= 0).all()
    stockouts = ledger_pdf.pivot(
        index=["item_id", "date"], columns="policy", values="stockout"
    )
    assert not (stockouts.q90 & ~stockouts.q50).any()

    totals = unpivot_policies(
        series_totals(series, costs=costs), costs=costs
    ).toPandas()
    totals = totals.sort_values(["policy", "item_id"])
    assert list(totals.profit) == pytest.approx(list(grouped.profit.sum()), abs=1e-9)
    assert list(totals.stockout_days) == list(grouped.stockout.sum())
    assert list(totals.closing_stock) == list(grouped.closing.last())


def test_underage_overage_costs_reconcile_with_backtest_profit(spark, awkward):
    net_profit = expr(
        "sum(ideal_profit - lost_margin - holding_cost - spoilage_cost) AS profit"
    )
    actual = (
        backtests.underage_overage_costs(spark, awkward)
        .groupBy("policy")
        .agg(net_profit)
    )
    assert_same_rows(
        actual, backtests.backtest_report(spark, awkward).select("policy", "profit")
    )


def test_uplift_interval_matches_brute_force_bootstrap(spark, medium):
    scores = what_if.what_if_item_scorecard(spark, medium, Costs()).toPandas()
    profits = scores.sort_values(["store_id", "item_id"])[
        ["profit_q50", "profit_q90"]
    ].to_numpy()
    q50, q90 = (
        np.random.default_rng(0).choice(profits, (5000, len(profits))).sum(axis=1).T
    )
    expected = np.quantile(100 * (q90 / q50 - 1), [0.025, 0.975])

    overall = (
        backtests.uplift_confidence_interval(spark, medium)
        .where("level = 'all'")
        .first()
    )
    assert overall.n_series == len(profits)
    assert overall.uplift_pct == pytest.approx(
        100 * (profits[:, 1].sum() / profits[:, 0].sum() - 1)
    )
    assert [overall.lower_pct, overall.upper_pct] == pytest.approx(
        expected, abs=0.1 * np.ptp(expected)
    )
    assert overall.share_ahead == pytest.approx((q90 > q50).mean(), abs=0.05)


def test_uplift_interval_is_deterministic_on_edge_case_and_empty_tables(
    spark, awkward, empty
):
    intervals = backtests.uplift_confidence_interval(spark, awkward)
    assert_same_rows(intervals, backtests.uplift_confidence_interval(spark, awkward))
    assert all(row.lower_pct <= row.upper_pct for row in intervals.collect())
    assert backtests.uplift_confidence_interval(spark, empty).isEmpty()
