"""Test demand metrics against worked examples, and estimates against brute-force results."""

import numpy as np
import pytest

from shelfcast import schemas
from shelfcast.plans import accuracy, demand
from shelfcast.plans.shared_sql import (
    HISTORY_CTES,
    POLICY_ROWS_CTE,
    VALID_FORECASTS_CTE,
)
from tests.support import tables as build
from tests.support.compare import assert_same_rows, run_sql

DATASETS = ["medium", "awkward", "empty"]


@pytest.fixture(params=DATASETS)
def folder(request):
    return request.getfixturevalue(request.param)


def make_series_days(spark, series: dict):
    """Build a DataFrame from a mapping of (department, item) to daily (price, sales) pairs."""
    rows = [
        ("S", f"{d}/{i}", d, float(p), s)
        for (d, i), days in series.items()
        for p, s in days
    ]
    schema = (
        "store_id string, item_id string, dept_id string, sell_price double, sales int"
    )
    return spark.createDataFrame(rows, schema)


def assert_near_rank(estimate, values, quantile, relative_error):
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert (
        abs(ranks - quantile * len(values)) <= relative_error * len(values) + 1
    ).any()


def write_sales_history(
    folder, sales: dict[str, list], weekly_prices=(1.0,) * 10
) -> str:
    """Write input tables for a single store whose items all share the same weekly prices."""
    prices = [
        ("CA_1", item, build.week(7 * n + 1), price)
        for item in sales
        for n, price in enumerate(weekly_prices)
    ]
    return build.write_tables(
        folder,
        sales_wide=build.wide_sales(
            {("CA_1", item): days for item, days in sales.items()}
        ),
        day_calendar=build.calendar(70),
        sell_prices=build.table(schemas.PRICES, prices),
    )


def test_promotion_lift_uses_prior_regular_weeks_as_baseline(spark, tmp_path):
    sales = {"pear": [1] * 7 + [3] * 7 + [6] * 14 + [2] * 7}
    folder = write_sales_history(tmp_path, sales, [10.0, 9.9, 8.0, 7.9, 10.0])
    (row,) = demand.promotion_lift(spark, folder).collect()
    extra_margin = 42 * 0.5 + 42 * 0.4 - 28 * 2.5
    assert tuple(row) == pytest.approx(("FOODS_A", 20, 2, 84, 28, extra_margin, 3))


def test_zero_sales_run_is_flagged_as_stockout_only_for_steady_sellers(spark, tmp_path):
    sales = {
        "steady": [5] * 28 + [0] * 3 + [5] * 4,
        "slow": [1, 0, 0, 0] * 7 + [1] + [0] * 6,
        "briefly blank": [5] * 28 + [0, 0, None, 0, 0, 5, 5],
        "too new": [5] * 20 + [0] * 15,
    }
    (row,) = demand.suspected_stockouts(
        spark, write_sales_history(tmp_path, sales)
    ).collect()
    assert row[1:5] == ("steady", build.day(29), build.day(31), 3)
    assert (row.chance, row.missed_units) == pytest.approx((1 / 30**3, 15))


def test_series_are_classified_by_revenue_and_demand_pattern(spark, tmp_path):
    sales = {
        "smooth": [20, 20, 20, 20],
        "erratic": [1, 1, 1, 7],
        "lumpy": [0, 1, 0, 7],
        "intermittent": [1, 0, 1, None],
        "no_sales": [0, 0, -1, 0],
    }
    rows = (
        demand.series_segments(spark, write_sales_history(tmp_path, sales))
        .orderBy("revenue")
        .collect()
    )
    assert [row.revenue_class for row in rows] == ["C", "C", "B", "B", "A"]
    assert all(row.pattern == row.item_id for row in rows)


def test_department_elasticity_maximises_likelihood(spark, folder):
    input_sql = f"""WITH {HISTORY_CTES}
        SELECT coalesce(dept_id, 'unknown') AS dept_id, id, sales, sell_price FROM series_days
        WHERE sales >= 0 AND sell_price > 0 QUALIFY sum(sales) OVER (PARTITION BY id) > 0"""
    departments = dict(list(run_sql(folder, input_sql).to_pandas().groupby("dept_id")))

    def log_likelihood(pdf, b):
        weight = pdf.sell_price**b
        scale = pdf.groupby("id").sales.transform("sum") / weight.groupby(
            pdf.id
        ).transform("sum")
        return (pdf.sales * np.log(scale * weight) - scale * weight).sum()

    fits = demand.department_price_elasticity(spark, folder).collect()
    assert sorted(fit.dept_id for fit in fits) == sorted(departments)
    for dept_id, n_series, n_days, b in fits:
        pdf = departments[dept_id]
        assert (n_series, n_days) == (pdf.id.nunique(), len(pdf))
        assert log_likelihood(pdf, b) > max(
            log_likelihood(pdf, b - 1e-4), log_likelihood(pdf, b + 1e-4)
        )


def test_demand_quantile_rank_error_is_within_tolerance(spark, folder):
    exact_sql = f"""WITH {HISTORY_CTES}
        SELECT store_id, coalesce(dept_id, 'unknown'), weekday, count(*), list(sales)
        FROM series_days WHERE sales IS NOT NULL AND sell_price IS NOT NULL GROUP BY 1, 2, 3"""
    groups = sorted(
        tuple(row.values()) for row in run_sql(folder, exact_sql).to_pylist()
    )
    estimates = sorted(demand.approx_demand_quantiles(spark, folder).collect())
    for row, (*key, sales) in zip(estimates, groups, strict=True):
        assert list(row[:4]) == key
        for estimate, quantile in zip(row[4:], (0.5, 0.9, 0.99), strict=True):
            assert_near_rank(estimate, sales, quantile, 0.005)


def test_residual_offset_rank_error_is_within_tolerance(spark, folder):
    exact_sql = f"""WITH {VALID_FORECASTS_CTE}, {POLICY_ROWS_CTE}
        SELECT store_id, if(policy = 'q50', 5e-1, 9e-1), count(*), list(sales - forecast)
        FROM policy_rows GROUP BY 1, 2"""
    groups = sorted(
        tuple(row.values()) for row in run_sql(folder, exact_sql).to_pylist()
    )
    estimates = sorted(accuracy.approx_residual_offsets(spark, folder).collect())
    for row, (*key, residuals) in zip(estimates, groups, strict=True):
        assert list(row[:3]) == key
        assert_near_rank(row.forecast_shift, residuals, row.quantile, 0.002)


def test_active_items_are_within_five_percent_and_units_are_exact(spark, folder):
    exact_sql = f"""WITH {HISTORY_CTES},
        members AS (
            SELECT *, unnest(['all', 'store', 'state']) AS level,
                unnest(['all', store_id, coalesce(state_id, 'unknown')]) AS member
            FROM series_days WHERE sales > 0)
        SELECT level, member, year, month, sum(sales)::BIGINT AS units,
            count(DISTINCT item_id) AS active_items
        FROM members GROUP BY ALL ORDER BY ALL"""
    exact = run_sql(folder, exact_sql)
    estimates = (
        demand.approx_active_items(spark, folder).orderBy(exact.column_names).toArrow()
    )
    assert_same_rows(
        estimates.drop_columns("active_items"), exact.drop_columns("active_items")
    )
    np.testing.assert_allclose(
        estimates["active_items"], exact["active_items"], rtol=0.05
    )
