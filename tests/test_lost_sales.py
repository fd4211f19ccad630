import math

import numpy as np
import pytest

from shelfcast import schemas
from shelfcast.plans.demand import lost_sales_estimate
from shelfcast.plans.shared_sql import HISTORY_CTES
from tests.support import tables as build
from tests.support.compare import run_sql

COUNTED_DAYS_SQL = f"""WITH {HISTORY_CTES},
shelves AS (
    SELECT * FROM stock_counts WHERE on_hand >= 0 QUALIFY row_number() OVER (
        PARTITION BY store_id, item_id, date ORDER BY counted_at DESC, count_id DESC) = 1)
SELECT store_id, item_id, sales, on_hand = 0 AS sold_out
FROM series_days JOIN shelves USING (store_id, item_id, date) WHERE sales >= 0"""


def expected_demand(rate: float, min_demand: int) -> float:
    """Return E[X | X >= min_demand] for X ~ Poisson(rate), summing the tail term by term."""
    counts = np.arange(min_demand, min_demand + int(rate + 20 * math.sqrt(rate)) + 50)
    log_mass = np.array([k * math.log(rate) - math.lgamma(k + 1) for k in counts])
    return np.average(counts, weights=np.exp(log_mass - log_mass.max()))


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_lost_units_match_expected_unmet_demand_at_fitted_rate(spark, request, tables):
    folder = request.getfixturevalue(tables)
    estimates = {row[:2]: row for row in lost_sales_estimate(spark, folder).collect()}
    days_by_series = (
        run_sql(folder, COUNTED_DAYS_SQL).to_pandas().groupby(schemas.SERIES_KEY)
    )
    assert estimates.keys() == days_by_series.groups.keys()
    for series_key, days in days_by_series:
        row = estimates[series_key]
        assert row[2:5] == (len(days), days.sold_out.sum(), days.sales.sum())
        if row.demand_rate:
            lost = sum(
                expected_demand(row.demand_rate, s) - s
                for s in days.sales[days.sold_out]
            )
            assert row.lost_units == pytest.approx(lost, rel=1e-7, abs=1e-7)
    assert sum(row.lost_units or 0 for row in estimates.values()) > 0


def test_lost_sales_match_worked_examples(spark, tmp_path):
    sales = {
        "bare": [3, 4],
        "bulk": [0, 10**6],
        "cut": [0, 1],
        "full": [3, 4],
        "idle": [0, 0],
    }
    on_hand = {
        "bare": [0, 0],
        "bulk": [1, 0],
        "cut": [5, 0],
        "full": [2, 2],
        "idle": [9, 0],
    }
    counts = [
        (
            len(item) * 100 + ord(item[1]) * 2 + n,
            "CA_1",
            item,
            build.day(n),
            qty,
            build.hour(5),
        )
        for item, quantities in on_hand.items()
        for n, qty in enumerate(quantities, 1)
    ]
    ignored_counts = [
        (1, "CA_1", "full", build.day(1), 0, build.hour(5)),
        (2, "CA_1", "full", build.day(2), -1, build.hour(9)),
        (3, "ca_1", "full", build.day(2), 0, build.hour(9)),
        (4, "CA_1", "full", None, 0, build.hour(9)),
    ]
    folder = build.write_tables(
        tmp_path,
        sales_wide=build.wide_sales(
            {("CA_1", item): units for item, units in sales.items()}
        ),
        day_calendar=build.calendar(3),
        stock_counts=build.table(schemas.STOCK_COUNTS, counts * 2 + ignored_counts),
    )
    rows = {
        row.item_id: row[2:] for row in lost_sales_estimate(spark, folder).collect()
    }
    assert rows["bare"] == (2, 2, 7, None, None)
    assert rows["full"] == (2, 0, 7, 3.5, 0)
    assert rows["idle"] == (2, 1, 0, 0, 0)
    # The likelihood P(demand = 0) * P(demand >= 1) is maximised when both probabilities are 1/2.
    assert rows["cut"] == pytest.approx((2, 1, 1, math.log(2), 2 * math.log(2) - 1))
    assert rows["bulk"][3:] == pytest.approx((500_000.5, 1), rel=1e-4)

    build.write_tables(tmp_path, stock_counts=build.table(schemas.STOCK_COUNTS, []))
    assert lost_sales_estimate(spark, folder).isEmpty()
