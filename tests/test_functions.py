import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfcast.functions import stock
from shelfcast.functions.costs import Costs
from shelfcast.functions.metrics import (
    pinball_loss,
    quantile_name,
    service_level,
    uplift_pct,
)


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("costs", "ratio"),
    [
        (Costs(), 0.968941),
        (Costs(0.05, 0.5, 0.05), 0.506066),
        (Costs(0.6, 0.1, 0), 0.999817),
    ],
)
def test_critical_ratio(costs, ratio):
    assert costs.critical_ratio == pytest.approx(ratio, abs=1e-6)


def test_quantile_names_are_exact_and_unique():
    names = [quantile_name(q) for q in (0.5, 0.9, 0.29, 0.97, 0.975, 0.001)]
    assert names == ["q50", "q90", "q29", "q97", "q97_5", "q0_1"]


@pytest.mark.parametrize(
    ("profit", "base", "uplift"), [(5, -10, 150), (12, 10, 20), (7, 0, 0)]
)
def test_uplift_is_relative_to_absolute_baseline(spark, profit, base, uplift):
    assert evaluate_column(spark, uplift_pct(lit(profit), lit(base))) == pytest.approx(
        uplift
    )


def test_service_level_is_zero_for_zero_days(spark):
    assert evaluate_column(spark, service_level(lit(0), lit(0))) == 0


@pytest.mark.parametrize(("forecast", "loss"), [(8.0, 1.8), (10.0, 0), (12.0, 0.2)])
def test_pinball_loss_weights_underforecast_by_quantile(spark, forecast, loss):
    assert evaluate_column(
        spark, pinball_loss(lit(10), lit(forecast), 0.9)
    ) == pytest.approx(loss)


def test_spoilage_simulation_peak_memory_is_under_twice_output_size():
    series = [[float((n + day) % 7) for day in range(n % 5 + 2)] for n in range(4000)]
    demand = pa.array(series)
    forecasts = pa.array([days[::-1] for days in series])
    columns = (
        demand,
        demand,
        forecasts,
        pa.array([[n / 1000 for n in range(51)]] * len(series)),
    )
    tracemalloc.start()
    try:
        totals = stock._totals_by_spoilage(*columns)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * totals.nbytes
    for n in (0, 160, 161, 3999):
        assert (
            totals[n]
            == stock._totals_by_spoilage(*(column[n : n + 1] for column in columns))[0]
        )
