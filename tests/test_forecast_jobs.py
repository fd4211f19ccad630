"""Tests for the row coverage and forecast accuracy of the training jobs with default settings."""

import functools
import logging
import shutil

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from shelfcast.plans import preparation
from shelfcast.plans.shared_sql import HISTORY_CTES
from shelfcast.schemas import SERIES_KEY, SERIES_DAY_KEY
from tests.support import tables as build
from tests.support.compare import assert_same_rows, run_sql

DEFAULT_QUANTILE_COLUMNS = {0.5: "pred_q50", 0.9: "pred_q90"}
APPLE, FIG, KIWI, PEAR, PLUM = (
    ("CA_1", item) for item in ("apple", "fig", "kiwi", "pear", "plum")
)


@pytest.fixture(scope="module")
def out(spark, small, tmp_path_factory):
    """Create a shared output folder so that the jobs reuse the stored features."""
    folder = tmp_path_factory.mktemp("forecasts")
    preparation.feature_table_build(spark, small, folder)
    return folder


@functools.cache
def feature_rows(folder: str) -> pd.DataFrame:
    return run_sql(
        folder,
        f"""WITH {HISTORY_CTES} SELECT store_id, item_id, date, coalesce(cat_id, 'unknown') AS category,
            sales::DOUBLE AS truth, sell_price AS price, fold AS period FROM feature_rows""",
    ).to_pandas()


def load_training_rows(folder: str, period: int = 0) -> pd.DataFrame:
    pdf = feature_rows(folder)
    return pdf[pdf.period > period].dropna(subset="truth")


def join_to_expected(result: pd.DataFrame, expected: pd.DataFrame) -> pd.DataFrame:
    """Join ``result`` to ``expected``, asserting that their keys match one-to-one."""
    joined = result.merge(expected, on=SERIES_DAY_KEY, validate="1:1")
    assert len(joined) == len(result) == len(expected) > 0
    if "sales" in joined:
        np.testing.assert_array_equal(joined.sales, joined.truth)
    return joined


def join_to_holdout(result, folder: str) -> pd.DataFrame:
    return join_to_expected(
        result.toPandas(), feature_rows(folder).query("period == 0")
    )


def loss(pdf: pd.DataFrame, forecast, quantile: float) -> float:
    error = pdf.truth - forecast
    return np.maximum(quantile * error, (quantile - 1) * error).mean()


def assert_beats_constant_baseline(
    pdf,
    history,
    columns=DEFAULT_QUANTILE_COLUMNS,
    max_loss_ratio=0.8,
    max_stockout_rate=0.15,
):
    for quantile, column in columns.items():
        assert np.isfinite(pdf[column]).all()
        baseline = history.truth.quantile(quantile)
        assert loss(pdf, pdf[column], quantile) <= max_loss_ratio * loss(
            pdf, baseline, quantile
        )
    observed = pdf.dropna(subset="truth")
    assert (
        observed.truth > np.ceil(observed[columns[max(columns)]])
    ).mean() <= max_stockout_rate


def write_inventory_tables(folder, sales: dict) -> str:
    """Add pears that sell 9 a day, apples that were never counted, and kiwis that are delisted."""
    n_days = len(sales[PLUM])
    sales = {PEAR: [9] * n_days, APPLE: [None] * n_days, **sales}
    prices = [build.flat_prices(list(sales), 147), build.flat_prices([KIWI], 140)]
    return build.write_tables(
        folder,
        sales_wide=build.wide_sales({**sales, KIWI: [9] * n_days}),
        day_calendar=build.calendar(150),
        sell_prices=pa.concat_tables(prices),
    )


class TestOutputFolderReuse:

    def test_stored_slice_does_not_affect_full_features(self, spark, awkward, tmp_path):
        full_features = preparation.feature_table_build(spark, awkward).toArrow()
        preparation.store_category_panel(spark, awkward, tmp_path)
        slice_df = preparation.load_or_build_features(
            spark, awkward, tmp_path, "CA_1", "FOODS"
        )
        assert 0 < slice_df.count() < len(full_features)
        assert_same_rows(
            preparation.load_or_build_features(spark, awkward, tmp_path), full_features
        )
        assert_same_rows(
            preparation.feature_table_build(spark, awkward, tmp_path), full_features
        )
