import logging
import re
import statistics

import pytest
from pyspark.sql.functions import col

from shelfcast.functions.trailing import trailing_feature_names
from shelfcast.operators.features import build_features, model_input_columns
from shelfcast.operators.panel import build_panel
from shelfcast.operators.periods import HOLDOUT, Periods
from shelfcast.plans import preparation
from shelfcast.schemas import InputError
from tests.support import tables as build
from tests.support.compare import assert_same_rows

PEAR_KEY = ("CA_1", "pear")
RISING_SALES = list(range(1, 61))


def make_raw_tables(spark, sales=RISING_SALES):
    tables = (
        build.wide_sales({PEAR_KEY: sales}),
        build.calendar(150),
        build.flat_prices([PEAR_KEY], 150),
    )
    return [spark.createDataFrame(table) for table in tables]


def collect_day_numbers(df) -> list[int]:
    return sorted(int(row.d[2:]) for row in df.collect())


def test_features_match_worked_example(spark):
    df = build_features(build_panel(*make_raw_tables(spark))).orderBy("date")
    first, *_, last = df.select(*trailing_feature_names()).collect()
    assert collect_day_numbers(df) == list(range(29, 61))
    assert tuple(first) == pytest.approx(
        (28, 22, 1, 25, 2.160247, 28, 14.5, 8.225975, 28)
    )
    assert tuple(last) == pytest.approx(
        (59, 53, 32, 56, 2.160247, 59, 45.5, 8.225975, 59)
    )
    assert len(model_input_columns(df)) == 16


def test_holdout_is_last_28_days(spark):
    periods = Periods.of(build_features(build_panel(*make_raw_tables(spark))))
    assert collect_day_numbers(periods.rows.filter("fold = 0")) == list(range(33, 61))
    assert collect_day_numbers(periods.only(HOLDOUT)) == list(range(33, 61))
    assert collect_day_numbers(periods.before(HOLDOUT)) == list(range(29, 33))


def test_null_sales_day_is_kept_but_next_28_days_are_dropped(spark):
    sales = [None if n == 30 else n for n in RISING_SALES]
    assert collect_day_numbers(
        build_features(build_panel(*make_raw_tables(spark, sales)))
    ) == [29, 30, 59, 60]


def test_unpriced_days_are_dropped_but_still_used_for_lags(spark):
    sales, calendar, prices = make_raw_tables(spark)
    prices = prices.filter(col("wm_yr_wk") != build.week(29))
    first = build_features(build_panel(sales, calendar, prices)).orderBy("date").first()
    assert (first.d, first.sales_lag_1) == ("d_36", 35)


def test_features_do_not_leak_same_day_or_future_sales(spark):
    def build_features_to_day_45(sales):
        df = build_features(build_panel(*make_raw_tables(spark, sales)))
        return df.filter(col("date") <= build.day(45)).drop("sales")

    changed = [999 if n >= 45 else n for n in RISING_SALES]
    assert_same_rows(
        build_features_to_day_45(changed), build_features_to_day_45(RISING_SALES)
    )


@pytest.mark.parametrize(
    "sales", [[2_000_000_000] * 29, [1_000_000 + n % 2 for n in range(29)]]
)
def test_rolling_std_is_numerically_stable_for_large_sales(spark, sales):
    row = build_features(build_panel(*make_raw_tables(spark, sales))).first()
    assert row.sales_roll_std_28 == pytest.approx(
        statistics.stdev(sales[:28]), rel=1e-12, abs=0
    )


def test_lags_and_windows_are_configurable(spark):
    df = build_features(build_panel(*make_raw_tables(spark)), lags=[2], windows=[3])
    first = df.orderBy("date").select("d", *trailing_feature_names([2], [3])).first()
    assert tuple(first) == ("d_4", 2, 2, 1, 3)


def test_snap_column_is_configurable(spark):
    assert "snap_kx" in model_input_columns(
        build_features(build_panel(*make_raw_tables(spark), "snap_kx"))
    )
    with pytest.raises(InputError, match="snap_zz"):
        build_panel(*make_raw_tables(spark), "snap_zz")


def test_features_are_built_from_stored_panel_with_missing_label_columns(
    spark, tmp_path, caplog
):
    panel = build_panel(*make_raw_tables(spark)).drop("dept_id", "event_type_1")
    panel.write.parquet(str(tmp_path / "panel.parquet"))
    with caplog.at_level(logging.INFO, "shelfcast"):
        df = preparation.feature_table_build(
            spark, tmp_path / "no raw tables", tmp_path
        )
    assert "32 rows and 24 columns" in caplog.text
    assert {row.event_name_1 for row in df.collect()} == {"unknown"}
    assert_same_rows(preparation.load_or_build_features(spark, tmp_path, tmp_path), df)


def test_slice_filters_by_exact_match_and_overwrites_previous_slice(
    spark, awkward, tmp_path
):
    def collect_slice_items(store, category):
        preparation.store_category_panel(spark, awkward, tmp_path, store, category)
        stored_df = spark.read.parquet(f"{tmp_path}/panel_slice.parquet")
        return {row.item_id for row in stored_df.collect()}

    assert collect_slice_items("CA_1", "FOODS ") == {"apple "}
    assert collect_slice_items("ca_1", "FOODS") == {"apple"}
    assert collect_slice_items("CA_1", "foods") == set()


def test_null_sales_outside_rolling_windows_produce_null_lag(spark):
    panel = build_panel(
        *make_raw_tables(spark, [None if n == 6 else n for n in RISING_SALES])
    )
    df = build_features(panel, lags=[5, 10], windows=[3])
    lags_df = df.filter("d = 'd_11'").select("sales_lag_5", "sales_lag_10")
    assert lags_df.collect() == [(None, 1)]
    assert {dtype for _, dtype in lags_df.dtypes} == {"float"}
    assert df.columns == [*panel.columns, *trailing_feature_names([5, 10], [3])]


def test_rolling_stats_codegen_stays_below_method_size_limit(spark, capsys):
    """The JVM stops inlining calls in large methods and skips JIT compilation at 8,000 bytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    build_features(build_panel(*make_raw_tables(session))).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 6000
    )
