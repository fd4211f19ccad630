"""Tests for the physical plan properties that the jobs rely on to scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast.operators import panel
from shelfcast.operators.features import build_features
from shelfcast.operators.periods import HOLDOUT, Periods
from shelfcast.plans import (
    accuracy,
    audits,
    backtests,
    demand,
    preparation,
    stocking,
    what_if,
)

REPORT_JOBS = [
    getattr(module, name)
    for module in (accuracy, audits, backtests, demand, stocking, what_if)
    for name in module.__all__
]


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize("job", [*REPORT_JOBS, preparation.reports_dense_panel])
def test_job_avoids_cross_joins_and_row_at_a_time_udfs(spark, awkward, job):
    slow_operators = {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"}
    operators = get_plan_operators(job(spark, awkward))
    assert operators and not slow_operators & set(operators)


def test_feature_plan_has_no_shuffle_after_unpivot(spark, small):
    operators = get_plan_operators(
        build_features(preparation.build_raw_panel(spark, small))
    )
    after_unpivot = operators[operators.index("Generate") :]
    assert "Exchange" not in after_unpivot
    assert (after_unpivot.count("Sort"), after_unpivot.count("Window")) == (1, 1)


def test_panel_partition_count_depends_on_size_not_shuffle_config(
    spark, medium, monkeypatch
):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", "500")

    def count_nonempty_partitions() -> int:
        df = preparation.build_raw_panel(session, medium)
        return df.select(spark_partition_id()).distinct().count()

    assert count_nonempty_partitions() <= cores
    monkeypatch.setattr(panel, "SERIES_DAYS_PER_TASK", 2000)
    assert count_nonempty_partitions() > 80


@pytest.mark.parametrize(
    "job",
    [
        backtests.stock_ledger,
        what_if.what_if_daily_detail,
        what_if.what_if_item_scorecard,
    ],
)
def test_ledger_plan_has_one_shuffle_and_one_arrow_udf_evaluation(spark, small, job):
    operators = get_plan_operators(job(spark, small))
    assert (operators.count("Exchange"), operators.count("ArrowEvalPython")) == (1, 1)
    assert "ObjectHashAggregate" in operators[: operators.index("Exchange")]


def test_what_if_item_filter_is_pushed_down(spark, small):
    plan = get_query_plan(what_if.what_if_daily_detail(spark, small, item="pear"))
    assert re.search(r"PushedFilters: .*EqualTo\(item_id,pear\)", plan)


def test_baseline_backtest_prunes_day_columns_to_eight_weeks(spark, small):
    scans = re.findall(
        r"ReadSchema: .*",
        get_query_plan(backtests.baseline_policy_backtest(spark, small)),
    )
    assert len(set(re.findall(r"\bd_\d+", " ".join(scans)))) == 56


def test_holdout_filter_is_pushed_down_to_stored_features(spark, small):
    plan = get_query_plan(
        Periods.of(preparation.load_or_build_features(spark, small, None)).only(HOLDOUT)
    )
    assert re.search(r"PushedFilters: .*GreaterThan\(date,", plan)


def test_top_items_apply_window_group_limit_before_shuffle(spark, small):
    operators = get_plan_operators(backtests.top_uplift_items(spark, small))
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


def test_feature_partition_count_scales_with_stored_panel_rows(
    spark, small, monkeypatch
):
    def build_features_spy(df):
        features = build_features(df)
        partition_counts.append(features.rdd.getNumPartitions())
        return features

    partition_counts = []
    n_rows = preparation.build_raw_panel(spark, small).count()
    monkeypatch.setattr(panel, "SERIES_DAYS_PER_TASK", n_rows // 12)
    monkeypatch.setattr(preparation.features, "build_features", build_features_spy)
    preparation.feature_table_build(spark, small)
    assert partition_counts[0] >= 12
