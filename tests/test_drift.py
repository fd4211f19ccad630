"""Tests for distribution drift between the holdout and earlier data."""

from unittest import mock

from pyspark.sql.functions import col

from shelfcast.operators import drift
from tests.test_query_plans import get_plan_operators


def test_distribution_shift_counts_values_without_expand_operator(spark):
    df = spark.range(8).selectExpr(
        "id", "float(id) AS rising", "nullif(id % 4, 3) / 2 AS steady"
    )
    with mock.patch.object(drift, "staged", wraps=drift.staged) as staged_spy:
        report = drift.distribution_shift(df, ["steady", "rising"], col("id") >= 4)
    expected = [("rising", 4, 4, 1.5, 5.5, 1), ("steady", 3, 3, 0.5, 0.5, 0)]
    assert sorted(report.collect()) == expected
    assert "Expand" not in get_plan_operators(staged_spy.call_args.args[0])
