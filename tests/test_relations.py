import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, size, spark_partition_id

from shelfcast.operators import relations
from shelfcast.operators.relations import (
    HOT_KEY_ROWS,
    SETTINGS_PER_BATCH,
    lookup_join,
    salted_join,
    with_row_number,
    with_running_totals,
    with_settings,
)
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_row_numbers_are_consecutive_across_range_partitions(as_if_large):
    rows = [("large", n) for n in range(3000)] + [("small", n) for n in range(5)]
    shuffled = random.Random(0).sample(rows, len(rows))
    numbered = with_row_number(
        as_if_large.createDataFrame(shuffled, ["kind", "n"]), "kind", "n", "i"
    )
    assert sorted(numbered.collect()) == [(kind, n, n) for kind, n in rows]


def test_running_totals_match_window_sum(as_if_large):
    df = as_if_large.range(5000).selectExpr("if(id % 3 = 0, 0, id % 40) AS kind", "id")
    amount, order = expr("id % 7 - 2"), desc("id")
    expected = F.sum(amount).over(Window.partitionBy("kind").orderBy(order))
    totals = with_running_totals(df, "kind", [order], {"so_far": amount})
    assert_same_rows(totals, df.withColumn("so_far", expected))


def test_large_settings_table_is_joined_to_every_row_across_partitions(as_if_large):
    settings = as_if_large.range(SETTINGS_PER_BATCH + 1).toDF("setting")
    df = with_settings(as_if_large.range(4000, numPartitions=8), settings, "settings")
    counts_df = (
        df.groupBy("id").agg(F.sum(size("settings")).alias("n")).groupBy("n").count()
    )
    assert counts_df.collect() == [(SETTINGS_PER_BATCH + 1, 4000)]
    assert df.select(spark_partition_id()).distinct().count() > 4


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_avoids_skew(as_if_large, how, hot_key):
    df = as_if_large.range(3 * HOT_KEY_ROWS, numPartitions=8)
    df = df.withColumn("key", expr(f"if(id % 3 = 0, {hot_key}, id % 5000)"))
    lookup = as_if_large.range(4000).selectExpr("id AS key", "-id AS value")
    joined = salted_join(df, lookup, ["key"], how)
    assert_same_rows(joined, df.join(lookup, "key", how))
    partition_sizes = joined.groupBy(spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < HOT_KEY_ROWS


def test_salted_join_supports_maps_variants_and_dotted_column_names(as_if_large):
    extra_columns = [
        "struct(map('n', id)) AS tags",
        "parse_json('1') AS raw",
        "id AS `a.b`",
    ]
    df = as_if_large.range(HOT_KEY_ROWS).selectExpr("7L AS key", *extra_columns)
    joined = salted_join(df, as_if_large.range(9).toDF("key"), ["key"], "inner")
    assert (joined.columns, joined.count()) == (df.columns, HOT_KEY_ROWS)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_is_broadcast_only_below_size_threshold(as_if_large, monkeypatch, how):
    df = as_if_large.range(2 * HOT_KEY_ROWS, numPartitions=1)
    df = df.withColumn("key", expr("if(id % 9 = 0, id % 200, 7)"))
    lookup = as_if_large.range(100).selectExpr("id AS key", "repeat('x', 100) AS name")

    def get_max_partition_rows() -> int:
        joined = lookup_join(df, lookup, ["key"], how)
        assert_same_rows(joined, df.join(lookup, "key", how))
        return (
            joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        )

    assert get_max_partition_rows() > HOT_KEY_ROWS  # The left side was not shuffled.
    monkeypatch.setattr(relations, "MAX_BROADCAST_BYTES", 10_000)
    assert get_max_partition_rows() < HOT_KEY_ROWS
