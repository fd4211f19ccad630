import itertools
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfcast.llm.components import connected_components, union_find
from shelfcast.llm.frames import with_offsets
from tests.llm.corpus import find_connected_components


def multi_partition_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_union_find_labels_components_by_smallest_node(edges):
    roots = union_find(30, *np.array(edges, int).reshape(-1, 2).T)
    assert roots.tolist() == list(find_connected_components(range(30), edges).values())


def test_connected_components_merges_chain_and_star_across_partitions(spark):
    ids = random.Random(0).sample(range(-1000, 1000), 700)
    edges = [
        *itertools.pairwise(ids[:400]),
        *((5000, n) for n in ids[400:690]),
        (ids[-1], ids[-1]),
    ]
    edges_df = multi_partition_spark(spark).createDataFrame(
        edges * 2, "id long, other long"
    )
    expected = find_connected_components([*ids, 5000], edges)
    actual = connected_components(edges_df).collect()
    assert sorted(actual) == sorted(
        (n, root) for n, root in expected.items() if n != root
    )


def test_offsets_are_contiguous_with_skew_ties_and_null_keys(spark):
    group_expr = (
        "CASE WHEN id < 900 THEN 'hot' WHEN id < 990 THEN null ELSE 'rare' END AS name"
    )
    columns = [group_expr, "id % 2 AS turn", "id % 5 + 1 AS size"]
    df = multi_partition_spark(spark).range(1000).selectExpr(*columns)
    result = with_offsets(df, ["name"], ["turn"], col("size"), "start").toPandas()
    assert len(result) == 1000
    for _, group in result.sort_values("start").groupby("name", dropna=False):
        assert list(group.start) == [0, *group["size"].cumsum()][:-1]
        assert group.turn.is_monotonic_increasing
