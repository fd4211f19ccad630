import re
import zlib

import pytest
from pyspark.sql.functions import col
from shelfcast.llm.sharding import ShardTree, assign_shards, with_slots, write_shards

TREE = ShardTree.even(regions=2, racks=2, shards=4)
NUM_KEYS = 100_000


def compare_shard_assignments(spark, before: ShardTree, after: ShardTree):
    """Return each key's shard assignment under both trees."""
    assignments = {
        "old": before.place(col("id"))["shard"],
        "new": after.place(col("id"))["shard"],
    }
    return spark.range(NUM_KEYS).withColumns(assignments).toPandas()


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {
        ("east", "a", 0): 1,
        ("east", "a", 1): 3,
        ("east", "b", 2): 2,
        ("west", "a", 3): 4,
    }
    tree = ShardTree(weights | {("north", "a", 4): 0})
    shares = (
        compare_shard_assignments(spark, tree, tree)
        .new.value_counts(normalize=True)
        .to_dict()
    )
    assert shares == pytest.approx({0: 0.1, 1: 0.3, 2: 0.2, 3: 0.4}, abs=0.006)


def test_adding_shard_to_new_region_rebalances_from_all_shards(spark):
    moved = compare_shard_assignments(
        spark, TREE, TREE.with_shard("region-2", "rack-0")
    ).query("old != new")
    assert set(moved.new) == {16} and set(moved.old) == set(range(16))
    assert len(moved) == pytest.approx(NUM_KEYS / 17, rel=0.05)


def test_adding_shard_to_existing_rack_rebalances_only_that_rack(spark):
    moved = compare_shard_assignments(
        spark, TREE, TREE.with_shard("region-0", "rack-1")
    ).query("old != new")
    assert set(moved.new) == {16} and set(moved.old) == {4, 5, 6, 7}
    assert len(moved) == pytest.approx(NUM_KEYS / 20, rel=0.05)


def test_rows_do_not_move_between_subtrees_with_unchanged_weights(spark):
    reweighted_tree = ShardTree({**TREE.shards, ("region-0", "rack-0", 0): 0.2})
    moved = compare_shard_assignments(spark, TREE, reweighted_tree).query("old != new")
    moved_out_of_region = (moved.old < 8) & (moved.new >= 8)
    moved_out_of_rack = (moved.old < 4) & (moved.new >= 4)
    assert (
        len(moved)
        and (moved_out_of_region | moved_out_of_rack | (moved.old == 0)).all()
    )


def test_edge_case_rows_get_contiguous_slots_and_are_partitioned_by_shard(
    spark, odd, tmp_path
):
    sharded_df = with_slots(assign_shards(odd, ShardTree.even(1, 1, 2)))
    rows = sharded_df.collect()
    assert len(rows) == odd.count() and {row.origin for row in rows} == {"extra"}
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    for shard in (0, 1):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    write_shards(sharded_df, f"{tmp_path}/out")
    assert len(list(tmp_path.glob("out/region=*/rack=*/shard=*/*.parquet"))) == 2
    assert with_slots(assign_shards(odd.limit(0), TREE)).isEmpty()


@pytest.mark.parametrize(
    "shards",
    [{}, {("a", "b", 0): 0}, {("a", "b", 0): -1}, {("a", "b", 0): 1, ("a", "c", 0): 1}],
)
def test_rejects_invalid_shard_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
