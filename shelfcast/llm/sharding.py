"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from the row's key and its own
name and weight, and the lowest score is selected. Scores don't depend on siblings, so rows move
only into or out of a subtree whose weight has changed. Everything runs as Spark SQL expressions.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    log,
    struct,
    transform,
    xxhash64,
)

from shelfcast.llm.frames import unique_column_name, with_offsets
from shelfcast.llm.hashing import uniform

LEVELS = ("region", "rack", "shard")

_CHILD_NODES_TYPE = "array<struct<node: int, name: string, weight: double>>"


@dataclass(frozen=True)
class ShardTree:
    """Shard topology, with weights keyed by (region name, rack name, shard number) path.

    A rack's or region's weight is the sum of its children's, unless overridden in ``pinned``.
    Pinning a rack confines rebalancing to it when its shards change. A weight of 0 drains a node.
    """

    shards: Mapping[tuple[str, str, int], float]
    pinned: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in {**self.shards, **self.pinned}.values()
        ):
            raise ValueError("Weights must be finite and can't be negative")
        if len({shard_id for _, _, shard_id in self.shards}) < len(self.shards):
            raise ValueError("Each shard needs a number of its own")
        if not self._children()[()]:
            raise ValueError("There must be a shard that can take rows")

    @classmethod
    def even(cls, regions: int, racks: int, shards: int) -> "ShardTree":
        """Build a uniformly weighted tree with ``racks`` per region and ``shards`` per rack."""
        positions = enumerate(product(range(regions), range(racks), range(shards)))
        return cls(
            {
                (f"region-{region}", f"rack-{rack}", shard_id): 1.0
                for shard_id, (region, rack, _) in positions
            }
        )

    def with_shard(self, region: str, rack: str, weight: float = 1.0) -> "ShardTree":
        """Return a tree with one more shard, pinning its ancestors so that rows move only into it.

        The shard takes its share of rows from its rack, from its region if the rack is new, or from
        the whole tree if the region is new.
        """
        children = self._children()
        shard_id = max(path[2] for path in self.shards) + 1
        ancestor_weights = {
            path: children[path[:-1]].get(path) for path in [(region,), (region, rack)]
        }
        pinned = {
            path: node_weight
            for path, node_weight in ancestor_weights.items()
            if node_weight
        }
        shards = {**self.shards, (region, rack, shard_id): weight}
        return ShardTree(shards, {**self.pinned, **pinned}, self.seed)

    def place(self, key: Column) -> Column:
        """Return the ``region``, ``rack`` and ``shard`` struct for a key, hashed as a string."""
        key_hash = xxhash64(lit(self.seed), key.cast("string"))

        def score_child(child: Column) -> Column:
            score = -log(uniform(key_hash, child["name"])) / child["weight"]
            return struct(score.alias("time"), child["node"].alias("node"))

        children, paths, node = self._children(), [()], lit(0)
        for _ in LEVELS:
            sibling_groups = [children[parent] for parent in paths]
            paths = [path for siblings in sibling_groups for path in siblings]
            node_ids = {path: index for index, path in enumerate(paths)}
            lookup_table = [
                [
                    {"node": node_ids[p], "name": json.dumps(p), "weight": w}
                    for p, w in siblings.items()
                ]
                for siblings in sibling_groups
            ]
            candidates = _array_literal(lookup_table, _CHILD_NODES_TYPE)[node]
            node = array_min(transform(candidates, score_child))["node"]
        placements = [dict(zip(LEVELS, path)) for path in paths]
        return _array_literal(
            placements, "struct<region: string, rack: string, shard: int>"
        )[node]

    def _children(self) -> dict[tuple, dict[tuple, float]]:
        """Map each node to its children's paths and weights, omitting any that can't take rows."""
        children, level_weights = defaultdict(dict), self.shards
        for _ in LEVELS:
            active_nodes = {
                path: weight
                for path, weight in sorted(level_weights.items())
                if weight > 0
            }
            for path, weight in active_nodes.items():
                children[path[:-1]][path] = weight
            parents = {path[:-1] for path in active_nodes}
            level_weights = {
                path: self.pinned.get(path, sum(children[path].values()))
                for path in parents
            }
        return children


def assign_shards(
    df: DataFrame, tree: ShardTree, key_column: str = "doc_id"
) -> DataFrame:
    """Add or replace the ``region``, ``rack`` and ``shard`` columns without a shuffle.

    Assignment depends only on the key, so rows with the same key are co-located regardless of text
    length. Null is treated like any other key. Empty input produces empty output.
    """
    temp_column = unique_column_name(df, "place")
    sharded_df = df.withColumn(temp_column, tree.place(col(key_column)))
    return sharded_df.withColumns(
        {level: col(temp_column)[level] for level in LEVELS}
    ).drop(temp_column)


def with_slots(sharded_df: DataFrame, key_column: str = "doc_id") -> DataFrame:
    """Add ``slot``, a zero-based row number by key in each ``shard``, using many tasks per shard.

    Null keys sort first, and rows with duplicate keys get consecutive slots in arbitrary order.
    """
    return with_offsets(sharded_df, ["shard"], [key_column], lit(1), "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new ``path``, partitioned by shard and rebalanced for file size."""
    sharded_df.hint("rebalance", "shard").write.partitionBy(*LEVELS).parquet(path)


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array that the optimizer constant-folds into one literal, regardless of size."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
