"""Connected components using union-find within partitions and pointer jumping across them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from shelfcast.llm.frames import configure_executors
from shelfcast.operators.relations import lookup_join, explode_rows
from shelfcast.sources.parquet import staged

MAX_EDGES_PER_TASK = 2_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``id`` to its ``component_id``, given edges between ``id`` and ``other``.

    The component id is the smallest id in the component. That root node has no output row.

    Each edge becomes a parent pointer from the larger id to the smaller. Each iteration partitions
    the pointers by id, runs union-find within each partition, and replaces parents with
    grandparents. Partitioning by source id prevents a component's root from becoming a hot key.
    """
    configure_executors(edges_df.sparkSession)
    pointers_df = edges_df.filter(col("id") != col("other")).select(
        greatest("id", "other").alias("id"), least("id", "other").alias("parent")
    )
    while True:
        partitioned_df = pointers_df.repartition("id").sortWithinPartitions("id")
        pointers_df = staged(partitioned_df.mapInArrow(_merged, "id long, parent long"))
        unconverged_df = staged(_find_unconverged_nodes(pointers_df))
        if unconverged_df.isEmpty():
            return pointers_df.withColumnRenamed("parent", "component_id")
        pointers_df = lookup_join(
            pointers_df, unconverged_df, ["parent"], "left"
        ).select("id", coalesce("grandparent", "parent").alias("parent"))


def union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair of 0-indexed nodes and return the smallest node in each node's component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots


def min_connected_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each pair of rows and return the smallest id in each row's component."""
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    return unique_ids[union_find(len(unique_ids), nodes[left], nodes[right])][nodes]


def _find_unconverged_nodes(pointers_df: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or a parent and children, with their smallest parent."""
    endpoints = explode_rows(
        {"parent": col("id"), "grandparent": col("parent")},
        {"parent": col("parent"), "grandparent": lit(None).cast("long")},
    )
    return (
        pointers_df.select(endpoints)
        .groupBy("parent")
        .agg(F.min("grandparent").alias("grandparent"), count("*").alias("ends"))
        .filter(col("grandparent").isNotNull() & (col("ends") > 1))
        .drop("ends")
    )


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_EDGES_PER_TASK:
            yield _resolve_roots(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _resolve_roots(pa.Table.from_batches(buffer))


def _resolve_roots(pointers: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [pointers["id"].to_numpy(), pointers["parent"].to_numpy()]
    )
    ids, nodes = np.unique(endpoints, return_inverse=True)
    roots = ids[union_find(len(ids), *np.split(nodes, 2))]
    return pa.record_batch({"id": ids[ids != roots], "parent": roots[ids != roots]})
