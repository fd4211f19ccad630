"""Near-duplicate embedding detection using random-hyperplane locality-sensitive hashing (LSH).

Each pass sorts the vectors by a hash of sign bits, which puts similar vectors near each other, and
compares each with a sliding window of neighbours. The window also extends to the end of the LSH
*bucket* (the vectors sharing a hash prefix), so a cluster larger than the window loses no links.

The passes of one *sweep* share a short hash prefix, which partitions the vectors into task-sized
*cells*. One shuffle by cell therefore serves the whole sweep, and each pass sorts within the cell.
An oversized cell is split into blocks, and each pair of blocks is compared in a separate *tile*.

A pair is counted in the first pass in which it shares a bucket, so a tile returns only a count per
vector and enough links to connect the components. Only the rare window-only pairs, which fall in
the same window but never share a bucket, are emitted individually, with the ``stray`` column set.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from shelfcast.llm.components import connected_components, union_find
from shelfcast.llm.frames import configure_executors, shuffle_cleanup
from shelfcast.llm.hashing import fingerprint_128
from shelfcast.operators.relations import lookup_join, repartition_by_key
from shelfcast.sources.parquet import staged

HASH_BITS = 40

# Shuffling the vectors costs about as much as this many in-task passes.
_SHUFFLE_COST = 8
_MAX_PASSES_PER_SWEEP = 32

# Number of rows and columns of the cosine similarity matrix computed at once.
_STRIP, _SPAN = 256, 2048

_KEY_TYPE = "struct<high: long, low: long>"
_TILE_RESULT_SCHEMA = (
    f"key {_KEY_TYPE}, id long, other long, n_links long, stray {_KEY_TYPE}"
)


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold, recall target and resource limits for the LSH search.

    Two vectors are linked if their cosine similarity is at least ``threshold``. A pass compares a
    vector with ``window`` neighbours on either side. Enough passes are run to find a pair exactly
    at the threshold with probability ``recall``, at any table size. Closer pairs get higher recall.

    A task holds one or two blocks of at most about ``block_vectors`` vectors and ``block_values``
    elements. Shuffle files for ``sweeps_at_once`` sweeps are on disk at a time.
    """

    threshold: float = 0.93
    window: int = 512
    recall: float = 0.999
    seed: int = 0
    block_vectors: int = 1 << 15
    block_values: int = 1 << 22
    sweeps_at_once: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1], and the recall in (0, 1)"
            )
        if (
            min(self.window, self.block_vectors, self.block_values, self.sweeps_at_once)
            < 1
        ):
            raise ValueError(
                "The window, the block sizes and the sweeps must be 1 or more"
            )

    def blocks_for(self, num_vectors: Column, num_values: Column) -> Column:
        """Return the fractional number of blocks needed for the given vector and element counts."""
        return greatest(
            num_vectors / self.block_vectors, num_values / self.block_values
        )

    def passes_for(self, num_vectors: int, num_blocks: float) -> "Passes":
        """Choose the cheapest passes that meet the recall target for a group of the given size.

        Cell sizes are skewed, so the target is half a block. The target bucket size is one window.
        """

        def required_bits(num_partitions: float) -> int:
            return min(math.ceil(math.log2(max(num_partitions, 1))), HASH_BITS)

        cell_bits = required_bits(2 * num_blocks)
        bucket_bits = max(required_bits(num_vectors / self.window), cell_bits)
        p_bit_match = 1 - math.acos(self.threshold) / math.pi

        def required_sweeps(num_passes: int) -> int:
            sweep_recall = p_bit_match**cell_bits * (
                1 - (1 - p_bit_match ** (bucket_bits - cell_bits)) ** num_passes
            )
            return (
                math.ceil(math.log1p(-self.recall) / math.log1p(-sweep_recall))
                if sweep_recall < 1
                else 1
            )

        candidates = range(1, _MAX_PASSES_PER_SWEEP + 1)
        per_sweep = min(
            candidates, key=lambda n: required_sweeps(n) * (_SHUFFLE_COST + n)
        )
        return Passes(
            required_sweeps(per_sweep), per_sweep, cell_bits, bucket_bits, self.seed
        )


@dataclass(frozen=True)
class Passes:
    """LSH hash functions and the prefix lengths of cells and buckets (``stretch_bits``)."""

    sweeps: int
    per_sweep: int
    cell_bits: int
    stretch_bits: int
    seed: int

    def codes(
        self, unit_vectors: np.ndarray, sweep: int, num_bits: int
    ) -> Iterator[np.ndarray]:
        """For each pass of a sweep, yield every row's first ``num_bits`` hash bits as an integer."""
        rng = np.random.default_rng([self.seed, sweep])
        planes = rng.standard_normal((num_bits, self.per_sweep, unit_vectors.shape[1]))
        planes[: self.cell_bits] = planes[: self.cell_bits, :1]
        for pass_planes in planes.swapaxes(0, 1):
            yield (unit_vectors @ pass_planes.T > 0) @ (1 << np.arange(num_bits)[::-1])

    def stretches(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Return each row's LSH bucket for every pass of every sweep."""
        dtype = np.min_scalar_type((1 << self.stretch_bits) - 1)
        codes_by_sweep = (
            self.codes(unit_vectors, sweep, self.stretch_bits)
            for sweep in range(self.sweeps)
        )
        return [
            codes.astype(dtype)
            for sweep_codes in codes_by_sweep
            for codes in sweep_codes
        ]


def find_embedding_duplicates(
    df: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``n_links`` counts the other rows directly linked to a row, using double-precision cosine
    similarity. Each connected component is identified by its smallest integer id, which is kept.
    Vectors link only if they have the same length and, unless ``label_column`` is None, label.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros, or
    has a null or non-finite element. A null id gets a null component and is kept. Duplicate rows
    link to each other like any identical vectors. Other columns are ignored, and empty input
    returns an empty result.
    """
    configure_executors(df.sparkSession)
    keyed = _add_group_and_key(df, id_column, vector_column, label_column)
    with shuffle_cleanup(df.sparkSession):
        # Deduplicate identical vectors before the search, and weight each by its row count.
        vectors = staged(
            keyed.filter("key IS NOT NULL")
            .groupBy("key", "group", "vector")
            .agg(F.min("id").alias("id"), count("*").alias("copies"))
        )
        links = _run_sweeps(vectors, config)
    components = connected_components(links.select("id", "other"))
    counts = links.filter("stray IS NULL").unionByName(
        links.filter("stray IS NOT NULL").distinct()
    )
    linked_vectors = (
        vectors.join(
            counts.groupBy("key").agg(F.sum("n_links").alias("n_links")), "key", "left"
        )
        .withColumn("n_links", zeroifnull("n_links") + col("copies") - 1)
        .filter("n_links > 0")
        .join(components, "id", "left")
        .select("key", "n_links", coalesce("component_id", "id").alias("component_id"))
    )
    component_id = coalesce("component_id", "id")
    return lookup_join(
        keyed.select("id", "key"), staged(linked_vectors), ["key"], "left"
    ).select(
        col("id").alias("vec_id"),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _add_group_and_key(
    df: DataFrame, id_column: str, vector_column: str, label_column: str | None
) -> DataFrame:
    """Add a comparison ``group`` and a fingerprint ``key``, which is null for invalid rows."""
    vector = col(vector_column)
    label = col(label_column).cast("string") if label_column else lit("")
    projected = df.select(
        col(id_column).cast("long").alias("id"),
        concat(array_size(vector).cast("string"), lit(":"), label).alias("group"),
        vector.alias("vector"),
    )
    is_valid = (
        col("id").isNotNull()
        & col("group").isNotNull()
        & forall("vector", lambda value: F.abs(value) < math.inf)
        & exists("vector", lambda value: value != 0)
    )
    return projected.withColumn(
        "key", when(is_valid, fingerprint_128(col("group"), col("vector")))
    )


def _run_sweeps(vectors: DataFrame, config: SearchConfig) -> DataFrame:
    """Union all tile results, staging every few sweeps to limit recomputation on executor loss."""
    num_blocks = config.blocks_for(count("*"), F.sum("length")).alias("blocks")
    vectors = vectors.withColumn("length", array_size("vector"))
    group_sizes = vectors.groupBy("group").agg(count("*").alias("vectors"), num_blocks)
    max_sizes = group_sizes.agg(
        *(zeroifnull(F.max(name)) for name in ("vectors", "blocks"))
    ).first()
    passes = config.passes_for(*max_sizes)
    cell_keys = ["sweep", "group", "cell"]
    tile_keys = ["sweep", "group", "cell", "low", "high"]

    def process_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, config, passes)

    results = []
    for first_sweep in range(0, passes.sweeps, config.sweeps_at_once):
        with_cells = _assign_cells(
            vectors, passes, range(passes.sweeps)[first_sweep:][: config.sweeps_at_once]
        )
        oversized_cells = staged(
            with_cells.groupBy(*cell_keys).agg(num_blocks).filter("blocks > 1")
        )
        tiles = repartition_by_key(
            _assign_tiles(lookup_join(with_cells, oversized_cells, cell_keys, "left")),
            tile_keys,
        )
        results.append(
            staged(
                tiles.groupBy(*tile_keys).applyInArrow(
                    process_tile, _TILE_RESULT_SCHEMA
                )
            )
        )
    return reduce(DataFrame.unionByName, results)


def _assign_cells(vectors: DataFrame, passes: Passes, sweeps: range) -> DataFrame:
    """Explode each vector into one row per ``sweep``, with its ``cell`` for that sweep."""

    @arrow_udf("array<long>")
    def compute_cells(batch: pa.Array) -> pa.Array:
        lengths = batch.value_lengths().to_numpy()
        cells = np.empty((len(batch), len(sweeps)), np.int64)
        for length in np.unique(lengths):
            unit_vectors = _normalize_vectors(batch.filter(lengths == length))
            codes = [
                next(passes.codes(unit_vectors, sweep, passes.cell_bits))
                for sweep in sweeps
            ]
            cells[lengths == length] = np.column_stack(codes)
        return pa.ListArray.from_arrays(
            np.arange(len(cells) + 1) * len(sweeps), cells.ravel()
        )

    exploded = vectors.select(
        "*", posexplode(compute_cells("vector")).alias("sweep", "cell")
    )
    return exploded.withColumn("sweep", col("sweep") + sweeps.start)


def _assign_tiles(vectors: DataFrame) -> DataFrame:
    """Hash each vector to a ``block`` of its cell and replicate it to every tile with that block."""
    num_blocks = ceil(coalesce("blocks", lit(1)))
    return (
        vectors.withColumn("block", pmod("key.low", num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("length", "blocks", "partner")
    )


def _find_tile_links(tile: pa.Table, config: SearchConfig, passes: Passes) -> pa.Table:
    """Run one sweep on a tile and return link counts, component roots and window-only pairs."""
    tile = tile.take(
        np.lexsort([tile.flatten()[name].to_numpy() for name in ("key.high", "id")])
    )
    sweep, low, high = (tile[name][0].as_py() for name in ("sweep", "low", "high"))
    ids, copies, blocks = (tile[name].to_numpy() for name in ("id", "copies", "block"))
    unit_vectors = _normalize_vectors(tile["vector"].combine_chunks())
    buckets_by_pass = passes.stretches(unit_vectors)

    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    window_only_pairs = set()
    codes_by_pass = passes.codes(unit_vectors, sweep, HASH_BITS)
    for pass_idx, codes in enumerate(codes_by_pass, sweep * passes.per_sweep):
        for pairs in _iter_similar_pairs(
            unit_vectors, codes, buckets_by_pass[pass_idx], config
        ):
            pairs = pairs[:, (blocks[pairs[0]] == blocks[pairs[1]]) == (low == high)]
            first_pass = _first_shared_pass(buckets_by_pass, *pairs)
            left, right = pairs[:, first_pass == pass_idx]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            window_only_pairs.update(map(tuple, pairs[:, first_pass < 0].T.tolist()))
            pair_roots = roots[pairs]
            if (needs_merge := pair_roots[0] != pair_roots[1]).any():
                roots = union_find(len(ids), *pair_roots[:, needs_merge])[roots]

    keys = tile["key"]
    linked_idx = np.flatnonzero(link_counts)
    src, dst = (
        np.array(
            [*window_only_pairs, *(pair[::-1] for pair in window_only_pairs)], np.int64
        )
        .reshape(-1, 2)
        .T
    )
    null_keys = pa.nulls(len(linked_idx), keys.type)
    count_columns = [
        keys.take(linked_idx),
        ids[linked_idx],
        ids[roots[linked_idx]],
        link_counts[linked_idx],
        null_keys,
    ]
    pair_columns = [keys.take(src), ids[src], ids[dst], copies[dst], keys.take(dst)]
    names = ["key", "id", "other", "n_links", "stray"]
    return pa.concat_tables(
        [pa.table(count_columns, names), pa.table(pair_columns, names)]
    )


def _iter_similar_pairs(
    unit_vectors: np.ndarray,
    codes: np.ndarray,
    buckets: np.ndarray,
    config: SearchConfig,
) -> Iterator[np.ndarray]:
    """Sort the rows by hash code and yield the similar pairs within each window, in chunks."""
    order = np.argsort(codes, kind="stable")
    unit_vectors = unit_vectors[order]
    buckets = buckets[order]
    window_ends = np.minimum(np.arange(len(order)) + config.window + 1, len(order))
    search_ends = np.maximum(window_ends, buckets.searchsorted(buckets, side="right"))
    for row_start in range(0, len(order), _STRIP):
        candidates = unit_vectors[: search_ends[row_start : row_start + _STRIP][-1]]
        for col_start in range(row_start, len(candidates), _SPAN):
            similarities = (
                unit_vectors[row_start : row_start + _STRIP]
                @ candidates[col_start : col_start + _SPAN].T
            )
            matches = np.flatnonzero(similarities >= config.threshold)
            left, right = pairs = np.stack(
                np.divmod(matches, similarities.shape[1])
            ) + [[row_start], [col_start]]
            yield order[pairs[:, (left < right) & (right < search_ends[left])]]


def _first_shared_pass(
    buckets_by_pass: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the first pass in which each pair of rows shares a bucket, or -1 if there is none."""
    first_pass = np.full(len(left), -1)
    pending = np.arange(len(left))
    for pass_idx, buckets in enumerate(buckets_by_pass):
        if not len(pending):
            break
        same_bucket = buckets[left[pending]] == buckets[right[pending]]
        first_pass[pending[same_bucket]], pending = pass_idx, pending[~same_bucket]
    return first_pass


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    matrix /= np.abs(matrix).max(
        axis=1, keepdims=True
    )  # Rescale to avoid overflow when squaring.
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
