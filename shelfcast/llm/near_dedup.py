"""Near-duplicate detection using SuperMinHash, LSH banding and exact Jaccard verification.

Candidate pairs are never materialized. The minimum id in an LSH bucket is its *leader*, and all
buckets with the same leader form a *candidate group*. Each group is verified in *tiles*, partitions
of bounded size that each emit only the edges needed to connect their matching documents.

Nearly all groups fit in one tile. An oversized group is first hash-partitioned into tiles, which
connects large clusters of near duplicates at linear cost. Only members that could still match
another component are then compared with the rest, tile by tile, so no connection is missed.

Texts are never shuffled. They are scanned in place, and selected or dropped by row locator. Any
input other than a plain Parquet scan is materialized first, so it is computed only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm import superminhash
from shelfcast.llm.components import connected_components, min_connected_ids
from shelfcast.llm.frames import apply_arrow_udf, as_bytes, configure_executors
from shelfcast.llm.locators import (
    LOCATOR_TYPE,
    row_locator,
    filter_by_locators,
    exclude_by_locators,
    ensure_parquet_path,
)
from shelfcast.operators.relations import lookup_join
from shelfcast.sources.parquet import staged

_SKETCH_SCHEMA = f"id long, locator {LOCATOR_TYPE}, n_shingles long, set_key binary, bands array<long>"
_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and block size limits for near-duplicate detection.

    Two documents match when their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``. ``miss_rate`` bounds the LSH false negative rate at the threshold;
    more similar pairs are missed far less often. A tile holds one or two blocks, each limited to
    roughly ``block_documents`` documents and ``block_shingles`` shingles. Block sizes don't affect
    the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5
    block_documents: int = 512
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs a word"
            )

    def blocks_for(self, documents: Column, shingles: Column) -> Column:
        """Return the number of blocks needed for the given document and shingle counts."""
        return ceil(
            greatest(documents / self.block_documents, shingles / self.block_shingles)
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Each connected component is identified by its minimum integer id, and that document is kept.
    Texts are never truncated. Null texts and texts without words match nothing. Rows with a null id
    also match nothing; they get a null component and are kept. Rows that share an id are treated as
    one document, which can match on any of its texts. Other columns are ignored. Empty input
    produces empty output.
    """
    source_df = docs.sparkSession.read.parquet(
        ensure_parquet_path(docs, [id_column, text_column])
    )
    sketches, components = _cluster_documents(
        source_df, similarity, id_column, text_column
    )
    return lookup_join(
        sketches.select("id", "n_shingles"), components, ["id"], "left"
    ).select(
        col("id").alias("doc_id"),
        "n_shingles",
        coalesce("component_id", "id").alias("component_id"),
        col("component_id").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns.

    Rows that share an id are deduplicated to a single row with the highest shingle count.
    """
    source_df = docs.sparkSession.read.parquet(ensure_parquet_path(docs))
    sketches, components = _cluster_documents(
        source_df, similarity, id_column, text_column
    )
    to_drop = lookup_join(
        sketches, components.select("id"), ["id"], "left_semi"
    ).select("locator")
    duplicate_ids = staged(
        sketches.groupBy("id").count().filter("count > 1 AND id IS NOT NULL")
    )
    if not duplicate_ids.isEmpty():
        duplicates = lookup_join(sketches, duplicate_ids, ["id"], "left_semi")
        best_locator = F.max(struct("n_shingles", "set_key", "locator"))[
            "locator"
        ].alias("chosen")
        with_best = lookup_join(
            duplicates, staged(duplicates.groupBy("id").agg(best_locator)), ["id"]
        )
        to_drop = to_drop.unionByName(
            with_best.filter("locator != chosen").select("locator")
        )
    rows = source_df.select(struct("*").alias("document"), row_locator(source_df))
    return exclude_by_locators(rows, to_drop).select("document.*")


def _cluster_documents(
    source_df: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's sketch, and the ``component_id`` of each non-root ``id``."""
    configure_executors(source_df.sparkSession)
    doc_id = col(id_column).cast("long")
    text = as_bytes(text_column)
    texts = source_df.select(
        doc_id.alias("id"), row_locator(source_df), text.alias("text")
    )
    sketches = staged(
        texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
    )

    # Link documents with identical shingle sets directly, and run LSH on one representative.
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    duplicate_sets = valid_sketches.groupBy("set_key").agg(
        F.min("id").alias("other"), count("*").alias("rows")
    )
    duplicate_sets = staged(duplicate_sets.filter("rows > 1").drop("rows"))
    with_representative = lookup_join(
        valid_sketches, duplicate_sets, ["set_key"], "left"
    )
    members = _build_candidate_groups(
        with_representative.filter("other IS NULL OR other = id")
    )
    shingle_sets = _build_shingle_sets(
        texts, valid_sketches.drop("bands"), members, similarity
    )
    edges = _verify_candidates(members, shingle_sets, similarity)
    exact_match_edges = with_representative.filter("other != id").select("id", "other")
    return sketches.drop("bands"), connected_components(
        edges.unionByName(exact_match_edges)
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return each ``leader`` with the ``id`` and ``n_shingles`` of all documents in its buckets."""
    entries = sketches.select("id", "n_shingles", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("leader"), count("*").alias("size")
    )
    shared_buckets = staged(buckets.filter("size > 1").drop("size"))
    return staged(
        lookup_join(entries, shared_buckets, ["bucket"]).drop("bucket").distinct()
    )


def _build_shingle_sets(
    texts: DataFrame,
    sketches: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Materialize ``shingles`` for each candidate ``id``. Other documents' sets are never stored."""

    def compute_shingles(text: bytes) -> np.ndarray:
        return superminhash.hash_shingles(text, similarity.shingle_words).view(np.int64)

    candidates = lookup_join(sketches, members.select("id"), ["id"], "left_semi")
    locators = candidates.groupBy("id", "set_key").agg(
        F.min("locator").alias("locator")
    )
    shingles = apply_arrow_udf(
        texts.sparkSession, compute_shingles, col("text"), pa.list_(pa.int64())
    )
    return staged(
        filter_by_locators(texts, locators).select("id", shingles.alias("shingles"))
    )


def _verify_candidates(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that transitively connect every matching pair within each candidate group."""
    num_blocks = similarity.blocks_for(count("*"), F.sum("n_shingles")).alias("blocks")
    oversized_groups = staged(
        members.groupBy("leader").agg(num_blocks).filter("blocks > 1")
    )
    members = lookup_join(members, oversized_groups, ["leader"], "left").fillna(
        {"blocks": 1}
    )

    # A second, independent round of hash partitioning connects the blocks of the first.
    rounds = explode(sequence(lit(1), least("blocks", lit(2))))
    tile = array("deal", pmod(xxhash64("id", "leader", "deal"), "blocks"))
    edges = _compare_shingle_sets(
        members.withColumn("deal", rounds).withColumn("tile", tile),
        shingle_sets,
        similarity,
    )
    if oversized_groups.isEmpty():
        return edges

    partial_components = connected_components(edges)
    labelled = lookup_join(
        members.filter("blocks > 1"), partial_components, ["id"], "left"
    ).select("leader", "id", coalesce("component_id", "id").alias("component"))
    member_sets = staged(
        lookup_join(shingle_sets, labelled.select("id"), ["id"], "left_semi")
    )
    unresolved = _find_unresolved_candidates(labelled, member_sets, similarity)
    remaining_edges = _compare_shingle_sets(
        _remaining_tiles(unresolved, similarity), member_sets, similarity
    )
    return remaining_edges.unionByName(
        partial_components.withColumnRenamed("component_id", "other")
    )


def _find_unresolved_candidates(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members that could still match another component in their candidate group.

    A match requires at least the threshold fraction of the member's shingles to occur in other
    components. This prunes, at linear cost, large groups of documents that share only a passage.
    """
    member_keys = ["leader", "id", "component", "n_shingles"]
    shingle_keys = ["leader", "shingle"]
    member_shingles = (
        members.join(shingle_sets, "id")
        .withColumn("n_shingles", size("shingles").cast("long"))
        .select(*member_keys, explode("shingles").alias("shingle"))
    )
    is_cross_component = (F.min("component") != F.max("component")).alias("contested")
    shared_shingles = staged(
        member_shingles.groupBy(*shingle_keys)
        .agg(is_cross_component)
        .filter("contested")
        .select(*shingle_keys)
    )
    numerator, denominator = _as_ratio(similarity.threshold)
    overlap_counts = (
        lookup_join(member_shingles, shared_shingles, shingle_keys, "left_semi")
        .groupBy(*member_keys)
        .count()
    )
    return staged(
        overlap_counts.filter(
            f"count * {denominator} >= n_shingles * {numerator}"
        ).drop("count")
    )


def _remaining_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build tiles that pair each block outside a group's largest component with all its blocks."""
    components = members.groupBy("leader", "component").agg(
        count("*").alias("documents"), F.sum("n_shingles").alias("shingles")
    )
    largest = F.max(struct("documents", "shingles", "component"))
    other_sizes = [
        F.sum(metric) - largest[metric] for metric in ("documents", "shingles")
    ]
    block_counts = components.groupBy("leader").agg(
        largest["component"].alias("main"),
        similarity.blocks_for(largest["documents"], largest["shingles"]).alias(
            "main_blocks"
        ),
        similarity.blocks_for(*other_sizes).alias("loose_blocks"),
    )
    with_counts = lookup_join(
        members, staged(block_counts.filter("loose_blocks > 0")), ["leader"]
    )

    is_outside_main = col("component") != col("main")
    id_hash = xxhash64("id")
    num_other_blocks = col("loose_blocks")
    num_main_blocks = col("main_blocks")
    block_id = when(is_outside_main, pmod(id_hash, num_other_blocks))
    block_id = block_id.otherwise(num_other_blocks + pmod(id_hash, num_main_blocks))
    num_pairs = num_other_blocks + when(is_outside_main, num_main_blocks).otherwise(0)
    paired = with_counts.withColumn("partner", explode(sequence(lit(0), num_pairs - 1)))
    return paired.withColumn("tile", sort_array(array(block_id, "partner")))


def _compare_shingle_sets(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the full shingle sets within each ``(leader, tile)`` group and return the edges."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_spanning_links(tile, similarity.threshold)

    tiles = members.select("leader", "tile", "id").join(shingle_sets, "id")
    return tiles.groupBy("leader", "tile").applyInArrow(
        verify_tile, "id long, other long"
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shingle_words = similarity.shingle_words
    band_width = superminhash.slots_per_band(similarity.threshold, similarity.miss_rate)
    for batch in filter(len, batches):
        shingle_sets = [
            superminhash.hash_shingles(text.as_py(), shingle_words)
            for text in batch["text"]
        ]
        yield pa.record_batch(
            {
                "id": batch["id"],
                "locator": batch["locator"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "set_key": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "bands": list(
                    superminhash.compute_band_keys(
                        superminhash.compute_signatures(shingle_sets), band_width
                    )
                ),
            }
        )


def _find_spanning_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Link each document to the minimum id of its connected component within the tile."""
    ids = tile["id"].to_numpy()
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    intersections = _count_intersections(shingle_sets.flatten().to_numpy(), sizes)
    numerator, denominator = _as_ratio(threshold)
    adjacency = (
        intersections * denominator
        >= (sizes[:, None] + sizes - intersections) * numerator
    )
    roots = min_connected_ids(ids, *np.nonzero(adjacency))
    return pa.table({"id": ids[ids != roots], "other": roots[ids != roots]})


def _count_intersections(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes of concatenated sets by multiplying incidence matrices."""
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_repeat = np.concatenate([[False], shingles[1:] == shingles[:-1]])
    is_shared = is_repeat | np.roll(is_repeat, -1)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE]))
        incidence = np.zeros((len(sizes), columns[batch][-1] - start + 1), np.float32)
        incidence[set_indices[batch], columns[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _as_ratio(threshold: float) -> tuple[int, int]:
    return Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
