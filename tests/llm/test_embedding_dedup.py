import math

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.embedding_dedup import SearchConfig, find_embedding_duplicates
from tests.llm.corpus import find_connected_components

VECTORS_SCHEMA = (
    "vec_id long, embedding array<double>, label int, key string, rank string"
)


def table(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra", "extra") for row in rows], VECTORS_SCHEMA
    )


def get_actual_and_expected_duplicates(
    spark, vectors: np.ndarray, labels: np.ndarray, config: SearchConfig
):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= config.threshold) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    embeddings = pa.table(
        {"vec_id": range(len(vectors)), "embedding": list(vectors), "label": labels}
    )
    actual = (
        find_embedding_duplicates(spark.createDataFrame(embeddings), config)
        .orderBy("vec_id")
        .toPandas()
    )
    return actual, adjacency


@pytest.mark.parametrize("block", [32, 1024])
def test_counts_each_link_once_in_cluster_larger_than_window(spark, as_if_large, block):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 24))
    vectors[:300] = vectors[0] + 0.2 * rng.normal(size=(300, 24))
    vectors[300:340] = vectors[1]
    vectors[400:500] = vectors[500:600] + 0.3 * rng.normal(size=(100, 24))
    order = rng.permutation(900)
    config = SearchConfig(
        window=8, recall=1 - 1e-7, block_vectors=block, sweeps_at_once=16
    )
    actual, adjacency = get_actual_and_expected_duplicates(
        spark, vectors[order], order % 2, config
    )
    assert (
        actual.n_links.tolist() == adjacency.sum(axis=1).tolist()
        and actual.n_links.max() > 150
    )
    components = find_connected_components(range(900), zip(*np.nonzero(adjacency)))
    assert actual.component_id.tolist() == list(components.values())
    assert actual.kept.tolist() == [n == root for n, root in components.items()]


@pytest.mark.parametrize("block", [512, 8192])
def test_meets_target_recall_without_false_positives_near_threshold(spark, block):
    rng = np.random.default_rng(1)
    planes = np.linalg.qr(rng.normal(size=(2000, 64, 2)))[0]
    cosines = np.where(np.arange(2000) < 1500, 0.9301, 0.9299)[:, None]
    neighbors = cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1]
    vectors = np.concatenate([planes[..., 0], neighbors])
    config = SearchConfig(window=4, recall=0.9, block_vectors=block)
    actual, adjacency = get_actual_and_expected_duplicates(
        spark, vectors, np.zeros(4000, int), config
    )
    assert (actual.n_links <= adjacency.sum(axis=1)).all()
    assert actual.n_links.sum() >= 0.9 * adjacency.sum() == 0.9 * 3000


def test_counts_cross_bucket_pairs_once(spark):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(400, 3)), rng.integers(1, 3, 400), axis=0)
    config = SearchConfig(window=399, recall=0.98)
    assert config.passes_for(400, 0).per_sweep > 1
    actual, adjacency = get_actual_and_expected_duplicates(
        spark, vectors, np.zeros(len(vectors), int), config
    )
    assert actual.n_links.tolist() == adjacency.sum(axis=1).tolist()


@pytest.mark.parametrize("vectors", [10**3, 10**5, 10**7, 10**10])
def test_planned_passes_meet_target_recall_at_any_table_size(vectors):
    config = SearchConfig(recall=0.95)
    passes = config.passes_for(vectors, vectors / config.block_vectors)
    planes = np.linalg.qr(np.random.default_rng(3).normal(size=(3000, 256, 2)))[0]
    neighbors = 0.93 * planes[..., 0] + math.sqrt(1 - 0.93**2) * planes[..., 1]
    collisions = np.equal(
        passes.stretches(planes[..., 0].copy()), passes.stretches(neighbors)
    )
    assert (
        collisions.any(axis=0).mean() > config.recall - 0.015
    )  # Allow four standard errors.
    assert passes.sweeps < len(collisions)


def test_edge_case_vectors_are_singletons_and_duplicates_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (200, [1.0, 2.0], None),
        (201, [1.0, 2.0], None),
        (202, [1.0, 2.0], 2),
    ]
    singletons += [
        (203, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
        (204, [0.5] * 20_000, 1),
    ]
    duplicates = [(7, [1.0, 2.0], 1)] * 2 + [
        (-3, [1e300, 2e300], 1),
        (9, [1e-300, 2e-300], 1),
    ]
    actual = find_embedding_duplicates(table(spark, singletons + duplicates)).collect()
    expected = [(n, 0, n, True) for n, *_ in singletons] + [
        (n, 3, -3, n == -3) for n, *_ in duplicates
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_labels_can_be_ignored(spark):
    df = table(spark, [(1, [1.0, 2.0], None), (2, [1.0, 2.1], 5)])
    assert sorted(find_embedding_duplicates(df, label_column=None).collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(table(spark, [])).isEmpty()
