import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from shelfcast.llm import near_dedup, superminhash
from shelfcast.llm.hashing import hash_uint64
from shelfcast.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from shelfcast.llm.superminhash import NUM_SLOTS
from tests.llm.corpus import (
    documents,
    edit_words,
    generate_text,
    find_connected_components,
)


def shingles(text: str) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {()}


def assert_matches_brute_force(
    spark, texts: list[str], config: SimilarityConfig
) -> dict[int, int]:
    shingle_sets = list(map(shingles, texts))
    threshold = Fraction(str(config.threshold))
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and len(shingle_sets[a] & shingle_sets[b])
        >= threshold * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected = find_connected_components(range(len(shingle_sets)), edges)
    actual = find_near_duplicates(
        spark.createDataFrame(documents(list(enumerate(texts)))), config
    )
    assert sorted(actual.collect()) == [
        (n, len(shingle_sets[n]), c, n == c) for n, c in expected.items()
    ]
    return expected


@pytest.mark.parametrize("size", [1, 3, 40, 300])
def test_early_termination_matches_full_permutation_signature(size):
    elements = hash_uint64(np.arange(size, dtype=np.uint64), 999)
    hashes = np.array(
        [hash_uint64(elements, rank) for rank in range(NUM_SLOTS)]
    ).T.tolist()
    expected = [2**64] * NUM_SLOTS
    for element_hashes in hashes:
        slots = list(range(NUM_SLOTS))
        for rank, hash_value in enumerate(element_hashes):
            swap_index = rank + ((hash_value >> 32) * (NUM_SLOTS - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            expected[slots[rank]] = min(
                expected[slots[rank]], (rank << 32) + hash_value % 2**32
            )
    assert (
        superminhash.compute_signatures([elements[:0], elements, elements[:1]])[
            1
        ].tolist()
        == expected
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = hash_uint64(np.arange(600 * 100, dtype=np.uint64)).reshape(600, 100)
    left, right = (
        superminhash.compute_signatures(list(subset))
        for subset in (elements[:, :90], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert estimates.var() < 0.7 * 0.8 * 0.2 / NUM_SLOTS
    band_width = superminhash.slots_per_band(0.8, 1e-5)
    band_keys = (
        superminhash.compute_band_keys(signatures, band_width)
        for signatures in (left, right)
    )
    assert np.equal(*band_keys).any(axis=1).all()


def test_matches_are_exact_at_threshold_and_cluster_transitively(spark):
    words = generate_text(24, 1).split()
    base_text = generate_text(200, 2)
    at_threshold = [" ".join(words), " ".join(words[:21]), " ".join(words[4:])]
    chain = [
        edit_words(base_text, range(10, 10 + 20 * n, 10), "x") for n in (4, 2, 0, 3, 1)
    ]
    short_texts = ["A b\tC", "a\x0bB\r\nc ", "a b", "É", "é", "a\xa0b c", "", " "]
    components = assert_matches_brute_force(
        spark, at_threshold + chain + short_texts, SimilarityConfig(0.85)
    )
    assert list(components.values())[:10] == [0, 0, 2, 3, 3, 3, 3, 3, 8, 8]


def test_cluster_larger_than_block_size_matches_brute_force(spark, as_if_large):
    rng = random.Random(0)
    base_text = generate_text(150)
    variants = [
        edit_words(base_text, rng.sample(range(150), n % 4 + 1), f"w{n % 25}")
        for n in range(150)
    ]
    texts = variants + [base_text] * 30 + [generate_text(150, n) for n in range(1, 20)]
    rng.shuffle(texts)
    components = assert_matches_brute_force(
        spark, texts, SimilarityConfig(0.85, block_documents=4)
    )
    assert 30 < len(set(components.values())) < 150


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    def spy_remaining_tiles(members, similarity):
        unresolved_counts.append(members.count())
        return original_remaining_tiles(members, similarity)

    unresolved_counts = []
    original_remaining_tiles = near_dedup._remaining_tiles
    monkeypatch.setattr(near_dedup, "_remaining_tiles", spy_remaining_tiles)
    texts = [f"{generate_text(100)} {generate_text(35, n)}" for n in range(1, 120)]
    assert_matches_brute_force(spark, texts, SimilarityConfig(block_documents=4))
    assert unresolved_counts == [0]


def test_assigns_component_to_every_edge_case_row(odd):
    actual = {
        (row.doc_id, row.component_id, row.kept)
        for row in find_near_duplicates(odd).collect()
    }
    representatives = {(n, n, True) for n in (1, 2, 3, 4, 5, 7, -9, 2**63 - 1, None)}
    assert actual == representatives | {(6, 5, False), (8, 7, False)}
    expected_rows = {row for row in odd.collect() if row.doc_id not in (6, 8)}
    assert sorted(drop_near_duplicates(odd).collect(), key=str) == sorted(
        expected_rows, key=str
    )


def test_duplicate_ids_match_on_any_text_and_keep_longest(spark):
    short_text = generate_text(50, 1)
    long_text = generate_text(90, 2)
    rows = [
        (1, short_text),
        (1, long_text),
        (1, None),
        (2, f"{short_text} more"),
        (2, generate_text(70, 3)),
    ]
    deduplicated_df = drop_near_duplicates(spark.createDataFrame(documents(rows)))
    assert [row[:2] for row in deduplicated_df.collect()] == [(1, long_text)]


def test_empty_input_returns_no_rows(odd):
    assert find_near_duplicates(odd.limit(0)).isEmpty()
