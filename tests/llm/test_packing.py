import tracemalloc
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.packing import (
    SEQUENCE_COSTS,
    pack_best_fit,
    pack_documents,
    pack_lengths,
    pack_sequences,
)
from tests.llm.corpus import documents, generate_text

# Sequence length 8 has the lowest cost per token.
COSTS = {4: 6, 8: 9, 16: 20}


def assert_valid_packing(plan, lengths: list[tuple], costs) -> None:
    """Assert that each token is packed once, in minimally sized bins with no gaps or overlaps."""
    for _, chunks in plan.sort_values("bin_offset").groupby("bin_id"):
        assert list(chunks.bin_offset) == [0, *chunks.n_tokens.cumsum()][:-1]
        assert set(chunks.capacity) == {
            min(n for n in costs if n >= chunks.n_tokens.sum())
        }
    max_capacity = max(costs)
    expected = [
        (doc_id, start, min(max_capacity, length - start))
        for doc_id, length in lengths
        for start in range(0, length, max_capacity)
    ]
    assert Counter(zip(plan.doc_id, plan.doc_offset, plan.n_tokens)) == Counter(
        expected
    )


def to_pandas(plan):
    return plan.toArrow().to_pandas(integer_object_nulls=True)


def test_best_fit_opens_cheapest_bin_size_then_shrinks_to_fit():
    bins, offsets, capacities = pack_best_fit([10, 7, 5, 4, 3, 3, 1], COSTS)
    assert bins == [0, 1, 0, 2, 2, 3, 0]
    assert offsets == [0, 0, 10, 0, 4, 0, 15]
    assert capacities == [16, 8, 8, 4]
    assert pack_best_fit([6, 6], {6: 7, 10: 10}) == ([0, 1], [0, 0], [6, 6])


@given(st.lists(st.integers(1, 16), max_size=40))
def test_best_fit_matches_brute_force(lengths):
    free_space, expected = [], []
    for index, length in enumerate(lengths):
        if all(space < length for space in free_space):
            remaining_tokens, sizes = sum(lengths[index:]), [
                n for n in COSTS if n >= length
            ]
            free_space.append(
                min(sizes, key=lambda n: COSTS[n] / min(n, remaining_tokens))
            )
        expected.append(
            free_space.index(min(space for space in free_space if space >= length))
        )
        free_space[expected[-1]] -= length
    assert pack_best_fit(lengths, COSTS)[0] == expected


def test_packing_has_high_utilization_and_ignores_row_order(spark):
    lengths = spark.range(6000).selectExpr(
        "id AS doc_id", "int(exp(3 + id % 97 / 14)) AS n_tokens"
    )
    plan = to_pandas(pack_lengths(lengths, pool_pieces=2000))
    assert_valid_packing(plan, lengths.collect(), SEQUENCE_COSTS)
    capacities = plan.groupby("bin_id").capacity.first()
    assert plan.n_tokens.sum() > 0.98 * capacities.sum() and capacities.nunique() > 1
    repartitioned_plan = pack_lengths(
        lengths.repartition(3), pool_pieces=2000
    ).collect()
    assert sorted(repartitioned_plan) == sorted(plan.itertuples(index=False))


def test_duplicate_rows_do_not_skew_pools(spark):
    lengths = spark.range(5000).selectExpr("7 AS doc_id", "3 AS n_tokens")
    plan = to_pandas(pack_lengths(lengths, COSTS, pool_pieces=500))
    assert sorted(plan.copy_no) == list(range(5000))
    assert (plan.bin_id // 2**32).value_counts().max() < 750


def test_packs_every_edge_case_row(odd, vocabulary):
    lengths = [
        (row.doc_id, len(vocabulary.encode(row.text or "")) + 1)
        for row in odd.collect()
    ]
    assert_valid_packing(
        to_pandas(pack_documents(odd, vocabulary)), lengths, SEQUENCE_COSTS
    )


def test_sequences_match_plan_and_contain_every_token_once(spark, odd, vocabulary):
    duplicate_id_docs = spark.createDataFrame(
        documents([(None, "a b"), (None, "c d"), (3, "e"), (3, "f")])
    )
    docs = duplicate_id_docs.unionByName(odd.select(*duplicate_id_docs.columns))
    eot_token = vocabulary.end_of_text
    expected = Counter()
    actual = Counter()
    placements = Counter()
    for row in docs.collect():
        token_ids = (*vocabulary.encode(row.text or "").tolist(), eot_token)
        expected.update(
            (row.doc_id, token_ids[n : n + 8192])
            for n in range(0, len(token_ids), 8192)
        )
    for row in pack_sequences(docs, vocabulary).collect():
        assert row.token_ids[row.n_tokens :] == [eot_token] * (
            row.capacity - row.n_tokens
        )
        for doc_id, (start, stop) in zip(
            row.doc_ids, pairwise(row.boundaries), strict=True
        ):
            actual[doc_id, tuple(row.token_ids[start:stop])] += 1
            placements[row.bin_id, row.capacity, start, doc_id] += 1
    assert actual == expected
    assert placements == Counter(
        row[:4] for row in pack_documents(docs, vocabulary).collect()
    )


def test_empty_input_and_invalid_lengths_return_no_rows(spark, odd, vocabulary):
    assert pack_documents(odd.limit(0), vocabulary).isEmpty()
    assert pack_sequences(odd.limit(0), vocabulary).isEmpty()
    lengths = spark.createDataFrame(
        [(1, None), (2, 0), (3, -1)], "doc_id int, n_tokens int"
    )
    assert pack_lengths(lengths).isEmpty()
    with pytest.raises(ValueError, match="sequence length"):
        pack_lengths(lengths, {})


def test_token_counting_peak_memory_is_below_input_size(vocabulary):
    texts = ["", *(generate_text(2000 + n, n) for n in range(10))]
    batch = pa.array(texts * 500)
    tracemalloc.start()
    try:
        counts = vocabulary.count_all(batch)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < batch.nbytes
    assert counts.to_pylist() == [len(vocabulary.encode(text)) for text in texts] * 500
    assert vocabulary.count_all(batch[:0]).to_pylist() == []
