import zlib
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import vocabulary as vocabularies
from shelfcast.llm.token_shards import feistel_slots, read_sequences, write_token_shards
from tests.llm.corpus import documents, generate_text


def read_tokens_in_document_order(shard_dir, index_df) -> np.ndarray:
    sequences = list(read_sequences(str(shard_dir)))
    rows = sorted(index_df.collect(), key=lambda row: row.sequence_no)
    assert sorted(row.slot for row in rows) == list(range(len(sequences)))
    assert all(row.crc32 == zlib.crc32(sequences[row.slot]) for row in rows)
    return np.concatenate([sequences[row.slot][: row.n_tokens] for row in rows])


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 256, 1025])
def test_feistel_slots_form_a_permutation(size):
    assert sorted(feistel_slots(np.arange(size), size, "key")) == list(range(size))


def test_feistel_key_determines_pseudorandom_order():
    indexes = np.arange(50_000)
    slots_a, slots_b = (feistel_slots(indexes, len(indexes), key) for key in "ab")
    assert abs(np.corrcoef([indexes, slots_a, slots_b]) - np.eye(3)).max() < 0.02
    assert (feistel_slots(indexes[::7], len(indexes), "a") == slots_a[::7]).all()
    assert 2**40 < feistel_slots(indexes, 2**41 + 1, "a").max() <= 2**41


def test_chunking_long_text_preserves_tokens(vocabulary):
    text = generate_text(9000).replace("ka ", "ka's  \n\n 12 ") + " <|endoftext|>"
    encoding = vocabulary.encoding
    assert vocabulary.encode(text).tolist() == encoding.encode_ordinary(text)
    for pathological_text in (" " * 1_200_000, "a" * 100_000):
        assert (
            encoding.decode(vocabulary.encode(pathological_text).tolist())
            == pathological_text
        )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text(" \n\t\x1c\x85\xa0\u2003\u3000's1a.é€") | st.text(), max_size=5)
)
def test_batch_encoding_matches_per_text_encoding(vocabulary, texts):
    actual = vocabulary.encode_all(pa.array(["cut off", *texts])[1:])
    assert actual.to_pylist() == [vocabulary.encode(text).tolist() for text in texts]


def test_new_words_are_encoded_in_bulk_and_cached_across_batches(vocabulary):
    fresh_vocab = vocabularies.Vocabulary(vocabulary.ranks)
    texts = [" ".join(map(str, range(10_000)))]
    expected = [fresh_vocab.encode(texts[0]).tolist()]
    encoding = fresh_vocab.encoding
    with mock.patch.object(
        encoding, "encode_to_numpy", wraps=encoding.encode_to_numpy
    ) as encode_spy:
        assert fresh_vocab.encode_all(pa.array(texts)).to_pylist() == expected
        assert fresh_vocab.encode_all(pa.array(texts)).to_pylist() == expected
    assert encode_spy.call_count == 3


def test_word_cache_eviction_preserves_tokens(vocabulary, monkeypatch):
    monkeypatch.setattr(vocabularies, "_WORDS_REMEMBERED", 20)
    monkeypatch.setattr(vocabularies, "_BYTES_AT_ONCE", 500)
    fresh_vocab = vocabularies.Vocabulary(vocabulary.ranks)
    texts = [
        *(generate_text(n, n) for n in range(60)),
        f"a {'é' * 5000} b {'xy' * 9000} c",
        "",
        " \n",
    ]
    assert fresh_vocab.encode_all(pa.array(texts)).to_pylist() == [
        fresh_vocab.encode(t).tolist() for t in texts
    ]


def test_shards_contain_every_token_once_and_resume_from_any_slot(
    spark, vocabulary, tmp_path
):
    rows = [(n, generate_text(n % 40, n)) for n in range(300) if n % 50]
    docs = spark.createDataFrame(documents(rows))
    index_df = write_token_shards(docs, f"{tmp_path}/a b", vocabulary, 64, 50)
    expected = [[*vocabulary.encode(text), vocabulary.end_of_text] for _, text in rows]
    assert read_tokens_in_document_order(tmp_path / "a b", index_df).tolist() == sum(
        expected, []
    )

    shards = [path.read_bytes() for path in sorted(tmp_path.glob("a b/*.bin"))]
    assert len(shards) > 3 and {len(shard) for shard in shards[:-1]} == {50 * 128}
    assert all(
        row[1:3] == (row.slot // 50, row.slot % 50 * 128) for row in index_df.collect()
    )
    for slot in (0, 49, 50, 123, 10**6):
        remaining_bytes = b"".join(map(bytes, read_sequences(f"{tmp_path}/a b", slot)))
        assert remaining_bytes == b"".join(shards)[slot * 128 :]

    write_token_shards(docs.repartition(7), f"{tmp_path}/again", vocabulary, 64, 50)
    assert [
        path.read_bytes() for path in sorted(tmp_path.glob("again/*.bin"))
    ] == shards
    with pytest.raises(FileExistsError):
        write_token_shards(docs, f"{tmp_path}/again", vocabulary)


def test_edge_case_rows_are_stored_at_recorded_positions(odd, vocabulary, tmp_path):
    tokens = read_tokens_in_document_order(
        tmp_path, write_token_shards(odd, str(tmp_path), vocabulary)
    )
    positions = pq.read_table(tmp_path / "positions.parquet").to_pylist()
    actual = [
        (p["doc_id"], tokens[p["position"] :][: p["n_tokens"]].tolist())
        for p in positions
    ]
    expected = [
        (
            row.doc_id,
            [*vocabulary.encode(row.text or "").tolist(), vocabulary.end_of_text],
        )
        for row in odd.collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert len(tokens) == sum(len(token_ids) for _, token_ids in expected)


def test_empty_input_writes_no_shards(odd, vocabulary, tmp_path):
    assert write_token_shards(odd.limit(0), str(tmp_path), vocabulary).isEmpty()
    assert not list(read_sequences(str(tmp_path)))
