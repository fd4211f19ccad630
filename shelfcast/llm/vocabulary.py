"""Public tokenizer vocabularies, loaded once and serialized to the executors with the tasks."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization pattern for byte-level BPE vocabularies of 50,000 entries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in word length, so long texts are chunked at word boundaries, which does
# not change the tokens. Only a span of this many characters with no boundary is split mid-word.
_CHUNK_CHARS = 8192
_CHUNK_PATTERN = re.compile(
    rf".{{1,{_CHUNK_CHARS}}}(?:\Z|(?<=\S)(?=[ \n]))|.{{{_CHUNK_CHARS}}}", re.DOTALL
)

# Limit the batch size, since splitting text into words uses many times its size in memory.
_BYTES_AT_ONCE = 3 << 20

# Token ids of the most frequent short words are cached across batches. Others are re-encoded.
_WORDS_REMEMBERED = 1 << 17
_LONGEST_REMEMBERED = 32
_WORDS_PER_CALL = 4096

# Mask of the bytes that cannot start a UTF-8 whitespace character.
_STARTS_WORD = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3], invert=True
)


def read_tokenizer_file(name: str, path: str | None = None) -> bytes:
    """Read the file at ``path`` if given, otherwise ``name`` in the tokenizer directory."""
    if not path and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Pass a vocabulary's path, or set {TOKENIZER_DIR_ENV_VAR} to {name}'s folder"
        )
    return Path(path or f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{name}").read_bytes()


class _WordTable(NamedTuple):
    """Distinct words with their token ids and occurrence counts."""

    words: pa.LargeStringArray
    ids: pa.ListArray
    uses: np.ndarray


class _WordCache:
    """Caches the token ids of the most frequent words to avoid re-encoding them."""

    def __init__(self) -> None:
        empty_ids = pa.array([], pa.list_(pa.uint32()))
        self.known = _WordTable(
            pa.array([], pa.large_string()), empty_ids, np.zeros(0, np.int64)
        )

    def look_up(
        self, words: pa.Array, encode: Callable
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return token id lists and each word's index into them. Cache misses go to ``encode``."""
        cached = self.known
        dict_array = pa.concat_arrays([cached.words, words]).dictionary_encode()
        n_cached = len(cached.ids)
        ids = pa.concat_arrays([cached.ids, encode(dict_array.dictionary[n_cached:])])
        indices = dict_array.indices.to_numpy()[n_cached:]

        counts = np.bincount(indices, minlength=len(ids))
        counts[:n_cached] += cached.uses
        retained = np.flatnonzero(
            np.diff(_offsets(dict_array.dictionary)) <= _LONGEST_REMEMBERED
        )
        retained = np.sort(
            retained[np.argsort(counts[retained], kind="stable")[-_WORDS_REMEMBERED:]]
        )
        self.known = _WordTable(
            dict_array.dictionary.take(retained), ids.take(retained), counts[retained]
        )
        return ids, indices


@dataclass(frozen=True)
class Vocabulary:
    """BPE ranks from a ``.tiktoken`` file. The first id after them is the end-of-text token.

    The ``markers`` take the subsequent ids and are the only strings treated as special tokens.
    ``split_pattern`` must attach a space to the following word, as the standard patterns do.
    """

    ranks: bytes = field(repr=False)
    split_pattern: str = SPLIT_PATTERN
    markers: tuple[str, ...] = ()

    @classmethod
    def load(
        cls, path: str | None = None, name: str = "byte_bpe_multi_50k"
    ) -> "Vocabulary":
        """Load the ranks at ``path`` if given, otherwise ``name`` in the tokenizer directory."""
        return cls(read_tokenizer_file(f"{name}.tiktoken", path))

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.ranks, self.split_pattern, self.markers)

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """The underlying tiktoken encoding, built once per process."""
        return _build_encoding(self.ranks, self.split_pattern, self.markers)

    @cached_property
    def end_of_text(self) -> int:
        """The token id appended to each document."""
        return _first_free_id(self.ranks)

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """The byte length of each token's text, indexed by token id."""
        return _token_byte_lengths(self.encoding)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a text."""
        parts = [text]
        if len(text) > _CHUNK_CHARS:
            if self.markers:  # Never split a special token across chunks.
                parts = re.split(f"({'|'.join(map(re.escape, self.markers))})", text)
            parts = [chunk for part in parts for chunk in _CHUNK_PATTERN.findall(part)]
        ids = [
            self.encoding.encode_to_numpy(part, allowed_special="all") for part in parts
        ]
        return np.concatenate(ids)

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's token ids and their start and end offsets in UTF-8 bytes."""
        ids = self.encode(text)
        sizes = self.token_bytes[ids]
        ends = sizes.cumsum()
        return ids, np.column_stack([ends - sizes, ends])

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Return the same token ids as ``encode`` for each text, caching frequent words."""
        parts = []
        for id_lists, indices, text_offsets in self._by_word(texts):
            ids = id_lists.take(indices)
            parts.append(
                pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)
            )
        return pa.concat_arrays(parts)

    def count_all(self, texts: pa.Array) -> pa.Int32Array:
        """Return each text's token count under ``encode``, without materializing its token ids."""
        counts = []
        for id_lists, indices, text_offsets in self._by_word(texts):
            cumulative_counts = np.cumsum(id_lists.value_lengths().to_numpy()[indices])
            counts.append(np.diff(np.append(0, cumulative_counts)[text_offsets]))
        return pa.array(np.concatenate(counts), pa.int32())

    @cached_property
    def _memory(self) -> _WordCache:
        return _WordCache()

    def _by_word(
        self, texts: pa.Array
    ) -> Iterator[tuple[pa.ListArray, np.ndarray, np.ndarray]]:
        """Yield per batch: token id lists, each word's list index and each text's word offset."""
        texts = texts.cast(pa.large_string())
        bounds = _offsets(texts) - _offsets(texts)[0]
        n_batches = bounds[-1] // _BYTES_AT_ONCE + 1
        split_points = (
            np.flatnonzero(np.diff(bounds[:-1] * n_batches // (bounds[-1] + 1))) + 1
        )
        for start, end in pairwise([0, *split_points.tolist(), len(texts)]):
            words, text_offsets = _split_at_spaces(texts[start:end])
            yield *self._memory.look_up(words, self._merged), text_offsets
        pa.default_memory_pool().release_unused()

    def _merged(self, words: pa.LargeStringArray) -> pa.ListArray:
        """Encode each word. A word with a leading space can be batched with the previous one."""
        bounds, data = _offsets(words), words.buffers()[2]
        utf8 = np.frombuffer(data, np.uint8)
        starts = bounds[:-1]
        sizes = np.diff(bounds)
        can_batch = (sizes > 1) & (sizes <= _CHUNK_CHARS)
        can_batch[can_batch] = (utf8[starts[can_batch]] == ord(" ")) & _STARTS_WORD[
            utf8[starts[can_batch] + 1]
        ]
        can_batch[1:] &= sizes[:-1] <= _CHUNK_CHARS
        can_batch[::_WORDS_PER_CALL] = False

        parts = [np.zeros(0, np.uint32)]
        for start, end in pairwise([*np.flatnonzero(~can_batch).tolist(), len(words)]):
            text = str(utf8[bounds[start] : bounds[end]], "utf-8")
            if end == start + 1 and len(text) > _CHUNK_CHARS:
                parts.append(self.encode(text))
            else:
                parts.append(self.encoding.encode_to_numpy(text, disallowed_special=()))
        ids = np.concatenate(parts)
        offsets = (
            self.token_bytes[ids].cumsum().searchsorted(bounds - bounds[0], "right")
        )
        return pa.ListArray.from_arrays(offsets, ids)


def _split_at_spaces(
    texts: pa.LargeStringArray,
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Return the words, including leading spaces, and the index of each text's first word."""
    bounds, data = _offsets(texts), texts.buffers()[2]
    utf8 = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    is_boundary = np.zeros(len(utf8) + 1, bool)
    spaces = np.flatnonzero(utf8[:-1] == ord(" "))
    is_boundary[spaces] = _STARTS_WORD[utf8[1:][spaces]]
    is_boundary[bounds - bounds[0]] = True
    word_bounds = np.flatnonzero(is_boundary) + bounds[0]
    words = pa.LargeStringArray.from_buffers(
        len(word_bounds) - 1, pa.py_buffer(word_bounds), data
    )
    return words, word_bounds.searchsorted(bounds)


def _offsets(texts: pa.LargeStringArray) -> np.ndarray:
    """Return each text's start offset in the data buffer, followed by the final end offset."""
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]


def _first_free_id(ranks: bytes) -> int:
    return max(map(int, ranks.split()[1::2])) + 1


@lru_cache(maxsize=2)
def _build_encoding(
    ranks: bytes, pattern: str, markers: tuple[str, ...]
) -> tiktoken.Encoding:
    entries = map(bytes.split, ranks.strip().splitlines())
    merges = {base64.b64decode(token): int(rank) for token, rank in entries}
    special = {
        marker: token_id
        for token_id, marker in enumerate(markers, _first_free_id(ranks) + 1)
    }
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=merges, special_tokens=special
    )


@lru_cache(maxsize=2)
def _token_byte_lengths(encoding: tiktoken.Encoding) -> np.ndarray:
    sizes = np.zeros(encoding.n_vocab, np.int64)
    for token in (
        *encoding.token_byte_values(),
        *map(str.encode, encoding.special_tokens_set),
    ):
        sizes[encoding.encode_single_token(token)] = len(token)
    return sizes
