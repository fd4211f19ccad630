"""Binary token shards stored in training order.

Document tokens are concatenated and split into fixed-length sequences. A keyed permutation assigns
each sequence a slot without a sort or a lookup table, and each range of slots becomes one file.
Sequences have a fixed stride, so a trainer reads sequentially and resumes with a single seek.
"""

import hashlib
import json
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.frames import configure_executors, as_text, with_offsets
from shelfcast.llm.hashing import hash_uint64
from shelfcast.llm.vocabulary import Vocabulary
from shelfcast.operators.relations import lookup_join
from shelfcast.sources import folders
from shelfcast.sources.parquet import staged, table_path

MANIFEST_FILE = "manifest.json"

_LONG = pa.int64()
_TOKENIZED_SCHEMA = pa.schema(
    {
        "doc_id": _LONG,
        "run": _LONG,
        "in_run": _LONG,
        "n_tokens": _LONG,
        "tokens": pa.binary(),
    }
)
_PIECE_SCHEMA = pa.schema(
    {"sequence_no": _LONG, "start": _LONG, "packed": pa.binary(), "slot": _LONG}
)
_INDEX_SCHEMA = pa.schema(
    dict.fromkeys(
        ("slot", "shard", "byte_offset", "sequence_no", "n_tokens", "crc32"), _LONG
    )
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a folder of shards, saved as the manifest."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    token_type: str
    end_of_text: int
    key: str

    @property
    def n_sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last can be partially filled."""
        return math.ceil(self.n_sequences / self.sequences_per_shard)

    @property
    def token_bytes(self) -> int:
        """The size of one token id in bytes."""
        return np.dtype(self.token_type).itemsize

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.token_bytes


def feistel_slots(indexes: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map indexes to slots using a permutation of ``range(size)`` determined by ``key``.

    Eight Feistel rounds permute a domain rounded up to a power of four. Out-of-range values are
    permuted again until in range (cycle walking), which takes fewer than four steps on average.
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    low_mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(hashlib.blake2b(key.encode()).digest(), "<u8")
    values = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & low_mask
        for round_key in round_keys:
            left, right = right, left ^ (hash_uint64(right ^ round_key) & low_mask)
        values[pending] = (left << half_bits) | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    sequence_length: int = 4096,
    sequences_per_shard: int = 8192,
    key: str = "epoch-0",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write the documents' tokens to a new or empty ``folder`` and return the sequence index.

    The index has each sequence's ``slot``, ``shard``, ``byte_offset``, ``sequence_no`` before the
    permutation, ``n_tokens`` without padding and ``crc32``. It is stored as ``sequences.parquet``,
    and ``positions.parquet`` holds each document's start offset. The manifest is written last.

    Documents are ordered by integer id and each is followed by an end-of-text token, which also
    pads the last sequence. A null or empty text produces only that token, and a long one spans
    multiple sequences. Every row is written once, but the position of rows with null or duplicate
    ids depends on the input partitioning. Other columns are ignored. Empty input produces a
    manifest and no shards.
    """
    spark = docs.sparkSession
    if min(sequence_length, sequences_per_shard) < 1:
        raise ValueError("A sequence needs a token, and a shard needs a sequence")
    if folders.list_folder(spark, folder):
        raise FileExistsError(f"Can't write token shards: {folder} isn't empty")
    configure_executors(spark)
    token_type = "<u2" if vocabulary.end_of_text < 1 << 16 else "<u4"
    texts = docs.select(col(id_column).cast("long"), as_text(text_column)).toDF(
        "doc_id", "text"
    )
    tokenize = partial(_tokenize_batches, vocabulary, token_type)
    tokens = staged(
        texts.mapInArrow(tokenize, from_arrow_schema(_TOKENIZED_SCHEMA)), "zstd"
    )
    total_tokens = tokens.agg(zeroifnull(F.sum("n_tokens"))).first()[0]
    layout = ShardLayout(
        total_tokens,
        sequence_length,
        sequences_per_shard,
        token_type,
        vocabulary.end_of_text,
        key,
    )

    positioned = _with_positions(tokens)
    positioned.drop("tokens").write.parquet(table_path(folder, "positions"))
    write_shards = partial(
        _write_shard_files, layout, folders.qualify_path(spark, folder)
    )
    index = (
        positioned.mapInArrow(
            partial(_split_into_pieces, layout), from_arrow_schema(_PIECE_SCHEMA)
        )
        .withColumn("shard", expr(f"int(slot div {sequences_per_shard})"))
        .repartitionById(max(layout.n_shards, 1), "shard")
        .sortWithinPartitions("slot", "start")
        .mapInArrow(write_shards, from_arrow_schema(_INDEX_SCHEMA))
    )
    index.write.parquet(table_path(folder, "sequences"))
    folders.write_bytes(
        spark, f"{folder}/{MANIFEST_FILE}", json.dumps(asdict(layout)).encode()
    )
    return spark.read.parquet(table_path(folder, "sequences"))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Does not require Spark."""
    fs, path = _resolve_filesystem(folder)
    with fs.open_input_stream(f"{path}/{MANIFEST_FILE}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    first_shard, n_skipped = divmod(
        min(first_slot, layout.n_sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.n_shards):
        with fs.open_input_file(f"{path}/{shard_name(shard)}") as stream:
            stream.seek(n_skipped * layout.stride if shard == first_shard else 0)
            while data := stream.read(layout.stride):
                yield np.frombuffer(data, layout.token_type)


def shard_name(shard: int) -> str:
    """Return the file name for a shard."""
    return f"shard-{shard:07d}.bin"


def _tokenize_batches(
    vocabulary: Vocabulary, token_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and compute their offsets within each run of consecutive document ids."""
    eot_bytes = np.array([vocabulary.end_of_text], token_type).tobytes()
    run_id = TaskContext.get().partitionId() << 32
    offset = 0
    expected_id = None
    for batch in filter(len, batches):
        rows = []
        for doc_id, tokens in zip(
            batch["doc_id"].to_pylist(), vocabulary.encode_all(batch["text"])
        ):
            if doc_id is None or doc_id != expected_id:
                run_id, offset = run_id + 1, 0
            ids = tokens.values.to_numpy()
            rows.append(
                (
                    doc_id,
                    run_id,
                    offset,
                    len(ids) + 1,
                    ids.astype(token_type).tobytes() + eot_bytes,
                )
            )
            offset = offset + len(ids) + 1
            expected_id = None if doc_id is None else doc_id + 1
        yield pa.record_batch(list(map(list, zip(*rows))), _TOKENIZED_SCHEMA)


def _with_positions(tokens: DataFrame) -> DataFrame:
    """Add each document's global token offset as ``position``.

    Only the runs are sorted. Input in id order has few runs, so its tokens need no shuffle.
    """
    runs = tokens.groupBy("run").agg(
        F.min("doc_id").alias("id"), F.sum("n_tokens").alias("size")
    )
    run_offsets = with_offsets(runs, [], ["id", "run"], col("size"), "start")
    return lookup_join(
        tokens, staged(run_offsets.select("run", "start")), ["run"]
    ).select(
        "doc_id", (col("start") + col("in_run")).alias("position"), "n_tokens", "tokens"
    )


def _split_into_pieces(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate contiguous documents, split at sequence boundaries and compress each piece."""
    length = layout.sequence_length
    width = layout.token_bytes
    compressor = zstandard.ZstdCompressor(1)
    for batch in filter(len, batches):
        starts = batch["position"].to_numpy()
        ends = starts + batch["n_tokens"].to_numpy()
        gaps = np.flatnonzero(starts[1:] != ends[:-1]) + 1
        rows = []
        for start_row, end_row in pairwise([0, *gaps.tolist(), len(batch)]):
            data = b"".join(batch["tokens"][start_row:end_row].to_pylist())
            start = int(starts[start_row])
            end = int(ends[end_row - 1])
            boundaries = range((start // length + 1) * length, end, length)
            for low, high in pairwise([start, *boundaries, end]):
                piece = data[(low - start) * width : (high - start) * width]
                rows.append((*divmod(low, length), compressor.compress(piece)))
        sequence_nos, offsets, compressed = map(list, zip(*rows))
        slots = feistel_slots(np.array(sequence_nos), layout.n_sequences, layout.key)
        yield pa.record_batch([sequence_nos, offsets, compressed, slots], _PIECE_SCHEMA)


def _write_shard_files(
    layout: ShardLayout, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write shard files and yield their index rows.

    Each shard is written to a temporary file and renamed once complete. Task retries are
    idempotent because they write the same bytes.
    """
    fs, path = _resolve_filesystem(folder)
    decompressor = zstandard.ZstdDecompressor()
    padding = np.full(
        layout.sequence_length, layout.end_of_text, layout.token_type
    ).tobytes()
    pieces = (piece for batch in batches for piece in batch.to_pylist())
    for shard, shard_pieces in groupby(pieces, itemgetter("shard")):
        temp_path = f"{path}/.{shard_name(shard)}.{uuid.uuid4().hex}"
        rows = []
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for (slot, sequence_no), parts in groupby(
                shard_pieces, itemgetter("slot", "sequence_no")
            ):
                data = b"".join(
                    decompressor.decompress(part["packed"]) for part in parts
                )
                stream.write(padded := data + padding[len(data) :])
                offset, n_tokens = (
                    len(rows) * layout.stride,
                    len(data) // layout.token_bytes,
                )
                rows.append(
                    (slot, shard, offset, sequence_no, n_tokens, zlib.crc32(padded))
                )
        fs.move(temp_path, f"{path}/{shard_name(shard)}")
        yield pa.record_batch(list(map(list, zip(*rows))), _INDEX_SCHEMA)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or URI to an Arrow filesystem and path. Maps Hadoop's s3a to s3."""
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", folder))
