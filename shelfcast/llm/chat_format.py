"""Chat formatting with loss masks aligned to token offsets.

Each conversation is rendered in full and tokenized once. Each turn is formatted as::

    <|im_start|>role<|im_sep|>text<|im_end|>

All three markers are special tokens, so no token crosses a text boundary. Roles and texts are
escaped by inserting a backslash between ``<`` and ``|``, which prevents special token injection.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    floor,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from shelfcast.llm.frames import (
    apply_arrow_udf,
    configure_executors,
    as_text,
    with_offsets,
)
from shelfcast.llm.vocabulary import Vocabulary
from shelfcast.operators.relations import lookup_join
from shelfcast.sources.parquet import staged

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
PART_BYTES = 1 << 20

_ENCODED_TYPE = pa.struct(
    {
        "text": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_DECODED_TYPE = pa.struct(
    {"n_turns": pa.int64(), "turns": pa.string(), "loss": pa.string()}
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def escape(text: str) -> str:
    """Insert a backslash after each ``<`` followed by zero or more backslashes and a ``|``."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def token_overlap_mask(token_offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of tokens overlapping any span. Both inputs are sorted [start, end) rows."""
    spans = spans[spans[:, 0] < spans[:, 1]]
    starts = np.searchsorted(token_offsets[:, 1], spans[:, 0], side="right")
    ends = np.searchsorted(token_offsets[:, 0], spans[:, 1], side="left")
    mask = np.zeros(len(token_offsets), bool)
    for start, end in zip(starts, ends):
        mask[start:end] = True
    return mask


@dataclass(frozen=True)
class ChatTemplate:
    """A vocabulary with the three chat markers, plus the loss mask configuration.

    The mask selects the text of each turn whose role is in ``loss_roles``, and also its end marker
    if ``loss_on_end`` is set.
    """

    vocabulary: Vocabulary
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_end: bool = False

    @classmethod
    def load(cls, path: str | None = None, **options) -> "ChatTemplate":
        """Load the vocabulary at ``path``, or the default vocabulary, and add the chat markers."""
        return cls(
            replace(Vocabulary.load(path), markers=(START, SEPARATOR, END)), **options
        )

    def encode(self, turns: Sequence[dict]) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the rendered text, its token ids and their loss mask."""
        rendered, loss_spans = bytearray(), []
        for turn in turns:
            rendered += f"{START}{escape(turn['role'])}{SEPARATOR}".encode()
            start = len(rendered)
            rendered += f"{escape(turn['text'])}{END}".encode()
            if turn["role"] in self.loss_roles:
                loss_spans.append(
                    (start, len(rendered) - (0 if self.loss_on_end else len(END)))
                )
        text = rendered.decode()
        ids, offsets = self.vocabulary.encode_with_offsets(text)
        return (
            text,
            ids.astype(np.int32),
            token_overlap_mask(offsets, np.reshape(loss_spans, (-1, 2))),
        )

    def decode(
        self, token_ids: np.ndarray, mask: np.ndarray
    ) -> tuple[list[list[str]], str]:
        """Decode token ids into each turn's role and text, plus all text selected by the mask."""

        def detokenize(ids: np.ndarray) -> str:
            return self.vocabulary.encoding.decode(ids.tolist(), errors="strict")

        turns = [
            turn[len(START) :].split(SEPARATOR)
            for turn in detokenize(token_ids).split(END)[:-1]
        ]
        loss_spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        loss_text = "".join(
            unescape(detokenize(token_ids[start:end])) for start, end in loss_spans
        )
        return [[unescape(role), unescape(text)] for role, text in turns], loss_text


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation.

    Output rows contain ``conv_id``, the rendered ``text``, ``token_ids`` and ``loss_mask``, with
    ``part`` set to 0 and ``whole`` set to true. Conversations larger than ``part_bytes`` are
    instead split at turn boundaries into parts of roughly that size and encoded in parallel.
    Concatenating the parts in order yields the same tokens as the unsplit conversation.

    Null roles and texts are treated as empty, and rows with a null id form a single conversation.
    Duplicate rows are kept as separate turns. Null turn numbers sort last, and ties are broken by
    role and text. Other columns are ignored, and empty input produces empty output.
    """
    role = as_text("role").alias("role")
    text = as_text("text").alias("text")
    sized_turns_df = turns_df.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        struct(col("turn").isNull().alias("last"), "turn", role, text).alias("turn"),
        (octet_length(role) + octet_length(text) + len(START + SEPARATOR + END)).alias(
            "size"
        ),
    )
    sorted_turns = sort_array(collect_list("turn")).alias("turns")
    parts_df = (
        _split_into_parts(sized_turns_df, part_bytes)
        .groupBy("conversation", "part", "whole")
        .agg(sorted_turns)
    )
    encoded = apply_arrow_udf(
        turns_df.sparkSession, template.encode, col("turns"), _ENCODED_TYPE
    )
    return parts_df.select(
        "conversation.conv_id", "part", "whole", inline(array(encoded))
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Decode formatted conversations into counts and checksums to validate against the source.

    Returns one row per ``conv_id`` with ``n_turns``; ``turns_sha256``, the digest of all roles and
    texts, each followed by a newline; ``loss_chars`` and ``loss_sha256``, the length and digest of
    the text selected by the loss mask; and ``formatted_chars``.
    """

    @arrow_udf(from_arrow_type(_DECODED_TYPE))
    def decode_udf(token_ids: pa.Array, masks: pa.Array) -> pa.Array:
        rows = []
        for ids, mask in zip(token_ids, masks):
            turns, loss_text = template.decode(
                np.asarray(ids.values), np.asarray(mask.values)
            )
            rows.append(
                (
                    len(turns),
                    "".join(f"{role}\n{text}\n" for role, text in turns),
                    loss_text,
                )
            )
        return pa.array(rows, _DECODED_TYPE)

    def decode_parts(parts_df: DataFrame) -> DataFrame:
        return parts_df.withColumn(
            "decoded", decode_udf("token_ids", "loss_mask")
        ).select(
            "conv_id",
            "part",
            "decoded.*",
            length("decoded.loss").cast("long").alias("loss_chars"),
            length("text").cast("long").alias("formatted_chars"),
        )

    configure_executors(formatted_df.sparkSession)
    digest_columns = {f"{name}_sha256": sha2(name, 256) for name in ("turns", "loss")}
    unsplit_df = (
        decode_parts(formatted_df.where("whole"))
        .withColumns(digest_columns)
        .select(*_DIGEST_SCHEMA.names)
    )
    # SHA-256 is sequential, so the parts of a split conversation are hashed incrementally in order.
    split_df = decode_parts(formatted_df.where("NOT whole")).repartition("conv_id")
    sorted_df = split_df.sortWithinPartitions("conv_id", "part")
    return unsplit_df.unionByName(
        sorted_df.mapInArrow(_digest_parts, from_arrow_schema(_DIGEST_SCHEMA))
    )


def _split_into_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    sizes_df = turns_df.groupBy("conversation").agg(F.sum("size").alias("size"))
    oversized_keys_df = staged(
        sizes_df.where(col("size") > part_bytes).select("conversation")
    )
    unsplit_columns = {"part": lit(0).cast("long"), "whole": lit(True)}
    if oversized_keys_df.isEmpty():
        return turns_df.withColumns(unsplit_columns)
    unsplit_df = lookup_join(
        turns_df, oversized_keys_df, ["conversation"], "left_anti"
    ).withColumns(unsplit_columns)
    oversized_df = lookup_join(
        turns_df, oversized_keys_df, ["conversation"], "left_semi"
    )
    offsets_df = with_offsets(
        oversized_df, ["conversation"], ["turn"], col("size"), "start"
    )
    split_columns = {"part": floor(col("start") / part_bytes), "whole": lit(False)}
    # Duplicate rows tie in the sort order, so materialize the part assignments before the shuffle.
    return unsplit_df.unionByName(
        staged(offsets_df.withColumns(split_columns).drop("start"))
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        for part in parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
        digests = {
            f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **totals, **digests}], _DIGEST_SCHEMA
        )
