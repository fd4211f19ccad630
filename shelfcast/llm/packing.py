"""Best-fit bin packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length. The pieces are hash-partitioned
into pools of bounded size, each of which follows the corpus length distribution and is packed
independently. This wastes about one sequence out of the several thousand in each pool.

Packing needs only lengths. Tokens are shuffled only when ``pack_sequences`` fills the planned bins.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    array_size,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.frames import configure_executors, as_text, with_offsets
from shelfcast.llm.vocabulary import Vocabulary
from shelfcast.sources.parquet import staged

# Training cost for each sequence length, in tokens: a fixed overhead, the tokens themselves,
# and an attention term that is quadratic in the length.
SEQUENCE_COSTS = {n: 128 + n + n * n / 32768 for n in (512, 1024, 2048, 4096, 8192)}

PIECES_PER_POOL = 20_000

_PLACEMENT_SCHEMA = (
    "bin_id long, capacity long, bin_offset long, doc_id long, copy_no long, doc_offset long, "
    "n_tokens long"
)
_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "length", "doc_offset", "n_tokens"), pa.int64())
    | {"tokens": pa.list_(pa.int32())}
)


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items in the given order. Return each item's bin and offset, and each bin's capacity.

    Each item goes to the open bin, of any size, that would have the least space left. If none fits,
    a new bin is opened at the size with the lowest cost per token that the remaining items could
    fill. Finally, each bin shrinks to the cheapest size that holds its contents.
    """
    sizes, remaining_tokens = sorted(costs), sum(lengths)
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets, bin_loads = [], [], []
    for length in lengths:
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            feasible_sizes = sizes[bisect_left(sizes, length) :]
            free_space = min(
                feasible_sizes,
                key=lambda size: costs[size] / min(size, remaining_tokens),
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        remaining_tokens -= length
    return (
        bin_ids,
        offsets,
        [min(sizes[bisect_left(sizes, n) :], key=costs.get) for n in bin_loads],
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pool_pieces: int = PIECES_PER_POOL,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Count each document's tokens and build a packing plan with ``pack_lengths``.

    Counts cover the full text plus one end-of-text token, so a null or empty text has length 1.
    """

    @arrow_udf("int")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return vocabulary.count_all(texts)

    configure_executors(docs.sparkSession)
    n_tokens = count_tokens(as_text(text_column)) + 1
    lengths = docs.select(id_column, n_tokens).toDF("doc_id", "n_tokens")
    return pack_lengths(lengths, costs, pool_pieces)


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pool_pieces: int = PIECES_PER_POOL,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build padded training sequences using the same packing plan as ``pack_documents``.

    Each row has ``bin_id``, ``capacity`` and ``token_ids`` of that length. The first ``n_tokens``
    are document tokens and the rest are end-of-text padding. ``doc_ids`` lists each piece's
    document in order. ``boundaries`` holds each piece's start offset and the last piece's end, for
    building a mask that restricts attention to each piece. Every input row's tokens appear exactly
    once, even when ids are null or duplicated.
    """
    configure_executors(docs.sparkSession)
    texts = docs.select(col(id_column).cast("long"), as_text(text_column)).toDF(
        "doc_id", "text"
    )
    tokenized = texts.mapInArrow(
        partial(_tokenize_and_split, vocabulary, _max_sequence_length(costs)),
        from_arrow_schema(_PIECE_SCHEMA),
    )
    key_columns = {
        "piece_no": monotonically_increasing_id(),
        "checksum": xxhash64("tokens"),
    }
    pieces = staged(tokenized.withColumns(key_columns))
    lengths = pieces.where("doc_offset = 0").selectExpr("doc_id", "length AS n_tokens")

    placements = _with_occurrence_index(
        staged(pack_lengths(lengths, costs, pool_pieces)), ["bin_id", "bin_offset"]
    )
    piece_keys = _with_occurrence_index(
        pieces.drop("tokens", "length"), ["checksum"]
    ).drop("checksum")
    placed_pieces = pieces.join(
        staged(placements.join(piece_keys, "ticket").drop("ticket")), "piece_no"
    )
    sorted_pieces = sort_array(collect_list(struct("bin_offset", "doc_id", "tokens")))
    bins = placed_pieces.groupBy("bin_id", "capacity").agg(
        sorted_pieces.alias("pieces")
    )

    tokens = flatten("pieces.tokens")
    n_tokens = array_size(tokens).cast("long")
    padding = array_repeat(
        lit(vocabulary.end_of_text), (col("capacity") - n_tokens).cast("int")
    )
    return bins.select(
        "bin_id",
        "capacity",
        n_tokens.alias("n_tokens"),
        concat(tokens, padding).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        array_append("pieces.bin_offset", n_tokens).alias("boundaries"),
    )


def pack_lengths(
    lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Pack rows of integer ``doc_id`` and ``n_tokens`` into bins of the lengths in ``costs``.

    Each output row places ``n_tokens`` of document ``doc_id``, starting at ``doc_offset``, at
    ``bin_offset`` in bin ``bin_id`` of length ``capacity``. A document that exceeds the largest bin
    is split into full bins of that size, and the remainder is packed like a short document.

    Every token is placed exactly once. Duplicate rows are all packed, with ``copy_no`` numbering
    them from 0. Null ids are packed like any other id, and lengths that are null or below 1 are
    skipped. Ties in length are broken by copy number and id, so the result doesn't depend on input
    order. Other columns are ignored. Empty input produces empty output.
    """
    max_length = _max_sequence_length(costs)
    batch_size = max(pool_pieces // 100, 1)
    # Filter after staging; otherwise lengths that come from a tokenizer would be computed twice.
    documents = staged(
        lengths.selectExpr("bigint(doc_id) AS doc_id", "bigint(n_tokens) AS length")
        .groupBy("doc_id", "length")
        .agg(count("*").alias("copies"))
    ).where("length > 0")
    num_pieces = documents.agg(
        F.sum(col("copies") * ceil(col("length") / max_length))
    ).first()[0]
    num_pools = math.ceil((num_pieces or 1) / pool_pieces)

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, costs)

    # Split a row's copies into small batches so that heavily duplicated rows don't skew one pool.
    batches = (
        documents.withColumn(
            "first_copy", expr(f"explode(sequence(0, copies - 1, {batch_size}))")
        )
        .withColumn(
            "doc_offset", expr(f"explode(sequence(0, length - 1, {max_length}))")
        )
        .withColumns(
            {
                "copies": least(col("copies") - col("first_copy"), lit(batch_size)),
                "n_tokens": least(col("length") - col("doc_offset"), lit(max_length)),
                "pool": expr(
                    f"pmod(xxhash64(doc_id, length, first_copy, doc_offset), {num_pools})"
                ),
            }
        )
    )
    return batches.groupBy("pool").applyInArrow(pack, _PLACEMENT_SCHEMA)


def _max_sequence_length(costs: Mapping[int, float]) -> int:
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "There must be a sequence length, and lengths and costs must be above 0"
        )
    return max(costs)


def _tokenize_and_split(
    vocabulary: Vocabulary, longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        rows = []
        for doc_id, encoded in zip(
            batch["doc_id"].to_pylist(), vocabulary.encode_all(batch["text"])
        ):
            token_ids = np.append(
                encoded.values.to_numpy(), vocabulary.end_of_text
            ).astype(np.int32)
            for start in range(0, len(token_ids), longest):
                piece = token_ids[start : start + longest]
                rows.append((doc_id, len(token_ids), start, len(piece), piece))
        yield pa.record_batch(list(map(list, zip(*rows))), _PIECE_SCHEMA)


def _with_occurrence_index(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Build a unique join key by numbering pieces with the same document id, offset and length."""
    key_columns = ["doc_id", "doc_offset", "n_tokens"]
    numbered = with_offsets(df, key_columns, order_by, lit(1), "ticket")
    return numbered.withColumn("ticket", struct(*key_columns, "ticket")).drop(
        *key_columns
    )


def _pack_pool(pool: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    copies = pool["copies"].to_numpy()
    pieces = pool.take(np.repeat(np.arange(len(pool)), copies))
    copy_offsets = np.arange(len(pieces)) - np.repeat(copies.cumsum() - copies, copies)
    pieces = pieces.append_column(
        "copy_no", pa.array(pieces["first_copy"].to_numpy() + copy_offsets)
    )
    tiebreakers = [(name, "ascending") for name in ("copy_no", "doc_id", "doc_offset")]
    pieces = pieces.sort_by([("n_tokens", "descending"), *tiebreakers])

    bin_ids, offsets, capacities = map(
        np.array, pack_best_fit(pieces["n_tokens"].to_pylist(), costs)
    )
    placements = {
        "bin_id": (pool["pool"][0].as_py() << 32) + bin_ids,
        "capacity": capacities[bin_ids],
        "bin_offset": offsets,
    }
    piece_columns = ("doc_id", "copy_no", "doc_offset", "n_tokens")
    return pa.table(placements | {name: pieces[name] for name in piece_columns})
