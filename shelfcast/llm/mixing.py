"""Mix sources to target weights using Poisson resampling.

A source is upsampled if its target share exceeds its share of the corpus, and downsampled if it is
lower. Each document's copy count is drawn independently from a hash, so the mixture is
deterministic and no source is ever collected into a single partition.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.llm.frames import apply_arrow_udf, as_bytes, unique_column_name
from shelfcast.llm.hashing import uniform
from shelfcast.operators.relations import lookup_join, repartition_by_key
from shelfcast.sources.parquet import staged

# Sources with a repetition rate above this have their copies generated across many tasks.
COPIES_PER_BATCH = 64

_COPY_COLUMNS = ("copy_no", "shuffle_key")
_POISSON_TABLE_TYPE = pa.struct(
    {"least": pa.int64(), "cumulative": pa.list_(pa.float64())}
)


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    source_column: str = "source",
) -> DataFrame:
    """Return each ``source`` with its ``size``, its target ``share`` and its repetition ``rate``.

    A document's ``size`` defaults to the byte length of its ``text``; null or negative counts as 0.
    The mixture is ``epochs`` times as large as the corpus, and is split in proportion to
    ``weights``. By default, a source's weight is its size to the power ``1 / temperature``.

    Null is treated as a regular source. A source that is missing from ``weights`` or has size 0
    gets rate 0, and the weight of a source absent from the corpus is redistributed to the others.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "Weights and epochs can't be negative, and temperature must be above 0"
        )
    size = octet_length(as_bytes("text")) if size is None else size
    doc_sizes = docs.select(
        col(source_column).cast("string").alias("source"), size.alias("size")
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    sources = staged(
        doc_sizes.groupBy("source")
        .agg(F.sum(greatest("size", lit(0))).alias("size"))
        .withColumn("weight", when(col("size") > 0, weight).otherwise(0.0))
    )
    corpus_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = zeroifnull(try_divide(share * epochs * (corpus_size or 0), "size"))
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    labelled: bool = True,
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times, in a global random order.

    ``rates`` gives the mean per ``source`` as ``rate``; sources missing from it are dropped. All
    input columns are preserved. If ``labelled``, two columns are added or replaced: ``copy_no``
    numbers a document's copies from 0, and sorting by ``shuffle_key`` reproduces the order.

    The random draw depends only on ``seed``, id and text. Null ids and texts are allowed, and rows
    with the same id and text get the same draw. Empty input returns an empty result.
    """
    poisson_table = apply_arrow_udf(
        docs.sparkSession,
        build_poisson_table,
        col("rate").cast("double"),
        _POISSON_TABLE_TYPE,
    )
    # Wrap the source in an array to make the join key null-safe.
    distributions = staged(
        rates.filter(col("rate") > 0).select(
            array(col("source").cast("string")).alias("source"),
            (col("rate") > COPIES_PER_BATCH).alias("prolific"),
            poisson_table.alias("law"),
        )
    )
    hashed_docs = docs.select(
        struct("*").alias("document"),
        array(col(source_column).cast("string")).alias("source"),
        xxhash64(lit(seed), id_column, text_column).alias("tag"),
    ).withColumn("draw", uniform(col("tag")))
    cdf_idx = F.size(
        F.filter("law.cumulative", lambda probability: probability < col("draw"))
    )
    with_counts = lookup_join(hashed_docs, distributions, ["source"]).select(
        "document", "tag", "prolific", (col("law.least") + cdf_idx).alias("copies")
    )
    copies = _explode_copies(
        with_counts.filter(col("copies") > 0),
        not distributions.filter("prolific").isEmpty(),
    )

    # Duplicate rows share a shuffle key, so break ties by partition id to let the sort split them.
    sort_keys = {
        "shuffle_key": xxhash64("tag", "copy_no"),
        "origin": spark_partition_id(),
    }
    shuffled = copies.withColumns(sort_keys).orderBy(*sort_keys)
    if not labelled:
        return shuffled.select("document.*")
    labels_col = unique_column_name(docs, "labels")
    mixture = shuffled.select("document.*", struct(*_COPY_COLUMNS).alias(labels_col))
    return mixture.withColumns(
        {name: col(labels_col)[name] for name in _COPY_COLUMNS}
    ).drop(labels_col)


def build_poisson_table(mean: float) -> dict:
    """Tabulate the Poisson CDF over the counts that can be sampled, starting at count ``least``."""
    half_width = 10 * math.sqrt(mean) + 10
    counts = np.arange(
        max(0, math.floor(mean - half_width)), math.ceil(mean + half_width)
    )
    log_mass = np.concatenate([[0.0], np.cumsum(math.log(mean) - np.log(counts[1:]))])
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    return {"least": int(counts[0]), "cumulative": cumulative / cumulative[-1]}


def _explode_copies(docs: DataFrame, has_high_rate_sources: bool) -> DataFrame:
    """Explode documents into batches, then copies. Repartition high-rate batches to avoid skew."""
    last_copy_no = col("copies") - 1
    batches = docs.withColumn(
        "first", explode(sequence(lit(0), last_copy_no, lit(COPIES_PER_BATCH)))
    )
    if has_high_rate_sources:
        repartitioned = repartition_by_key(batches.filter("prolific"), ["tag", "first"])
        batches = batches.filter("NOT prolific").unionByName(repartitioned)
    copy_numbers = sequence(
        "first", least(col("first") + COPIES_PER_BATCH - 1, last_copy_no)
    )
    return batches.select("document", "tag", explode(copy_numbers).alias("copy_no"))


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = create_map(
        *(lit(value) for entry in named_weights.items() for value in entry)
    )
    weight = try_element_at(weight_map.cast("map<string, double>"), col("source"))
    null_source_weight = when(col("source").isNull(), float(weights.get(None, 0)))
    return coalesce(weight, null_source_weight, lit(0.0))
