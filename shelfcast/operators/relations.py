"""General-purpose DataFrame operations that handle data skew."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from shelfcast.schemas import quote_identifier
from shelfcast.sources.folders import checkpoint_df

SETTINGS_PER_BATCH = 128

# Keys with fewer rows than this are too small to cause straggler tasks.
HOT_KEY_ROWS = 50_000

# Maximum size of a broadcast table, measured as serialized JSON.
MAX_BROADCAST_BYTES = 16 * 2**20

_SHUFFLE_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def explode_rows(*rows: Mapping[str, object]) -> Column:
    """Explode each input row into ``rows``, given as mappings of names to columns or literals."""
    structs = [struct(*(lit(v).alias(name) for name, v in row.items())) for row in rows]
    return inline(array(*structs))


def explode_levels(level_cols: Mapping[str, str]) -> Column:
    """Explode into ``level`` and ``member`` rows: one for ``'all'`` and one per ID column."""
    levels = [
        {"level": level, "member": col(column)} for level, column in level_cols.items()
    ]
    return explode_rows({"level": "all", "member": "all"}, *levels)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def distinct_values(rows: DataFrame, expression: str) -> list:
    """Collect the sorted distinct values of a low-cardinality SQL expression, such as a month."""
    return sorted(row[0] for row in rows.selectExpr(expression).distinct().collect())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial shuffle partition count, with a minimum of one per core."""
    configured = (
        int(spark.conf.get(name, None) or 1) for name in _SHUFFLE_PARTITION_SETTINGS
    )
    return max(*configured, spark.sparkContext.defaultParallelism)


def repartition_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition small but compute-heavy rows, such as packed series, by ``key``.

    An explicit partition count prevents AQE from coalescing the partitions based on their small
    size in bytes.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *key)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on a low-cardinality, possibly skewed key, such as a date or store.

    Measures ``lookup`` first, then uses a broadcast join if it is small or a salted join otherwise.
    """
    size_bytes = lookup.selectExpr(
        "zeroifnull(sum(octet_length(to_json(struct(*)))))"
    ).first()[0]
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(key), how)
    return salted_join(rows, lookup, key, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left or semi join, salting hot keys to spread them across partitions.

    AQE only splits a skewed join when both inputs are plain shuffles. This counts rows per key
    first and replicates the ``lookup`` rows of hot keys once per partition. The hot key list is
    capped at the partition count, since no more keys than that can exceed the mean partition size.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    key_hash = xxhash64(*key)
    key_counts = rows.groupBy(key_hash).count().filter(col("count") >= HOT_KEY_ROWS)
    hot_keys = [row[0] for row in key_counts.orderBy(desc("count")).take(n_partitions)]
    if not hot_keys:
        return rows.join(lookup, list(key), how)
    return _join_with_salt(
        rows, lookup, key, how, when(key_hash.isin(hot_keys), n_partitions).otherwise(1)
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_by`` with nulls first.

    Uses an aggregate instead of a window, so partial aggregation reduces a hot key to one row per
    task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in key]
    latest = max_by(struct(*value_cols), struct(*order_by))
    return rows.groupBy(*key).agg(latest.alias("latest")).select(*key, "latest.*")


def with_settings(rows: DataFrame, settings: DataFrame, name: str) -> DataFrame:
    """Attach ``settings`` to each row as an array of structs in the column ``name``.

    A small settings table is embedded in the query plan as a literal. A larger one is split into
    batches and attached with a salted join, so each input row appears once per batch.
    """
    head = settings.take(SETTINGS_PER_BATCH + 1)
    if len(head) <= SETTINGS_PER_BATCH:
        literal = array(*(struct(*map(lit, row)) for row in head))
        return rows.withColumn(name, literal.cast(ArrayType(settings.schema)))

    n_batches = math.ceil(settings.count() / SETTINGS_PER_BATCH)
    batch_no = pmod(xxhash64(*settings.columns), lit(n_batches)).alias("batch_no")
    batches = settings.groupBy(batch_no).agg(
        collect_list(struct(*settings.columns)).alias(name)
    )
    batch_numbers = explode(sequence(lit(0), lit(n_batches - 1))).alias("batch_no")
    n_salts = lit(get_shuffle_partitions(rows.sparkSession))
    replicated = rows.select("*", batch_numbers)
    return _join_with_salt(replicated, batches, ["batch_no"], "inner", n_salts).drop(
        "batch_no"
    )


def with_running_totals(
    rows: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running total of each amount per group, scaling to groups of any size.

    Rows are range-partitioned, summed within each partition, and offset by the totals of preceding
    partitions. Range boundaries are sampled, so the partitions are checkpointed to keep them stable.
    ``group_col`` must be non-null, and ``order_by`` must be unique within each group.
    """
    partitioned = checkpoint_df(
        rows.repartitionByRange(group_col, *order_by).withColumn(
            "range_no", spark_partition_id()
        )
    )
    range_key = [group_col, "range_no"]
    group_window = Window.partitionBy(group_col).orderBy("range_no")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy(*range_key)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumns(
            {name: zeroifnull(F.sum(name).over(preceding_window)) for name in amounts}
        )
    )
    running_window = Window.partitionBy(*range_key).orderBy(*order_by)
    totals = [
        (col(n) + F.sum(amount).over(running_window)).alias(n)
        for n, amount in amounts.items()
    ]
    return partitioned.join(offsets, range_key).select(*rows.columns, *totals)


def with_row_number(
    rows: DataFrame, group_col: str, order_by: str, name: str
) -> DataFrame:
    """Add a zero-based row number in ascending ``order_by`` order within groups of any size."""
    numbered = with_running_totals(rows, group_col, [order_by], {name: lit(1)})
    return numbered.withColumn(name, col(name) - 1)


def _join_with_salt(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str, n_salts: Column
) -> DataFrame:
    replicated = lookup.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    # Hash the row values and partition ID so that duplicates in different partitions are also
    # spread out and the salt is deterministic across task retries.
    hash_cols = (_to_hashable(name, dtype) for name, dtype in rows.dtypes)
    salted = rows.withColumn(
        "salt", pmod(F.hash(spark_partition_id(), *hash_cols), n_salts)
    )
    return salted.join(replicated, [*key, "salt"], how).drop("salt")


def _to_hashable(name: str, kind: str) -> Column:
    """Cast a column to string if it contains maps or variants, which Spark cannot hash."""
    column = col(quote_identifier(name))
    return column.cast("string") if "map<" in kind or "variant" in kind else column
