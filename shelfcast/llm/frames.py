"""Column and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfcast.session import limit_arrow_batch_size, ship_library
from shelfcast.sources.parquet import staged

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_executors(spark: SparkSession) -> None:
    """Ship the library to the executors and limit the Arrow batch size, unless already configured.

    A batch of texts is copied several times in off-heap memory when it is transferred to Python.
    """
    ship_library(spark)
    limit_arrow_batch_size(spark)


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a write finishes, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def as_text(column: str) -> Column:
    """Cast a column to a valid UTF-8 string. Null becomes empty, and invalid bytes become U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def as_bytes(column: str) -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def apply_arrow_udf(
    spark: SparkSession, func: Callable, column: Column, return_type: pa.DataType
) -> Column:
    """Apply ``func`` to each value of a column, transferring data in Arrow batches."""

    @arrow_udf(from_arrow_type(return_type))
    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in batch], return_type)

    configure_executors(spark)
    return process_batch(column)


def with_offsets(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
    output_column: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` within each group, for groups of any size.

    An amount of 1 gives zero-based row numbers. If ``group_by`` is empty, all rows form one group.
    Rows that tie on ``order_by`` are ordered arbitrarily and may span several partitions.
    """
    origin_col, range_id_col, key_col, start_col = (
        unique_column_name(df, name)
        for name in ("origin", "range_no", "group_key", "range_start")
    )
    # Range boundaries are sampled, so materialize the result to keep the partition ids stable.
    ranges = staged(
        df.withColumn(origin_col, spark_partition_id())
        .repartitionByRange(*group_by, *order_by, origin_col)
        .withColumn(range_id_col, spark_partition_id())
    ).withColumn(key_col, struct(*group_by, (col(range_id_col) >= 0).alias(key_col)))

    def sum_preceding(
        partition_cols: Sequence[str], sort_cols: Sequence[Column | str], value: Column
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return zeroifnull(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    # Only a range's first group can start in an earlier range, so there is at most one row per range.
    start_offsets = (
        ranges.groupBy(key_col, range_id_col)
        .agg(F.sum(amount).alias(start_col))
        .withColumn(start_col, sum_preceding([key_col], [range_id_col], col(start_col)))
        .where(col(start_col) != 0)
    )
    offset = zeroifnull(start_col) + sum_preceding(
        [range_id_col, key_col], order_by, amount
    )
    joined = ranges.join(broadcast(start_offsets), [key_col, range_id_col], "left")
    return joined.withColumn(output_column, offset).drop(
        origin_col, range_id_col, key_col, start_col
    )
