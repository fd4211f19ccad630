"""Read and write Parquet tables shared between jobs."""

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shelfcast.schemas import quote_identifier
from shelfcast.sources import folders


def table_path(folder: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in a folder."""
    return f"{folder}/{name}.parquet"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a write to ``path`` completed. Spark writes the ``_SUCCESS`` marker last."""
    return folders.exists(spark, f"{path}/_SUCCESS")


def read_if_complete(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a stored table, or return None if it is absent, half-written or without files."""
    if not is_complete(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def build_partitioned_writer(
    rows: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Return a writer rebalanced so files per partition scale with data size, not task count."""
    rows = rows.hint("rebalance", *partition_by) if partition_by else rows
    return rows.write.partitionBy(*partition_by)


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    build_partitioned_writer(rows, partition_by).mode("overwrite").parquet(path)
    return _read_with_matching_schema(rows, path)


def staged(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize the rows as a staging table in the shared folder, deleted on application exit.

    Unlike a checkpoint, this gives the planner accurate size statistics, so it can choose between
    a broadcast join and a shuffle join.
    """
    path = f"{folders.create_temp_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path, compression=compression)
    return _read_with_matching_schema(rows, path)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the partitions present in ``rows``, leaving the others unchanged.

    Spark deletes a partition before moving its replacement in, so a failure in between would lose
    data. The rows are therefore first staged inside the table's folder, where
    ``recover_partition_replacement`` can find them.
    """
    staging_path = f"{path}/_replacements/{uuid.uuid4().hex}"
    _overwrite_partitions(replace_table(rows, staging_path), path, partition_by)
    folders.remove_owned_folder(rows.sparkSession, staging_path)


def recover_partition_replacement(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> None:
    """Complete any interrupted ``replace_partitions`` calls on this table."""
    for name in folders.list_folder(spark, f"{path}/_replacements"):
        staging_path = f"{path}/_replacements/{name}"
        if is_complete(spark, staging_path) and not folders.exists(
            spark, f"{staging_path}/_APPLIED"
        ):
            _overwrite_partitions(spark.read.parquet(staging_path), path, partition_by)
            folders.write_bytes(spark, f"{staging_path}/_APPLIED", b"")


def insert_new(rows: DataFrame, path: str, key_columns: Sequence[str]) -> DataFrame:
    """Append rows whose key isn't already in the table, and return the full table.

    The load is idempotent: a rerun adds no duplicates and completes any partial load.
    """
    if folders.exists(rows.sparkSession, path):
        rows = rows.join(
            _read_with_matching_schema(rows, path), list(key_columns), "left_anti"
        ).select(*rows.columns)
    rows.write.mode("append").parquet(path)
    return _read_with_matching_schema(rows, path)


def _overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    writer = build_partitioned_writer(rows, partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)


def _read_with_matching_schema(rows: DataFrame, path: str) -> DataFrame:
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*map(quote_identifier, rows.columns))
