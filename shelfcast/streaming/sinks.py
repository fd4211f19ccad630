"""An append-only sink for streaming output."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schemas import Schema, to_ddl, create_empty_df
from shelfcast.sources import folders
from shelfcast.sources.parquet import replace_table


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table partitioned by micro-batch, so batch retries are idempotent."""

    spark: SparkSession
    path: str
    schema: Schema

    def append(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        """Write a batch, overwriting any output from an earlier attempt, and read it back."""
        return replace_table(
            batch_df.select(*self.schema), f"{self.path}/batch={batch_no}"
        )

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Return the rows of all batches, or only of those numbered below ``before_batch``."""
        if not folders.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.schema(to_ddl({**self.schema, "batch": "bigint"})).parquet(
            self.path
        )
        return (
            df if before_batch is None else df.filter(df["batch"] < before_batch)
        ).drop("batch")
