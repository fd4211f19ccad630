"""Read the input feeds as streams and run checkpointed queries on them.

Reports can arrive weeks late and must still be processed, so no watermarks are used and late data
is never dropped. The required state is kept on disk, in RocksDB or in the stored tables.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.schemas import Schema, to_ddl
from shelfcast.session import ship_library
from shelfcast.sources import folders

# Applied unless the session overrides them. Tracking the state row count adds a read per write,
# and file preallocation uses 4 MB of disk per partition, regardless of state size.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming job.

    By default a job processes the available files and then stops. If ``poll_every`` is set to an
    interval such as ``'10 minutes'``, it runs until it is stopped. Each micro-batch reads at most
    ``files_per_batch`` files per feed, leaving the rest for later batches.
    """

    poll_every: str | None = None
    files_per_batch: int = 1000


AVAILABLE_NOW = TriggerConfig()


class StreamRun:
    """Context manager for a job's streaming queries that awaits their termination on exit.

    Checkpoints are stored in the job's folder, so a later run with that folder resumes from them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, trigger: TriggerConfig = AVAILABLE_NOW
    ):
        self.spark = spark
        self.folder = folder
        self.pace = trigger
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> "StreamRun":
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            running = self.queries if exc_type is None else []
            while (
                running
            ):  # Poll round-robin so a failure in any query stops the others.
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in self.queries:
                query.stop()

    def read(self, path: str, schema: Schema) -> DataFrame:
        """Read a Parquet landing folder, or a single Parquet file, as a stream."""
        # By default, Spark skips files more than a week older than the newest one.
        reader = self.spark.readStream.schema(to_ddl(schema)).option(
            "maxFileAge", "36500d"
        )
        if folders.is_file(
            self.spark, path
        ):  # The file source accepts only a folder or a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.option("maxFilesPerTrigger", self.pace.files_per_batch).parquet(
            path
        )

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], object],
    ) -> None:
        """Start a ``foreachBatch`` query that calls ``write_batch``, which must be idempotent."""
        interval = self.pace.poll_every
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(write_batch)
        )
        with _state_store_defaults(self.spark):
            self.queries.append(writer.start())


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, assuming rows with the same key are exact duplicates.

    On a stream, ``dropDuplicates`` shuffles all duplicates of a key to one task. Deduplicating
    within each task before the shuffle prevents skew from heavily duplicated keys.
    """
    ship_library(stream_df.sparkSession)
    return stream_df.mapInArrow(_deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_columns)
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Set state store defaults only temporarily, as a query copies the session config on start."""
    with _settings_lock:
        unset_keys = [
            key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_STORE_DEFAULTS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
