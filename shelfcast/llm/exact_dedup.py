"""Incremental exact deduplication of a folder of documents, using stateful streaming.

For each digest, the RocksDB state store holds the id, file and row index of the first document seen
with it. There is no watermark, so state never expires. Texts are never stored in state: when a
digest repeats, both texts are fetched by their locators and compared in full.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    nvl2,
    sha2,
    struct,
    unhex,
    unix_micros,
)

from shelfcast.llm.frames import as_bytes
from shelfcast.llm.locators import (
    LOCATOR_TYPE,
    row_locator,
    filter_by_locators,
    exclude_by_locators,
    ensure_parquet_path,
)
from shelfcast.operators.relations import lookup_join
from shelfcast.schemas import Schema, to_ddl
from shelfcast.sources import folders
from shelfcast.sources.parquet import replace_table, staged
from shelfcast.streaming.runtime import TriggerConfig, StreamRun
from shelfcast.streaming.sinks import AppendOnlyTable

# ``variant`` is empty if a row's text matches the original's. On a hash collision it holds the text.
_DECISION_FIELDS = {
    "doc_id": "bigint",
    "locator": LOCATOR_TYPE,
    "digest": "binary",
    "original_id": "bigint",
    "original": LOCATOR_TYPE,
    "variant": "array<binary>",
}
_TEXT_KEY = ["original", "variant"]

# A batch's originals can be in any earlier file, so small batches would rescan those files often.
ALL_AVAILABLE_FILES = TriggerConfig(files_per_batch=2**31 - 1)


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of a text's bytes."""
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicates the Parquet files at ``source``, storing state and decisions in ``folder``.

    Texts of any length are compared byte for byte, with null treated as empty. Among duplicates,
    the row with the largest integer id is kept. Null ids rank lowest, and ties go to the row stored
    last, so identical rows are kept once. A ``digest`` collision doesn't make texts duplicates.
    Other columns are ignored regardless of name, and empty input returns an empty result.

    The source is append-only: files may be added, but existing files must not change.
    """

    spark: SparkSession
    source: str
    folder: str
    id_column: str = "doc_id"
    text_column: str = "text"
    digest: Callable[[Column], Column] = sha256

    def catch_up(self, trigger: TriggerConfig = ALL_AVAILABLE_FILES) -> "ExactDedup":
        """Process the files not seen by earlier runs on this folder, in one batch by default."""
        with StreamRun(self.spark, self.folder, trigger) as run:
            new_docs = self._located(run.read(self.source, self._schema)).select(
                "doc_id", "locator", self.digest(col("text")).alias("digest")
            )
            events = new_docs.unionByName(
                _find_duplicate_digests(new_docs), allowMissingColumns=True
            )
            run.start("exact_dedup", events, "update", self._judge)
        return self

    def decisions(self) -> DataFrame:
        """Return one row per document seen so far, with its deduplication decision.

        The columns are ``doc_id``, the ``keep_id`` of the retained row, ``group_size``, ``kept``,
        ``digest``, ``locator`` and the ``original_id`` stored in state for the digest. A later
        file can change which row is retained, but never the original.
        """
        decision_log = self._verdicts.read()
        duplicate_groups = staged(
            decision_log.groupBy(*_TEXT_KEY)
            .agg(
                F.max(struct("doc_id", "locator")).alias("keeper"),
                count("*").alias("size"),
            )
            .filter(col("size") > 1)
        )
        retained_row = coalesce("keeper", struct("doc_id", "locator"))
        return lookup_join(decision_log, duplicate_groups, _TEXT_KEY, "left").select(
            "doc_id",
            retained_row["doc_id"].alias("keep_id"),
            coalesce("size", lit(1)).alias("group_size"),
            (retained_row["locator"] == col("locator")).alias("kept"),
            "digest",
            "locator",
            "original_id",
        )

    def kept_documents(self) -> DataFrame:
        """Return the source rows with all their columns, excluding the known duplicates."""
        docs = self.spark.read.parquet(self.source)
        with_locators = docs.select(struct("*").alias("document"), row_locator(docs))
        return exclude_by_locators(
            with_locators, self.decisions().filter("NOT kept")
        ).select("document.*")

    @cached_property
    def _schema(self) -> Schema:
        docs = self.spark.read.parquet(self.source)
        return dict(docs.select(self.id_column, self.text_column).dtypes)

    @property
    def _verdicts(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.folder}/verdicts", _DECISION_FIELDS)

    def _located(self, docs: DataFrame) -> DataFrame:
        doc_id = col(self.id_column).cast("long").alias("doc_id")
        return docs.select(
            doc_id, row_locator(docs), as_bytes(self.text_column).alias("text")
        )

    def _judge(self, batch_df: DataFrame, batch_id: int) -> None:
        temp_dir = folders.create_temp_folder(self.spark)
        batch_df.write.parquet(
            f"{temp_dir}/events"
        )  # Materialize so state is updated only once.
        events = self.spark.read.schema(batch_df.schema).parquet(f"{temp_dir}/events")
        duplicate_digests = events.filter("original IS NOT NULL").select(
            "digest", "original_id", "original"
        )
        new_docs = events.filter("original IS NULL").select(
            "doc_id", "locator", "digest"
        )
        matched = replace_table(
            lookup_join(new_docs, duplicate_digests, ["digest"], "left"),
            f"{temp_dir}/rows",
        )
        candidates = matched.filter("locator != original").select("locator", "original")
        collisions = replace_table(
            self._impostors(candidates, duplicate_digests, temp_dir),
            f"{temp_dir}/impostors",
        )
        decisions = lookup_join(matched, collisions, ["locator"], "left").withColumns(
            {
                "original_id": nvl2("original", "original_id", "doc_id"),
                "original": coalesce("original", "locator"),
                "variant": array_compact(array("text")),
            }
        )
        self._verdicts.append(decisions, batch_id)
        folders.remove_owned_folder(self.spark, temp_dir)

    def _impostors(
        self, candidates: DataFrame, duplicate_digests: DataFrame, temp_dir: str
    ) -> DataFrame:
        """Return hash collisions: the locator and text of candidates that differ from their original."""
        originals = duplicate_digests.select(
            col("original").alias("locator"), lit(None).alias("original")
        )
        locators = candidates.unionByName(originals)
        docs = self._located(
            self.spark.read.schema(to_ddl(self._schema)).parquet(self.source)
        )
        fetched = lookup_join(
            filter_by_locators(docs.drop("doc_id"), locators), locators, ["locator"]
        )
        texts = replace_table(fetched, f"{temp_dir}/texts")
        original_texts = texts.filter("original IS NULL").selectExpr(
            "locator AS original", "text AS model"
        )
        pairs = lookup_join(
            texts.filter("original IS NOT NULL"), original_texts, ["original"]
        )
        return pairs.filter(col("text") != col("model")).select("locator", "text")


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep one row per distinct text by running ``ExactDedup`` with fresh state."""
    spark = docs.sparkSession
    source = ensure_parquet_path(docs)
    folder = folders.create_temp_folder(spark)
    return (
        ExactDedup(spark, source, folder, id_column, text_column)
        .catch_up()
        .kept_documents()
    )


def _find_duplicate_digests(new_docs: DataFrame) -> DataFrame:
    """Return the state entry for each digest in a micro-batch that has been seen more than once.

    Partial aggregation reduces a heavily duplicated digest to one row per task before the shuffle.
    """
    first_seen = F.max(struct("seniority", "doc_id", "locator"))
    return (
        new_docs.withColumn("seniority", -unix_micros(current_timestamp()))
        .groupBy("digest")
        .agg(first_seen.alias("entry"), count("*").alias("sightings"))
        .filter(col("sightings") > 1)
        .selectExpr(
            "digest", "entry.doc_id AS original_id", "entry.locator AS original"
        )
    )
