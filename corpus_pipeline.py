"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve their
input columns, including extra ones, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import exact_dedup, language_id, mixing, near_dedup, packing
from shelfcast.llm.jobs import read_table
from shelfcast.llm.vocabulary import Vocabulary
from shelfcast.sources.parquet import staged


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language dictionaries on labelled documents and drop rows with no identified language.

    Texts that are null or contain no letters are also dropped. Unlabelled documents can still pass.
    """
    return language_id.drop_unidentified(docs, language_id.fit_dictionaries(docs))


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 0.8), keeping each cluster's lowest id.

    Rows with no words or a null id are not clustered and are always kept.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to weight each source by the square root of its size.

    Repeated documents keep their original id. A null source is treated as a separate source.
    """
    return mixing.mix_sources(
        docs, mixing.compute_repetition_rates(docs), labelled=False
    )


def pack_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into sequences of 512 to 8,192 tokens. Null text becomes one end token."""
    return packing.pack_documents(docs, Vocabulary.load())


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", deduplicate_exact),
    ("near_dedup", deduplicate_near),
    ("mixing", mix_corpus),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, staging each result in shared storage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
