"""Lineage metadata that lets later jobs decide whether a stored table can be reused.

A table's *lineage* records the input versions and settings used to build it. It is written to the
table's folder last, and is deleted with the data whenever the table is overwritten.
"""

import dataclasses
import hashlib
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, substring_index, xxhash64

from shelfcast.sources import folders
from shelfcast.sources.parquet import is_complete, replace_table

LINEAGE_FILE = "_RECIPE"

Lineage = Mapping[str, object]


def fingerprint_tables(spark: SparkSession, *paths: str) -> str:
    """Fingerprint tables by file name, size and modification time, without opening any files."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    file_name = substring_index("path", "/", -1)
    file_hash = xxhash64(file_name, "length", "modificationTime").cast("decimal(20)")
    return "{}:{}".format(*files_df.agg(count("*"), F.sum(file_hash)).first())


def store(
    df: DataFrame, path: str, lineage: Lineage, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table, record its lineage and return a DataFrame that reads the table back."""
    stored_df = replace_table(df, path, partition_by)
    write_lineage(df.sparkSession, path, lineage)
    return stored_df


def write_lineage(spark: SparkSession, path: str, lineage: Lineage) -> None:
    """Write the lineage file for the completed table at ``path``."""
    folders.write_bytes(spark, f"{path}/{LINEAGE_FILE}", _as_json(lineage).encode())


def read_lineage(spark: SparkSession, path: str) -> dict | None:
    """Return the recipe of the table at ``path``, or None if that is absent or half-written."""
    if not folders.exists(spark, f"{path}/{LINEAGE_FILE}"):
        return None
    try:
        return json.loads(
            folders.read_first_line(spark, f"{path}/{LINEAGE_FILE}") or ""
        )
    except json.JSONDecodeError:
        return None


def is_current(
    spark: SparkSession, path: str, lineage: Lineage, trust_unmarked: bool = False
) -> bool:
    """Return whether the table is complete and its stored lineage is a superset of ``lineage``."""
    if not is_complete(spark, path):
        return False
    stored = read_lineage(spark, path)
    return (
        trust_unmarked
        if stored is None
        else stored | json.loads(_as_json(lineage)) == stored
    )


def hash_lineage(lineage: Lineage) -> str:
    """Return a short hash of the lineage for use as a reference in downstream lineage."""
    return hashlib.sha256(_as_json(lineage).encode()).hexdigest()[:16]


def _as_json(lineage: Lineage) -> str:
    return json.dumps(lineage, default=dataclasses.asdict, sort_keys=True)
