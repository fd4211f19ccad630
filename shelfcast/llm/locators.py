"""Select or exclude rows of a Parquet table by physical position, without shuffling them.

A *locator* is a row's file path and row index. Joining a corpus with more locators than can be
broadcast would shuffle every text. Instead, the locators are packed into bitmaps with one bit per
row, which are broadcast to the scan tasks. If there are too many bitmaps, the files are processed
in batches (*waves*), each broadcasting only its own bitmaps. Either way, every file is read once.
"""

import math
import posixpath
from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    expr,
    getbit,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from shelfcast.llm.hashing import fingerprint_128
from shelfcast.operators.relations import distinct_values, lookup_join
from shelfcast.session import run_concurrently
from shelfcast.sources import folders
from shelfcast.sources.parquet import staged

LOCATOR_TYPE = "struct<file: string, row: bigint>"

# A bitmap is 16 words of 64 bits, so a wave covers about 33 million rows of large files.
_WORDS, _WORD_BITS = 16, 64
BITMAPS_PER_WAVE = 1 << 15

# Files are hashed into this many buckets, and buckets with no requested rows are pruned.
_FILE_BUCKETS = 1 << 16


def row_locator(df: DataFrame) -> Column:
    """Return the ``locator`` column for a batch or streaming DataFrame read from Parquet files."""
    metadata = df.metadataColumn("_metadata")
    locator = struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )
    return locator.alias("locator")


def ensure_parquet_path(df: DataFrame, columns: Sequence[str] = ("*",)) -> str:
    """Return the source path if ``df`` is a plain Parquet scan, else that of a copy of ``columns``."""
    spark, files = df.sparkSession, df.inputFiles()
    if files and files[0].endswith(".parquet"):
        folder, file_name = posixpath.split(files[0])
        while "=" in posixpath.basename(
            folder
        ):  # Walk up partition directories to the table root.
            folder = posixpath.dirname(folder)
        table_uri = (
            folder if len(files) > 1 or file_name.startswith("part") else files[0]
        )
        for path in (unquote(table_uri), unquote(urlsplit(table_uri).path)):
            if folders.exists(spark, path):
                stored_df = spark.read.parquet(path)
                if stored_df.columns == df.columns and stored_df.sameSemantics(df):
                    return path
    df.select(*columns).write.parquet(
        temp_path := f"{folders.create_temp_folder(spark)}/rows"
    )
    return temp_path


def filter_by_locators(df: DataFrame, locators: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``locators`` on ``locator``. Most files without a match are pruned."""
    return _apply_locator_filter(df, locators, wanted_bit=1)


def exclude_by_locators(df: DataFrame, locators: DataFrame) -> DataFrame:
    """Anti-join ``df`` with ``locators`` on ``locator``."""
    return _apply_locator_filter(df, locators, wanted_bit=0)


def _apply_locator_filter(
    df: DataFrame, locators: DataFrame, wanted_bit: int
) -> DataFrame:
    """Keep the rows whose bit in the locator bitmaps equals ``wanted_bit``.

    Spark evaluates file path predicates during file listing and skips the files that don't match.
    """
    spark = df.sparkSession
    file_key = fingerprint_128(col("locator.file"))
    join_keys = {
        "file_key": file_key,
        "bitmap_no": expr(f"locator.row div {_WORDS * _WORD_BITS}"),
    }
    word_idx = expr(f"int(locator.row div {_WORD_BITS} % {_WORDS})")
    bit_idx = expr(f"int(locator.row % {_WORD_BITS})")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_idx)
    words = (bit_or(when(word_idx == i, bit_mask).otherwise(0)) for i in range(_WORDS))
    bitmaps = staged(
        locators.withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(array(*words).alias("bitmap"))
    )

    def apply_bitmaps(wave_df: DataFrame, wave_bitmaps: DataFrame) -> DataFrame:
        if wanted_bit:
            buckets = distinct_values(
                wave_bitmaps, f"pmod(file_key.high, {_FILE_BUCKETS})"
            )
            wave_df = wave_df.filter(
                pmod(file_key["high"], lit(_FILE_BUCKETS)).isin(buckets)
            )
        joined = lookup_join(
            wave_df.withColumns(join_keys), wave_bitmaps, list(join_keys), "left"
        )
        should_keep = zeroifnull(getbit(col("bitmap")[word_idx], bit_idx)) == wanted_bit
        return joined.filter(should_keep).drop(*join_keys, "bitmap")

    num_waves = math.ceil(bitmaps.count() / BITMAPS_PER_WAVE)
    if num_waves <= 1:
        return apply_bitmaps(df, bitmaps)

    temp_dir = folders.create_temp_folder(spark)

    def write_wave(wave: int) -> str:
        wave_df = df.filter(pmod(file_key["low"], lit(num_waves)) == wave)
        wave_bitmaps = bitmaps.filter(pmod("file_key.low", lit(num_waves)) == wave)
        apply_bitmaps(wave_df, wave_bitmaps).write.parquet(
            path := f"{temp_dir}/wave-{wave}"
        )
        return path

    return spark.read.schema(df.schema).parquet(
        *run_concurrently(spark, write_wave, range(num_waves))
    )
