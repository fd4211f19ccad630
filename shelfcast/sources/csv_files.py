"""Read and write CSV files with headers, preserving string values exactly."""

import csv
import itertools
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schemas import InputError, to_ddl
from shelfcast.session import run_concurrently
from shelfcast.sources import folders

# Escape quotes by doubling them (RFC 4180) and preserve whitespace.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads a quoted "" as null unless nullValue is set to something else. For files without a
# null marker, use a Unicode noncharacter, which should never appear in text.
_NULL_SENTINEL = chr(0xFFFF)

_MAX_CONCURRENT_HEADER_READS = 32

# One highly compressed Parquet split can expand to gigabytes of CSV, all read by a single task.
CELLS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class CsvFormat:
    """Options for reading CSV files.

    ``missing`` is a marker, such as ``NA``, that is read as null in addition to empty fields. Set
    ``line_breaks`` if quoted fields may span lines; each file is then read by a single task. Set
    ``same_header`` if all files in a folder have the same column order, so the driver reads only
    one header. The tasks then validate the remaining headers.
    """

    missing: str | None = None
    line_breaks: bool = False
    same_header: bool = False


DEFAULT_CSV_FORMAT = CsvFormat()


def write_csv(df: DataFrame, path: str) -> None:
    """Write the DataFrame as a folder of CSV files with headers, overwriting existing output."""
    rows_per_file = CELLS_PER_FILE // len(df.columns)
    df.write.mode("overwrite").options(**_DIALECT, maxRecordsPerFile=rows_per_file).csv(
        path
    )


def read_csv(
    spark: SparkSession,
    path: str,
    type_of: Callable[[str], str],
    form: CsvFormat = DEFAULT_CSV_FORMAT,
) -> DataFrame:
    """Read CSV files by column name, using ``type_of`` to look up each column's type.

    Spark applies a schema by position, so files are grouped by header and each group gets its own
    schema. A value that can't be parsed, such as a malformed date, fails the job.
    """
    options = {
        **_DIALECT,
        "mode": "FAILFAST",
        "enforceSchema": not form.same_header,
        "nullValue": form.missing or _NULL_SENTINEL,
        "dateFormat": "yyyy-MM-dd",
        "enableDateTimeParsingFallback": False,
        **({"multiLine": True, "lineSep": "\n"} if form.line_breaks else {}),
    }
    dfs = [
        spark.read.options(**options)
        .schema(to_ddl({c: type_of(c) for c in header}))
        .csv(files)
        for header, files in _group_files_by_header(
            spark, path, form.same_header
        ).items()
    ]
    if not dfs:
        raise InputError(f"Can't load {path}: it has no header line")
    return reduce(DataFrame.unionByName, dfs)


def _group_files_by_header(
    spark: SparkSession, path: str, same_header: bool
) -> dict[tuple, list[str]]:
    files = list(
        itertools.islice(
            folders.iter_data_files(spark, path), 1 if same_header else None
        )
    )
    header_lines = run_concurrently(
        spark,
        lambda f: folders.read_first_line(spark, f),
        files,
        _MAX_CONCURRENT_HEADER_READS,
    )
    files_by_header = defaultdict(list)
    for file, line in zip(files, header_lines):
        if line:
            header = next(csv.reader([line.removeprefix("\N{BYTE ORDER MARK}")]))
            files_by_header[tuple(header)].append(path if same_header else file)
    return files_by_header
