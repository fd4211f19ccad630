"""Parse raw lines from store CSV price lists into typed price records.

Column order varies by file and any line may be malformed. Spark's CSV reader applies one schema
to all files and tolerates stray quotes, so lines are validated with regular expressions instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    concat,
    exists,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    try_element_at,
    when,
)

from shelfcast.operators.relations import salted_join
from shelfcast.schemas import PRICES

LINE_KEY = ["file_id", "line_no"]
MISSING_MARKERS = ["", "NA", "NaN"]

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers prevent backtracking and stack overflow on very long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_WEEK_PATTERN = r"\A[0-9]{1,18}\z"
_PRICE_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def parse_price_lists(lines: DataFrame) -> DataFrame:
    """Return one row per data line, with either typed values or a rejection ``reason``."""
    lines = lines.select(*LINE_KEY, "line").distinct()
    headers = lines.filter(col("line_no") == 1).withColumn(
        "fields", _parse_fields(col("line"))
    )
    headers = headers.select(
        "file_id",
        lit(True).alias("has_header"),
        array_size("fields").alias("width"),
        *(_unique_header_position(name).alias(f"place_{name}") for name in PRICES),
    )
    raw_values = {name: try_element_at("fields", f"place_{name}") for name in PRICES}
    rejection_reason = (
        when(isnull("has_header"), "no_header")
        .when(
            exists(array(*(f"place_{name}" for name in PRICES)), isnull), "bad_header"
        )
        .when(isnull("fields"), "stray_quote")
        .when(array_size("fields") != col("width"), "wrong_field_count")
        .when(isnull("store_id") | isnull("item_id"), "missing_series")
        .when(isnull("wm_yr_wk") | ~col("wm_yr_wk").rlike(_WEEK_PATTERN), "bad_week")
        .when(~col("sell_price").rlike(_PRICE_PATTERN), "bad_price")
    )
    is_valid = isnull("reason")
    typed_cols = [
        when(is_valid, col(c).try_cast(dtype)).alias(c) for c, dtype in PRICES.items()
    ]
    return (
        salted_join(lines.filter(col("line_no") > 1), headers, ["file_id"], "left")
        .withColumn("fields", _parse_fields(col("line")))
        .withColumns(
            {name: when(~v.isin(MISSING_MARKERS), v) for name, v in raw_values.items()}
        )
        .withColumn("reason", rejection_reason)
        .select(*LINE_KEY, is_valid.alias("accepted"), *typed_cols, "line", "reason")
    )


def _parse_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if it is malformed."""
    terminated = concat(line, lit(","))
    fields = regexp_extract_all(terminated, lit(f"({_FIELD_PATTERN}),"), 1)

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    return when(
        terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z"),
        transform(fields, unquote),
    )


def _unique_header_position(name: str) -> Column:
    """Return the 1-based header position of ``name``, or null if it is missing or duplicated."""
    n_matches = array_size(F.filter("fields", lambda field: field == name))
    return when(n_matches == 1, array_position("fields", name).cast("int"))
