"""Handling of missing, non-finite and fractional values."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    isnan,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

UNKNOWN = "unknown"

# Tolerance below which sums and slopes are treated as floating-point error.
EPSILON = 1e-9


def all_finite(*columns: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite. The result is never null."""
    checks = (isnotnull(name) & (F.abs(name) < math.inf) for name in columns)
    return reduce(operator.and_, checks)


def nan_as_null(column: str) -> Column:
    """Replace NaN with null so that Spark aggregates treat it as missing."""
    return when(~isnan(column), col(column))


def label(column: str) -> Column:
    """Cast the column to string and fill nulls with ``'unknown'``, preserving its name."""
    return coalesce(col(column).cast("string"), lit(UNKNOWN)).alias(column)


def ceil_as_double(value: Column) -> Column:
    """Return the ceiling as a double. ``F.ceil`` returns a bigint, which has a smaller range."""
    return greatest(ceil(value).cast("double"), value)


def to_stock_units(forecast: Column | str) -> Column:
    """Round a forecast up to a non-negative number of stock units, preserving nulls."""
    return when(isnotnull(forecast), greatest(ceil(forecast), lit(0)))


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with exactly zero."""
    return when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def hash_to_fraction(*key_columns: Column | str) -> Column:
    """Hash the key to a pseudorandom value in [0, 1) that is deterministic across task retries.

    The result has 24 bits of precision, so it is exactly representable as a float.
    """
    return pmod(xxhash64(*key_columns), lit(2**24)) / 2**24
