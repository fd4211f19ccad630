"""Seeded hashing helpers. Unlike random numbers, hashes are deterministic across task retries."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, struct, xxhash64

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def uniform(*values: Column) -> Column:
    """Hash the values to a number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(1 << 52)


def fingerprint_128(*values: Column) -> Column:
    """Hash the values to a 128-bit fingerprint that can be used as a surrogate key."""
    return struct(
        *(xxhash64(lit(half), *values).alias(half) for half in ("high", "low"))
    )


def hash_uint64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit integers. Each ``seed`` selects an independent hash function."""
    mixed = values + np.uint64((seed + 1) * _INCREMENT % (1 << 64))
    mixed = (mixed ^ (mixed >> 30)) * _MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)
