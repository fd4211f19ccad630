"""Feature drift detection between the training data and the most recent rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    lit,
    posexplode,
    rint,
    try_divide,
)

from shelfcast.functions.values import all_finite
from shelfcast.operators.relations import with_running_totals
from shelfcast.sources.parquet import staged

# Quantize values to four decimals so that floating-point noise doesn't make equal values distinct.
STEPS_PER_UNIT = 10_000

SPLITS = ("train", "holdout")


def distribution_shift(
    df: DataFrame, columns: Sequence[str], is_holdout: Column
) -> DataFrame:
    """Compare the train and holdout distributions of each numeric column's finite values.

    ``distance`` is the Kolmogorov-Smirnov statistic: the maximum difference between the two
    empirical CDFs, from 0 for identical distributions to 1 for non-overlapping ones. It is exact,
    since it is computed from counts of every distinct value, and null if either split is empty.
    """
    # Every value of every column needs a grouping key lookup, so key by column index, not name.
    values = posexplode(array(*columns)).alias("input", "value")
    counts = staged(
        df.select(is_holdout.alias("in_holdout"), values)
        .filter(all_finite("value"))
        .groupBy(
            "input", rint(col("value").cast("double") * STEPS_PER_UNIT).alias("steps")
        )
        .agg(
            count_if(~col("in_holdout")).alias("train"),
            count_if("in_holdout").alias("holdout"),
        )
        .withColumn("input", lit(list(columns))[col("input")])
    )
    value = col("steps") / STEPS_PER_UNIT
    summary = counts.groupBy("input").agg(
        *(F.sum(split).alias(f"{split}_rows") for split in SPLITS),
        *(
            try_divide(F.sum(value * col(s)), F.sum(s)).alias(f"{s}_mean")
            for s in SPLITS
        ),
    )
    train_cdf, holdout_cdf = (
        try_divide(f"{split}_so_far", f"{split}_rows") for split in SPLITS
    )
    return (
        with_running_totals(
            counts, "input", ["steps"], {f"{s}_so_far": col(s) for s in SPLITS}
        )
        .join(
            broadcast(summary), "input"
        )  # Safe to broadcast: one row per input column.
        .groupBy(*summary.columns)
        .agg(F.max(F.abs(train_cdf - holdout_cdf)).alias("distance"))
    )
