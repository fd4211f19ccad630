"""Bootstrap confidence intervals for backtest uplift."""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, percentile, sequence, when

from shelfcast.functions.costs import DEFAULT_COSTS, Costs
from shelfcast.functions.metrics import share, uplift_pct
from shelfcast.functions.values import hash_to_fraction
from shelfcast.operators.relations import explode_levels
from shelfcast.operators.totals import series_totals, compare_policy_totals
from shelfcast.schemas import SERIES_KEY

# CDF of the Poisson(1) distribution, truncated at the resolution of a hashed fraction.
_POISSON_CDF = list(
    itertools.accumulate(1 / (math.e * math.factorial(n)) for n in range(10))
)


def uplift_interval(
    series: DataFrame,
    resamples: int = 400,
    confidence: float = 0.95,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Compute a bootstrap interval for the uplift of ``q90`` over ``q50`` at chain and store level.

    Whole series are resampled, since inventory carryover makes a series' days dependent. In each
    resample a series gets a Poisson weight (Chamandy et al., 2012, "Estimating Uncertainty for
    Massive Data Streams"), so all resamples run in one aggregation and tasks sample independently.
    ``share_ahead`` is the fraction of resamples in which ``q90`` is more profitable.
    """
    is_observed = col("resample") == 0
    weight = when(is_observed, 1).otherwise(_poisson_count(col("draw")))
    sum_columns = ["n_series", "profit_q50", "profit_q90"]
    profit_q50 = col("profit_q50")
    profit_q90 = col("profit_q90")
    uplift = uplift_pct(profit_q90, profit_q50)
    resampled_uplift = when(~is_observed, uplift)
    tail_prob = (1 - confidence) / 2
    return (
        compare_policy_totals(series_totals(series, costs=costs), costs)
        .withColumn("resample", explode(sequence(lit(0), lit(resamples))))
        .withColumns(
            {"draw": hash_to_fraction(*SERIES_KEY, "resample"), "n_series": lit(1)}
        )
        .groupBy("store_id", "resample")
        .agg(*(F.sum(weight * col(name)).alias(name) for name in sum_columns))
        .select("*", explode_levels({"store": "store_id"}))
        .groupBy("level", "member", "resample")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .groupBy("level", "member")
        .agg(
            F.max(when(is_observed, col("n_series"))).alias("n_series"),
            F.max(when(is_observed, uplift)).alias("uplift_pct"),
            percentile(resampled_uplift, tail_prob).alias("lower_pct"),
            percentile(resampled_uplift, 1 - tail_prob).alias("upper_pct"),
            share(when(~is_observed, profit_q90 > profit_q50)).alias("share_ahead"),
        )
    )


def _poisson_count(uniform_draw: Column) -> Column:
    return sum((uniform_draw >= threshold).cast("int") for threshold in _POISSON_CDF)
