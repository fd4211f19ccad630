"""Demand analysis from sales history: lift, suspected stockouts, quantiles and active items."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.functions.costs import DEFAULT_COSTS, Costs
from shelfcast.functions.trailing import LOOKBACK, series_window, trailing_sum
from shelfcast.functions.values import all_finite, label
from shelfcast.operators.relations import explode_levels
from shelfcast.schemas import SNAP_PREFIX, SERIES_KEY, SERIES_WEEK_KEY

# Baselines at or below this many units are too small to divide by.
MIN_BASELINE = 1e-6

# A promotion is at least MIN_DISCOUNT_PCT off the highest price in the prior REGULAR_PRICE_WEEKS.
MIN_DISCOUNT_PCT = 5
REGULAR_PRICE_WEEKS = 8

# 2**14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def event_lift(series_days: DataFrame) -> DataFrame:
    """Compute sales lift per category and event, relative to the trailing 28-day mean."""
    baseline = when(
        trailing_sum(isnotnull("sales")) == LOOKBACK, trailing_sum(col("sales"))
    )
    lift = col("units") / col("baseline_units")
    return (
        series_days.withColumn("history_units", baseline)
        .dropna(subset=["event_name_1", "sales", "history_units"])
        .groupBy(label("cat_id"), "event_name_1")
        .agg(
            count("*").alias("item_days"),
            F.sum("sales").alias("units"),
            (F.sum("history_units") / LOOKBACK).alias("baseline_units"),
        )
        .withColumn("lift", when(col("baseline_units") > MIN_BASELINE, lift))
    )


def benefit_columns_by_state(calendar: DataFrame) -> dict[str, str]:
    """Map each state to its SNAP benefit day column in the calendar, e.g. ``CA`` to ``snap_ca``."""
    snap_columns = [
        name for name in calendar.columns if name.lower().startswith(SNAP_PREFIX)
    ]
    return {name[len(SNAP_PREFIX) :].upper(): name for name in snap_columns}


def benefit_day_lift(
    series_days: DataFrame, snap_columns: Mapping[str, str]
) -> DataFrame:
    """Compare mean sales on the state's benefit days with other days, per store and category."""
    sales = col("sales")
    is_benefit_day = col("is_benefit_day")
    state_flags = [
        when(col("state_id") == s, col(c) == 1) for s, c in snap_columns.items()
    ]
    return (
        series_days.withColumn("is_benefit_day", coalesce(*state_flags))
        .dropna(subset=["sales", "is_benefit_day"])
        .groupBy("store_id", label("cat_id"))
        .agg(
            count_if(is_benefit_day).alias("benefit_days"),
            count_if(~is_benefit_day).alias("ordinary_days"),
            avg(when(is_benefit_day, sales)).alias("benefit_mean"),
            avg(when(~is_benefit_day, sales)).alias("ordinary_mean"),
        )
        .withColumn("lift", try_divide("benefit_mean", "ordinary_mean"))
    )


def promotion_lift(series_days: DataFrame, costs: Costs = DEFAULT_COSTS) -> DataFrame:
    """Compute promotional sales lift and incremental margin per department and discount depth.

    A week's regular price is the highest in its series' previous eight priced weeks. Its baseline
    is the mean daily sales of the non-promotional weeks among them. ``discount_pct`` is rounded
    down to a multiple of 5. ``extra_margin`` is the actual gross margin minus the baseline's margin
    at the regular price. Unit cost is also derived from the regular price.
    """
    weekly_sales = (
        series_days.filter(all_finite("sales", "sell_price") & (col("sell_price") > 0))
        .groupBy(*SERIES_WEEK_KEY, label("dept_id"), "sell_price")
        .agg(count("*").alias("days"), F.sum("sales").alias("units"))
    )
    prior_weeks = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("wm_yr_wk")
        .rowsBetween(-REGULAR_PRICE_WEEKS, -1)
    )
    price = col("sell_price")
    regular_price = col("regular_price")
    discount = col("cut_pct")
    non_promo_units, non_promo_days = (
        F.sum(when(discount < MIN_DISCOUNT_PCT, col(n))).over(prior_weeks)
        for n in ("units", "days")
    )
    units = col("units")
    baseline = col("baseline_units")
    extra_margin = (
        units * (price - costs.unit_cost(regular_price))
        - baseline * regular_price * costs.margin
    )
    return (
        weekly_sales.withColumn(
            "regular_price", greatest(price, F.max(price).over(prior_weeks))
        )
        .withColumn("cut_pct", F.round(100 * (1 - price / regular_price)).cast("int"))
        .withColumn("baseline_units", col("days") * non_promo_units / non_promo_days)
        .filter((discount >= MIN_DISCOUNT_PCT) & isnotnull(baseline))
        .groupBy(
            "dept_id", (discount - discount % MIN_DISCOUNT_PCT).alias("discount_pct")
        )
        .agg(
            count("*").alias("item_weeks"),
            F.sum(units).alias("units"),
            F.sum(baseline).alias("baseline_units"),
            F.sum(extra_margin).alias("extra_margin"),
        )
        .withColumn("lift", when(baseline > MIN_BASELINE, units / baseline))
    )


def suspected_stockouts(
    series_days: DataFrame, max_probability: float = 1e-4
) -> DataFrame:
    """Find improbably long runs of priced days with zero sales.

    Stockouts censor demand, so these runs bias a model toward underforecasting. ``chance`` is the
    probability of that many consecutive zero-sales days, given their rate in the 28 days before the
    run, with add-one smoothing. ``missed_units`` is estimated from mean sales over the same days.
    """
    sales = col("sales")
    is_zero_day = sales.eqNullSafe(0) & isnotnull("sell_price")
    run_id = count_if(~is_zero_day).over(series_window())
    trailing_stats = struct(
        trailing_sum(isnotnull(sales)).alias("days"),
        trailing_sum(sales == 0).alias("blank_days"),
        trailing_sum(sales).alias("units"),
    )
    probability = ((col("before.blank_days") + 1) / (LOOKBACK + 2)) ** col("days")
    missed_units = col("days") * col("before.units") / LOOKBACK
    return (
        series_days.withColumns({"before": trailing_stats, "spell": run_id})
        .filter(is_zero_day)
        .groupBy(*SERIES_KEY, "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("days"),
            min_by("before", "date").alias("before"),
        )
        .filter(
            (col("before.days") == LOOKBACK)
            & (missed_units > 0)
            & (probability < max_probability)
        )
        .withColumns({"chance": probability, "missed_units": missed_units})
        .drop("spell", "before")
    )


def demand_quantiles(series_days: DataFrame) -> DataFrame:
    """Estimate daily sales quantiles on priced days, per store, department and weekday."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("sales", list(quantiles.values()))
    return (
        series_days.dropna(subset=["sales", "sell_price"])
        .groupBy("store_id", label("dept_id"), "weekday")
        .agg(count("*").alias("n_days"), estimates.alias("estimates"))
        .withColumns({name: col("estimates")[i] for i, name in enumerate(quantiles)})
        .drop("estimates")
    )


def active_items(series_days: DataFrame) -> DataFrame:
    """Compute monthly units and approximate distinct items sold at store, state and chain level.

    A HyperLogLog sketch of items is built per store, and the higher levels merge those sketches.
    """
    month_key = ["year", "month"]
    units = F.sum("units").alias("units")
    return (
        series_days.filter(col("sales") > 0)
        .groupBy(*SERIES_KEY, "state_id", *month_key)
        .agg(F.sum("sales").alias("units"))
        .groupBy("store_id", label("state_id"), *month_key)
        .agg(units, hll_sketch_agg(xxhash64("item_id"), SKETCH_BITS).alias("items"))
        .select("*", explode_levels({"store": "store_id", "state": "state_id"}))
        .groupBy("level", "member", *month_key)
        .agg(units, hll_sketch_estimate(hll_union_agg("items")).alias("active_items"))
    )
