"""Segment series by ABC revenue class and demand pattern, to choose a policy per segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnull,
    lit,
    try_divide,
    when,
)

from shelfcast.functions.values import all_finite
from shelfcast.operators.relations import lookup_join, with_running_totals
from shelfcast.schemas import SERIES_KEY
from shelfcast.sources.parquet import staged

SEGMENT_KEY = ["revenue_class", "pattern"]

# Thresholds on cumulative share of store revenue, highest revenue first. The rest are class C.
REVENUE_CLASSES = {"A": 0.8, "B": 0.95}

# Thresholds from Syntetos, Boylan and Croston, 2005, "On the categorization of demand patterns".
ADI_THRESHOLD = 1.32
CV2_THRESHOLD = 0.49


def series_segments(series_days: DataFrame) -> DataFrame:
    """Assign each series a per-store revenue class and a demand pattern, using its priced days.

    ``sale_interval`` is the average demand interval (ADI): total days divided by days with sales.
    ``size_variation`` is the squared coefficient of variation (CV2) of positive daily sales.
    Revenue ties are broken by ascending item id. Series with no positive revenue are in class C.
    """
    stats_df = staged(_compute_demand_statistics(series_days))
    clipped_revenue = greatest("revenue", lit(0.0))
    store_revenue_df = stats_df.groupBy("store_id").agg(
        F.sum(clipped_revenue).alias("store_revenue")
    )
    ranked_df = with_running_totals(
        lookup_join(stats_df, store_revenue_df, ["store_id"]),
        "store_id",
        [desc("revenue"), "item_id"],
        {"earned_so_far": clipped_revenue},
    )
    preceding_share = F.round(
        try_divide(col("earned_so_far") - clipped_revenue, "store_revenue"), 9
    )
    class_exprs = [
        when((clipped_revenue > 0) & (preceding_share < threshold), name)
        for name, threshold in REVENUE_CLASSES.items()
    ]

    has_high_adi = col("sale_interval") > ADI_THRESHOLD
    has_high_cv2 = col("size_variation") > CV2_THRESHOLD
    pattern = (
        when(isnull("sale_interval"), "no_sales")
        .when(has_high_adi, when(has_high_cv2, "lumpy").otherwise("intermittent"))
        .otherwise(when(has_high_cv2, "erratic").otherwise("smooth"))
    )
    return ranked_df.select(
        *stats_df.columns,
        coalesce(*class_exprs, lit("C")).alias("revenue_class"),
        pattern.alias("pattern"),
    )


def _compute_demand_statistics(series_days: DataFrame) -> DataFrame:
    sales = col("sales").cast("double")
    demand_size = when(sales > 0, sales)
    return (
        series_days.filter(all_finite("sales", "sell_price"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.round(F.sum(sales * col("sell_price")), 2).alias("revenue"),
            try_divide(count("*"), count(demand_size)).alias("sale_interval"),
            (
                count(demand_size)
                * F.sum(demand_size * demand_size)
                / F.sum(demand_size) ** 2
                - 1
            ).alias("size_variation"),
        )
    )
