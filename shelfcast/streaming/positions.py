"""Incrementally compute stock positions from the stream of forecasts and demand.

A series' *state* is its day count plus its stock, profit and stockouts per policy. One table holds
the latest state of each series, and a log holds every day with its opening state. New days resume
from the latest state. A late-arriving day is replayed from the opening state of the next logged
day. The cost of a batch therefore depends on its size and lateness, not on the length of history.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from shelfcast.functions.costs import Costs
from shelfcast.functions.stock import ledger_entries
from shelfcast.functions.trailing import series_window
from shelfcast.operators.ledger import (
    POLICIES,
    pack_scorable_series,
    with_opening_stock,
)
from shelfcast.operators.relations import cached, lookup_join, explode_rows
from shelfcast.schemas import (
    PREDICTIONS,
    SERIES_KEY,
    SERIES_DAY_KEY,
    to_ddl,
    omit_columns,
)
from shelfcast.sources.versioned import VersionedTable, month_of

# Positions are hash-bucketed by series key, so a batch reads only the buckets for its series.
POSITION_BUCKETS = 16

_MEASURES = {"stock": "double", "profit": "double", "stockouts": "bigint"}
_STATE_SCHEMA = {
    "item_days": "bigint",
    **{
        f"{name}_{policy}": dtype
        for policy in POLICIES
        for name, dtype in _MEASURES.items()
    },
}
_DAY_SCHEMA = omit_columns(PREDICTIONS, "id", *SERIES_KEY)
_POSITION_SCHEMA = dict.fromkeys(SERIES_KEY, "string") | {
    "state": f"struct<{to_ddl(_STATE_SCHEMA)}>",
    "batch_no": "long",
}
_BUCKET_EXPR = f"pmod(hash({', '.join(SERIES_KEY)}), {POSITION_BUCKETS})"


class StockPositions:
    """Maintains the ``stock_positions`` and ``stock_days`` tables in a folder."""

    def __init__(self, spark: SparkSession, folder: str, costs: Costs):
        def open_table(
            name: str, schema: dict, key_columns: list[str], partition_expr: str
        ) -> VersionedTable:
            path = f"{folder}/{name}"
            return VersionedTable(
                spark,
                path,
                _POSITION_SCHEMA | schema,
                key_columns,
                partition_expr,
                ["batch_no"],
            )

        self.costs = costs
        self.latest = open_table(
            "stock_positions", {"last_date": "date"}, SERIES_KEY, _BUCKET_EXPR
        )
        self.log = open_table(
            "stock_days", _DAY_SCHEMA, SERIES_DAY_KEY, month_of("date")
        )

    def book(self, batch_df: DataFrame, batch_no: int) -> None:
        """Apply a micro-batch idempotently: a retry replays the same days from the same state."""
        with cached(pack_scorable_series(batch_df)) as series_df:
            min_date, buckets = series_df.selectExpr(
                "min(days[0].date)", f"collect_set({_BUCKET_EXPR})"
            ).first()
            if min_date is None:
                return
            days_df = _replay_daily_states(
                self._resumed(series_df, min_date, buckets), self.costs
            )
            with cached(days_df.withColumn("batch_no", lit(batch_no))) as updates_df:
                self.log.add(updates_df.withColumnRenamed("before", "state"))
                last_day_df = updates_df.filter("is_last")
                self.latest.add(
                    last_day_df.withColumnsRenamed(
                        {"after": "state", "date": "last_date"}
                    )
                )

    def read(self) -> DataFrame:
        """Return the latest stock position for each series and policy."""
        state = col("state")
        policy_rows = [
            {
                "policy": policy,
                "last_date": col("last_date"),
                "item_days": state["item_days"],
                "closing_stock": state[f"stock_{policy}"],
                "profit": state[f"profit_{policy}"],
                "stockout_days": state[f"stockouts_{policy}"],
            }
            for policy in POLICIES
        ]
        return self.latest.read().select(*SERIES_KEY, explode_rows(*policy_rows))

    def _resumed(
        self, series_df: DataFrame, min_date: datetime.date, buckets: list[int]
    ) -> DataFrame:
        """Add the logged days to replay and the initial state (``start``) to each packed series."""
        first_dates_df = series_df.select(
            *SERIES_KEY, col("days")[0]["date"].alias("first_new")
        )

        def filter_replay_days(df: DataFrame) -> DataFrame:
            joined_df = lookup_join(
                df.filter(col("date") >= min_date), first_dates_df, SERIES_KEY
            )
            return joined_df.filter("date >= first_new").drop("first_new")

        months = [
            m
            for m in self.log.current_folders()
            if m >= min_date.year * 100 + min_date.month
        ]
        logged_df = self.log.read(months, filter_replay_days)
        replay_df = logged_df.groupBy(*SERIES_KEY).agg(
            collect_list(struct(*_DAY_SCHEMA)).alias("again"),
            min_by("state", "date").alias("start"),
        )
        latest_df = self.latest.read(
            buckets, lambda df: df.join(first_dates_df, SERIES_KEY, "left_semi")
        )
        merged_days = sort_array(array_union("days", coalesce("again", "days")))
        return (
            series_df.join(replay_df, SERIES_KEY, "left")
            .join(latest_df, SERIES_KEY, "left")
            .select(
                *SERIES_KEY,
                merged_days.alias("days"),
                coalesce("start", "state").alias("start"),
            )
        )


def _replay_daily_states(series_df: DataFrame, costs: Costs) -> DataFrame:
    """Explode each series into daily rows with the state ``before`` and ``after`` each day."""
    initial_state = {name: zeroifnull(col("start")[name]) for name in _STATE_SCHEMA}
    initial_stock = {policy: initial_state[f"stock_{policy}"] for policy in POLICIES}
    days_df = with_opening_stock(
        series_df.withColumn("n_days", size("days")), POLICIES, costs, initial_stock
    )

    before = {}
    after = {}
    increments = {"item_days": lit(1)}
    for policy, forecast_column in POLICIES.items():
        entries = ledger_entries(col(f"opening_{policy}"), col(forecast_column), costs)
        before[f"stock_{policy}"], after[f"stock_{policy}"] = (
            entries["opening"],
            entries["closing"],
        )
        increments[f"profit_{policy}"] = entries["profit"]
        increments[f"stockouts_{policy}"] = entries["stockout"].cast("int")
    prior_days_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    for name, increment in increments.items():
        before[name] = initial_state[name] + zeroifnull(
            F.sum(increment).over(prior_days_window)
        )
        after[name] = before[name] + increment

    states = {"before": before, "after": after}
    return days_df.select(
        *SERIES_KEY,
        *_DAY_SCHEMA,
        (col("day_no") == col("n_days") - 1).alias("is_last"),
        *(
            struct(*(state[field].alias(field) for field in _STATE_SCHEMA)).alias(
                column
            )
            for column, state in states.items()
        ),
    )
