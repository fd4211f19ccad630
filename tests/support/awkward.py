"""Synthetic tables for a small retail chain, covering the edge cases the jobs must handle."""

import math
import random

import pyarrow as pa

from shelfcast import schemas
from tests.support import tables as build

HISTORY_DAYS, CALENDAR_DAYS = 130, 230
UNDATED_DAYS = (45, 137)
FORECAST_DAYS = [*range(135, 147), *range(178, 196)]

LABELS = {
    ("CA_1", "apple"): ("FOODS_A", "FOODS", "CA"),
    ("CA_1", "Apple"): ("FOODS_A", "FOODS", "CA"),
    ("CA_1", "apple "): ("FOODS_A", "FOODS ", "CA"),
    ("CA_1", ""): ("", "FOODS", "CA"),
    ("CA_1", 'say "cheese",\r\nplease\\'): ("FOODS_B", "FOODS", "CA"),
    ("CA_1", "NA"): ("unknown", "unknown", "CA"),
    ("CA_1", "\U0001f34e"): (None, None, None),
    ("CA_1", "ａ"): ("LEISURE_A", "LEISURE", "CA"),
    ("ca_1", "apple"): ("FOODS_A", "FOODS", "ca"),
    ("KX_2", "apple"): ("FOODS_A", "FOODS", "KX"),
    ("KX_2", "x" * 300): ("FOODS_B", "FOODS", "KX"),
    ("KX_2", "never sold"): ("FOODS_B", "HOMECARE", "KX"),
    ("VR_3", "never counted"): ("FOODS_B", "FOODS", "VR"),
    ("VR_3", "never priced"): ("FOODS_B", "FOODS", "VR"),
    ("all", "steady"): ("FOODS_C", "FOODS", "VR"),
}
EVENTS = {
    10: ("Too early", "Civic"),
    40: ('Bakers, "Friends"\nFair', "Festive"),
    60: ("Kite Day", None),
    61: ("kite day ", "Festive"),
    90: ("星灯り市", ""),
    120: ("Holdout only", "Games"),
}
NULL_AND_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)


def make_edge_case_tables(seed: int = 7) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    series_keys = [*LABELS, ("KX_2", "not listed"), ("ZZ_9", "apple")]

    def maybe_replace(value, *replacements, probability=0.04):
        return rng.choice(replacements) if rng.random() < probability else value

    def duplicate_and_shuffle(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    def generate_history(item: str) -> list:
        constant_sales = {"never sold": 0, "never counted": None, "steady": 3}
        if item in constant_sales:
            return [constant_sales[item]] * HISTORY_DAYS
        mean_demand = rng.choice([1, 4, 60])
        daily_units = (
            int(rng.expovariate(1 / mean_demand)) for _ in range(HISTORY_DAYS)
        )
        return [
            maybe_replace(units, None, -2, 90_000, probability=0.015)
            for units in daily_units
        ]

    def generate_forecast():
        return maybe_replace(
            rng.uniform(0, 6),
            *NULL_AND_NON_FINITE_VALUES,
            -1.5,
            -0.0,
            0.0,
            3.0,
            3.0,
            probability=0.08,
        )

    def generate_price():
        return maybe_replace(
            rng.choice([1.5, 2.0, 2.49]), None, math.nan, 0.0, -1.0, probability=0.1
        )

    weeks = sorted({build.week(n) for n in range(1, 200)})
    prices = [
        (*series, week, generate_price())
        for series in series_keys
        for week in weeks
        if series[1] != "never priced" and rng.random() < 0.93
    ]
    predictions = [
        (
            *series,
            n,
            maybe_replace(
                float(rng.randrange(6)),
                *NULL_AND_NON_FINITE_VALUES,
                -1.0,
                2.5,
                500.0,
                probability=0.08,
            ),
            (
                None
                if series[1] == "never priced"
                else maybe_replace(generate_price(), math.inf, probability=0.01)
            ),
            *(
                (0.0, 0.0)
                if series[1] == "steady"
                else (generate_forecast(), generate_forecast())
            ),
        )
        for series in series_keys
        for n in FORECAST_DAYS
        if rng.random() < 0.9 and not (series[1] == "Apple" and 170 < n)
    ] + [("CA_1", "Apple", 215, 1.0, 2.0, 0.0, 0.0)]
    quantiles = [
        (*series, build.day(n), quantile, generate_forecast())
        for series in series_keys
        for n in FORECAST_DAYS[5:]
        for quantile in (0.3, 0.5, 0.6, 0.75, 0.9, 0.99)
        if rng.random() < 0.96
    ]
    reports = [
        (
            report_id,
            *(maybe_replace(name, None) for name in rng.choice(series_keys[1:])),
            maybe_replace(rng.randrange(95, 190), None, -9000, 9000, 2),
            maybe_replace(rng.randrange(-1, 9), None),
            rng.randrange(3),
        )
        for report_id in rng.sample(range(10**6), 1500)
    ] + [(-1, "KX_2", "long gone", 20, 5, 0)]
    changes = [
        (
            change_id,
            *rng.choice(series_keys),
            rng.choice([*weeks, 209901, 0]),
            maybe_replace(generate_price(), math.inf),
            rng.random() < 0.25,
            build.hour(rng.randrange(3)),
            maybe_replace(None, "long note " * 500),
        )
        for change_id in rng.sample(range(10**6), 400)
    ]
    scenarios = [
        ("default", 0.25, 0.25, 0.01),
        ("same again", 0.25, 0.25, 0.01),
        ("été, chaud", 0.05, 0.5, 0.05),
        ("keeps for ever", 0.6, 0.1, 0.0),
        ("nothing matters", 0.0, 0.0, 0.0),
        ("exactly the median", 0.5, 0.0, 1.0),
    ]
    csv_lines = [
        (1, 1, "store_id,item_id,wm_yr_wk,sell_price"),
        (1, 2, "CA_1,apple,202401,1.5"),
    ]

    sales = build.wide_sales(
        {series: generate_history(series[1]) for series in LABELS}, LABELS
    )
    return {
        "sales_wide": sales.select(rng.sample(sales.column_names, sales.num_columns)),
        "day_calendar": build.calendar(CALENDAR_DAYS, UNDATED_DAYS, EVENTS),
        "sell_prices": build.table(schemas.PRICES, duplicate_and_shuffle(prices)),
        "issued_forecasts": build.predictions(duplicate_and_shuffle(predictions)),
        "forecast_quantiles": build.table(
            schemas.QUANTILE_FORECASTS, duplicate_and_shuffle(quantiles)
        ),
        "cost_scenarios": build.table(schemas.SCENARIOS, scenarios),
        "sales_reports": build.reports(duplicate_and_shuffle(reports)),
        "price_changes": build.table(
            schemas.PRICE_CHANGES, duplicate_and_shuffle(changes)
        ),
        "price_csv_lines": build.table(schemas.PRICE_LIST_LINES, csv_lines),
        "stock_counts": _make_stock_counts(rng, series_keys),
    }


def _make_stock_counts(rng: random.Random, series_keys: list[tuple]) -> pa.Table:
    rows = [
        (
            count_id,
            *rng.choice([*series_keys, (None, "apple")]),
            rng.choice([None, *map(build.day, range(120, 134))]),
            rng.choice([None, -1, 0, 0, 3, 10**9]),
            build.hour(rng.randrange(3)),
        )
        for count_id in range(300)
    ]
    return build.table(schemas.STOCK_COUNTS, rows + rows[::9])
