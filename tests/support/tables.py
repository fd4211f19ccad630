"""Builders for small test input tables. Day 1 is a Saturday, the first day of a retail week."""

import datetime
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast import schemas

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
CALENDAR = {**schemas.CALENDAR, "snap_ca": "int", "snap_kx": "int", "snap_vr": "int"}


def day(number: int) -> datetime.date:
    return datetime.date(2023, 10, 6) + datetime.timedelta(number)


def week(day_number: int) -> int:
    years, weeks = divmod((day_number - 1) // 7 + 40, 52)
    return (2023 + years) * 100 + weeks + 1


def hour(number: int) -> datetime.datetime:
    return datetime.datetime(2024, 6, 1) + datetime.timedelta(hours=number)


def table(schema: schemas.Schema, rows: Sequence[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def calendar(
    days: int, skip: Sequence[int] = (), events: Mapping | None = None
) -> pa.Table:
    """Build a calendar for days 1 to ``days``. ``events`` maps day numbers to ``(name, type)``."""

    def make_row(n: int) -> tuple:
        date = day(n)
        event = (events or {}).get(n, (None, None))
        snap_flags = int(date.day <= 10), int(date.day % 3 == 0), 0
        return (
            f"d_{n}",
            date,
            week(n),
            f"{date:%A}",
            date.month,
            date.year,
            *event,
            *snap_flags,
        )

    return table(CALENDAR, [make_row(n) for n in range(1, days + 1) if n not in skip])


def wide_sales(
    series: Mapping[tuple, Sequence], labels: Mapping | None = None
) -> pa.Table:
    """Build a wide sales table with one row per ``(store, item)``.

    ``labels`` optionally maps each key to its ``(department, category, state)``.
    """

    def make_row(store: str, item: str) -> tuple:
        department, category, state = (labels or {}).get(
            (store, item), ("FOODS_A", "FOODS", "CA")
        )
        return (
            f"{item}@{store}",
            item,
            department,
            category,
            store,
            state,
            *series[store, item],
        )

    n_days = len(next(iter(series.values())))
    schema = {**schemas.SALES_IDS, **{f"d_{n}": "int" for n in range(1, n_days + 1)}}
    return table(schema, [make_row(*key) for key in series])


def flat_prices(series: Sequence[tuple], days: int, price: float = 4.0) -> pa.Table:
    weeks = sorted({week(n) for n in range(1, days + 1)})
    return table(
        schemas.PRICES, [(*key, week_id, price) for key in series for week_id in weeks]
    )


def predictions(rows: Sequence[tuple]) -> pa.Table:
    """Build a predictions table from ``(store, item, day number, sales, price, q50, q90)`` rows."""
    records = [
        (f"{item}@{store}", item, store, day(n), *rest)
        for store, item, n, *rest in rows
    ]
    return table(schemas.PREDICTIONS, records)


def reports(rows: Sequence[tuple]) -> pa.Table:
    """Build sales reports from ``(report id, store, item, day number, sales, hour sent)`` rows."""
    records = [
        (*ids, n and day(n), sales, hour(sent), None) for *ids, n, sales, sent in rows
    ]
    return table(schemas.SALES_REPORTS, records)


def write_tables(folder: Path, **tables: pa.Table) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each part file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in folder.rglob("part-*")
        if path.is_file()
    }
