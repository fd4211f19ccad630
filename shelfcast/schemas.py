"""Key columns and schemas for the library's input tables.

A *series* is one item in one store, and a *series-day* is a series on one date.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

SERIES_KEY = ["store_id", "item_id"]
SERIES_DAY_KEY = [*SERIES_KEY, "date"]
SERIES_WEEK_KEY = [*SERIES_KEY, "wm_yr_wk"]
SERIES_LABELS = ["dept_id", "cat_id", "state_id"]

# ID columns of the wide sales table. Each remaining column holds one day's sales.
SALES_IDS = dict.fromkeys(
    ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"], "string"
)

# The calendar also has one SNAP (food benefit) day flag per state, such as ``snap_ca``.
CALENDAR = {
    "d": "string",
    "date": "date",
    "wm_yr_wk": "bigint",
    "weekday": "string",
    "month": "int",
    "year": "int",
    "event_name_1": "string",
    "event_type_1": "string",
}
SNAP_PREFIX = "snap_"
SNAP_COLUMN = "snap_ca"

PRICES = {
    "store_id": "string",
    "item_id": "string",
    "wm_yr_wk": "bigint",
    "sell_price": "double",
}

# Series-day columns that precede the forecast columns in a predictions table.
PREDICTION_FACTS = {
    "id": "string",
    "item_id": "string",
    "store_id": "string",
    "date": "date",
    "sales": "float",
    "sell_price": "double",
}
PREDICTIONS = {**PREDICTION_FACTS, "pred_q50": "double", "pred_q90": "double"}

QUANTILE_FORECASTS = {
    "store_id": "string",
    "item_id": "string",
    "date": "date",
    "quantile": "double",
    "forecast": "double",
}

SCENARIOS = {
    "scenario_id": "string",
    "margin": "double",
    "annual_holding_rate": "double",
    "daily_spoilage_rate": "double",
}

SALES_REPORTS = {
    "report_id": "bigint",
    "store_id": "string",
    "item_id": "string",
    "date": "date",
    "sales": "int",
    "reported_at": "timestamp_ntz",
    "note": "string",
}

PRICE_CHANGES = {
    "change_id": "bigint",
    **PRICES,
    "withdrawn": "boolean",
    "changed_at": "timestamp_ntz",
    "note": "string",
}

STOCK_COUNTS = {
    "count_id": "bigint",
    "store_id": "string",
    "item_id": "string",
    "date": "date",
    "on_hand": "int",
    "counted_at": "timestamp_ntz",
}

PRICE_LIST_LINES = {"file_id": "bigint", "line_no": "bigint", "line": "string"}


class InputError(ValueError):
    """Raised when a table is missing, unreadable or lacks columns, or a setting is invalid."""


def omit_columns(schema: Schema, *columns: str) -> dict[str, str]:
    """Return a copy of the schema without the given columns."""
    return {name: dtype for name, dtype in schema.items() if name not in columns}


def quote_identifier(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a Spark DDL string."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in schema.items()
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    columns = [
        f"cast(null AS {dtype}) AS {quote_identifier(name)}"
        for name, dtype in schema.items()
    ]
    return spark.range(1).selectExpr(*columns).limit(0)


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise an ``InputError`` listing any required columns missing from the DataFrame."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise InputError(
            f"Required columns are missing from {source_name}: {', '.join(missing)}"
        )


def cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast columns whose types differ from the schema. Malformed values raise an error."""
    casts = {
        name: df[name].cast(schema[name])
        for name, dtype in df.dtypes
        if schema.get(name, dtype) != dtype
    }
    return df.withColumns(casts) if casts else df
