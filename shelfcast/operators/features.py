"""Model inputs: trailing sales features, label encodings and the training matrix."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.functions.trailing import (
    LAGS,
    WINDOWS,
    null_as_nan,
    lag_sales,
    lag_sales_or_nan,
    row_statistics,
    trailing_feature_names,
)
from shelfcast.functions.values import label, nan_as_null
from shelfcast.operators.periods import Periods, split_name
from shelfcast.operators.relations import lookup_join, with_row_number
from shelfcast.schemas import SALES_IDS, SERIES_DAY_KEY
from shelfcast.sources.parquet import staged

# Categorical columns. Nulls are mapped to a separate label, 'unknown'.
LABEL_COLUMNS = (
    "item_id",
    "dept_id",
    "cat_id",
    "store_id",
    "state_id",
    "weekday",
    "event_name_1",
    "event_type_1",
)

# Categorical model inputs, mapped to their encoded column names in the training matrix.
CODE_COLUMNS = {
    "weekday": "weekday_code",
    "event_name_1": "event_name_code",
    "event_type_1": "event_type_code",
}

# Identifiers, time keys and the target. Every other column of a feature table is a model input.
NON_FEATURE_COLUMNS = (*SALES_IDS, "d", "date", "wm_yr_wk", "fold", "sales")


def build_features(
    panel: DataFrame, lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Add lags and trailing statistics to a panel, and keep the rows that can be forecast.

    Only priced days with a complete history are kept. Unpriced days are dropped after the window
    functions run, so their sales still contribute to later days. A row's own sales may be null.
    """
    required_columns = [
        f"sales_lag_{max(lags)}",
        f"sales_roll_mean_{max(windows)}",
        "sell_price",
    ]
    sales_type = panel.select("sales").dtypes[0][1]
    lag_columns = trailing_feature_names(lags, [])
    return (
        panel.dropna(subset=SERIES_DAY_KEY)
        .withColumn("sales", nan_as_null("sales"))
        .withColumn("sales_or_nan", null_as_nan(col("sales")))
        .transform(with_trailing_features, lags, windows, lag_sales_or_nan)
        .dropna(subset=required_columns)
        .drop("sales_or_nan")
        .withColumns({name: nan_as_null(name).cast(sales_type) for name in lag_columns})
        .withColumns(
            {name: label(name) for name in LABEL_COLUMNS if name in panel.columns}
        )
    )


def with_trailing_features(
    rows: DataFrame,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    earlier_sales: Callable[[int], Column] = lag_sales,
) -> DataFrame:
    """Add the ``trailing_feature_names`` columns, using ``earlier_sales(k)`` as the k-day lag.

    Spark recomputes a sliding frame's aggregate for every row. Computing each lag once and summing
    across the columns in generated code takes just over half the time.
    """
    lag_exprs = {
        f"sales_before_{k}": earlier_sales(k)
        for k in range(1, max(*lags, *windows) + 1)
    }
    lag_columns = list(lag_exprs)
    lag_features = [col(lag_columns[k - 1]) for k in lags]
    statistics = [
        statistic for n in windows for statistic in row_statistics(lag_columns[:n])
    ]
    features = dict(
        zip(trailing_feature_names(lags, windows), lag_features + statistics)
    )
    return rows.withColumns(lag_exprs).withColumns(features).drop(*lag_columns)


def model_input_columns(features: DataFrame) -> list[str]:
    """Return the names of the model input columns in a feature table."""
    return [name for name in features.columns if name not in NON_FEATURE_COLUMNS]


def build_label_encodings(
    features: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Assign each column's labels zero-based codes in code point order, and count their rows."""
    present = [name for name in columns if name in features.columns]
    labels = (
        features.groupBy(*present)
        .count()
        .unpivot("count", present, "column_name", "label")
    )
    counts = labels.groupBy("column_name", "label").agg(F.sum("count").alias("n_rows"))
    encodings = with_row_number(counts, "column_name", "label", "code")
    return encodings.select("column_name", "label", "code", "n_rows")


def training_matrix(
    features: DataFrame, code_columns: Mapping[str, str] = CODE_COLUMNS
) -> DataFrame:
    """Build the training matrix: each row's key, split, target label and numeric model inputs."""
    encodings = staged(build_label_encodings(features, list(code_columns)))
    df = Periods.of(features).rows
    for column, code_column in code_columns.items():
        lookup = encodings.filter(col("column_name") == column)
        lookup = lookup.select(
            col("label").alias(column), col("code").cast("int").alias(code_column)
        )
        df = lookup_join(df, lookup, [column])
    inputs = [code_columns.get(name, name) for name in model_input_columns(features)]
    return df.select(
        *SERIES_DAY_KEY, split_name(), col("sales").alias("label"), *inputs
    )
