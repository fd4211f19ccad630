"""Split rows by date into 28-day folds, numbered backward from the most recent."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, floor, lit, when

PERIOD_DAYS = 28

# Fold numbers of the last historical period and the forecast period after it.
HOLDOUT, AHEAD = 0, -1


@dataclass(frozen=True)
class Periods:
    """A table split into time-based folds shared by all series. Fold 0 ends on ``end``.

    Folds are filtered by date rather than fold number to allow Parquet predicate pushdown.
    """

    table: DataFrame
    end: datetime.date | None

    @classmethod
    def of(cls, table: DataFrame) -> "Periods":
        """Split a table so that the holdout fold ends on its latest date."""
        return cls(table, table.agg(F.max("date")).first()[0])

    @property
    def rows(self) -> DataFrame:
        """All rows, with the fold number in a ``fold`` column."""
        days_before_end = datediff(self._last_day(HOLDOUT), "date")
        return self.table.withColumn(
            "fold", floor(days_before_end / PERIOD_DAYS).cast("int")
        )

    def through(self, fold: int) -> DataFrame:
        """Return the rows dated up to and including the given fold."""
        return self.rows.filter(col("date") <= self._last_day(fold))

    def before(self, fold: int) -> DataFrame:
        """Return the rows dated before the given fold."""
        return self.through(fold + 1)

    def only(self, fold: int) -> DataFrame:
        """Return the rows in the given fold."""
        return self.through(fold).filter(col("date") > self._last_day(fold + 1))

    def _last_day(self, fold: int) -> Column:
        return date_sub(lit(self.end).cast("date"), fold * PERIOD_DAYS)


def in_fold(fold: int) -> Column:
    """True if the row belongs to the given fold."""
    return col("fold") == fold


def split_name() -> Column:
    """Label rows in the holdout fold ``'holdout'`` and all others ``'train'``."""
    return when(in_fold(HOLDOUT), "holdout").otherwise("train").alias("split")
