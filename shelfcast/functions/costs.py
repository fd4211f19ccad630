"""Purchase, holding and spoilage costs, and the optimal service level they imply."""

import math
from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql.functions import col

from shelfcast.schemas import InputError

DAYS_PER_YEAR = 365

Amount = float | Column


@dataclass(frozen=True)
class Costs:
    """Inventory cost parameters. Each is a scalar, or a column if it varies by row.

    ``margin`` is the gross margin as a fraction of price, ``annual_holding_rate`` is the annual
    holding cost as a fraction of unit cost, and ``daily_spoilage_rate`` is the fraction of unsold
    stock that spoils each night.
    """

    margin: Amount = 0.25
    annual_holding_rate: Amount = 0.25
    daily_spoilage_rate: Amount = 0.01

    def __post_init__(self) -> None:
        upper_bounds = {
            "margin": 1,
            "annual_holding_rate": math.inf,
            "daily_spoilage_rate": 1,
        }
        for name, upper_bound in upper_bounds.items():
            value = getattr(self, name)
            if not isinstance(value, Column) and not 0 <= value <= upper_bound:
                raise InputError(
                    f"{name} is a share, such as 0.25, and can't be {value}"
                )

    @classmethod
    def from_columns(cls) -> "Costs":
        """Create per-row costs that read each field from the column of the same name."""
        return cls(*(col(field.name) for field in fields(cls)))

    def unit_cost(self, price: Amount) -> Amount:
        """Return the purchase cost of a unit that sells at ``price``."""
        return price * (1 - self.margin)

    def holding_cost(self, price: Amount) -> Amount:
        """Return the nightly holding cost of goods with the given retail price."""
        return self.unit_cost(price) * (self.annual_holding_rate / DAYS_PER_YEAR)

    def spoilage_cost(self, price: Amount) -> Amount:
        """Return the nightly spoilage cost of goods with the given retail price."""
        return self.unit_cost(price) * self.daily_spoilage_rate

    @property
    def nightly_rate(self) -> Amount:
        """Combined nightly holding and spoilage cost, as a fraction of unit cost."""
        return self.annual_holding_rate / DAYS_PER_YEAR + self.daily_spoilage_rate

    @property
    def overage_rate(self) -> Amount:
        """Cost per unsold unit, as a fraction of price. The underage rate is ``margin``."""
        return (1 - self.margin) * self.nightly_rate

    @property
    def critical_ratio(self) -> Amount:
        """Newsvendor critical ratio: the demand quantile that maximizes expected profit."""
        return self.margin / (self.margin + self.overage_rate)

    def profit(self, sold_value: Amount, unsold_value: Amount) -> Amount:
        """Return the margin on sales minus the overage cost. Both inputs are at retail price."""
        return self.margin * sold_value - self.overage_rate * unsold_value


DEFAULT_COSTS = Costs()
