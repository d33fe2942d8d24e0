"""Accounting constants and policy settings used by the calculations."""

from dataclasses import asdict, dataclass
from decimal import Decimal
from typing import Any

# The two product classes covered by the forecast, as stored in the ledger.
GENERIC = "普药非新特药"
SPECIALTY = "新特药"
FORECAST_CLASSES = (GENERIC, SPECIALTY)

# Discount pool kinds that are allocated across ledger rows: cross-period and catch-up.
POOL_KINDS = ("cross", "catchup")

# Margin band labels shown in the report.
BAND_NEGATIVE = "负"
BAND_LOW = "低"
BAND_MID = "中"
BAND_HIGH = "高"


@dataclass(frozen=True)
class Policy:
    """Rates and thresholds that finance may change from year to year.

    Attributes:
        vat_rate: Value-added tax rate included in gross amounts.
        base_revenue_factor: Share of a base amount that counts as revenue for the base margin.
        agri_deduction_rate: Additional deduction rate on the agricultural portion of the goods cost.
        home_provinces: Provinces whose markup counts as home revenue in the two-invoice scheme.
        mid_band_from: Minimum margin rate of the middle band, inclusive.
        mid_band_to: Maximum margin rate of the middle band, inclusive.
    """

    vat_rate: Decimal = Decimal("0.13")
    base_revenue_factor: Decimal = Decimal("0.87115")
    agri_deduction_rate: Decimal = Decimal("0.01")
    home_provinces: tuple[str, ...] = ("四川省", "重庆市")
    mid_band_from: Decimal = Decimal("0.30")
    mid_band_to: Decimal = Decimal("0.45")

    def to_json(self) -> dict[str, Any]:
        """Return a JSON-serializable dict, with decimals as strings to preserve precision."""
        return {
            name: str(value) if isinstance(value, Decimal) else value
            for name, value in asdict(self).items()
        }

    @classmethod
    def from_json(cls, record: dict[str, Any]) -> "Policy":
        """Deserialize a policy from the output of `to_json`."""
        return cls(
            **{
                name: (Decimal if isinstance(value, str) else tuple)(value)
                for name, value in record.items()
            }
        )


DEFAULT_POLICY = Policy()
