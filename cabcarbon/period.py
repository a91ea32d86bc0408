"""Ranges of calendar months."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


def add_months(month: date, num_months: int) -> date:
    """Return the first day of the month ``num_months`` after ``month``."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + num_months, 12)
    return date(year, month_index + 1, 1)


@dataclass(frozen=True)
class Period:
    """An inclusive range of months, each represented by its first day."""

    first_month: date
    last_month: date

    def __post_init__(self) -> None:
        if self.last_month < self.first_month:
            raise ValueError(
                f"{self.last_month:%Y-%m} lies before {self.first_month:%Y-%m}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> Period:
        """Parse a period from start and end months in ``YYYY-MM`` format."""
        return cls(date.fromisoformat(f"{start}-01"), date.fromisoformat(f"{end}-01"))

    @property
    def last_day(self) -> date:
        return add_months(self.last_month, 1) - timedelta(days=1)

    def months(self) -> list[date]:
        year_diff = self.last_month.year - self.first_month.year
        num_months = 12 * year_diff + self.last_month.month - self.first_month.month + 1
        return [add_months(self.first_month, offset) for offset in range(num_months)]


# Default period for loading and reporting.
REPORTING_PERIOD = Period.parse("2015-01", "2024-12")
