"""The date range that a job processes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainroute.functions.columns import quoted


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range from ``start`` to ``end``. Empty if ``end`` is before ``start``."""

    start: date
    end: date

    @classmethod
    def parse(cls, start: str, end: str) -> DateWindow:
        """Build a window from ISO date strings, such as ``2017-01-31`` or ``20170131``."""
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @property
    def days(self) -> int:
        return max((self.end - self.start).days + 1, 0)

    def contains(self, date_col: str) -> Column:
        """Return a range predicate on a date column that can be pushed down to file scans."""
        return F.expr(
            f"{quoted(date_col)} >= DATE '{self.start}' AND {quoted(date_col)} <= DATE '{self.end}'"
        )

    def dates(self, step: int = 1) -> Column:
        """Return every ``step``-th date in the window as an array column, ready to explode."""
        if not self.days:
            return F.array().cast("array<date>")
        offsets = F.sequence(F.lit(0), F.lit(self.days - 1), F.lit(step))
        return F.transform(
            offsets, lambda offset: F.date_add(F.lit(self.start), offset)
        )

    def months(self) -> list[DateWindow]:
        """Split the window at calendar month boundaries."""
        months = []
        current_start = self.start
        while current_start <= self.end:
            next_month_start = (
                current_start.replace(day=1) + timedelta(days=31)
            ).replace(day=1)
            months.append(
                DateWindow(
                    current_start, min(next_month_start - timedelta(days=1), self.end)
                )
            )
            current_start = next_month_start
        return months

    def last_quarter(self) -> DateWindow:
        """Return a window covering the last 25% of this window's months, rounded up."""
        months = self.months()
        return (
            DateWindow(months[len(months) * 3 // 4].start, self.end) if months else self
        )

    def __str__(self) -> str:
        return f"{self.start}_{self.end}"
