"""Reporting periods: inclusive date ranges turned into pushdown-friendly predicates."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive range of business days."""

    date_from: dt.date
    date_to: dt.date

    def __post_init__(self):
        if self.date_from > self.date_to:
            raise ValueError(f"period starts after it ends: {self.date_from} > {self.date_to}")

    @classmethod
    def of(cls, date_from: str | dt.date, date_to: str | dt.date) -> "Period":
        """Build a period from ISO strings or dates, checking the calendar strictly."""
        def _d(v):
            return v if isinstance(v, dt.date) else dt.date.fromisoformat(v)
        return cls(_d(date_from), _d(date_to))

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        first = dt.date(year, month, 1)
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        return cls(first, nxt - dt.timedelta(days=1))

    def days(self, col: str | Column) -> Column:
        """Predicate: a DATE column lies in the period."""
        c = F.col(col) if isinstance(col, str) else col
        return c.between(F.lit(self.date_from), F.lit(self.date_to))

    def stamps(self, col: str | Column) -> Column:
        """Predicate: a timestamp's calendar day lies in the period.

        Written as a half-open timestamp range so the Parquet scan can skip
        row groups, instead of wrapping the column in ``to_date``.
        """
        c = F.col(col) if isinstance(col, str) else col
        start = dt.datetime.combine(self.date_from, dt.time())
        end = dt.datetime.combine(self.date_to + dt.timedelta(days=1), dt.time())
        return (c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz"))

    def sql_params(self) -> dict[str, str]:
        return {"date_from": self.date_from.isoformat(), "date_to": self.date_to.isoformat()}
