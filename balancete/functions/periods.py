"""Reporting periods and calendar quarters.

Periods are date ranges rather than predicates on ``year()`` or ``quarter()``, because only
range filters support Parquet predicate pushdown and partition pruning.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, lit, make_date, quarter, trunc


def date_literal(day: date) -> Column:
    """Build a date literal that is independent of the system and session time zones."""
    return lit(day.isoformat()).cast("date")


@dataclass(frozen=True)
class Period:
    """A half-open date range ``[start, end)``. Either side may be unbounded."""

    start: date | None = None
    end: date | None = None

    def contains(self, date_col: Column) -> Column:
        in_range = date_col.isNotNull()
        if self.start:
            in_range &= date_col >= date_literal(self.start)
        if self.end:
            in_range &= date_col < date_literal(self.end)
        return in_range

    def touches_quarter(self, quarter_start: Column) -> Column:
        """Check whether the quarter beginning on ``quarter_start`` overlaps the period."""
        start = self.start and first_day_of_quarter(self.start)
        return Period(start, self.end).contains(quarter_start)

    def may_contain_text(self, text: Column) -> Column:
        """Build a prefilter on raw date strings that can use Parquet statistics.

        ISO date strings sort chronologically unless they have leading spaces.
        """
        in_range = text.isNotNull()
        if self.start:
            in_range &= (text >= self.start.isoformat()) | text.startswith(" ")
        if self.end:
            in_range &= text < self.end.isoformat()
        return in_range


ALL_TIME = Period()


def shift_months(day: date, months: int) -> date:
    """Shift a date by calendar months, clamping to the last day of a shorter target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def first_day_of_quarter(day: date) -> date:
    return date(day.year, day.month - (day.month - 1) % 3, 1)


def calendar_year(year: int) -> Period:
    return Period(date(year, 1, 1), date(year + 1, 1, 1))


def calendar_quarter(day: date) -> Period:
    """Return the calendar quarter containing ``day``."""
    start = first_day_of_quarter(day)
    return Period(start, shift_months(start, 3))


def rolling_months(as_of: date, months: int = 3) -> Period:
    """Return the period starting ``months`` months before ``as_of``, with no upper bound."""
    return Period(shift_months(as_of, -months))


def previous_quarter(as_of: date) -> Period:
    return calendar_quarter(shift_months(as_of, -3))


def previous_year(as_of: date) -> Period:
    return calendar_year(as_of.year - 1)


def to_quarter_index(date_col: Column | str) -> Column:
    """Count quarters since year 0, so consecutive quarters differ by one even across years."""
    return F.year(date_col) * 4 + quarter(date_col) - 1


def quarter_index_to_date(quarter_index: Column) -> Column:
    """Convert an index from ``to_quarter_index`` to the first day of that quarter."""
    return make_date((quarter_index / 4).cast("int"), quarter_index % 4 * 3 + 1, lit(1))


def previous_quarter_start(date_col: Column) -> Column:
    """Return the first day of the quarter before the one containing the date."""
    return add_months(trunc(date_col, "quarter"), -3)
