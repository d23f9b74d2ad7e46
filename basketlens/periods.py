"""Sales windows and the dashboard's reporting periods."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class DateRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive). ``None`` means unbounded."""

    start: date | None = None
    end: date | None = None


@dataclass(frozen=True)
class Period:
    """A named reporting period. ``end`` is exclusive."""

    name: str
    start: date
    end: date

    @classmethod
    def through(cls, name: str, first_day: date, last_day: date) -> Period:
        """Create a period from its first and last day, both inclusive."""
        return cls(name, first_day, last_day + timedelta(days=1))


def get_standard_periods(as_of: date) -> tuple[Period, ...]:
    """Return the nine standard reporting periods relative to ``as_of``, excluding that date.

    The to-date periods run from the start of the week (Monday), month and year. The others
    cover the last complete weeks, calendar months and calendar year.
    """
    week_start = as_of - timedelta(days=as_of.weekday())
    month_start = as_of.replace(day=1)
    year_start = month_start.replace(month=1)
    return (
        Period("WTD", week_start, as_of),
        Period("MTD", month_start, as_of),
        Period("YTD", year_start, as_of),
        *(
            Period(f"L{n}W", week_start - timedelta(weeks=n), week_start)
            for n in (1, 4)
        ),
        *(
            Period(f"L{n}M", _subtract_months(month_start, n), month_start)
            for n in (1, 3, 6)
        ),
        Period("L1Y", _subtract_months(year_start, 12), year_start),
    )


def _subtract_months(month_start: date, months: int) -> date:
    year, month_index = divmod(
        month_start.year * 12 + month_start.month - 1 - months, 12
    )
    return date(year, month_index + 1, 1)
