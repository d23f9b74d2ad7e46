"""Column expressions for business dates and POS timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlens.periods import DateRange, Period


def in_date_range(date_col: str, date_range: DateRange | Period) -> Column:
    """Check whether the date is in the range, using comparisons that allow predicate pushdown."""
    condition = F.lit(True)
    if date_range.start is not None:
        condition &= F.col(date_col) >= date_range.start
    if date_range.end is not None:
        condition &= F.col(date_col) < date_range.end
    return condition


def time_of_day(timestamp_col: str) -> Column:
    """Extract ``HH:mm:ss`` from a timestamp without time zone.

    ``date_format`` would convert through the session time zone and shift times that fall in a
    daylight saving gap.
    """
    return F.substring(
        F.substring_index(F.col(timestamp_col).cast("string"), " ", -1), 1, 8
    )
