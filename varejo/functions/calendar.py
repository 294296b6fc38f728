"""Calendar keys of a sale time.

Sale times are wall-clock ``timestamp_ntz`` values: the year and month of the
value as written, never shifted by a session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def year_of(col: str | Column = "DATA_VENDA") -> Column:
    """Calendar year of a wall-clock timestamp, as int (NULL stays NULL)."""
    return F.year(col).cast("int")


def month_of(col: str | Column = "DATA_VENDA") -> Column:
    """Calendar month 1-12 of a wall-clock timestamp, as int."""
    return F.month(col).cast("int")


def ntz(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal; folded to a constant, so it can reach the scan."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    """First instant of the month and of the month after it."""
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def in_month(col: str | Column, year: int, month: int) -> Column:
    """True when a wall-clock time falls in the given calendar month.

    Written as a half-open range rather than ``year(ts) = y AND month(ts) = m`` so
    the predicate is pushed into the Parquet scan and prunes row groups.
    """
    start, end = month_bounds(year, month)
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ntz(start)) & (c < ntz(end))


def next_month_start_utc_micros(col: str | Column = "DATA_VENDA") -> Column:
    """Epoch microseconds of the first instant, read as UTC, of the month after ``col``'s month.

    Built with an explicit zone, so the result does not depend on the session time zone.
    """
    y, m = year_of(col), month_of(col)
    next_y = y + F.when(m == 12, 1).otherwise(0)
    next_m = m % 12 + 1
    start = F.make_timestamp_ltz(next_y, next_m, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.unix_micros(start)


def month_index(year: str | Column = "ANO", month: str | Column = "MES") -> Column:
    """Months since year 0: consecutive calendar months differ by exactly one."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + (m - 1)


def month_start(index: Column) -> Column:
    """First day of the month with the given :func:`month_index`."""
    return F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))
