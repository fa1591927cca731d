"""The monthly time axis on which every table is partitioned."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

MONTH = "snapshot_date"

Day = str | date
Months = Sequence[date]


@dataclass(frozen=True)
class OpenRange:
    """All months from ``first`` to ``last``, where at least one end is left open, so that they cannot be listed."""

    first: date = date.min
    last: date = date.max


ALL_MONTHS = OpenRange()
Period = Months | OpenRange


def parse_day(day: Day) -> date:
    """Read a job argument such as ``2023-07-01`` or ``2023-7-1``; anything else is a ``ValueError``."""
    if isinstance(day, date):
        return date(day.year, day.month, day.day)
    parts = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", day or "")
    if not parts:
        raise ValueError(f"expected a date such as 2023-07-01, got {day!r}")
    return date(*map(int, parts.groups()))


def parse_month(day: Day) -> date:
    """Read a job argument that names one snapshot, which is always the first day of a month."""
    month = parse_day(day)
    if month.day != 1:
        raise ValueError(
            f"snapshots are dated on the first day of a month, got {month}"
        )
    return month


def shift_month(day: date, count: int) -> date:
    """The first day of the month that lies ``count`` months after that of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + count, 12)
    return date(year, month + 1, 1)


def month_range(start: Day, end: Day) -> tuple[date, ...]:
    """The first day of every month from that of ``start`` to that of ``end``."""
    first, last = parse_day(start), parse_day(end)
    span = (last.year - first.year) * 12 + last.month - first.month
    return tuple(shift_month(first, offset) for offset in range(span + 1))


def make_period(start: Day | None = None, end: Day | None = None) -> Period:
    """The months from that of ``start`` to that of ``end``. An end that is not given is open."""
    if start and end:
        return month_range(start, end)
    return OpenRange(
        parse_day(start or date.min).replace(day=1), parse_day(end or date.max)
    )


def in_months(months: Period) -> Column:
    """Whether a row's snapshot date is one of ``months``; on a written table this prunes partitions."""
    if isinstance(months, OpenRange):
        return expr(
            f"day({MONTH}) = 1 AND {MONTH} BETWEEN DATE '{months.first}' AND DATE '{months.last}'"
        )
    if not months:
        return lit(False)
    listed = ", ".join(f"DATE '{month}'" for month in months)
    return expr(f"{MONTH} IN ({listed})")


def resolve_months(months: Period, *tables: DataFrame) -> Months:
    """``months`` as a list. For an open range that takes a job, which finds those that occur in ``tables``."""
    if not isinstance(months, OpenRange):
        return months
    dates = reduce(DataFrame.union, (table.select(MONTH) for table in tables))
    return sorted(
        row[MONTH] for row in dates.filter(in_months(months)).distinct().collect()
    )
