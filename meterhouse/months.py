"""Calendar month helpers for run parameters. A month is represented by its first day."""

from collections.abc import Iterable
from datetime import date, datetime


def parse_month(text: str) -> date:
    """Parse a month in ``YYYY-MM`` format."""
    return datetime.strptime(text, "%Y-%m").date()


def add_months(month: date, count: int) -> date:
    """Return the month ``count`` months later, or earlier if ``count`` is negative."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + count, 12)
    return date(year, month_index + 1, 1)


def month_range(first: date, last: date) -> list[date]:
    """Return every month from ``first`` to ``last``, inclusive."""
    if last < first:
        raise ValueError(f"{last:%Y-%m} comes before {first:%Y-%m}")
    num_months = (last.year - first.year) * 12 + last.month - first.month + 1
    return [add_months(first, offset) for offset in range(num_months)]


def distinct_months(dates: Iterable[date]) -> list[date]:
    """Return the distinct months of the given dates in ascending order."""
    return sorted({date(day.year, day.month, 1) for day in dates})
