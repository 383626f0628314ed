"""Date parsing and report date ranges."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

DateLike = date | str


def as_date(day: DateLike) -> date:
    """Convert a date, datetime or strict ``yyyy-MM-dd`` string to a date."""
    if isinstance(day, datetime):
        return day.date()
    if isinstance(day, date):
        return day
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise ValueError(f"{day!r} is not a date written as yyyy-MM-dd")
    try:
        return date.fromisoformat(day)
    except ValueError as error:
        raise ValueError(f"{day!r} is not a date: {error}") from None


@dataclass(frozen=True, init=False)
class DateRange:
    """An inclusive date range. Malformed or reversed bounds raise ``ValueError``."""

    start: date
    end: date

    def __init__(self, start: DateLike, end: DateLike) -> None:
        object.__setattr__(self, "start", as_date(start))
        object.__setattr__(self, "end", as_date(end))
        if self.start > self.end:
            raise ValueError(f"the range is reversed: {self.start} is after {self.end}")

    @classmethod
    def ending(cls, end: DateLike, days: int = 1) -> DateRange:
        """Return the range of ``days`` days ending on ``end``."""
        return cls(as_date(end) - timedelta(days=days - 1), end)

    @classmethod
    def for_run(
        cls,
        run_day: DateLike,
        start: DateLike | None = None,
        end: DateLike | None = None,
    ) -> DateRange:
        """Return the requested range if both bounds are given, otherwise the day before ``run_day``."""
        bounds = [as_date(bound) for bound in (start, end) if bound]
        if len(bounds) == 2:
            return cls(*bounds)
        if bounds:
            logger.warning(
                "Ignoring the lone bound %s: a range needs both ends", bounds[0]
            )
        return cls.ending(as_date(run_day) - timedelta(days=1))

    def __len__(self) -> int:
        return (self.end - self.start).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.start + timedelta(days=offset) for offset in range(len(self)))

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end

    def covers(self, column: str = "completion_date") -> Column:
        """Return a predicate testing whether a date column is in the range. Supports predicate pushdown."""
        return F.col(column).between(*self._bounds())

    def as_array(self) -> Column:
        """Return an array column of all dates in the range, in ascending order."""
        return F.sequence(*self._bounds())

    def _bounds(self) -> list[Column]:
        # Cast from ISO strings because PySpark cannot pass dates before the year 1000 as literals.
        return [F.lit(day.isoformat()).cast("date") for day in (self.start, self.end)]
