"""Date windows and the default reporting periods for named queries."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAILING_DAYS = 90


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range from ``start`` to ``end``. A bound of None is open-ended."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.is_bounded and self.start > self.end:
            raise ValueError(
                f"The window starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def trailing(cls, today: date, num_days: int = TRAILING_DAYS) -> DateWindow:
        """Return the nightly lookback window, from ``num_days`` days ago through yesterday."""
        return cls(today - timedelta(num_days), today - timedelta(1))

    @property
    def is_bounded(self) -> bool:
        return self.start is not None and self.end is not None

    def __contains__(self, day: date) -> bool:
        return (self.start or date.min) <= day <= (self.end or date.max)

    def contains(self, day: Column) -> Column:
        """Match rows whose ``day`` is in the window. Nulls match only a fully unbounded window."""
        return self.encloses(day, day)

    def encloses(self, range_start: Column, range_end: Column) -> Column:
        """Match rows whose date range lies entirely within the window."""
        meets_lower_bound = (
            F.lit(True) if self.start is None else range_start >= self.start
        )
        meets_upper_bound = F.lit(True) if self.end is None else range_end <= self.end
        return meets_lower_bound & meets_upper_bound

    def overlaps(self, range_start: Column, range_end: Column) -> Column:
        """Match rows whose date range shares at least one day with the window."""
        return self.encloses(range_end, range_start)

    def days(self) -> list[date]:
        """Return every date in a bounded window, in ascending order."""
        if not self.is_bounded:
            raise ValueError("This needs a window with both a start and an end date")
        return [
            self.start + timedelta(n) for n in range((self.end - self.start).days + 1)
        ]

    def split(self, max_days: int | None) -> list[DateWindow]:
        """Split into consecutive windows of at most ``max_days`` days. None disables splitting."""
        if max_days is None:
            return [self]
        if max_days < 1:
            raise ValueError(f"A window cannot be split into parts of {max_days} days")
        end_offset = timedelta(max_days - 1)
        return [
            DateWindow(day, min(day + end_offset, self.end))
            for day in self.days()[::max_days]
        ]

    def narrowed(self, done: Collection[date]) -> DateWindow | None:
        """Return the smallest window covering the days not in ``done``, or None if none remain."""
        if not self.is_bounded:
            return self
        pending_days = [day for day in self.days() if day not in done]
        return DateWindow(pending_days[0], pending_days[-1]) if pending_days else None

    def without(self, done: Collection[date]) -> list[DateWindow]:
        """Return the contiguous windows that remain after excluding the days in ``done``."""
        excluded_days = sorted(day for day in done if day in self)
        starts = [self.start, *(day + timedelta(1) for day in excluded_days)]
        ends = [*(day - timedelta(1) for day in excluded_days), self.end]
        return [
            DateWindow(start, end)
            for start, end in zip(starts, ends)
            if start is None or end is None or start <= end
        ]


ALL_DATES = DateWindow()

# Named queries are pinned to a fixed reporting date so that reruns are reproducible.
# Scheduled runs pass their own dates; the refresh command defaults to the current date.
REPORTING_DAY = date(2024, 3, 1)
REPORTING_WINDOW = DateWindow.trailing(REPORTING_DAY)
REPORTING_MONTH = DateWindow(date(2024, 2, 1), date(2024, 2, 29))
REPORTING_SEASON = DateWindow(date(2023, 11, 1), date(2024, 2, 29))
