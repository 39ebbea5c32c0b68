"""The date range that a report covers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_TZ = "Asia/Ho_Chi_Minh"


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar days from ``since`` to ``until``, in time zone ``tz``."""

    since: date
    until: date
    tz: str = BUSINESS_TZ

    def __post_init__(self) -> None:
        if self.until < self.since:
            raise ValueError(
                f"the period ends ({self.until}) before it starts ({self.since})"
            )

    def contains(self, timestamp_col: str) -> Column:
        """Check whether a timestamp column falls within the period.

        The column is compared directly with two literals, allowing Parquet predicate pushdown.
        """
        return (
            F.col(timestamp_col) >= self._midnight(self.since)
        ) & self.has_not_ended(timestamp_col)

    def has_not_ended(self, timestamp_col: str) -> Column:
        """Check whether a timestamp column falls within or before the period."""
        return F.col(timestamp_col) < self._midnight(self.until + timedelta(days=1))

    def contains_date(self, date_col: str) -> Column:
        """Check whether a date column falls within the period. Needs no time zone conversion."""
        return F.col(date_col).between(self.since, self.until)

    def labels(self) -> list[Column]:
        """Return ``since``, ``until`` and ``tz`` as literal columns for report output."""
        return [
            F.lit(getattr(self, name)).alias(name) for name in ("since", "until", "tz")
        ]

    def _midnight(self, day: date) -> datetime:
        return datetime.combine(day, time.min, ZoneInfo(self.tz))
