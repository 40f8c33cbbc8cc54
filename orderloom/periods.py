"""Reporting periods. Bounds are passed to Spark as literals to enable predicate pushdown and data skipping."""

import calendar
import re
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import expr

DAY = timedelta(days=1)

Moment = TypeVar("Moment", date, datetime)


def add_months(value: Moment, months: int) -> Moment:
    """Add calendar months, clamping the day to the last day of the resulting month."""
    year, month_index = divmod(value.year * 12 + value.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return value.replace(year=year, month=month_index + 1, day=min(value.day, last_day))


def midnight(day: date) -> datetime:
    """Return the start of `day` as a datetime."""
    return datetime.combine(day, time.min)


def quarter_start(day: date) -> date:
    """Return the first day of the calendar quarter containing `day`."""
    return add_months(day.replace(day=1), -((day.month - 1) % 3))


def parse_month(text: str) -> date:
    """Parse a YYYY-MM string into the first day of that month. Raise ValueError for any other input."""
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", text):
        raise ValueError(f"a month must be written YYYY-MM, not {text!r}")
    return date.fromisoformat(f"{text}-01")


@dataclass(frozen=True)
class Period:
    """A half-open interval [start, end) in timezone-naive local time."""

    start: datetime
    end: datetime

    @classmethod
    def days(cls, first_day: date, last_day: date) -> "Period":
        """Return the period from `first_day` through `last_day`, inclusive."""
        return cls(midnight(first_day), midnight(last_day) + DAY)

    @classmethod
    def months(cls, first_day: date, count: int = 1) -> "Period":
        """Return a period of `count` full months starting on `first_day`."""
        return cls(midnight(first_day), midnight(add_months(first_day, count)))

    @classmethod
    def quarter_before(cls, day: date) -> "Period":
        """Return the calendar quarter before the one containing `day`."""
        return cls.months(add_months(quarter_start(day), -3), 3)

    @classmethod
    def closed_on(cls, day: date) -> "Period":
        """Return the closed months as of `day`: the earlier months of its year, or the previous December in January."""
        count = max(1, day.month - 1)
        return cls.months(add_months(day.replace(day=1), -count), count)

    def year_earlier(self) -> "Period":
        """Return the period shifted back by one calendar year."""
        return Period(add_months(self.start, -12), add_months(self.end, -12))

    def holds(self) -> Column:
        """Build a predicate for rows whose order_ts falls within the period."""
        return expr(
            f"order_ts >= TIMESTAMP_NTZ '{self.start}' AND order_ts < TIMESTAMP_NTZ '{self.end}'"
        )


@dataclass(frozen=True)
class ReportClock:
    """A report's as-of date and the periods derived from it."""

    day: date
    newest_line_ts: datetime

    @property
    def eod(self) -> datetime:
        """The last second of the report day, used as the reference time for ages and lookback windows."""
        return datetime.combine(self.day, time(23, 59, 59))

    @property
    def month(self) -> date:
        """The first day of the report month."""
        return self.day.replace(day=1)

    @property
    def days_in_month(self) -> int:
        """The number of days in the report month."""
        return calendar.monthrange(self.day.year, self.day.month)[1]

    @property
    def week_start(self) -> datetime:
        """Monday of the report week, or the first of the month if that is later."""
        return midnight(max(self.month, self.day - self.day.weekday() * DAY))

    @property
    def this_month(self) -> Period:
        """The report month."""
        return Period.months(self.month)

    @property
    def last_24_hours(self) -> Period:
        """The 24 hours up to, but excluding, the latest order line's timestamp."""
        return Period(self.newest_line_ts - DAY, self.newest_line_ts)

    def last_months(self, count: int) -> list[date]:
        """Return the start dates of the last `count` months, ending with the report month."""
        return [add_months(self.month, offset) for offset in range(1 - count, 1)]

    def look_back(self, duration: timedelta) -> Period:
        """Return the lookback window from `duration` before `eod` through the end of the report day."""
        return Period(self.eod - duration, midnight(self.day) + DAY)
