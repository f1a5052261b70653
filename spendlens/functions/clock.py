"""The check clock: operators take ``as_of`` and never read the wall clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone


@dataclass(frozen=True)
class AsOf:
    """A check instant in UTC and the dates derived from it."""

    at: datetime

    @property
    def day(self) -> date:
        return self.at.date()

    @property
    def month_start(self) -> date:
        return self.day.replace(day=1)

    def days_back(self, days: int) -> date:
        return self.day - timedelta(days=days)

    @property
    def hour(self) -> datetime:
        return self.at.replace(minute=0, second=0, microsecond=0)


def as_of_from(value: AsOf | datetime | str) -> AsOf:
    """Accept an AsOf, a datetime (naive means UTC) or an ISO string."""
    if isinstance(value, AsOf):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return AsOf(value)


def end_of_hour(hour: datetime) -> datetime:
    """The last microsecond of the hour starting at ``hour``."""
    return hour + timedelta(hours=1) - timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """A naive UTC datetime from microseconds since the epoch."""
    return datetime(1970, 1, 1) + timedelta(microseconds=micros)
