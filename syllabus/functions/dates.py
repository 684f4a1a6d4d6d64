"""Date cut-offs relative to a reference instant.

Cut-offs are computed once on the driver from the ``as_of`` parameter and
enter the plan as date literals, so date filters reach the Parquet scan as
pushed predicates instead of being evaluated per row against the clock.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..vocab import DEFAULT_AS_OF


def as_datetime(as_of) -> dt.datetime:
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None) if as_of.tzinfo is None else as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(str(as_of))


def _first_date_at_or_after(instant: dt.datetime) -> dt.date:
    """Smallest date whose midnight is at or after ``instant``."""
    day = instant.date()
    return day if instant.time() == dt.time(0) else day + dt.timedelta(days=1)


def minus_calendar_years(as_of, years: int) -> dt.datetime:
    """``as_of`` moved back by calendar years; 29 February becomes the 28th."""
    t = as_datetime(as_of)
    try:
        return t.replace(year=t.year - years)
    except ValueError:
        return t.replace(year=t.year - years, day=28)


def recent_cutoff_date(as_of=None, years: int = 2) -> dt.date:
    """First date counted as updated within ``years`` calendar years."""
    return _first_date_at_or_after(minus_calendar_years(as_of, years))


def stale_cutoff_date(as_of=None, days: int = 720) -> dt.date:
    """Dates strictly before this one are more than ``days`` days old.

    A date is stale when ``as_of`` minus its midnight is longer than
    ``days`` days, i.e. when its midnight lies before ``as_of - days``.
    """
    return _first_date_at_or_after(as_datetime(as_of) - dt.timedelta(days=days))


def is_recent(c, as_of=None, years: int = 2) -> Column:
    """True for dates on or after ``as_of`` minus ``years`` calendar years."""
    col = F.col(c) if isinstance(c, str) else c
    return col >= F.lit(recent_cutoff_date(as_of, years))


def is_stale(c, as_of=None, days: int = 720) -> Column:
    """True for dates more than ``days`` days before ``as_of`` (NULL stays NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return col < F.lit(stale_cutoff_date(as_of, days))


def as_of_date(as_of=None) -> dt.date:
    return as_datetime(as_of).date()
