"""Business dates and calendar arithmetic, independent of time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def business_date(run_time: datetime | None = None) -> date:
    """Return the date to collect listings for: the day before the UTC date of `run_time` (default: now)."""
    run_time = run_time or datetime.now(timezone.utc)
    if run_time.utcoffset() is None:
        raise ValueError(
            f"the moment of a run needs a UTC offset, got {run_time.isoformat()}"
        )
    return run_time.astimezone(timezone.utc).date() - timedelta(days=1)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the range of days ends on {end_date}, before it starts on {start_date}"
        )
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`."""
    return 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)
