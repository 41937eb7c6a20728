"""Helpers for the dates in a table. The number of distinct dates is bounded by the calendar, not by table size."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_days(df: DataFrame, day_column: str) -> list[date]:
    return sorted(day for (day,) in df.select(day_column).dropna().distinct().collect())


def date_bounds(df: DataFrame, day_column: str) -> tuple[Column, Column]:
    """Return the minimum and maximum date as DATE literals, both null if `df` is empty."""
    min_date, max_date = df.agg(
        F.min(day_column).cast("string"), F.max(day_column).cast("string")
    ).first()
    return F.lit(min_date).cast("date"), F.lit(max_date).cast("date")


def day_literal(day: date) -> Column:
    """Build a DATE literal from a string, since Python date conversion depends on the host's time zone and calendar."""
    return F.lit(day.isoformat()).cast("date")


def date_filter(day_column: str, days: Iterable[date]) -> Column:
    """Build a filter on `days` that Spark can use to prune partitions and row groups."""
    return F.col(day_column).isin([day_literal(day) for day in days])
