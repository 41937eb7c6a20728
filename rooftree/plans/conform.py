"""Cast staged listings to the warehouse's data types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.conversions import (
    extract_date,
    extract_time,
    normalize_iso_datetime,
    to_count,
    to_identifier,
)

# Staged as doubles, stored as integers.
INTEGER_COLUMNS = ("year_built", "baths", "stories", "beds", "garage")


def conform(staged: DataFrame) -> DataFrame:
    """Cast ids and counts to integers and derive `date` and `list_time` from `list_date`.

    Values that cannot be converted become null; no rows are dropped.
    """
    with_ids = staged.withColumn("property_id", to_identifier(F.col("property_id")))
    return with_date_and_time(cast_integer_columns(with_ids))


def cast_integer_columns(listings: DataFrame) -> DataFrame:
    return listings.withColumns(
        {column: to_count(F.col(column)) for column in INTEGER_COLUMNS}
    )


def with_date_and_time(listings: DataFrame) -> DataFrame:
    """Strip the ISO 8601 markers from `list_date` and derive `date` and `list_time` from it."""
    list_date = F.col("list_date")
    return (
        listings.withColumn("list_date", normalize_iso_datetime(list_date))
        .withColumn("date", extract_date(list_date))
        .withColumn("list_time", extract_time(list_date, F.col("date")))
    )
