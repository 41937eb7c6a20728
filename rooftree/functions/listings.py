"""Shared keys, predicates and metrics for listings."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

FOR_SALE = "for_sale"
FOR_RENT = "for_rent"

# Identifies a market. Includes the state because city names are not unique across states.
CITY_KEY = ["state", "city"]

# Identifies an offer: a property with a given status, such as for sale or for rent.
OFFER_KEY = ["property_id", "status"]

# Identifies one listing of an offer, regardless of the page it appears on.
LISTING_KEY = [*OFFER_KEY, "list_date"]

PRICE_AND_AREA = ["list_price", "building_sqft"]


def all_not_null(*columns: str) -> Column:
    """Check that none of the columns is null."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def is_sale() -> Column:
    return F.col("status") == FOR_SALE


def is_rent() -> Column:
    return F.col("status") == FOR_RENT


def is_sale_or_rent() -> Column:
    return F.col("status").isin(FOR_SALE, FOR_RENT)


def is_finite(column: str) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so the upper bound excludes both."""
    return (F.col(column) > float("-inf")) & (F.col(column) < float("inf"))


def is_positive(column: str) -> Column:
    """Check that a value is finite and positive, as required for prices and areas used in statistics."""
    return (F.col(column) > 0) & (F.col(column) < float("inf"))


def positive_or_null(column: str) -> Column:
    return F.when(is_positive(column), F.col(column))


def has_price_and_area() -> Column:
    return is_positive("list_price") & is_positive("building_sqft")


def price_per_sqft() -> Column:
    return F.when(has_price_and_area(), F.col("list_price") / F.col("building_sqft"))


def gross_yield(monthly_rent: str, price: str) -> Column:
    """Return annual rent as a fraction of the price."""
    return 12 * F.col(monthly_rent) / F.col(price)
