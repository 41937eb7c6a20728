"""Maintain the latest offer for each property and status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.listings import OFFER_KEY, is_finite
from rooftree.plans.conform import conform
from rooftree.schemas import BIGINT, DATE, DOUBLE, TEXT, build_schema
from rooftree.sources.keyed_table import KeyedTable

CURRENT_LISTINGS_SCHEMA = build_schema(
    property_id=BIGINT,
    status=TEXT,
    last_day=DATE,
    list_time=TEXT,
    list_price=DOUBLE,
    first_day=DATE,
)


class CurrentListings:
    """Table of latest offers. Upserts only take a max and a min per key, so they are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = KeyedTable(spark, root, CURRENT_LISTINGS_SCHEMA, OFFER_KEY)

    def read(self) -> DataFrame:
        return self._table.read()

    def merge_facts(self, facts: DataFrame) -> None:
        self._merge(facts, "insert_date")

    def merge_staged(self, staged: DataFrame) -> None:
        self._merge(conform(staged), "ds")

    def _merge(self, listings: DataFrame, day_column: str) -> None:
        offers = listings.dropna(subset=OFFER_KEY).select(
            *OFFER_KEY,
            F.col(day_column).alias("last_day"),
            "list_time",
            F.when(is_finite("list_price"), F.col("list_price")).alias("list_price"),
            F.col(day_column).alias("first_day"),
        )
        self._table.merge(_get_latest_offers(offers), combine=_get_latest_offers)


def _get_latest_offers(offers: DataFrame) -> DataFrame:
    latest = F.max(F.struct("last_day", "list_time", "list_price")).alias("latest")
    merged = offers.groupBy(OFFER_KEY).agg(
        latest, F.min("first_day").alias("first_day")
    )
    return merged.select(*OFFER_KEY, "latest.*", "first_day")
