"""SCD Type 2 price history: each offer's prices as numbered versions with validity intervals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rooftree.functions.listings import OFFER_KEY, is_positive
from rooftree.schemas import BIGINT, DATE, DOUBLE, INT, TEXT, build_schema
from rooftree.sources.keyed_table import KeyedTable

# One row per offer and day with a price. Rows with an unchanged price have a null `version` but are retained, because
# a late-arriving listing for an earlier day can turn them into the start of a version.
DAILY_PRICES_SCHEMA = build_schema(
    property_id=BIGINT,
    status=TEXT,
    version=INT,
    valid_from=DATE,
    valid_to=DATE,
    list_price=DOUBLE,
    previous_price=DOUBLE,
    list_time=TEXT,
)


class PriceHistory:
    """Table of price versions. `valid_from` is inclusive; `valid_to` is exclusive, and null for the current version."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = KeyedTable(spark, root, DAILY_PRICES_SCHEMA, OFFER_KEY)

    def read(self) -> DataFrame:
        return self._table.read().dropna(subset="version").drop("list_time")

    def merge(self, facts: DataFrame) -> None:
        """Merge facts from any dates and rebuild the versions of the affected offers only.

        Late, partial and replayed batches are safe: the history always reflects all facts merged so far.
        """
        priced_facts = facts.dropna(subset=OFFER_KEY).filter(is_positive("list_price"))
        self._table.merge(
            _get_daily_prices(
                priced_facts.withColumnRenamed("insert_date", "valid_from")
            ),
            combine=_versions,
        )


def _versions(prices: DataFrame) -> DataFrame:
    """Assign versions across existing and new daily prices. Each window partition has at most one row per day."""
    offer_window = Window.partitionBy(OFFER_KEY).orderBy("valid_from")
    later_days_window = (
        Window.partitionBy(OFFER_KEY)
        .orderBy(F.desc("valid_from"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    price_changed = ~F.col("previous_price").eqNullSafe(F.col("list_price"))
    return (
        _get_daily_prices(prices.repartition(*OFFER_KEY))
        .withColumn("previous_price", F.lag("list_price").over(offer_window))
        .withColumn(
            "version",
            F.when(price_changed, F.count_if(price_changed).over(offer_window)),
        )
        .withColumn(
            "valid_to",
            F.min(F.when(price_changed, F.col("valid_from"))).over(later_days_window),
        )
    )


def _get_daily_prices(prices: DataFrame) -> DataFrame:
    """Return the price of the latest listing for each offer and day."""
    latest = F.max(F.struct("list_time", "list_price")).alias("last")
    return (
        prices.groupBy(*OFFER_KEY, "valid_from")
        .agg(latest)
        .select(*OFFER_KEY, "valid_from", "last.*")
    )
