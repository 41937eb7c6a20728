"""Monthly totals per market, updated incrementally from staged listings without rescanning the facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.dates import month_start
from rooftree.functions.listings import CITY_KEY, positive_or_null
from rooftree.operators.calendar import distinct_days
from rooftree.plans.star import LOCATION, Star
from rooftree.schemas import BIGINT, DATE, DATE_LIST, DOUBLE, TEXT, build_schema
from rooftree.sources.day_folders import DayPartitions

MARKET_MONTH_KEY = [*CITY_KEY, "month", "status"]

# Store sums instead of means so that totals are additive. Each row lists the staged days it includes, so the merge
# state is committed in the same write as the aggregates and cannot get out of sync with them.
MARKET_TOTALS_SCHEMA = build_schema(
    state=TEXT,
    city=TEXT,
    month=DATE,
    status=TEXT,
    listings=BIGINT,
    priced=BIGINT,
    min_price=DOUBLE,
    max_price=DOUBLE,
    price_sum=DOUBLE,
    merged_days=DATE_LIST,
)


class MarketTotals:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self._months = DayPartitions(
            spark, root, MARKET_TOTALS_SCHEMA, day_column="month"
        )

    def read(self) -> DataFrame:
        totals = self._months.read().withColumn(
            "mean_price", F.try_divide("price_sum", "priced")
        )
        return totals.drop("price_sum", "merged_days")

    def start(self, star: Star) -> None:
        facts = star.facts(LOCATION).withColumn("month", month_start("insert_date"))
        self._months.replace(
            _aggregate_totals(facts).withColumn(
                "merged_days", F.array().cast(DATE_LIST)
            )
        )

    def merge(self, staged: DataFrame) -> None:
        """Add complete staged days that are not yet merged. Only the affected month partitions are read and rewritten."""
        with_location = staged.filter(LOCATION.is_complete()).withColumn(
            "month", month_start("ds")
        )
        existing = self._months.read(
            {day.replace(day=1) for day in distinct_days(staged, "ds")}
        )
        already_merged = existing.select(
            *MARKET_MONTH_KEY, F.explode("merged_days").alias("ds")
        )
        new_totals = _aggregate_totals(with_location, "ds").join(
            already_merged, [*MARKET_MONTH_KEY, "ds"], "left_anti"
        )
        self._months.replace(
            existing.unionByName(
                new_totals.withColumn("merged_days", F.array("ds")).drop("ds")
            )
            .groupBy(MARKET_MONTH_KEY)
            .agg(
                *(
                    F.sum(column).alias(column)
                    for column in ("listings", "priced", "price_sum")
                ),
                F.min("min_price").alias("min_price"),
                F.max("max_price").alias("max_price"),
                F.sort_array(F.flatten(F.collect_list("merged_days"))).alias(
                    "merged_days"
                ),
            )
        )


def _aggregate_totals(listings: DataFrame, *extra_keys: str) -> DataFrame:
    price = positive_or_null("list_price")
    return (
        listings.filter(F.col("status").isNotNull())
        .groupBy(*MARKET_MONTH_KEY, *extra_keys)
        .agg(
            F.count("*").alias("listings"),
            F.count(price).alias("priced"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            F.sum(price).alias("price_sum"),
        )
    )
