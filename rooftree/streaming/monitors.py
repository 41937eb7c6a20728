"""Streaming monitors for market activity and fetch health.

Listings can arrive days late and must still be counted, so none of these jobs sets a watermark. State grows with
the number of keys, not with the number of rows per key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rooftree.functions.conversions import to_identifier
from rooftree.functions.json_values import json_string
from rooftree.functions.listings import (
    CITY_KEY,
    LISTING_KEY,
    OFFER_KEY,
    positive_or_null,
    is_positive,
    is_rent,
    is_sale,
)
from rooftree.plans.conform import with_date_and_time
from rooftree.plans.responses import OK, explode_listing_records, parse_responses
from rooftree.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    LISTING_RESPONSES,
    STAGED_LISTINGS,
    TEXT,
    UTC_TIMESTAMP,
    select_fields,
    build_schema,
)
from rooftree.streaming.inbox import StreamJob
from rooftree.streaming.sinks import AppendSink, UpsertSink


class NewListingAlerts(StreamJob):
    """Emit each listing in the micro-batch where it first appears, deduplicating across pages, days and retries."""

    SOURCE = select_fields(LISTING_RESPONSES, "response_id", "body")
    RESULT = build_schema(
        property_id=TEXT, status=TEXT, list_date=TEXT, response_id=BIGINT
    )

    @property
    def sink(self) -> AppendSink:
        return AppendSink(self.spark, self.root, self.RESULT)

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        records_df = explode_listing_records(
            stream_df,
            "struct<property_id: variant, status: variant, list_date: variant>",
        )
        key_cols = (json_string(F.col("record")[key]).alias(key) for key in LISTING_KEY)
        return [
            self.sink.writer(
                _deduplicate_by_key(
                    records_df.select(*key_cols, "response_id").dropna(), LISTING_KEY
                )
            )
        ]

    def read(self) -> DataFrame:
        return self.sink.read()


class HourlyCounts(StreamJob):
    """Aggregate listing count and mean price by city, status and UTC listing hour."""

    SOURCE = select_fields(
        STAGED_LISTINGS, *CITY_KEY, "status", "list_date", "list_price"
    )
    RESULT = build_schema(
        state=TEXT,
        city=TEXT,
        status=TEXT,
        date=DATE,
        hour=INT,
        listings=BIGINT,
        mean_price=DOUBLE,
    )
    KEYS = [*CITY_KEY, "status", "date", "hour"]

    @property
    def sink(self) -> UpsertSink:
        return UpsertSink(self.spark, self.root, self.RESULT, self.KEYS)

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        counts_df = (
            with_date_and_time(stream_df)
            .withColumn("hour", F.substring("list_time", 1, 2).cast("int"))
            .dropna(subset=self.KEYS)
            .groupBy(self.KEYS)
            .agg(
                F.count("*").alias("listings"),
                F.avg(positive_or_null("list_price")).alias("mean_price"),
            )
        )
        return [self.sink.writer(counts_df)]

    def read(self) -> DataFrame:
        return self.sink.read()


class FailureRates(StreamJob):
    """Compute the fraction of unusable responses per endpoint over one-hour windows that slide every 15 minutes."""

    SOURCE = select_fields(LISTING_RESPONSES, "endpoint", "fetched_at", "body")
    RESULT = build_schema(
        endpoint=TEXT, window_start=UTC_TIMESTAMP, responses=BIGINT, failures=BIGINT
    )

    @property
    def sink(self) -> UpsertSink:
        return UpsertSink(
            self.spark, self.root, self.RESULT, ["endpoint", "window_start"]
        )

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        counts_df = (
            parse_responses(stream_df)
            .select("endpoint", "fetched_at", (F.col("outcome") != OK).alias("failed"))
            .groupBy("endpoint", F.window("fetched_at", "60 minutes", "15 minutes"))
            .agg(
                F.count("*").alias("responses"), F.count_if("failed").alias("failures")
            )
            .withColumn("window_start", F.col("window.start"))
        )
        return [self.sink.writer(counts_df)]

    def read(self) -> DataFrame:
        return self.sink.read().withColumn(
            "failure_rate", F.col("failures") / F.col("responses")
        )


class PriceDropWatch(StreamJob):
    """Track offers whose latest price is at least five percent below their peak price.

    Both prices are stored for every offer and the threshold is applied on read, so an offer whose price recovers
    drops out of the result.
    """

    SOURCE = select_fields(STAGED_LISTINGS, *OFFER_KEY, "list_date", "list_price")
    RESULT = build_schema(
        property_id=BIGINT,
        status=TEXT,
        peak_price=DOUBLE,
        latest_date=DATE,
        latest_price=DOUBLE,
    )

    @property
    def sink(self) -> UpsertSink:
        return UpsertSink(self.spark, self.root, self.RESULT, OFFER_KEY)

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        latest = F.max(F.struct("date", "list_time", "list_price"))
        prices_df = (
            with_date_and_time(stream_df.filter(is_positive("list_price")))
            .withColumn("property_id", to_identifier(F.col("property_id")))
            .dropna(subset=[*OFFER_KEY, "date"])
            .groupBy(OFFER_KEY)
            .agg(
                F.max("list_price").alias("peak_price"),
                latest["date"].alias("latest_date"),
                latest["list_price"].alias("latest_price"),
            )
        )
        return [self.sink.writer(prices_df)]

    def read(self) -> DataFrame:
        latest = F.col("latest_price")
        peak = F.col("peak_price")
        return (
            self.sink.read()
            .filter(20 * latest <= 19 * peak)
            .withColumn("price_ratio", latest / peak)
        )


class SaleRentMatches(StreamJob):
    """Find properties listed for both sale and rent within a week, with one row per property and pair of dates."""

    SOURCE = select_fields(STAGED_LISTINGS, *OFFER_KEY, "ds")
    RESULT = build_schema(
        property_id=BIGINT, sale_day=DATE, rent_day=DATE, days_apart=INT
    )
    MOST_DAYS_APART = 7

    @property
    def sink(self) -> AppendSink:
        return AppendSink(self.spark, self.root, self.RESULT)

    def writers(self, stream_df: DataFrame) -> list[DataStreamWriter]:
        """Deduplicate both streams by property and date, then join them on property and date bucket.

        Each rent offer is assigned to the one or two buckets that overlap its match window. This bounds the join
        fan-out per sale offer, however long the property has been listed.
        """
        max_days = self.MOST_DAYS_APART

        def select_offers(condition: Column, date_col: str) -> DataFrame:
            offers_df = (
                stream_df.filter(condition)
                .select(to_identifier(F.col("property_id")), "ds")
                .toDF("property_id", date_col)
            )
            return _deduplicate_by_key(offers_df.dropna(), offers_df.columns)

        def to_bucket(date_col: str, offset_days: int = 0) -> Column:
            return F.floor((F.unix_date(date_col) + offset_days) / (8 * max_days))

        rent_buckets = F.sequence(
            to_bucket("rent_day", -max_days), to_bucket("rent_day", max_days)
        )
        sales_df = select_offers(is_sale(), "sale_day").withColumn(
            "stretch", to_bucket("sale_day")
        )
        rents_df = select_offers(is_rent(), "rent_day").withColumn(
            "stretch", F.explode(rent_buckets)
        )
        pairs_df = sales_df.join(rents_df, ["property_id", "stretch"])
        matches_df = pairs_df.withColumn(
            "days_apart", F.datediff("rent_day", "sale_day")
        ).filter(F.abs("days_apart") <= max_days)
        return [self.sink.writer(matches_df)]

    def read(self) -> DataFrame:
        return self.sink.read()


def _deduplicate_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream, keeping one row and one state entry per key.

    Streaming `dropDuplicates` shuffles all duplicates of a key to one task, and Spark has no stateless map-side
    equivalent. To limit skew, each task first deduplicates within each of its Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)
