"""Change data capture between consecutive daily snapshots of a market's pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.json_values import json_number, json_string
from rooftree.operators.joins import lookup_join
from rooftree.operators.lineage import materialize
from rooftree.plans.responses import OK, parse_responses

FEED_KEY = ["endpoint", "state_code", "city"]


def changes_between_pages(responses: DataFrame) -> DataFrame:
    """Return the properties added, removed or repriced since the feed's previous day with a valid response.

    Each snapshot row is emitted twice, as the new state of its own day and as the old state of the feed's next day,
    so a single aggregation can compare both states of a property.
    """
    snapshots = materialize(_daily_snapshots(responses), "page-holdings")
    feed_window = Window.partitionBy(FEED_KEY).orderBy("ds")
    feed_days = snapshots.select(*FEED_KEY, "ds").distinct()
    feed_days = feed_days.withColumns(
        {
            "earlier": F.lag("ds").over(feed_window),
            "later": F.lead("ds").over(feed_window),
        }
    )

    new_state = F.struct(
        F.col("earlier").alias("previous_ds"), F.col("ds"), F.lit(True).alias("is_new")
    )
    old_state = F.struct(
        F.col("ds").alias("previous_ds"),
        F.col("later").alias("ds"),
        F.lit(False).alias("is_new"),
    )
    is_new = F.col("is_new")
    states = (
        lookup_join(
            snapshots.dropna(subset="property_id"),
            materialize(feed_days, "page-days"),
            [*FEED_KEY, "ds"],
        )
        .select(
            *FEED_KEY, "property_id", "price", F.inline(F.array(new_state, old_state))
        )
        .dropna(subset=["previous_ds", "ds"])
        .groupBy(*FEED_KEY, "ds", "property_id", "previous_ds")
        .agg(
            F.when(F.bool_and(is_new), "added")
            .when(F.bool_and(~is_new), "removed")
            .alias("change"),
            F.min(F.when(~is_new, F.col("price"))).alias("old_price"),
            F.min(F.when(is_new, F.col("price"))).alias("new_price"),
        )
    )
    repriced = F.when(~F.col("old_price").eqNullSafe(F.col("new_price")), "repriced")
    return states.withColumn("change", F.coalesce("change", repriced)).filter(
        F.col("change").isNotNull()
    )


def _daily_snapshots(responses: DataFrame) -> DataFrame:
    """Return each property's lowest price per feed and day. An empty page yields a placeholder row with a null id."""
    pages = parse_responses(
        responses, "struct<property_id: variant, list_price: variant>"
    )
    return (
        pages.filter(F.col("outcome") == OK)
        .select(*FEED_KEY, "ds", F.inline_outer("results"))
        .groupBy(
            *FEED_KEY, "ds", json_string(F.col("property_id")).alias("property_id")
        )
        .agg(F.min(json_number(F.col("list_price"))).alias("price"))
    )
