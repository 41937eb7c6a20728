"""Find comparable homes: nearest neighbors by floor area with the same location, type and bedroom count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.listings import has_price_and_area, is_sale
from rooftree.operators.joins import lookup_join
from rooftree.operators.lineage import materialize
from rooftree.operators.numbering import add_row_numbers
from rooftree.operators.top_rows import top_rows

PEER_GROUP_KEY = ["sk_location", "sk_type", "beds"]

# A size class is the set of peers with the same floor area.
SIZE_CLASS_KEY = [*PEER_GROUP_KEY, "building_sqft"]


def nearest_by_floor_area(
    facts: DataFrame, limit: int = 5, block_size: int = 4_096
) -> DataFrame:
    """Return the exact `limit` nearest peers by floor area for each home for sale, breaking ties by lowest id.

    Avoids a pairwise self-join. Only the `limit + 1` lowest ids of a size class can be selected, and only from up to
    `limit` classes away on either side. So one candidate list is built per class and joined back to its homes.
    """
    homes = materialize(_latest_sale_offers(facts), "homes")
    size_classes = (
        top_rows(homes, SIZE_CLASS_KEY, ["property_id"], limit + 1)
        .groupBy(SIZE_CLASS_KEY)
        .agg(
            F.collect_list(
                F.struct("building_sqft", "property_id", "list_price")
            ).alias("homes")
        )
    )
    candidates = F.transform(
        "nearby",
        lambda home: F.struct(
            F.abs(home["building_sqft"] - F.col("building_sqft")).alias("sqft_gap"),
            home["property_id"].alias("comparable_id"),
            home["list_price"].alias("comparable_price"),
        ),
    )
    candidate_lists = _with_nearby_homes(
        size_classes, limit, max(block_size, 2 * limit)
    ).select(
        *SIZE_CLASS_KEY,
        F.slice(F.sort_array(candidates), 1, limit + 1).alias("short_list"),
    )
    comparables = F.filter(
        "short_list",
        lambda candidate: candidate["comparable_id"] != F.col("property_id"),
    )
    return (
        lookup_join(homes, materialize(candidate_lists, "short-lists"), SIZE_CLASS_KEY)
        .select(
            "property_id",
            "list_price",
            F.posexplode(F.slice(comparables, 1, limit)).alias("index", "other"),
        )
        .select(
            "property_id",
            (F.col("index") + 1).alias("position"),
            "list_price",
            "other.comparable_id",
            "other.comparable_price",
            "other.sqft_gap",
        )
    )


def _latest_sale_offers(facts: DataFrame) -> DataFrame:
    offers = facts.filter(is_sale() & has_price_and_area()).dropna(
        subset=["property_id", *PEER_GROUP_KEY]
    )
    latest = F.max(
        F.struct(
            "insert_date", "list_time", "list_price", "building_sqft", *PEER_GROUP_KEY
        )
    )
    return offers.groupBy("property_id").agg(
        *(latest[column].alias(column) for column in (*SIZE_CLASS_KEY, "list_price"))
    )


def _with_nearby_homes(
    size_classes: DataFrame, radius: int, block_size: int
) -> DataFrame:
    """Add a `nearby` column with the homes of each size class and of the `radius` classes on either side.

    The sorted classes are split into blocks that overlap by `radius`, so a huge peer group cannot skew the window.
    """
    ranked = add_row_numbers(size_classes, SIZE_CLASS_KEY, "rank")
    block_ids = [
        F.call_function("div", F.col("rank") + offset, F.lit(block_size))
        for offset in (0, -radius, radius)
    ]
    neighbor_window = (
        Window.partitionBy(*PEER_GROUP_KEY, "block")
        .orderBy("rank")
        .rowsBetween(-radius, radius)
    )
    return (
        ranked.withColumn("block", F.explode(F.array_distinct(F.array(*block_ids))))
        .withColumn("nearby", F.flatten(F.collect_list("homes").over(neighbor_window)))
        .filter(F.col("block") == block_ids[0])
    )
