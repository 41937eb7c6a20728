"""Reports built on sketches, whose size is independent of the number of listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.dates import month_start
from rooftree.functions.listings import CITY_KEY, all_not_null, is_positive
from rooftree.operators.sizes import shuffle_partitions
from rooftree.plans.star import LOCATION, Star

# 2^15 HyperLogLog registers: at most 32 kB per sketch, with a standard error of 0.6%.
HLL_LG_CONFIG_K = 15

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000


def build_property_sketches(star: Star) -> DataFrame:
    """Return the exact `listings` count and a mergeable HLL `sketch` of distinct properties per city and month."""
    return (
        star.facts(LOCATION, where=all_not_null("property_id"))
        .groupBy(*CITY_KEY, month_start("insert_date").alias("month"))
        .agg(
            F.count("*").alias("listings"),
            F.hll_sketch_agg("property_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_distinct_properties(sketches: DataFrame) -> DataFrame:
    """Estimate distinct properties per city and month. Rows with a null month roll up all months in `sketches`."""
    return sketches.groupingSets(
        [[*CITY_KEY, "month"], CITY_KEY], *CITY_KEY, "month"
    ).agg(
        F.sum("listings").alias("listings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("properties"),
    )


def price_bands(staged: DataFrame) -> DataFrame:
    """Return approximate price quantiles per city and status. Each is an actual price, never interpolated."""
    group_cols = [*CITY_KEY, "status"]
    quantiles = F.percentile_approx(
        "list_price", list(QUANTILES.values()), RANK_ACCURACY
    )
    return (
        staged.dropna(subset=group_cols)
        .filter(is_positive("list_price"))
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("listings"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_dominant_brokers(staged: DataFrame, share_denominator: int = 200) -> DataFrame:
    """Return the brokers whose share of listings is at least 1 / `share_denominator`.

    A Misra-Gries sketch finds a few hundred heavy-hitter candidates with no false negatives. Only those are then
    counted exactly, so the long tail of small brokers is never shuffled.
    """
    brokers = staged.select("broker").dropna()
    total = brokers.count()
    # Per-task sketches are merged on one node, so coalesce to bound their number by cluster size, not input size.
    freq_items = brokers.coalesce(shuffle_partitions(staged.sparkSession)).freqItems(
        ["broker"], support=1 / (2 * share_denominator)
    )
    candidates = freq_items.select(F.explode("broker_freqItems").alias("broker"))
    # Safe to broadcast: there are at most 2 * share_denominator candidates.
    return (
        brokers.join(F.broadcast(candidates), "broker", "left_semi")
        .groupBy("broker")
        .agg(
            F.count("*").alias("listings"),
            F.lit(total).cast("bigint").alias("total_listings"),
        )
        .filter(F.col("listings") * share_denominator >= total)
    )
