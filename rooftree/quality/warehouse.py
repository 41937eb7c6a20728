"""Referential integrity and row volume checks on the loaded warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.operators.medians import sorted_array_median
from rooftree.plans.star import DIMENSIONS, Star

BASELINE_DAYS = 14
LOW_VOLUME_RATIO = 0.5
HIGH_VOLUME_RATIO = 1.5


def check_key_integrity(star: Star) -> DataFrame:
    """Count unused members, facts with null, orphaned or matched keys, and early-arriving facts per dimension."""
    fact_counts = (
        star.key_uses()
        .groupBy("dimension", "sk", "insert_date")
        .agg(F.count("*").alias("facts"))
    )
    members = star.all_members(
        since=lambda dimension: F.col(dimension.day_column),
        is_member=lambda _: F.lit(True),
    )
    key_stats = (
        fact_counts.join(members, ["dimension", "sk"], "full")
        .groupBy("dimension", "sk")
        .agg(
            (F.count("is_member") > 0).alias("is_member"),
            F.sum("facts").alias("facts"),
            F.sum(F.when(F.col("insert_date") < F.col("since"), F.col("facts"))).alias(
                "early"
            ),
        )
    )
    # A dimension without members or facts is still reported.
    dimension_names = fact_counts.sparkSession.range(1).select(
        F.explode(F.lit([dim.name for dim in DIMENSIONS])).alias("dimension")
    )
    is_member = F.col("is_member")
    facts = F.col("facts")
    return (
        key_stats.unionByName(dimension_names, allowMissingColumns=True)
        .groupBy("dimension")
        .agg(
            F.count_if(is_member).alias("members"),
            F.count_if(is_member & facts.isNull()).alias("unused_members"),
            F.sum(F.when(F.col("sk").isNull(), facts)).alias("null_key_facts"),
            F.sum(F.when(F.col("sk").isNotNull() & ~is_member, facts)).alias(
                "orphan_facts"
            ),
            F.sum(F.when(is_member, facts)).alias("matched_facts"),
            F.sum("early").alias("early_facts"),
        )
        .fillna(0)
    )


def check_daily_volume(facts: DataFrame) -> DataFrame:
    """Compare each calendar day's fact count with the median of the preceding two weeks."""
    # Collects one entry per day, so the size is bounded by the date range rather than the table size.
    history = (
        facts.groupBy("insert_date")
        .count()
        .agg(
            F.sequence(F.min("insert_date"), F.max("insert_date")).alias("days"),
            F.map_from_entries(F.collect_list(F.struct("insert_date", "count"))).alias(
                "by_day"
            ),
        )
        .withColumn(
            "counts",
            F.transform(
                "days",
                lambda day: F.coalesce(F.try_element_at("by_day", day), F.lit(0)),
            ),
        )
    )
    index = F.col("index")
    count = F.col("facts")
    baseline = F.col("usual")
    window_size = F.least(index, F.lit(BASELINE_DAYS))
    volume_status = (
        F.when(count == 0, "missing")
        .when(count < LOW_VOLUME_RATIO * baseline, "low")
        .when(count > HIGH_VOLUME_RATIO * baseline, "high")
        .otherwise("normal")
    )
    return (
        history.select("counts", F.posexplode("days").alias("index", "insert_date"))
        .withColumn(
            "before",
            F.sort_array(F.slice("counts", index - window_size + 1, window_size)),
        )
        .select(
            "insert_date",
            F.get("counts", index).alias("facts"),
            sorted_array_median(F.col("before")).alias("usual"),
        )
        .withColumn("verdict", volume_status)
    )
