"""Frequent itemset mining on amenity tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.operators.itemsets import frequent_itemsets


def frequent_tag_sets(facts: DataFrame, support_denominator: int = 50) -> DataFrame:
    """Return tag sets of any size with a support of at least 1 / `support_denominator` among tagged listings."""
    distinct_non_null_tags = F.array_except(
        "feature", F.array(F.lit(None).cast("string"))
    )
    return frequent_itemsets(
        facts.select(distinct_non_null_tags.alias("items")), support_denominator
    ).select(
        F.col("items").alias("tags"),
        F.array_size("items").alias("set_size"),
        F.col("count").alias("listings"),
        "support",
    )
