"""Resolve property ids that refer to the same home."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.operators.components import groups_by_shared_token
from rooftree.operators.joins import lookup_join
from rooftree.operators.lineage import materialize


def resolve_property_ids(facts: DataFrame) -> DataFrame:
    """Link property ids by tax id or address, and return each with its connected component's minimum id and size."""
    valid_facts = facts.dropna(subset="property_id")
    address = F.translate(F.trim("line"), ascii_uppercase, ascii_lowercase)
    tax_token = F.when(F.col("tax_id") != "", F.concat(F.lit("tax:"), "tax_id"))
    address_token = F.when(
        F.trim("line") != "",
        F.concat(F.col("sk_location").cast("string"), F.lit(":"), address),
    )
    tokens = valid_facts.select(
        "property_id", F.explode(F.array(tax_token, address_token)).alias("token")
    ).dropna()

    components = groups_by_shared_token(tokens, "property_id")
    homes = components.groupBy("group").agg(
        F.min("property_id").alias("home_id"), F.count("*").alias("group_size")
    )
    ids = valid_facts.select("property_id").distinct()
    return ids.join(
        lookup_join(components, materialize(homes, "homes"), ["group"]),
        "property_id",
        "left",
    ).select(
        "property_id",
        F.coalesce("home_id", "property_id").alias("home_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
