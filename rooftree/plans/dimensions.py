"""Find new dimension members, assign surrogate keys, and build fact rows from conformed listings."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rooftree import schemas
from rooftree.functions.dates import month_start
from rooftree.operators.joins import lookup_join, join_lookups_by_day, null_safe_join
from rooftree.operators.lineage import materialize
from rooftree.operators.numbering import add_row_numbers
from rooftree.operators.sizes import fits_in_memory
from rooftree.plans.star import DATE, DIMENSIONS, Dimension, Star
from rooftree.sources.tables import create_empty_df

# These columns vary within a day, even between listings that share all their dimension members.
SALT_COLUMNS = ("property_id", "list_date", "list_price")


class DuplicateMemberError(ValueError):
    """A dimension contains a duplicate member, so the surrogate key lookup would duplicate fact rows."""


def new_members(
    dimension: Dimension, listings: DataFrame, existing: DataFrame
) -> tuple[DataFrame, int]:
    """Return dimension rows for the members of conformed `listings` that are not in `existing`, and their count.

    Surrogate keys continue from the current maximum, ordered by first-seen date and then by natural key. Loading
    multiple days in one pass therefore assigns the same keys as loading them one at a time.

    A single aggregation over both inputs finds the new members, the maximum key and any duplicate stored members,
    which fail the load. Duplicates are allowed only if the natural key contains a null, as no fact can match them.
    """
    natural_key = dimension.natural_key
    stored_count = F.col("stored")
    source = listings.filter(dimension.is_member()).select(*natural_key, "ds")
    observation = Observation()
    members = (
        source.unionByName(
            existing.select(*natural_key, F.col(dimension.key).alias("key")),
            allowMissingColumns=True,
        )
        .groupBy(*natural_key)
        .agg(
            F.min("ds").alias("insert_date"),
            F.max("key").alias("key"),
            F.count("key").alias("stored"),
        )
        .observe(
            observation,
            F.count_if(stored_count == 0).alias("unknown"),
            F.count_if((stored_count > 1) & dimension.is_complete()).alias("repeated"),
            F.max("key").alias("greatest_key"),
        )
    )
    inserts = materialize(
        members.filter(stored_count == 0).select(*natural_key, "insert_date"),
        "new-members",
    )
    metrics = observation.get
    schema = schemas.TABLES[dimension.table]
    if metrics["repeated"]:
        raise DuplicateMemberError(
            f"{dimension.table} holds {metrics['repeated']} of its members more than once"
        )
    if not metrics["unknown"]:
        return create_empty_df(listings.sparkSession, schema), 0

    order = ["insert_date", *dimension.key_order]
    rows = add_row_numbers(
        inserts,
        order,
        dimension.key,
        after=metrics["greatest_key"] or 0,
        count=metrics["unknown"],
    )
    if dimension is DATE:
        rows = rows.withColumns({"month": month_start("date"), "year": F.year("date")})
    return rows.select(schema.names), metrics["unknown"]


def resolve_keys(
    listings: DataFrame, star: Star, *, clustered: bool = True
) -> DataFrame:
    """Look up surrogate keys in the already loaded dimensions and return one fact row per conformed listing.

    A natural key containing a null resolves to a null key. The output is clustered by day, ready to be written.
    Listing rows are wide, so they are shuffled at most once: if they are not `clustered` by day, or if a dimension is
    too large to broadcast even with hashed natural keys.
    """
    joined = listings
    small_lookups = []
    large_lookups = []
    for dimension in DIMENSIONS:
        lookup = star.members(dimension).select(*dimension.natural_key, dimension.key)
        join_keys = dimension.natural_key
        if (
            not fits_in_memory(lookup)
            and (hash_lookup := _build_hash_lookup(dimension, lookup)) is not None
        ):
            lookup = hash_lookup
            join_keys = hash_lookup.columns[:1]
            joined = joined.withColumn(join_keys[0], dimension.digest())
        (small_lookups if fits_in_memory(lookup) else large_lookups).append(
            (lookup, join_keys)
        )

    if large_lookups:
        joined = join_lookups_by_day(joined, large_lookups, "ds", SALT_COLUMNS)
    for lookup, join_keys in small_lookups:
        joined = lookup_join(joined, lookup, join_keys, "left")
    facts = joined.withColumnRenamed("ds", "insert_date").select(schemas.FACT.names)
    return (
        facts if clustered or large_lookups else facts.hint("rebalance", "insert_date")
    )


def summarize_members(star: Star) -> DataFrame:
    """Return each dimension member as a string, with its earliest fact date and its fact count."""
    members = star.all_members(
        member=lambda dimension: F.when(
            dimension.is_complete(),
            F.concat_ws(
                "|", *(F.col(name).cast("string") for name in dimension.natural_key)
            ),
        )
    )
    fact_stats = (
        star.key_uses()
        .groupBy("dimension", F.col("sk").alias("carried_key"))
        .agg(F.min("insert_date").alias("first_ds"), F.count("sk").alias("facts"))
    )
    # Facts with an unknown date have a null key, so they set the null member's `first_ds` but are not counted.
    members = members.withColumn(
        "carried_key", F.when(F.col("member").isNotNull(), F.col("sk"))
    )
    return null_safe_join(
        members, fact_stats, ["dimension", "carried_key"], "left"
    ).select(
        "dimension", "sk", "member", "first_ds", F.zeroifnull("facts").alias("facts")
    )


def _build_hash_lookup(dimension: Dimension, members: DataFrame) -> DataFrame | None:
    """Map natural key hashes to surrogate keys. Return None on a collision, which requires a natural key join."""
    observation = Observation()
    hashes = (
        members.groupBy(dimension.digest().alias(f"_{dimension.name}_digest"))
        .agg(
            F.max(dimension.key).alias(dimension.key),
            F.count_if(dimension.is_complete()).alias("members"),
        )
        .observe(observation, F.count_if(F.col("members") > 1).alias("shared"))
    )
    lookup = materialize(hashes.drop("members"), "member-digests")
    return None if observation.get["shared"] else lookup
