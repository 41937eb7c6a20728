"""Match incomplete locations, which have no surrogate key, against the location dimension."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.operators.joins import lookup_join
from rooftree.operators.lineage import materialize
from rooftree.plans.star import LOCATION

LOCATION_COLUMNS = list(LOCATION.natural_key)


def impute_locations(staged: DataFrame, locations: DataFrame) -> DataFrame:
    """For each staged location with one or two null fields, count its `listings` and the `candidates` matching the rest.

    If there is exactly one candidate, its key and values are returned in the `matched_` columns. To avoid pairwise
    comparison, each known location is indexed under all ten combinations of one or two null fields.
    """
    masked_keys = [
        F.struct(
            *(
                (F.lit(None) if column in missing else F.col(column))
                .cast("string")
                .alias(column)
                for column in LOCATION_COLUMNS
            )
        )
        for missing in (
            *combinations(LOCATION_COLUMNS, 1),
            *combinations(LOCATION_COLUMNS, 2),
        )
    ]
    candidate_lookup = (
        locations.select("sk_location", F.inline(F.array(*masked_keys)))
        .groupBy(LOCATION_COLUMNS)
        .agg(
            F.count("*").alias("candidates"),
            F.when(F.count("*") == 1, F.min("sk_location")).alias("matched_key"),
        )
    )
    null_count = sum(F.col(column).isNull().cast("int") for column in LOCATION_COLUMNS)
    incomplete = (
        staged.filter(null_count.between(1, 2))
        .groupBy(LOCATION_COLUMNS)
        .agg(F.count("*").alias("listings"))
    )
    matches = lookup_join(
        incomplete,
        materialize(candidate_lookup, "place-readings"),
        LOCATION_COLUMNS,
        "left",
        nulls_match=True,
    )

    matched_columns = [
        "matched_key",
        *(f"matched_{column}" for column in LOCATION_COLUMNS),
    ]
    enriched = lookup_join(
        matches,
        locations.select("sk_location", *LOCATION_COLUMNS).toDF(*matched_columns),
        ["matched_key"],
        "left",
    )
    return enriched.select(
        *LOCATION_COLUMNS,
        "listings",
        F.zeroifnull("candidates").alias("candidates"),
        *matched_columns,
    )
