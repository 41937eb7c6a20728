"""Predict a property's type from its size, room counts and price.

Features are binned, and a single pass counts the fact rows of each type in each combination of bins, called a *cell*.
A listing gets the most common type in its cell, falling back to progressively coarser cells if that cell is empty.
Predictions are stored in a lookup table that listings are joined to, so there is no limit on the number of types.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.listings import is_finite, is_rent
from rooftree.operators.joins import lookup_join
from rooftree.operators.lineage import materialize
from rooftree.plans.conform import cast_integer_columns
from rooftree.plans.star import TYPE, Star

NUMERIC_FEATURES = (
    "total_sqft",
    "building_sqft",
    "baths",
    "stories",
    "beds",
    "garage",
    "list_price",
)

# Fine enough to give each room count up to seven its own bin.
BINS_PER_DOUBLING = 4

# Missing values get a separate bin because they are informative: an apartment has no lot area.
UNKNOWN_BIN = -1

# Fallback levels, from fine to coarse. Each maps the features it uses to the number of adjacent bins it merges.
LEVELS = (
    dict.fromkeys([*NUMERIC_FEATURES, "for_rent"], 1),
    dict(
        for_rent=1,
        total_sqft=4,
        building_sqft=4,
        stories=1,
        beds=1,
        garage=4,
        baths=4,
        list_price=8,
    ),
    dict(for_rent=1, total_sqft=4, building_sqft=4, stories=2, beds=2),
    dict(for_rent=1, total_sqft=400, building_sqft=400),
    dict(),
)


@dataclass(frozen=True)
class TypeModel:
    # The most common `type` per `level` and `cell`. Ties go to the first type in code point order.
    answers: DataFrame

    @classmethod
    def fit(cls, star: Star) -> "TypeModel":
        bins = _feature_bins()
        bin_counts = star.facts(TYPE).withColumns(bins).groupBy("type", *bins).count()
        exploded = bin_counts.select(
            "type",
            "count",
            F.posexplode(F.array(*_cell_hashes())).alias("level", "cell"),
        )
        cell_counts = exploded.groupBy("level", "cell", "type").agg(
            F.sum("count").alias("count")
        )
        most_common = F.min(F.struct(-F.col("count"), "type"))["type"].alias("type")
        return cls(
            materialize(
                cell_counts.groupBy("level", "cell").agg(most_common), "types-by-cell"
            )
        )

    def predict(self, staged: DataFrame) -> DataFrame:
        """Return each staged listing's `predicted_type` and its original `type`, which is not used as a feature."""
        cells = {f"cell_{level}": cell for level, cell in enumerate(_cell_hashes())}
        joined = listings = (
            cast_integer_columns(staged).withColumns(_feature_bins()).withColumns(cells)
        )
        type_columns = [f"type_{level}" for level in range(len(LEVELS))]
        for level, (cell, type_column) in enumerate(zip(cells, type_columns)):
            lookup = (
                self.answers.filter(F.col("level") == level)
                .select("cell", "type")
                .toDF(cell, type_column)
            )
            joined = lookup_join(joined, lookup, [cell], "left", counted_in=listings)
        return joined.select(
            "ds",
            "property_id",
            "type",
            F.coalesce(*type_columns).alias("predicted_type"),
        )


def _feature_bins() -> dict[str, Column]:
    """Return expressions for each numeric feature's log-scale bin and for the `for_rent` flag."""

    def bin_feature(feature: str) -> Column:
        value = F.col(feature)
        return F.when(
            is_finite(feature) & (value >= 0),
            F.rint(F.log2(value + 1.0) * BINS_PER_DOUBLING),
        )

    bins = {
        feature: F.coalesce(bin_feature(feature), F.lit(UNKNOWN_BIN))
        for feature in NUMERIC_FEATURES
    }
    return {**bins, "for_rent": is_rent().eqNullSafe(True).cast("int")}


def _cell_hashes() -> list[Column]:
    """Return the hash of a listing's cell at each level, computed from its `_feature_bins` columns."""
    return [
        F.xxhash64(
            F.lit(0), *(F.floor(F.col(name) / width) for name, width in level.items())
        )
        for level in LEVELS
    ]
