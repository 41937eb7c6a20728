"""Estimate a property's list price from its location and attributes.

ln(price) = city baseline + ridge regression on the property's attributes + postal area residual correction.
Location effects come from lookup tables instead of regression coefficients, so the regression stays the same size, and
takes one pass per fit, regardless of the number of locations. It is trained on every priced sale listing.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.listings import CITY_KEY, positive_or_null, is_positive, is_sale
from rooftree.operators.joins import lookup_join
from rooftree.operators.lineage import materialize
from rooftree.plans.conform import cast_integer_columns
from rooftree.plans.star import LOCATION, TYPE, YEAR_BUILT, Star

LOCATION_COLUMNS = list(LOCATION.natural_key)
CATEGORICAL_COLUMNS = ["type", "beds", "baths", "stories", "garage"]
ATTRIBUTES = [
    *LOCATION_COLUMNS,
    *CATEGORICAL_COLUMNS,
    "year_built",
    "building_sqft",
    "total_sqft",
    "feature",
]

# Sales whose absolute ln(price) residual exceeds this are down-weighted, as in Huber loss. Placeholder prices and
# typos thus have little influence, while land and luxury homes, which their features explain, keep full weight.
FULL_WEIGHT_DEVIATION = 0.3
REWEIGHTED_FITS = 2

# Clamping the exponent to this magnitude keeps exp() finite and positive.
MAX_EXPONENT = 700.0

# Shrinkage prior: an area with this many listings has its correction halved.
AREA_PRIOR = 5

NUM_HASH_FEATURES = 512
RIDGE_PENALTY = 0.001
LEVEL_ACCURACY = 200


@dataclass(frozen=True)
class PriceModel:
    overall_level: float
    city_levels: DataFrame
    regression: PipelineModel
    area_corrections: DataFrame

    @classmethod
    def fit(cls, star: Star) -> "PriceModel | None":
        """Fit the model on the warehouse's priced sale listings. Return None if there are none."""
        sales = star.facts(
            optional=(LOCATION, TYPE, YEAR_BUILT),
            where=is_sale() & is_positive("list_price"),
            reread=["insert_date", "list_price", *ATTRIBUTES],
        )
        sales = sales.withColumns(
            {"ln_price": F.ln("list_price"), "ds": F.col("insert_date")}
        )
        levels = sales.groupingSets([CITY_KEY, []], *CITY_KEY).agg(
            F.percentile_approx("ln_price", 0.5, LEVEL_ACCURACY).alias("level"),
            F.grouping("city").alias("overall"),
        )
        levels = materialize(levels, "price-levels")
        if not (overall := levels.filter(F.col("overall") == 1).first()):
            return None
        cities = levels.drop("overall").dropna()

        train_df = _with_features(sales, cities, overall.level).withColumn(
            "label", F.col("ln_price") - F.col("level")
        )
        stages = [
            HashingTF(
                inputCol="traits",
                outputCol="trait_slots",
                numFeatures=NUM_HASH_FEATURES,
                binary=True,
            ),
            VectorAssembler(
                inputCols=["ln_floor_area", "ln_lot_area", "years", "trait_slots"],
                outputCol="features",
            ),
            GeneralizedLinearRegression(
                family="gaussian", regParam=RIDGE_PENALTY, weightCol="weight"
            ),
        ]
        residual = F.col("label") - F.col("prediction")
        weight = FULL_WEIGHT_DEVIATION / F.greatest(
            F.abs(residual), F.lit(FULL_WEIGHT_DEVIATION)
        )
        predictions = train_df.withColumn("prediction", F.lit(0.0))
        for _ in range(REWEIGHTED_FITS):
            regression = Pipeline(stages=stages).fit(
                predictions.select(*train_df.columns, weight.alias("weight"))
            )
            predictions = regression.transform(train_df)

        shrunk_mean = F.sum(weight * residual) / (F.sum(weight) + AREA_PRIOR)
        area_corrections = predictions.groupBy(LOCATION_COLUMNS).agg(
            shrunk_mean.alias("correction")
        )
        return cls(
            overall.level,
            cities,
            regression,
            materialize(area_corrections, "area-corrections"),
        )

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add `predicted_price` to conformed listings. Their prices and identifiers are not used as features."""
        scored = self.regression.transform(
            _with_features(sales, self.city_levels, self.overall_level)
        )
        ln_price = F.col("level") + F.col("prediction") + F.zeroifnull("correction")
        clamped_ln_price = F.greatest(
            F.least(ln_price, F.lit(MAX_EXPONENT)), F.lit(-MAX_EXPONENT)
        )
        corrected = lookup_join(
            scored, self.area_corrections, LOCATION_COLUMNS, "left", counted_in=sales
        )
        return corrected.select(
            *sales.columns, F.exp(clamped_ln_price).alias("predicted_price")
        )


def estimate_prices(staged: DataFrame, star: Star) -> DataFrame:
    """Return every staged sale listing with a `predicted_price`, which is null only if there is no training data."""
    sales = cast_integer_columns(staged.filter(is_sale()))
    model = PriceModel.fit(star)
    predictions = (
        model.predict(sales)
        if model
        else sales.withColumn("predicted_price", F.lit(None).cast("double"))
    )
    return predictions.select(
        "ds", "property_id", *CITY_KEY, "list_price", "predicted_price"
    )


def _with_features(
    listings: DataFrame, city_levels: DataFrame, overall_level: float
) -> DataFrame:
    """Add the city baseline `level`, three numeric features and the categorical `traits`. Null is its own category."""

    def feature_token(name: str, *values: Column) -> Column:
        return F.concat_ws(
            "=", F.lit(name), *(value.cast("string") for value in values)
        )

    floor_area = positive_or_null("building_sqft")
    lot_area = positive_or_null("total_sqft")
    tokens = F.array(
        feature_token("type", F.col("type"), floor_area.isNull(), lot_area.isNull()),
        feature_token("floor area known", floor_area.isNotNull()),
        feature_token("lot area known", lot_area.isNotNull()),
        feature_token("decade", F.floor(F.col("year_built") / 10)),
        *(feature_token(column, F.col(column)) for column in CATEGORICAL_COLUMNS),
    )
    features = {
        "level": F.coalesce("level", F.lit(overall_level)),
        "ln_floor_area": F.zeroifnull(F.ln(floor_area)),
        "ln_lot_area": F.zeroifnull(F.ln(lot_area)),
        "years": F.unix_date("ds") / 365,
        "traits": F.concat(tokens, F.coalesce(F.array_compact("feature"), F.array())),
    }
    return lookup_join(listings, city_levels, CITY_KEY, "left").withColumns(features)
