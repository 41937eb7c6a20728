"""Cluster postal areas into market segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.listings import has_price_and_area, all_not_null, is_sale
from rooftree.operators.lineage import materialize
from rooftree.operators.medians import group_medians
from rooftree.plans.star import YEAR_BUILT, Star

MIN_LISTINGS = 3
MAX_ITERATIONS = 100

# K-means stops when no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.002


def segment_areas(star: Star, segments: int = 5) -> DataFrame:
    """Cluster postal areas by the median price, floor area and year built of their sale listings.

    Price and floor area are log-transformed, and all three features are standardised so that none dominates.
    """
    sales = star.facts(
        YEAR_BUILT, where=all_not_null("sk_location") & is_sale() & has_price_and_area()
    )
    medians = {
        "median_price": "list_price",
        "median_sqft": "building_sqft",
        "median_year": "year_built",
    }
    areas = group_medians(
        sales,
        ["sk_location"],
        {name: F.col(col) for name, col in medians.items()},
        F.count("*").alias("listings"),
    )
    areas = materialize(areas.filter(F.col("listings") >= MIN_LISTINGS), "area-medians")

    features = [F.ln("median_price"), F.ln("median_sqft"), F.col("median_year")]
    num_areas, *stats = areas.agg(
        F.count("*"), *(F.array(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    if num_areas < 2:
        return areas.withColumn("segment", F.lit(0))
    z_scores = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(features, stats)
    ]
    features_df = areas.withColumn("features", array_to_vector(F.array(*z_scores)))
    kmeans = KMeans(
        k=segments,
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
        seed=0,
        predictionCol="segment",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
