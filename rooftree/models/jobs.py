"""Jobs that train and apply the models on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from rooftree.models.forecast import backtest_forecast
from rooftree.models.list_price import estimate_prices
from rooftree.models.price_index import monthly_index
from rooftree.models.property_type import TypeModel
from rooftree.models.segments import segment_areas
from rooftree.plans.star import Star
from rooftree.sources.tables import read_staged


def predict_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a list price model on the warehouse and predict a price for every staged sale listing."""
    return estimate_prices(
        read_staged(spark, data_dir), Star.in_folder(spark, data_dir)
    )


def predict_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the warehouse to impute or validate the property type of every staged listing."""
    return TypeModel.fit(Star.in_folder(spark, data_dir)).predict(
        read_staged(spark, data_dir)
    )


def segment_postal_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the postal areas into five segments by the price, size and age of their homes."""
    return segment_areas(Star.in_folder(spark, data_dir))


def forecast_market_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each city's daily listing forecast on the last two weeks of warehouse data."""
    return backtest_forecast(Star.in_folder(spark, data_dir))


def repeat_listing_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's monthly list price index from properties listed in more than one month."""
    return monthly_index(Star.in_folder(spark, data_dir))
