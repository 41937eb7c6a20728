"""Avoid recomputation: materialize DataFrames so they survive executor loss, and evaluate costly expressions once."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rooftree.sources.scratch import scratch_folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared checkpoint directory and read it back.

    Besides truncating the lineage, this gives the result a measured size, which later joins use to choose a strategy.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count observed during the write."""
    metrics = Observation()
    materialized = materialize(df.observe(metrics, F.count("*").alias("rows")), label)
    return materialized, metrics.get["rows"]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so that Spark does not inline the expression into every filter on it."""
    return F.explode(F.array(value))
