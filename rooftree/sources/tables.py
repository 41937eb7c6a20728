"""Read tables from a data directory, where each is stored as `<table>.parquet` or a Parquet directory `<table>`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftree import schemas
from rooftree.operators.sizes import repartition_if_small
from rooftree.sources import storage


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    schema = schemas.TABLES[table]
    return (
        spark.read.schema(schema)
        .parquet(_table_path(spark, data_dir, table))
        .to(schema)
    )


def read_table_or_empty(
    spark: SparkSession, data_dir: str, table: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table with an optional `schema` override, or return an empty DataFrame if it does not exist."""
    schema = schema or schemas.TABLES[table]
    path = _table_path(spark, data_dir, table)
    return (
        spark.read.schema(schema).parquet(path).to(schema)
        if storage.exists(spark, path)
        else create_empty_df(spark, schema)
    )


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.FACT_TABLE)


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_listings")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw responses, repartitioning small inputs because parsing costs far more than reading."""
    return repartition_if_small(
        read_table(spark, data_dir, "listing_responses"), "response_id"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both response tables, defaulting a missing `page_offset` to 0."""
    tables = ("listing_responses", "paged_responses")
    first_page_df, paged_df = (
        read_table_or_empty(spark, data_dir, table, schemas.PAGED_RESPONSES)
        for table in tables
    )
    return repartition_if_small(
        first_page_df.union(paged_df).fillna({"page_offset": 0}), "response_id"
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


def _table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    table_dir = f"{data_dir}/{table}"
    return table_dir if storage.exists(spark, table_dir) else f"{table_dir}.parquet"
