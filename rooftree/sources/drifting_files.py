"""Read legacy daily Parquet files, whose column types were inferred per file, into a single schema.

A writer that infers types stores a whole-number column as integers until it contains a null, and may store an all-null
column as any type. Spark can neither merge these schemas nor read the files with a common explicit schema, so files are
grouped by the schema in their footers, and each group is read with its stored schema and cast to the target schema.
"""

from collections import defaultdict
from functools import partial, reduce
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from rooftree.concurrency import run_concurrently
from rooftree.functions.conversions import parse_date_prefix
from rooftree.sources import storage
from rooftree.sources.tables import create_empty_df


def read_with_schema_drift(
    spark: SparkSession, root: str, schema: StructType
) -> DataFrame:
    """Read all `<root>/ds=yyyy-MM-dd` partitions and `<root>/yyyy-MM-dd.parquet` files and cast them to `schema`.

    The `ds` date is parsed from the path. Uses one scan per distinct stored schema, regardless of day or file count.
    """
    days = [
        *storage.find(spark, root, "ds=????-??-??"),
        *storage.find(spark, root, "????-??-??.parquet"),
    ]
    paths_by_schema = defaultdict(list)
    for stored_schema, path in chain(
        *run_concurrently(
            spark,
            partial(_read_stored_schemas, spark),
            [f"{root}/{day}" for day in days],
        )
    ):
        # Skip days without listings: the writer had no rows to infer columns from, so the schema is empty.
        if stored_schema.fields:
            paths_by_schema[stored_schema].append(path)

    def read_group(stored_schema: StructType) -> DataFrame:
        df = (
            spark.read.schema(stored_schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths_by_schema[stored_schema])
        )
        df = df.withColumn("ds", _parse_day_from_path())
        return df.select(
            *(_convert_column(df.schema, field).alias(field.name) for field in schema)
        )

    return reduce(
        DataFrame.unionByName,
        map(read_group, paths_by_schema),
        create_empty_df(spark, schema),
    )


def _read_stored_schemas(spark: SparkSession, day: str) -> list[tuple[StructType, str]]:
    """Return one (schema, path) pair for the `day` path, or one per file if the file schemas cannot be merged.

    The Parquet footers are read by Spark tasks.
    """
    if not day.endswith(".parquet") and not storage.has_glob_match(
        spark, day, "*.parquet"
    ):
        return []
    try:
        return [(spark.read.parquet(day, mergeSchema=True).schema, day)]
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    files = [f"{day}/{name}" for name in storage.find(spark, day, "*.parquet")]
    return run_concurrently(
        spark, lambda file: (spark.read.parquet(file).schema, file), files
    )


def _parse_day_from_path() -> Column:
    path_suffix = F.substring_index("_metadata.file_path", "/", -2)
    name = F.when(
        path_suffix.startswith("ds="), F.substr(path_suffix, F.lit(4))
    ).otherwise(F.col("_metadata.file_name"))
    return parse_date_prefix(name)


def _convert_column(stored_schema: StructType, target_field: StructField) -> Column:
    """Try to cast a column to its target type. Return null if it is missing or only one of the types is an array."""
    is_array = isinstance(target_field.dataType, ArrayType)
    if (
        target_field.name in stored_schema.names
        and isinstance(stored_schema[target_field.name].dataType, ArrayType) == is_array
    ):
        return F.col(target_field.name).try_cast(target_field.dataType)
    return F.lit(None).cast(target_field.dataType)
