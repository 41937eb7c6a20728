"""Data quality checks on staged listings: profiling, conversion losses, load previews and reconciliation."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.plans.conform import INTEGER_COLUMNS, conform
from rooftree.plans.star import DIMENSIONS, Dimension, Star
from rooftree.schemas import DOUBLE, STAGED_LISTINGS, TEXT, TEXT_LIST


def profile_columns(staged: DataFrame) -> DataFrame:
    """Return row, null, empty and exact distinct counts per column and day.

    Columns of the same type are unpivoted and counted by value. This shuffles narrow rows, and each frequent value
    only once per task, whereas 22 distinct counts in one aggregation would shuffle 22 full-width copies of every row.
    """
    value, row_count = F.col("value"), F.col("count")
    empty_checks = {
        TEXT: value == "",
        TEXT_LIST: F.array_size(value) == 0,
        DOUBLE: F.lit(False),
    }
    value_counts = (
        staged.unpivot(
            "ds",
            [field.name for field in STAGED_LISTINGS if field.dataType == dtype],
            "column_name",
            "value",
        )
        .groupBy("ds", "column_name", "value")
        .count()
        .select(
            "ds",
            "column_name",
            row_count,
            value.isNull().alias("is_null"),
            is_empty.alias("is_empty"),
        )
        for dtype, is_empty in empty_checks.items()
    )
    return (
        reduce(DataFrame.unionByName, value_counts)
        .groupBy("ds", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            _sum_if(F.col("is_null"), row_count).alias("null_count"),
            _sum_if(F.col("is_empty"), row_count).alias("empty_count"),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
        )
    )


def count_conversion_losses(staged: DataFrame) -> DataFrame:
    """Count non-null source values, and those nulled or truncated by type conversion, per day and column."""
    source_columns = {column: column for column in ("property_id", *INTEGER_COLUMNS)}
    source_columns |= {"date": "list_date", "list_time": "list_date"}

    def count_losses(column: str) -> Column:
        original = F.col(f"source_{column}")
        converted = F.col(column)
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count(original).alias("source_values"),
            (F.count(original) - F.count(converted)).alias("nulled"),
            F.count_if(
                converted != original if column in INTEGER_COLUMNS else F.lit(False)
            ).alias("truncated"),
        )

    conformed = conform(
        staged.withColumns(
            {
                f"source_{column}": F.col(source)
                for column, source in source_columns.items()
            }
        )
    )
    return (
        conformed.groupBy("ds")
        .agg(F.array(*map(count_losses, source_columns)).alias("losses"))
        .select("ds", F.inline("losses"))
    )


def preview_dimension_load(staged: DataFrame, star: Star) -> DataFrame:
    """Dry-run a load, counting staged, new and total members and rows without a key per day and dimension."""

    def build_natural_key(dimension: Dimension) -> Column:
        key_parts = (F.col(column).cast("string") for column in dimension.natural_key)
        return F.when(dimension.is_complete(), F.array(*key_parts))

    staged_members = (
        conform(staged)
        .select(
            "ds",
            *(
                build_natural_key(dimension).alias(dimension.name)
                for dimension in DIMENSIONS
            ),
        )
        .unpivot("ds", None, "dimension", "member")
    )
    # Existing members get a null `ds` in the union, so they sort before every staged day.
    existing_members = star.all_members(member=build_natural_key).drop("sk")
    member_counts = (
        staged_members.unionByName(existing_members, allowMissingColumns=True)
        .groupBy("dimension", "member", "ds")
        .count()
    )

    has_null_key = F.col("member").isNull()
    is_member = ~has_null_key | F.col("dimension").isin(
        [dim.name for dim in DIMENSIONS if dim.keeps_null]
    )
    is_first = (
        F.row_number().over(Window.partitionBy("dimension", "member").orderBy("ds"))
        == 1
    )
    daily_counts = (
        member_counts.withColumn("is_first", is_first)
        .groupBy("ds", "dimension")
        .agg(
            F.count_if(is_member).alias("day_members"),
            F.count_if(is_member & F.col("is_first")).alias("new_members"),
            _sum_if(has_null_key, F.col("count")).alias("keyless_rows"),
            F.sum("count").alias("rows"),
        )
    )
    added_count = F.when(F.col("ds").isNull(), F.col("rows")).otherwise(
        F.col("new_members")
    )
    return (
        daily_counts.withColumn(
            "members_after",
            F.sum(added_count).over(Window.partitionBy("dimension").orderBy("ds")),
        )
        .filter(F.col("ds").isNotNull())
        .select(
            "ds",
            "dimension",
            "day_members",
            "new_members",
            "members_after",
            "keyless_rows",
        )
    )


def reconcile_staging(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile staged and fact rows per day as multisets of (property, status, price).

    Both sides are unioned and aggregated together, which avoids a join.
    """
    match_keys = ["ds", "property_id", "status", "list_price"]
    staged_rows = conform(staged).select(*match_keys, F.lit(True).alias("is_staged"))
    fact_rows = facts.withColumnRenamed("insert_date", "ds").select(
        *match_keys, F.lit(False).alias("is_staged")
    )
    return (
        staged_rows.unionByName(fact_rows)
        .groupBy(match_keys)
        .agg(
            F.count_if("is_staged").alias("staged"),
            F.count_if(~F.col("is_staged")).alias("loaded"),
        )
        .groupBy("ds")
        .agg(
            F.sum("staged").alias("staged_rows"),
            F.sum("loaded").alias("fact_rows"),
            F.sum(F.least("staged", "loaded")).alias("matched_rows"),
        )
        .withColumn("only_staged", F.col("staged_rows") - F.col("matched_rows"))
        .withColumn("only_fact", F.col("fact_rows") - F.col("matched_rows"))
    )


def _sum_if(condition: Column, amount: Column) -> Column:
    return F.sum(F.when(condition, amount).otherwise(0))
