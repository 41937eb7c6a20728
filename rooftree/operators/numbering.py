"""Assign consecutive, globally ordered row numbers without any task sorting more than one range partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.operators.lineage import materialize

# Inputs known to have at most this many rows are numbered in a single partition.
ROWS_PER_RANGE = 50_000


def add_row_numbers(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    after: int = 0,
    count: int | None = None,
) -> DataFrame:
    """Add the BIGINT column `name`, counting from `after + 1` in ascending `order`, nulls first.

    Rows are range-partitioned, sorted and numbered per partition, then offset by the size of the preceding partitions.
    Range bounds are sampled, so the partitions are materialized before they are counted. Only one row per partition
    is collected. Passing a known row `count` lets small inputs skip these steps.
    """
    monotonic_id = F.monotonically_increasing_id()
    if count is not None and count <= ROWS_PER_RANGE:
        return (
            df.coalesce(1)
            .sortWithinPartitions(*order)
            .withColumn(name, monotonic_id + after + 1)
        )

    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_df = materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_serial": monotonic_id}
        ),
        "numbered",
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    last_number = after
    for partition_id, first_id, num_rows in partition_stats:
        offsets[partition_id] = last_number + 1 - first_id
        last_number += num_rows
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_range")]
    return sorted_df.select(*df.columns, (F.col("_serial") + offset).alias(name))
