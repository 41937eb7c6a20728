"""Size-bounded sampling of labelled rows for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Oversample by this factor so that the hash filter almost never returns too few rows.
_OVERSAMPLING_FACTOR = 1.1


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return one row per `key` for up to `max_rows` keys with the smallest hashes, independent of partitioning.

    Pre-filtering on the hash shuffles only about `max_rows` rows in total, rather than that many per task.
    """
    normalized_hash = F.xxhash64(key).cast("double") / 2.0**64 + 0.5
    fraction = _OVERSAMPLING_FACTOR * (max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash <= fraction)
        .dropDuplicates([key])
        .orderBy(F.xxhash64(key))
        .limit(max_rows)
    )
