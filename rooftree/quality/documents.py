"""Reconcile exported search documents with the warehouse."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.concurrency import run_concurrently
from rooftree.plans.documents import DAY_COLUMNS, JSON_OPTIONS, DocumentStore
from rooftree.plans.star import STAR_TABLES, Star
from rooftree.schemas import TABLES


def reconcile_exports(star: Star, store: DocumentStore) -> DataFrame:
    """Count `table_rows` and `documents` per table and day, and mark each export current, missing, orphaned or stale.

    Both sides are pre-aggregated to a count and a sum of hashes, so individual rows are never shuffled or compared.
    """

    def compute_signed_hashes(
        df: DataFrame, table: str, day_column: str, document: Column, sign: int
    ) -> DataFrame:
        signed_hash = F.xxhash64(document).cast("decimal(20)") * sign
        return df.select(F.lit(table), day_column, F.lit(sign), signed_hash).toDF(
            "table_name", "ds", "sign", "hash"
        )

    def hash_table_and_export(table: str) -> DataFrame:
        expected_document = F.to_json(F.struct(*TABLES[table].names), JSON_OPTIONS)
        expected = compute_signed_hashes(
            star.read(table), table, DAY_COLUMNS[table], expected_document, 1
        ).filter(F.col("ds").isNotNull())
        return expected.unionByName(
            compute_signed_hashes(store.read(table), table, "ds", F.col("document"), -1)
        )

    row_count = F.count_if(F.col("sign") > 0)
    document_count = F.count_if(F.col("sign") < 0)
    export_status = (
        F.when(document_count == 0, "missing")
        .when(row_count == 0, "orphaned")
        .when((row_count != document_count) | (F.sum("hash") != 0), "stale")
        .otherwise("current")
    )
    return (
        reduce(
            DataFrame.unionByName,
            run_concurrently(store.spark, hash_table_and_export, STAR_TABLES),
        )
        .groupBy("table_name", "ds")
        .agg(
            row_count.alias("table_rows"),
            document_count.alias("documents"),
            export_status.alias("verdict"),
        )
    )
