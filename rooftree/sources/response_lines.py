"""Read and write raw responses as JSON Lines files, partitioned by date and endpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.schemas import DATE, TEXT, build_schema
from rooftree.sources import storage
from rooftree.sources.tables import create_empty_df

RESPONSE_LINES = build_schema(body=TEXT, ds=DATE, endpoint=TEXT)


def append_response_lines(responses: DataFrame, root: str) -> None:
    """Append each non-blank body as one line. Line breaks, which are just whitespace in JSON, become spaces."""
    single_line = F.replace(
        F.replace("body", F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
    )
    lines = responses.filter(F.col("body").rlike(r"[^ \r\n]")).select(
        single_line.alias("body"), "ds", "endpoint"
    )
    lines.hint("rebalance", "ds", "endpoint").write.mode("append").partitionBy(
        "ds", "endpoint"
    ).text(root)


def read_response_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read all partitions as `body`, `ds` and `endpoint`. Lines are not parsed, so malformed JSON causes no error."""
    if not storage.has_glob_match(spark, root, "ds=*"):
        return create_empty_df(spark, RESPONSE_LINES)
    # Spark reads an empty-string partition value back as null.
    return spark.read.schema(RESPONSE_LINES).text(root).fillna({"endpoint": ""})
