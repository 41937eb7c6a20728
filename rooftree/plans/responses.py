"""Parse and validate raw responses, and extract their listing records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.json_values import json_number, parse_object, unwrap_object
from rooftree.operators.lineage import evaluate_once
from rooftree.session import JSON_SETTINGS, set_defaults

OK = "ok"
SUCCESS_STATUS = 200

# Outcomes that indicate a malformed response, as opposed to an error status returned by the service.
MALFORMED_OUTCOMES = ("unreadable", "no_status", "no_results")

# Record schema for jobs that only count records.
EMPTY_RECORD_SCHEMA = "struct<>"


def parse_responses(
    responses: DataFrame, record_schema: str = EMPTY_RECORD_SCHEMA
) -> DataFrame:
    """Parse each `body` and add `outcome`, a numeric `body_status` and `results` (null unless the outcome is ok).

    A response is usable (`ok`) when its body is a JSON object with a numeric status of 200 and an array at
    data.home_search.results. Elements are parsed with `record_schema`, so a job converts only the fields it needs.
    """
    set_defaults(responses.sparkSession, JSON_SETTINGS)
    body_schema = f"status: variant, data: struct<home_search: struct<results: array<{record_schema}>>>"
    parsed = responses.withColumn(
        "_parsed", evaluate_once(parse_object(F.col("body"), body_schema))
    )
    document = unwrap_object(F.col("_parsed"))
    status = document["status"]
    results = document["data"]["home_search"]["results"]
    outcome = (
        F.when(document.isNull(), "unreadable")
        .when(status.isNull(), "no_status")
        .when(~F.col("body_status").eqNullSafe(SUCCESS_STATUS), "bad_status")
        .when(results.isNull(), "no_results")
        .otherwise(OK)
    )
    return (
        parsed.withColumn("body_status", json_number(status))
        .withColumn("outcome", outcome)
        .withColumn("results", F.when(F.col("outcome") == OK, results))
        .drop("_parsed")
    )


def explode_listing_records(
    responses: DataFrame, record_schema: str, strict: bool = False
) -> DataFrame:
    """Explode usable responses into one row per `record`, with its zero-based `position` and the response metadata.

    Other responses are skipped. With `strict`, a malformed response fails the job and is identified in the error.
    """
    results = F.col("results")
    metadata_columns = [column for column in responses.columns if column != "body"]
    if strict:
        error_message = F.format_string(
            "malformed response (%s): %s",
            "outcome",
            F.to_json(F.struct(*metadata_columns)),
        )
        results = F.when(
            F.col("outcome").isin(*MALFORMED_OUTCOMES), F.raise_error(error_message)
        ).otherwise(results)
    return parse_responses(responses, record_schema).select(
        *metadata_columns, F.posexplode(results).alias("position", "record")
    )


def count_documents(responses: DataFrame) -> DataFrame:
    """Count total, unreadable and usable response bodies, and their records, per day and endpoint."""
    return (
        parse_responses(responses)
        .groupBy("ds", "endpoint")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.col("outcome") == "unreadable").alias("unreadable"),
            F.count_if(F.col("outcome") == OK).alias("usable"),
            F.zeroifnull(F.sum(F.array_size("results"))).alias("records"),
        )
    )
