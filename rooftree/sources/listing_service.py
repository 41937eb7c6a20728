"""Fetch pages from the listing service on the executors."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree import schemas
from rooftree.operators.lineage import materialize
from rooftree.sources.http import HttpClient

# Maps request matrix columns to the service's query parameter names.
QUERY_PARAMETERS = {
    "state_code": "state_code",
    "city": "city",
    "page_offset": "offset",
    "page_limit": "limit",
    "sort_order": "sort",
}

PAGE_REQUEST_COLUMNS = ["endpoint", *QUERY_PARAMETERS]


@dataclass(frozen=True)
class ListingService:
    server: HttpClient
    # Number of tasks calling the service, each sending one request at a time. Defaults to the cluster's core count.
    connections: int | None = None

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return one response per distinct request, identified by `plan_id`, `ds` and the page request columns.

        A page returns the latest listings regardless of `ds`, so HTTP calls are deduplicated across plans and days.
        Responses are materialized before further processing, so losing an executor does not trigger a refetch.
        Error response bodies are kept as is, and a connection failure yields a null body.
        """
        connections = (
            self.connections or requests.sparkSession.sparkContext.defaultParallelism
        )
        pages = (
            requests.select(PAGE_REQUEST_COLUMNS)
            .distinct()
            .repartition(connections, *PAGE_REQUEST_COLUMNS)
        )
        responses = pages.mapInArrow(
            self._ask, f"{pages.schema.toDDL()}, fetched_at TIMESTAMP_NTZ, body STRING"
        )
        # Force a sort-merge join: bodies are many times larger in memory than on disk and must not be broadcast.
        return (
            requests.join(
                materialize(responses, "answers").hint("merge"), PAGE_REQUEST_COLUMNS
            )
            .withColumn("response_id", F.xxhash64("fetched_at", *requests.columns))
            .select(schemas.PAGED_RESPONSES.names)
        )

    def _ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, page in enumerate(batch.to_pylist()):
                response = self.server.call(
                    page["endpoint"],
                    {name: page[column] for column, name in QUERY_PARAMETERS.items()},
                )
                fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
                row = batch.slice(index, 1).append_column(
                    "fetched_at", pa.array([fetched_at], pa.timestamp("us"))
                )
                yield row.append_column(
                    "body",
                    pa.array([response.text if response.status else None], pa.string()),
                )
