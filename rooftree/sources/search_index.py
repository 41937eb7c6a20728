"""Index documents from the executors, using a search server's core admin and JSON update APIs."""

import json
from collections.abc import Collection, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.sources.http import HttpClient


@dataclass(frozen=True)
class SearchIndex:
    server: HttpClient
    config_set: str = "_default"
    # Maximum number of concurrent indexing tasks, to avoid overloading the server. Unlimited by default.
    connections: int | None = None
    documents_per_request: int = 2_000

    def ensure_collection(self, collection: str) -> None:
        if not self._admin(action="STATUS", core=collection)["status"].get(collection):
            self._admin(action="CREATE", name=collection, configSet=self.config_set)

    def replace_days(
        self, collection: str, documents: DataFrame, days: Collection[date]
    ) -> int:
        """Replace the collection's contents for `days` with `documents` (`ds` and `document`, read from files).

        Each document ID combines its date, a load ID unique to this call and its position in the files, so task
        retries are idempotent and identical documents get distinct IDs. Existing documents for `days` are deleted
        only after every task has succeeded, just before the commit, so a failure never loses indexed documents.
        Returns the number of documents sent.
        """
        load_id = uuid4().hex[:12]
        date_prefix = F.replace(F.col("ds").cast("string"), F.lit("-"))
        document_id = F.concat_ws(
            "_",
            date_prefix,
            F.lit(load_id),
            F.monotonically_increasing_id().cast("string"),
        )
        document_with_id = F.format_string(
            '{"id":"%s",%s', document_id, F.substr("document", F.lit(2))
        )

        def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, self.documents_per_request):
                    chunk = (
                        batch.column(0)
                        .slice(start, self.documents_per_request)
                        .to_pylist()
                    )
                    self._update(collection, f"[{','.join(chunk)}]")
                yield pa.record_batch({"sent": [batch.num_rows]})

        coalesced_df = (
            documents.coalesce(self.connections) if self.connections else documents
        )
        batch_counts = coalesced_df.select(document_with_id).mapInArrow(
            send_batches, "sent BIGINT"
        )
        try:
            sent_count = batch_counts.agg(F.sum("sent")).first()[0] or 0
        except Exception:
            # Roll back the partial load, or any client's next commit would expose it alongside the old documents.
            with suppress(OSError):
                self._delete(collection, f"id:????????_{load_id}_*")
            raise
        for day in sorted(days):
            self._delete(
                collection, f"id:{day:%Y%m%d}_* AND NOT id:{day:%Y%m%d}_{load_id}_*"
            )
        self._update(collection, json.dumps({"commit": {}}))
        return sent_count

    def _delete(self, collection: str, query: str) -> None:
        self._update(collection, json.dumps({"delete": {"query": query}}))

    def _admin(self, **query: str) -> dict:
        return self.server.call("admin/cores", {**query, "wt": "json"}).require_json()

    def _update(self, collection: str, body: str) -> None:
        self.server.call(f"{collection}/update", {"wt": "json"}, body).require_json()
