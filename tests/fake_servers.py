"""Transports that play the listing service and the search server. They open no port and run inside the tasks."""

import json
import sys
import time
from dataclasses import dataclass
from fnmatch import fnmatch
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit
from urllib.request import Request
from uuid import uuid4

from pyspark import TaskContext, cloudpickle

from rooftree.sources.http import HttpClient, HttpResponse

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FakeServer:
    """Notes every call in a folder, where the test can read what the tasks did."""

    folder: Path

    def __call__(self, request: Request) -> HttpResponse:
        url = urlsplit(request.full_url)
        body = json.loads(request.data) if request.data else None
        call = {
            "path": url.path,
            "query": dict(parse_qsl(url.query)),
            "headers": request.header_items(),
            "body": body,
        }
        self.folder.mkdir(exist_ok=True)
        (self.folder / f"{time.time_ns()}-{uuid4()}").write_text(json.dumps(call))
        return self.answer(call)

    def answer(self, call: dict) -> HttpResponse:
        raise NotImplementedError

    def calls(self) -> list[dict]:
        return [json.loads(file.read_text()) for file in sorted(self.folder.iterdir())]

    def client(self, **headers: str) -> HttpClient:
        return HttpClient(
            "http://server.invalid", headers, first_pause_seconds=0, transport=self
        )


@dataclass(frozen=True)
class FakeListingService(FakeServer):
    # A city that is not named here is out of reach.
    replies: dict[str, HttpResponse]

    def answer(self, call: dict) -> HttpResponse:
        return self.replies.get(call["query"]["city"], HttpResponse(None, "timed out"))


@dataclass(frozen=True)
class PagingListingService(FakeServer):
    # What every market shows, the newest first.
    listings: list[dict]

    def answer(self, call: dict) -> HttpResponse:
        results = self.listings[int(call["query"]["offset"]) :][
            : int(call["query"]["limit"])
        ]
        return HttpResponse(
            200,
            json.dumps({"status": 200, "data": {"home_search": {"results": results}}}),
        )


@dataclass(frozen=True)
class FakeSearchServer(FakeServer):
    # So many attempts of each task have their documents stored and are refused all the same.
    failing_attempts: int = 0

    def answer(self, call: dict) -> HttpResponse:
        if isinstance(call["body"], list):
            return HttpResponse(
                (
                    400
                    if TaskContext.get().attemptNumber() < self.failing_attempts
                    else 200
                ),
                "{}",
            )
        return HttpResponse(
            200,
            json.dumps({"status": {name: {"name": name} for name in self.created()}}),
        )

    def created(self) -> list[str]:
        return [
            call["query"]["name"]
            for call in self.calls()
            if call["query"].get("action") == "CREATE"
        ]

    def searchable(self, collection: str) -> list[dict]:
        """The documents as of the last commit, without their ids."""
        pending, committed = {}, {}
        for body in (
            call["body"]
            for call in self.calls()
            if call["path"] == f"/{collection}/update"
        ):
            if isinstance(body, list):
                pending |= {document.pop("id"): document for document in body}
            elif "delete" in body:
                chosen, _, spared = (
                    body["delete"]["query"].replace("id:", "").partition(" AND NOT ")
                )
                pending = {
                    key: pending[key]
                    for key in pending
                    if not fnmatch(key, chosen) or fnmatch(key, spared)
                }
            else:
                committed = dict(pending)
        return list(committed.values())
