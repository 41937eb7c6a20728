"""A small, serializable HTTP client for use on executors."""

import json
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

TIMEOUT_SECONDS = 60

# Status codes that indicate a transient failure.
RETRYABLE_STATUS_CODES = (408, 429, 500, 502, 503, 504)


class HttpResponse(NamedTuple):
    """An HTTP response. On a connection failure, `status` is None and `text` holds the error message."""

    status: int | None
    text: str

    def require_json(self) -> dict:
        if self.status != 200:
            raise OSError(
                f"the request failed (HTTP status {self.status}): {self.text}"
            )
        return json.loads(self.text)


def over_network(request: Request) -> HttpResponse:
    try:
        with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return HttpResponse(
                response.status, response.read().decode("utf-8", "replace")
            )
    except HTTPError as error:
        return HttpResponse(error.code, error.read().decode("utf-8", "replace"))
    except (OSError, HTTPException) as error:
        return HttpResponse(None, str(error))


@dataclass(frozen=True)
class HttpClient:
    """A client for `base_url` that retries transient errors and connection failures with exponential backoff."""

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    attempts: int = 4
    first_pause_seconds: float = 1.0
    transport: Callable[[Request], HttpResponse] = over_network

    def call(
        self, path: str, query: Mapping[str, object], json_body: str | None = None
    ) -> HttpResponse:
        """Send a GET, or a POST if `json_body` is given. Return the last response, successful or not."""
        request = Request(
            f"{self.base_url.rstrip('/')}/{quote(path)}?{urlencode(query)}"
        )
        for name, value in self.headers.items():
            # Credentials must not be forwarded to another host on a redirect.
            request.add_unredirected_header(name, value)
        if json_body is not None:
            request.add_header("Content-Type", "application/json")
            request.data = json_body.encode()

        response = self.transport(request)
        for retry in range(self.attempts - 1):
            if (
                response.status is not None
                and response.status not in RETRYABLE_STATUS_CODES
            ):
                break
            time.sleep(self.first_pause_seconds * 2**retry)
            response = self.transport(request)
        return response
