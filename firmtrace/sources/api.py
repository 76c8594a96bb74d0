"""Client for the register's web API that runs on the executors under a cluster-wide rate limit."""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from http import HTTPStatus
from http.client import HTTPException

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, format_string, lit
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed. It must
# therefore import nothing else from the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Endpoint templates, including query parameters.
FEED_FROM_ID_ENDPOINT = "/oppdateringer/%s?size=%d&oppdateringsid=%d"
FEED_FROM_TIME_ENDPOINT = "/oppdateringer/%s?size=%d&dato=%s"
ENTITY_ENDPOINT = "/enheter/%s"
SEARCH_ENDPOINT = "/enheter?naeringskode=%s&konkurs=false&size=%d&page=%d"
GROUP_TREE_ENDPOINT = "/konsernstruktur/%s"

# Status recorded for a request that got no HTTP response. Like any 5xx, it counts as a failure.
NO_RESPONSE_STATUS = 599

# Maximum number of responses per output batch, which bounds each task's memory use.
_RESPONSES_PER_BATCH = 500

Transport = Callable[[str, float], tuple[int, str | None]]


def http_get(url: str, timeout: float) -> tuple[int, str | None]:
    """Send a GET request and return its status and body. HTTP error responses are returned, not raised."""
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")


@dataclass(frozen=True)
class RegisterApi:
    """API client with configurable concurrency, rate limiting and retries.

    ``tasks`` Spark tasks each make up to ``connections`` concurrent requests, and share ``calls_per_second``
    (None for no limit). Throttled (429) and failed (5xx) requests are retried with exponential backoff.
    """

    base_url: str
    calls_per_second: float | None = 50.0
    tasks: int = 8
    connections: int = 8
    attempts: int = 3
    first_pause: float = 1.0
    timeout: float = 30.0
    transport: Transport = http_get

    def url(self, endpoint: str, *args: Column) -> Column:
        """Build a URL column from an endpoint template. Encode text from the data with ``url_encode`` first."""
        return concat(lit(self.base_url.rstrip("/")), format_string(endpoint, *args))

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Request each row's ``url`` and add the ``fetched_at``, ``status`` and ``body`` columns.

        Every action on the result calls the API again, so materialize it before reusing it.
        """
        output_schema = StructType(
            [
                *requests_df.schema,
                *StructType.fromDDL("fetched_at timestamp, status int, body string"),
            ]
        )
        return requests_df.repartition(self.tasks, "url").mapInArrow(
            self._fetch_partition, output_schema
        )

    def _fetch_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(self.connections) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    requests = batch.slice(offset, _RESPONSES_PER_BATCH)
                    timestamps, statuses, bodies = zip(
                        *pool.map(self._call, requests["url"].to_pylist())
                    )
                    yield (
                        requests.append_column(
                            "fetched_at",
                            pa.array(timestamps, pa.timestamp("us", "UTC")),
                        )
                        .append_column("status", pa.array(statuses, pa.int32()))
                        .append_column("body", pa.array(bodies, pa.string()))
                    )

    def _call(self, url: str) -> tuple[datetime, int, str | None]:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause * 2 ** (attempt - 1))
            fetched_at, status, body = self._call_once(url)
            if (
                status != HTTPStatus.TOO_MANY_REQUESTS
                and status < HTTPStatus.INTERNAL_SERVER_ERROR
            ):
                break
        return fetched_at, status, body

    def _call_once(self, url: str) -> tuple[datetime, int, str | None]:
        """Send one request, then sleep as needed to stay within this connection's share of the rate limit."""
        start_time = time.monotonic()
        try:
            status, body = self.transport(url, self.timeout)
        except (OSError, HTTPException) as error:
            status, body = NO_RESPONSE_STATUS, repr(error)
        fetched_at = datetime.now(timezone.utc)
        if self.calls_per_second:
            min_interval = self.tasks * self.connections / self.calls_per_second
            time.sleep(max(0.0, start_time + min_interval - time.monotonic()))
        return fetched_at, status, body
