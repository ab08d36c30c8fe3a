"""HTTP client for an open-data portal with ``$order``, ``$limit`` and ``$offset``. Pages are fetched on executors."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

TOKEN_HEADER = "X-App-Token"
TIMEOUT_SECONDS = 60

# Transient client errors. Any other client error, such as a rejected token, fails the scan.
RETRYABLE_CLIENT_ERRORS = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)

# A response's ID is its offset plus this value times the pass number, so later responses have higher IDs.
PAGE_IDS_PER_ATTEMPT = 2**40

_RESPONSE_SCHEMA = "page_id long, scan_id long, page_offset long, page_limit long, fetched_at timestamp_ntz, body string"


def http_get(request: Request) -> str:
    """Send a request and return the decoded response body."""
    with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
        return response.read().decode()


@dataclass(frozen=True)
class HttpPortal:
    """Client that fetches the first ``limit`` records (all by default) from the JSON endpoint at ``url``.

    Pagination requires ``order`` to be a total ordering, so the portal's ``:id`` is used as a tiebreaker. Records can
    still be skipped or duplicated if the dataset changes during a scan. ``connections`` limits concurrent requests.
    """

    url: str
    token: str | None = field(default=None, repr=False)
    order: str = "incident_date DESC, :id"
    limit: int | None = None
    scan_id: int = 0
    page_size: int = 1_000
    pages_per_portion: int = 1_000
    connections: int = 4
    retry_pause_seconds: float = 5
    get: Callable[[Request], str] = http_get

    @property
    def listing(self) -> str:
        """The URL, sort order and page size, which together determine each page's contents."""
        return f"{self.url} by {self.order} in pages of {self.page_size}"

    def plan(self, spark: SparkSession) -> Sequence[DataFrame]:
        """Query the portal's record count and plan the page requests, up to ``limit`` records.

        Requests are returned in batches so that a scan can checkpoint its progress after each one.
        """
        (count_row,) = json.loads(self.get(self._request(select="count(*) AS n")))
        n_records = (
            int(count_row["n"])
            if self.limit is None
            else min(int(count_row["n"]), self.limit)
        )
        stride = self.page_size * self.pages_per_portion
        offset = col("id")
        columns = (
            lit(self.scan_id).cast("long").alias("scan_id"),
            offset.alias("page_offset"),
            least(lit(self.page_size), n_records - offset).alias("page_limit"),
        )
        starts = range(0, max(n_records, 1), stride)
        return [
            spark.range(start, min(start + stride, n_records), self.page_size).select(
                *columns
            )
            for start in starts
        ]

    def fetch(self, requests: DataFrame, pass_number: int) -> DataFrame:
        """Fetch one response per request. ``body`` is null after a connection, server or retryable client error."""
        page_id = col("page_offset") + pass_number * PAGE_IDS_PER_ATTEMPT
        requests_with_ids = requests.select(
            page_id.alias("page_id"), "scan_id", "page_offset", "page_limit"
        )
        return requests_with_ids.repartition(self.connections).mapInArrow(
            self._download, _RESPONSE_SCHEMA
        )

    def _download(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, page in enumerate(batch.to_pylist()):
                request = self._request(
                    order=self.order,
                    limit=page["page_limit"],
                    offset=page["page_offset"],
                )
                metadata = batch.slice(index, 1).append_column(
                    "fetched_at", [datetime.now()]
                )
                yield metadata.append_column(
                    "body", pa.array([self._body(request)], pa.string())
                )

    def _body(self, request: Request) -> str | None:
        try:
            return self.get(request)
        except HTTPError as error:
            if (
                error.code < HTTPStatus.INTERNAL_SERVER_ERROR
                and error.code not in RETRYABLE_CLIENT_ERRORS
            ):
                raise
            return None
        except (OSError, HTTPException):
            return None

    def _request(self, **params: str | int) -> Request:
        query = urlencode({f"${name}": value for name, value in params.items()})
        return Request(
            f"{self.url}?{query}",
            headers={TOKEN_HEADER: self.token} if self.token else {},
        )
