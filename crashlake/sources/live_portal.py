"""Fetch pages over HTTP, on the executors, from a portal that accepts ``$select``/``$where`` query parameters."""

from __future__ import annotations

import json
import math
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request as HttpRequest
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from crashlake.operators.columns import union_all
from crashlake.session import materialize
from crashlake.sources.portal import DATE_KEY, HTTP_OK, RESPONSE_SCHEMA, Request

HttpResponse = tuple[int | None, str | None]

_ARROW_RESPONSE = pa.schema(
    {
        "response_id": pa.int64(),
        "dataset": pa.string(),
        "page_no": pa.int64(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


@dataclass(frozen=True)
class HttpGet:
    """Sends a GET request and returns its status and body. Headers may contain a token, so ``repr`` omits them."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 120

    def __call__(self, url: str) -> HttpResponse:
        try:
            with urlopen(
                HttpRequest(url, headers=dict(self.headers)),
                timeout=self.timeout_seconds,
            ) as response:
                return response.status, response.read().decode("utf-8")
        except HTTPError as error:
            return error.code, None
        except UnicodeDecodeError:
            return HTTP_OK, None
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class PageFetcher:
    """Fetches pages, retrying with exponential backoff until a response is valid or the attempts are exhausted."""

    get: Callable[[str], HttpResponse] = field(default_factory=HttpGet)
    attempts: int = 4
    first_pause_seconds: float = 2.0

    def answers(self, url: str) -> Iterator[HttpResponse]:
        """Yield the response to each attempt, up to and including the first valid one."""
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            response = self.get(url)
            yield response
            if _records(response) is not None:
                return

    def fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fetch the planned pages and yield their responses, holding one body in memory at a time."""
        for batch in batches:
            for page in batch.to_pylist():
                for attempt, (status, body) in enumerate(self.answers(page["url"])):
                    response = page | {
                        "response_id": page["page_id"] * self.attempts + attempt,
                        "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                        "http_status": status,
                        "body": body,
                    }
                    yield pa.RecordBatch.from_pylist([response], _ARROW_RESPONSE)


@dataclass(frozen=True)
class LivePortal:
    """A portal accessed over HTTP, with one endpoint per dataset name.

    At most ``connections`` pages are fetched concurrently. The executors must be able to import this package.
    """

    spark: SparkSession
    endpoints: Mapping[str, str] = field(repr=False)
    fetcher: PageFetcher = field(default_factory=PageFetcher)
    page_size: int = 1000
    connections: int = 16

    def responses(self, requests: Sequence[Request]) -> DataFrame:
        """Fetch all pages and materialize the responses, so that downstream steps and retries do not refetch them."""
        page_dfs, first_page_id = [], 0
        for request in requests:
            page_count = math.ceil(self._record_count(request) / self.page_size)
            page_dfs.append(self._planned_pages(request, page_count, first_page_id))
            first_page_id += page_count
        pages = union_all(page_dfs).repartition(self.connections, "page_id")
        return materialize(pages.mapInArrow(self.fetcher.fetch, RESPONSE_SCHEMA))

    def _planned_pages(
        self, request: Request, page_count: int, first_page_id: int
    ) -> DataFrame:
        # Unordered pagination may duplicate or skip records, so sort by ":id", the portal's internal row ID.
        params = {
            "$select": ",".join(request.columns or "*"),
            "$order": ":id",
            "$limit": self.page_size,
        }
        return self.spark.range(page_count).select(
            (col("id") + first_page_id).alias("page_id"),
            lit(request.dataset).alias("dataset"),
            col("id").alias("page_no"),
            concat(
                lit(f"{self._url(request, params)}&$offset="),
                col("id") * self.page_size,
            ).alias("url"),
        )

    def _record_count(self, request: Request) -> int:
        *_, response = self.fetcher.answers(
            self._url(request, {"$select": "count(*) AS total"})
        )
        records = _records(response)
        if not records:
            raise ConnectionError(
                f"The portal did not count dataset {request.dataset}; last status {response[0]}"
            )
        total = int(records[0]["total"])
        return total if request.limit is None else min(total, request.limit)

    def _url(self, request: Request, params: Mapping[str, str | int]) -> str:
        if request.period:
            start = request.period.start.isoformat()
            end = request.period.end.isoformat()
            params = {**params, "$where": f"{DATE_KEY} between '{start}' and '{end}'"}
        endpoint = self.endpoints[request.dataset]
        return (
            endpoint
            + ("&" if "?" in endpoint else "?")
            + urlencode(params, safe="$", quote_via=quote)
        )


def _records(response: HttpResponse) -> list[dict[str, str]] | None:
    status, body = response
    try:
        records = json.loads(body) if status == HTTP_OK and body else None
    except ValueError:
        return None
    return (
        records
        if isinstance(records, list) and all(isinstance(item, dict) for item in records)
        else None
    )
