"""The open-data portal as a paginated source, either live or replayed from recorded responses.

Both return a DataFrame with one response per fetch attempt. A response is valid if it has status 200
and its body is one complete JSON array of objects. Each page's records come from its latest valid response.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    explode,
    map_filter,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from crashlake.functions.json_arrays import count_records, distinct_keys, parse_records
from crashlake.functions.predicates import any_of
from crashlake.functions.times import Period
from crashlake.operators.columns import union_all
from crashlake.operators.limits import first_rows
from crashlake.session import materialize

RESPONSE_SCHEMA = (
    StructType()
    .add("response_id", "long")
    .add("dataset", "string")
    .add("page_no", "long")
    .add("fetched_at", "timestamp_ntz")
    .add("http_status", "integer")
    .add("body", "string")
)
HTTP_OK = 200
DATE_KEY = "crash_date"


@dataclass(frozen=True)
class Request:
    """A download request for one dataset, with an optional column selection, date filter and row limit."""

    dataset: str
    columns: tuple[str, ...] | None = None
    period: Period | None = None
    limit: int | None = None


class Portal(Protocol):
    """Interface for sources that return paginated responses to download requests."""

    def responses(self, requests: Sequence[Request]) -> DataFrame:
        """Return the responses in ``RESPONSE_SCHEMA``. They may contain more data than was requested."""


@dataclass(frozen=True)
class RecordedPortal:
    """A portal that replays previously fetched responses."""

    recording: DataFrame

    def responses(self, requests: Sequence[Request]) -> DataFrame:
        """Return the recorded responses for the requested datasets."""
        return self.recording.filter(
            col("dataset").isin([request.dataset for request in requests])
        )


@dataclass(frozen=True)
class Download:
    """The result of a download.

    ``records`` has ``dataset``, ``page_no``, ``record_no`` (the zero-based index within the response) and
    ``record``, a map of strings. ``pages`` is the output of ``summarize_page_status`` for every requested page.
    ``keys`` lists, per ``dataset``, each requested ``key`` found in the selected responses.
    """

    records: DataFrame
    pages: DataFrame
    keys: DataFrame


def is_http_ok() -> Column:
    """Return a null-safe check for status 200. It is false for timeouts, which have a null status."""
    return col("http_status").eqNullSafe(HTTP_OK)


def with_record_count(responses: DataFrame) -> DataFrame:
    """Add ``record_count``, which is null if and only if the response is invalid."""
    return responses.withColumn(
        "record_count", when(is_http_ok(), count_records("body")).cast("bigint")
    )


def summarize_page_status(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Count attempts by outcome for each page and select its latest valid response, including ``extra_columns``.

    ``responses`` must have a ``record_count`` column, as added by ``with_record_count``.
    """
    is_valid = col("record_count").isNotNull()
    latest_valid = F.max(
        when(
            is_valid,
            struct("fetched_at", "response_id", "record_count", *extra_columns),
        )
    )
    return responses.groupBy("dataset", "page_no").agg(
        count("*").alias("attempts"),
        count_if(~is_http_ok()).alias("http_failures"),
        count_if(is_http_ok() & ~is_valid).alias("bad_bodies"),
        count_if(is_valid).alias("good_responses"),
        latest_valid["response_id"].alias("used_response_id"),
        *(latest_valid[name].alias(name) for name in ("record_count", *extra_columns)),
    )


def missing_pages(pages: DataFrame) -> DataFrame:
    """Return the pages from ``summarize_page_status`` that have no valid response and must be refetched."""
    missing_df = pages.filter(col("used_response_id").isNull())
    return missing_df.select(
        "dataset", "page_no", "attempts", "http_failures", "bad_bodies"
    )


def download(portal: Portal, requests: Sequence[Request]) -> Download:
    """Download the requested records, leaving their values unchanged.

    Responses are deduplicated using only their metadata, so the bodies of a heavily retried page are
    never shuffled to a single task. Bodies are validated and their keys collected in the same pass.
    """
    if len({request.dataset for request in requests}) != len(requests):
        raise ValueError("Ask for each dataset once")
    responses = portal.responses(requests)
    parsed_df = responses.withColumn(
        "records", when(is_http_ok(), parse_records("body"))
    )
    stats_df = parsed_df.withColumns(
        {
            "record_count": array_size("records").cast("bigint"),
            "keys": distinct_keys("records"),
        }
    )
    pages = materialize(summarize_page_status(stats_df, "keys"))
    latest_df = responses.join(
        pages.select(col("used_response_id").alias("response_id")),
        "response_id",
        "left_semi",
    )
    records = latest_df.select(
        "dataset",
        "page_no",
        posexplode(parse_records("body")).alias("record_no", "record"),
    )
    requested_fields = map_filter(
        "record", lambda key, _: _is_requested_key(key, requests)
    )
    requested_df = records.filter(any_of(map(_matches_request, requests))).withColumn(
        "record", requested_fields
    )
    keys = pages.select("dataset", explode("keys").alias("key")).filter(
        _is_requested_key(col("key"), requests)
    )
    return Download(
        _apply_limits(requested_df, requests), pages.drop("keys"), keys.distinct()
    )


def _matches_request(request: Request) -> Column:
    in_dataset = col("dataset") == request.dataset
    return (
        in_dataset & request.period.contains(col("record")[DATE_KEY])
        if request.period
        else in_dataset
    )


def _is_requested_key(key: Column, requests: Sequence[Request]) -> Column:
    column_requests = [request for request in requests if request.columns]
    return ~any_of(
        (col("dataset") == request.dataset) & ~key.isin(*request.columns)
        for request in column_requests
    )


def _apply_limits(records: DataFrame, requests: Sequence[Request]) -> DataFrame:
    if all(request.limit is None for request in requests):
        return records
    records = materialize(records)

    def apply_limit(request: Request) -> DataFrame:
        dataset_df = records.filter(col("dataset") == request.dataset)
        return (
            dataset_df
            if request.limit is None
            else first_rows(dataset_df, ["page_no", "record_no"], request.limit)
        )

    return union_all(map(apply_limit, requests))
