"""Clients for the paginated remote API, either live or replayed from recorded responses.

A service returns one row per attempt with the `api_pages` schema plus `attempt`. Failures are
returned as rows too, so the pagination rules, not the fetch order, determine how they are handled.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import ClassVar, Protocol

import pandas as pd
import requests
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lit, shiftleft, shiftrightunsigned, xxhash64

from starload.datasets import API_PAGES, get_dataset
from starload.operators.joins import salted_join
from starload.operators.ordering import top_rows
from starload.operators.paging import PAGE_METADATA_COLUMNS, filter_reachable_pages
from starload.operators.validation import validate_pages
from starload.sources.pages import OK
from starload.storage.scratch import materialize

# A request is retried once after a timeout or one of these statuses.
RETRY_STATUSES = (500, 502, 503, 504)
MAX_ATTEMPTS = 2

DEFAULT_FREQUENCY = "daily"
DEFAULT_CONNECTIONS = 8
DEFAULT_PAGE_LENGTH = 1000

REQUEST_KEY = ("run_id", "page_offset")
REQUEST_COLUMNS = ("run_id", "dataset", "page_offset", "page_length")
RESPONSE_COLUMNS = (*API_PAGES.columns, "attempt")

_ATTEMPT_TYPES = {
    **{
        name: dtype
        for name, dtype in API_PAGES.columns.items()
        if name != "response_id"
    },
    "attempt": "int",
}


class Service(Protocol):
    is_live: ClassVar[bool]

    def fetch(self, page_requests: DataFrame) -> DataFrame:
        """Fetch pages (`run_id`, `dataset`, `page_offset`, `page_length`) in any order."""

    def page_through(self, runs: DataFrame) -> DataFrame:
        """Paginate each run (`run_id`, `dataset`) from offset 0, stopping at its last page."""


@dataclass(frozen=True)
class HttpService:
    """Client for the live API at `<url>/<dataset>/data`, using up to `connections` parallel tasks.

    Every action on the result calls the API again, so materialize the result before using it.
    """

    url: str
    access_key: str = field(repr=False)
    frequency: str = DEFAULT_FREQUENCY
    timeout_seconds: float = 10.0
    retry_pause_seconds: float = 1.0
    connections: int = DEFAULT_CONNECTIONS
    open_session: Callable[[], requests.Session] = requests.Session
    page_length: int = DEFAULT_PAGE_LENGTH

    is_live: ClassVar[bool] = True

    def __post_init__(self) -> None:
        if not self.url:
            raise ValueError("the service needs an address")
        if not self.access_key:
            raise ValueError("the service needs an access key")
        if self.page_length < 1:
            raise ValueError(
                f"the page length must be at least 1, not {self.page_length}"
            )

    def fetch(self, page_requests: DataFrame) -> DataFrame:
        return self._call(page_requests, self._attempts)

    def page_through(self, runs: DataFrame) -> DataFrame:
        return self._call(self.first_requests(runs), self._whole_run)

    def first_requests(self, runs: DataFrame, offset: int = 0) -> DataFrame:
        page_columns = {
            "page_offset": lit(offset).cast("bigint"),
            "page_length": lit(self.page_length),
        }
        return runs.withColumns(page_columns)

    def _call(self, page_requests: DataFrame, handler: Callable) -> DataFrame:
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _ATTEMPT_TYPES.items())
        return (
            page_requests.select(*REQUEST_COLUMNS)
            .repartition(self.connections, *REQUEST_KEY)
            .mapInPandas(partial(self._answer_all, handler), schema)
            .withColumn("response_id", _new_response_id())
            .select(*RESPONSE_COLUMNS)
        )

    def _answer_all(
        self, handler: Callable, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        with self.open_session() as session:
            for batch in batches:
                for request in batch.to_dict("records"):
                    yield from (
                        pd.DataFrame([row]) for row in handler(session, request)
                    )

    def _whole_run(self, session: requests.Session, request: dict) -> Iterator[dict]:
        record_count = 0
        while record_count is not None:
            attempts = list(self._attempts(session, request))
            yield from attempts
            record_count = _next_offset(attempts[-1], record_count)
            request = {
                **request,
                "page_offset": request["page_offset"] + self.page_length,
            }

    def _attempts(self, session: requests.Session, request: dict) -> Iterator[dict]:
        for attempt in range(1, MAX_ATTEMPTS + 1):
            if attempt > 1:
                time.sleep(self.retry_pause_seconds)
            status, body = self._get(session, request)
            now = datetime.now(UTC).replace(tzinfo=None)
            yield {
                **request,
                "fetched_at": now,
                "status": status,
                "body": body,
                "attempt": attempt,
            }
            if status is not None and status not in RETRY_STATUSES:
                return

    def _get(
        self, session: requests.Session, request: dict
    ) -> tuple[int | None, str | None]:
        endpoint = f"{self.url.rstrip('/')}/{get_dataset(request['dataset']).name}/data"
        # The query parameters that the API expects.
        params = {
            "api_key": self.access_key,
            "frequency": self.frequency,
            "data[0]": "outage",
            "offset": request["page_offset"],
            "length": request["page_length"],
        }
        try:
            response = session.get(
                endpoint, params=params, timeout=self.timeout_seconds
            )
        except requests.RequestException:
            # Discard the exception: its message includes the URL, which contains the API key.
            return None, None
        body = response.content.decode("utf-8", errors="replace")
        return response.status_code, body.replace(self.access_key, "[redacted]")


@dataclass(frozen=True)
class RecordedService:
    """Replays responses in recorded order from a table with the `api_pages` schema.

    Unrecorded requests return no rows, and each page keeps its recorded length.
    """

    recording: DataFrame

    is_live: ClassVar[bool] = False

    def fetch(self, page_requests: DataFrame) -> DataFrame:
        # Avoid a broadcast join: response bodies are far larger in memory than on disk.
        responses = self._attempts().hint("merge")
        requested = page_requests.select(*REQUEST_KEY, "dataset")
        return requested.join(responses, list(REQUEST_KEY)).select(*RESPONSE_COLUMNS)

    def page_through(self, runs: DataFrame) -> DataFrame:
        responses, _ = self.read_through(runs)
        return responses.select(*RESPONSE_COLUMNS)

    def read_through(self, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Implement `fetch_validated_responses`, parsing once for validation and pagination."""
        recorded = self.recording.select(*REQUEST_KEY).distinct()
        responses = self.fetch(
            salted_join(recorded, runs.select("run_id", "dataset"), ["run_id"])
        )
        validated = materialize(validate_pages(responses), "recorded-answers")
        reachable = filter_reachable_pages(
            validated.select(*PAGE_METADATA_COLUMNS, "rejection")
        )
        return validated.join(reachable, list(REQUEST_KEY), "left_semi"), validated

    def _attempts(self) -> DataFrame:
        request_window = Window.partitionBy(*REQUEST_KEY).orderBy("response_id")
        is_retryable = col("status").isNull() | col("status").isin(*RETRY_STATUSES)
        return (
            top_rows(
                self.recording, REQUEST_KEY, ["response_id"], MAX_ATTEMPTS, "attempt"
            )
            .withColumn("tried", lag(is_retryable, default=True).over(request_window))
            .where("tried")
            .drop("tried", "dataset")
        )


def fetch_validated_responses(
    service: Service, runs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the validated `page_through` responses and a materialized superset of them."""
    if isinstance(service, RecordedService):
        return service.read_through(runs)
    responses = materialize(service.page_through(runs), "answers")
    validated = materialize(validate_pages(responses), "parsed-pages")
    return validated, validated


def _next_offset(page: dict, record_count: int) -> int | None:
    """Return the run's updated record count if `page` is valid, full and not the last, else None.

    This only decides whether to request another page. The pagination rules classify the page.
    """
    try:
        response = json.loads(page["body"])["response"]
        records = response["data"]
        total = str(response["total"])
        required = set(get_dataset(page["dataset"]).required_keys)
        is_valid = page["status"] == OK and all(
            record.keys() >= required for record in records
        )
        has_more = (
            total.isascii()
            and total.isdigit()
            and record_count + len(records) < int(total)
        )
    except (AttributeError, LookupError, RecursionError, TypeError, ValueError):
        return None
    is_full = len(records) >= page["page_length"]
    return record_count + len(records) if is_valid and is_full and has_more else None


def _new_response_id() -> Column:
    """Build an ID that is unique per call, stable across task retries and increases per attempt."""
    request_hash = shiftrightunsigned(xxhash64(lit(uuid.uuid4().hex), *REQUEST_KEY), 3)
    return shiftleft(request_hash, 2) + col("attempt")
