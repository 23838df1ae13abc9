"""A fake HTTP session that lets the tests run without a network or server.

The access key and all responses are synthetic test data.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial
from types import SimpleNamespace

import requests
from pyspark import cloudpickle

from starload.sources.service import HttpService

ACCESS_KEY = "made-up-key"
URL = "https://service.invalid/outages"

# Pickle this module by value because executors cannot import the tests package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeSession:
    """Serve `total` paginated records with optional fault injection.

    `faults` maps an offset to the status codes of its first attempts (None means a timeout).
    The record at index `incomplete`, if any, is missing a required field.
    """

    def __init__(
        self, total: int, faults: Mapping[int, Sequence[int | None]], incomplete: int
    ):
        self.total = total
        self.faults = faults
        self.attempts = Counter()
        self.incomplete = incomplete

    def __enter__(self) -> FakeSession:
        return self

    def __exit__(self, *_exc_info) -> None:
        pass

    def get(self, url: str, params: dict, timeout: float) -> SimpleNamespace:
        offset = params["offset"]
        status = [*self.faults.get(offset, ()), 200][self.attempts[offset]]
        self.attempts[offset] += 1
        if status is None:
            raise requests.Timeout(f"{url}?api_key={params['api_key']}")
        records = [
            {"period": "2025-03-01", "facility": str(index)}
            | ({} if index == self.incomplete else {"outage": index})
            for index in range(offset, min(offset + params["length"], self.total))
        ]
        body = {"request": {"address": url, "timeout": timeout, **params}}
        if status == 200:
            body["response"] = {"total": str(self.total), "data": records}
        return SimpleNamespace(status_code=status, content=json.dumps(body).encode())


def fake_service(
    total: int, faults: Mapping | None = None, page_size: int = 10, incomplete: int = -1
) -> HttpService:
    session_factory = partial(FakeSession, total, faults or {}, incomplete)
    settings = {"retry_pause_seconds": 0, "connections": 2, "page_length": page_size}
    return HttpService(URL, ACCESS_KEY, open_session=session_factory, **settings)
