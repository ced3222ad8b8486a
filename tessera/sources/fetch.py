"""Fetch a table of urls on the executors: one response row per request.

Requests are spread over ``partitions`` tasks, which also caps how many
requests run at once. Each task fetches its urls with a transport callable
``transport(url) -> (status, body)``; an HTTP error status is kept as a row
with ``error`` set, while any other failure stops the job, so a load never
writes from a half-fetched set. Fetching is a side effect: write the
responses to a table before parsing them, so task retries and later actions
do not fetch again.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

RESPONSE_SCHEMA = "url string, status int, body string, error string"

Transport = Callable[[str], tuple[int, str | None]]


def http_transport(timeout: float = 60.0) -> Transport:
    """GET with the standard library, decoding the body as UTF-8."""

    def get(url: str) -> tuple[int, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8")
        except urllib.error.HTTPError as exc:
            return exc.code, None

    return get


def fetch_urls(requests: DataFrame, transport: Transport | None = None, partitions: int = 8,
               url_col: str = "url") -> DataFrame:
    """Fetch every url of ``requests``; returns ``(url, status, body, error)``."""
    get = transport or http_transport()

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for url in batch[url_col]:
                status, body = get(url)
                ok = 200 <= status < 300
                rows.append((url, status, body if ok else None, None if ok else f"HTTP {status}"))
            yield pd.DataFrame(rows, columns=["url", "status", "body", "error"])

    return requests.select(url_col).repartition(partitions).mapInPandas(fetch, RESPONSE_SCHEMA)
