"""Fetching weather-service responses on the executors.

Requests are spread over a chosen number of partitions; each task opens one
client session (the transport) and sends its requests in turn, so the
partition count bounds how many requests run at once.  The result carries each
request with its HTTP status, body and landing time.  Spark may recompute a
DataFrame, and so send again; :class:`stratus.sources.replies.ReplyLog` lands
the replies before anything reads them.

A transport is a callable ``url -> (status, body)``, both None if no reply came;
a factory builds one per task.  Credentials belong inside the transport, never
in a column or a plan.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Transport = Callable[[str], "tuple[int | None, str | None]"]


def http_transport(api_key: str | None = None, key_param: str = "appid", timeout: float = 30.0,
                   retries: int = 3, backoff: float = 1.0) -> Transport:
    """A plain HTTP GET transport with a timeout and retries on 429 and 5xx."""

    def send(url: str) -> tuple[int | None, str | None]:
        full = url
        if api_key:
            full += ("&" if "?" in url else "?") + urllib.parse.urlencode({key_param: api_key})
        status, body = None, None
        for attempt in range(retries + 1):
            try:
                with urllib.request.urlopen(full, timeout=timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as err:
                status, body = err.code, err.read().decode("utf-8", errors="replace")
                if status != 429 and status < 500:
                    return status, body
            except (urllib.error.URLError, TimeoutError):
                status, body = None, None
            time.sleep(backoff * (2**attempt))
        return status, body

    return send


def fetch_payloads(requests: DataFrame, transport_factory: Callable[[], Transport],
                   partitions: int) -> DataFrame:
    """Send every request (column ``url``) and return it with ``status``, ``body`` and ``fetched_at``."""
    schema = T.StructType(requests.schema.fields + [
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ])

    def fetch(batches: Iterator) -> Iterator:
        send = transport_factory()
        for pdf in batches:
            statuses, bodies, times = [], [], []
            for url in pdf["url"]:
                status, body = send(url)
                statuses.append(status)
                bodies.append(body)
                times.append(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
            pdf = pdf.assign(status=pd.array(statuses, dtype="Int32"), body=bodies, fetched_at=times)
            yield pdf

    return requests.repartition(partitions).mapInPandas(fetch, schema)


def http_service(transport_factory: Callable[[], Transport], partitions: int):
    """A service that sends its requests over HTTP from ``partitions`` tasks at once."""
    return lambda requests: fetch_payloads(requests, transport_factory, partitions)
