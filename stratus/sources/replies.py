"""Sending requests to a service and landing its replies, each reply once.

A :class:`ReplyLog` keeps two tables in one folder of shared storage: every
request that was sent, and every reply that came back.  A request is sent only
while it has no landed reply, so a fetch that stopped partway resumes where it
was, and a repeated fetch sends nothing.

A service is a function from a DataFrame of requests to the same rows with
``status``, ``body`` and ``fetched_at``; a NULL status means that no reply came.
:func:`stratus.sources.http.http_service` makes one that sends HTTP requests
from the executors.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import complete_folders

Service = Callable[[DataFrame], DataFrame]


class ReplyLog:
    """Sent requests and landed replies of one service; rows equal in ``keys`` are one request."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def _read(self, table: str) -> DataFrame | None:
        attempts = complete_folders(self.spark, f"{self.root}/{table}", "attempt=")
        return self.spark.read.parquet(*attempts) if attempts else None

    def sent(self) -> DataFrame | None:
        """One row for each time that a request was sent; None before the first attempt."""
        return self._read("sent")

    def replies(self) -> DataFrame | None:
        """Every landed reply with its request; None before the first attempt."""
        return self._read("replies")

    def send_missing(self, requests: DataFrame, service: Service) -> DataFrame:
        """Send each request that has no landed reply and land what comes back; return all landed replies.

        The requests are recorded before they are sent.  Replies become
        readable when their write job commits: after a failure none of the
        attempt has landed, and the next attempt sends its requests again.
        """
        pending, landed = requests.dropDuplicates(self.keys), self.replies()
        if landed is not None:
            pending = pending.join(landed.select(*self.keys), self.keys, "left_anti")
        if landed is None or not pending.isEmpty():
            attempt = f"attempt={dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
            pending.write.parquet(f"{self.root}/sent/{attempt}")
            now = self.spark.read.schema(pending.schema).parquet(f"{self.root}/sent/{attempt}")
            service(now).where("status IS NOT NULL").write.parquet(f"{self.root}/replies/{attempt}")
        return self.replies()

    def outcome(self) -> DataFrame:
        """Per request: how often it was sent, and its reply's ``status`` and ``body`` (NULL if none came)."""
        sent = self.sent().groupBy(*self.keys).agg(F.count(F.lit(1)).cast("int").alias("times_sent"))
        return sent.join(self.replies().select(*self.keys, "status", "body"), self.keys, "left")
