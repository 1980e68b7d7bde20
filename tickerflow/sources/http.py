"""Fetch a table of URLs on executors, with a per-row error.

URLs are spread over tasks by host and a hash bucket, so one host gets a
bounded number of concurrent fetchers (``per_host``) and a host holding most
of the URLs is still split over several tasks. Each task fetches its URLs
one at a time with a timeout; a failure becomes that row's ``error``
instead of failing the job. Spark may rerun a task, so callers store the
pages before acting on them.
"""

from __future__ import annotations

import datetime as dt
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bodies that a task holds before it passes them on.
ROWS_HELD = 50

FETCHED = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def urllib_fetch(url: str, timeout: float) -> tuple[int | None, bytes]:
    """Fetch one URL; returns ``(status, body)`` and raises on failure."""
    req = urllib.request.Request(url, headers={"User-Agent": "tickerflow/0.1"})
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        status = getattr(resp, "status", None)
        return (int(status) if status is not None else None), resp.read()


def _fetch_batches(fetch: Callable[[str, float], tuple[int | None, bytes]], timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for url in batch["url"]:
                if len(rows) == ROWS_HELD:
                    yield pd.DataFrame(rows, columns=[f.name for f in FETCHED.fields])
                    rows = []
                at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                try:
                    status, body = fetch(url, timeout)
                    rows.append((url, at, status, body, None))
                except Exception as exc:
                    rows.append((url, at, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=[f.name for f in FETCHED.fields])
    return run


def fetch_pages(urls: DataFrame, per_host: int = 4, timeout: float = 20.0, tasks: int = 200,
                fetch: Callable[[str, float], tuple[int | None, bytes]] = urllib_fetch) -> DataFrame:
    """Add ``fetched_at``, ``status``, ``body`` and ``error`` to each URL.

    ``tasks`` is explicit because fetching waits on the network: left to
    itself, adaptive execution would merge the small partitions of URLs.
    """
    host = F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    bucket = F.pmod(F.xxhash64("url"), F.lit(per_host))
    spread = urls.select("url").where(F.col("url").isNotNull()).repartition(tasks, host, bucket)
    return spread.mapInPandas(_fetch_batches(fetch, timeout), FETCHED)
