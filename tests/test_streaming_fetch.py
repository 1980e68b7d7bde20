"""Streaming ingest reruns and restarts; fetching a table of URLs."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from tickerflow import schemas
from tickerflow.sources.http import fetch_pages
from tickerflow.streaming.price_ingest import read_prices


def _body(hour, records, code=0):
    # Made-up feed responses for the test.
    return json.dumps({"status": {"timestamp": hour.isoformat(), "error_code": code},
                       "result": {"rows": records} if code == 0 else None})


def _rec(id_, symbol, rank, price):
    return {"id": id_, "name": id_, "symbol": symbol, "rank": rank, "price": price,
            "quote": {"USD": {"market_cap": 1.0}}, "self_reported:supply": 3}


H0 = dt.datetime(2026, 3, 16, 0)
H1 = dt.datetime(2026, 3, 16, 1)


def _landing_batches():
    first = [
        (H0, H0 + dt.timedelta(minutes=2), _body(H0, [_rec("a", "AAA", 2, 1.0), _rec("b", "BBB", 5, 2.0)])),
        (H0, H0 + dt.timedelta(minutes=3), _body(H0, [], code=429)),
        (H0, H0 + dt.timedelta(minutes=4), '{"status": {"error_code": 0}, "result": {"rows": [{"id"'),
    ]
    second = [
        (H1, H1 + dt.timedelta(minutes=1), _body(H1, [_rec("a", "AAA", 2, 1.5), _rec("z", "ZZZ", 1, 9.0)])),
        # A later response for hour 0 with a better-ranked record for AAA.
        (H0, H1 + dt.timedelta(minutes=5), _body(H0, [_rec("a2", "AAA", 1, 1.1)])),
        # The same response landed twice.
        (H1, H1 + dt.timedelta(minutes=1), _body(H1, [_rec("a", "AAA", 2, 1.5), _rec("z", "ZZZ", 1, 9.0)])),
    ]
    return first, second


def _coins(spark):
    return spark.createDataFrame([(1, 1, 1, "AAA", "a"), (2, 2, 2, "BBB", "b")], schemas.COINS)


def test_fetch_pages_file_urls_and_errors(spark):
    folder = tempfile.mkdtemp(prefix="tickerflow-fetch-")
    page = os.path.join(folder, "a.html")
    with open(page, "w", encoding="utf-8") as fh:
        fh.write("<p>hello</p>")
    urls = spark.createDataFrame([(f"file://{page}",), (f"file://{folder}/missing.html",), (None,)],
                                 "url string")
    out = {r["url"]: r for r in fetch_pages(urls, per_host=2, timeout=5).collect()}
    assert out[f"file://{page}"]["body"] == b"<p>hello</p>"
    assert out[f"file://{page}"]["error"] is None
    assert out[f"file://{folder}/missing.html"]["error"]
    assert len(out) == 2


def test_fetch_pages_with_stub(spark):
    def stub(url, timeout):
        if "bad" in url:
            raise TimeoutError("slow")
        return 200, url.encode()
    urls = spark.createDataFrame([(f"https://h{i % 3}.example/p{i}",) for i in range(20)]
                                 + [("https://h0.example/bad",)], "url string")
    out = fetch_pages(urls, per_host=3, fetch=stub)
    assert out.where(F.col("error").isNull()).count() == 20
    assert out.where(F.col("status").isNull()).count() == 1
