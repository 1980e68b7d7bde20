"""Quarantine per batch hour on hand-built responses."""

from __future__ import annotations

import datetime as dt
from tickerflow.operators.prices import canonical_prices

OK = '{"status": {"error_code": 0}, "result": {"rows": [{"id": "a", "symbol": "AAA", "price": 1.5}]}}'
LIMITED = '{"status": {"error_code": 429, "error_message": "rate limit"}, "result": null}'


def test_hourly_pick_prefers_rank_then_id_then_latest_landing(spark):
    day, at = dt.date(2026, 1, 5), dt.datetime(2026, 1, 5)
    late = at + dt.timedelta(hours=2)
    rows = [("b", "AAA", 1, 1.0, day, 0, late), ("a", "AAA", 1, 2.0, day, 0, at), ("a", "AAA", 1, 3.0, day, 0, late),
            ("0", "AAA", 2, 4.0, day, 0, late), ("0", "AAA", None, 5.0, day, 0, late), ("z", "BBB", 1, 6.0, day, 0, at)]
    quotes = spark.createDataFrame(rows, "id string, symbol string, rank int, price double, date date, hour int, "
                                         "landed_at timestamp_ntz")
    coins = spark.createDataFrame([(1, "AAA"), (2, "AAA")], "coin_id long, symbol string")
    got = sorted((r["coin_id"], r["rank"], r["price"]) for r in canonical_prices(quotes, coins).collect())
    assert got == [(1, 1, 3.0), (2, 1, 3.0)]
