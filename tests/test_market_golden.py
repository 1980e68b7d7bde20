"""Hand-worked cases for trends, aggregates, rank rotation and retention."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerflow import schemas
from tickerflow.operators import market, trends
from tickerflow.operators.maintenance import apply_retention, rotate_ranks


def _prices(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICES)


def _trend_rows(coin_id, symbol):
    # One coin's prices by day of January 2024; each day's prices sit at
    # consecutive hours. Day 4 has only a zero and a NULL, so it has no values.
    days = {1: [10, 20, 30, 40], 2: [20, 30, 40, 0], 3: [30], 4: [0, None],
            5: [40, 60], 6: [20], 7: [25]}
    rows = []
    for day, values in days.items():
        for hour, v in enumerate(values):
            rows.append((coin_id, symbol, 1, None if v is None else float(v),
                         dt.date(2024, 1, day), hour))
    return rows


EXPECTED_TRENDS = {
    # day: (median, small len, small gain, medium len, medium gain, high len, high gain)
    2: (30, 1, 20.0, 1, -7.692308, 1, -25.0),
    3: (30, 2, 20.0, 1, -14.285714, 1, -25.0),
    5: (50, 3, 100.0, 2, 66.666667, 2, 66.666667),
    6: (20, 1, -60.0, 1, -63.636364, 1, -66.666667),
    7: (25, 2, 25.0, 2, 25.0, 2, 25.0),
}


@pytest.mark.parametrize("with_other_coin", [False, True])
def test_daily_trends_golden(spark, with_other_coin):
    rows = _trend_rows(1, "AAA")
    if with_other_coin:
        rows += [(2, "BBB", 1, float(v), dt.date(2024, 1, d), 0)
                 for d, v in [(1, 5), (2, 1), (3, 9), (5, 2)]]
    out = trends.daily_trends(_prices(spark, rows)).where(F.col("coin_id") == 1)
    got = {r["date"].day: r for r in out.collect()}
    assert sorted(got) == sorted(EXPECTED_TRENDS)
    for day, (median, sl, sg, ml, mg, hl, hg) in EXPECTED_TRENDS.items():
        r = got[day]
        assert r["price_median"] == pytest.approx(median)
        assert (r["consecutive_small_change"], r["consecutive_medium_change"],
                r["consecutive_high_change"]) == (sl, ml, hl)
        assert r["small_perc_change"] == pytest.approx(sg, abs=1e-6)
        assert r["medium_perc_change"] == pytest.approx(mg, abs=1e-6)
        assert r["high_perc_change"] == pytest.approx(hg, abs=1e-6)
        assert r["overall_change"] == r["median_change"]
    assert got[2]["previous25_perc"] == pytest.approx(17.5)
    assert got[2]["previous75_perc"] == pytest.approx(32.5)
    assert out.columns == trends.TREND_COLUMNS


AS_OF = dt.datetime(2024, 2, 1, 12)


def _aggregate_rows():
    # Coin -> prices 30, 7 and 1 days before, and now (None: no row).
    table = {1: (100, 100, 100, 100), 2: (50, 200, 80, 100), 3: (400, 50, 160, 100),
             4: (80, 80, 0, 100), 5: (10, None, 10, 10)}
    rows = []
    for coin, values in table.items():
        for back, v in zip((30, 7, 1, 0), values):
            if v is None:
                continue
            t = AS_OF - dt.timedelta(days=back)
            rows.append((coin, f"C{coin}", coin, float(v), t.date(), t.hour))
    return rows


EXPECTED_FLAGS = {
    # stem: flags of coins 1..4 in the order min, small, medium, high, max
    "24h_volatility": ["10110", "00010", "00000", "00001"],
    "24h_change": ["00010", "00001", "10110", "00000"],
    "_week_volatility": ["10110", "00010", "00000", "00001"],
    "_week_change": ["00010", "10110", "00001", "00000"],
    "_month_volatility": ["10110", "00010", "00001", "00000"],
    "_month_change": ["00010", "00001", "10110", "00000"],
}
COMPAT_FLAGS = {
    "_week_volatility": ["10110", "00010", "00000", "00000"],
    "_month_volatility": ["10110", "00110", "00111", "00000"],
    "_month_change": ["00010", "00111", "10000", "00000"],
}


def _flags(row, stem):
    return "".join(str(row[f"{lvl}{stem}"]) for lvl in market.LEVELS)


@pytest.mark.parametrize("compat", [False, True])
def test_coin_aggregates_golden(spark, compat):
    prices = _prices(spark, _aggregate_rows())
    as_of = F.lit(AS_OF).cast("timestamp_ntz")
    out = {r["coin_id"]: r for r in market.coin_aggregates(prices, as_of, compat=compat).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert out[2]["day_change"] == pytest.approx(25.0)
    assert out[3]["day_change"] == pytest.approx(-37.5)
    assert out[4]["day_change"] is None
    assert out[2]["week_change"] == pytest.approx(-50.0)
    assert out[3]["month_change"] == pytest.approx(-75.0)
    expected = dict(EXPECTED_FLAGS)
    if compat:
        expected.update(COMPAT_FLAGS)
    for stem, flags in expected.items():
        assert [_flags(out[c], stem) for c in (1, 2, 3, 4)] == flags, stem


def test_volatility_values(spark):
    prices = _prices(spark, _aggregate_rows())
    as_of = F.lit(AS_OF).cast("timestamp_ntz")
    m = {r["coin_id"]: r for r in market.coin_metrics(prices, as_of).collect()}
    assert m[2]["vol_1d"] == pytest.approx(0.157135, abs=1e-6)
    assert m[3]["vol_7d"] == pytest.approx(0.532991, abs=1e-6)
    assert m[4]["vol_30d"] == pytest.approx(0.682263, abs=1e-6)
    assert m[1]["vol_1d"] == 0.0


def test_later_prices_do_not_change_default_aggregates(spark):
    base = _aggregate_rows()
    later = base + [(c, f"C{c}", c, 1e6, dt.date(2024, 2, 1), 13) for c in (1, 2, 3, 4)]
    as_of = F.lit(AS_OF).cast("timestamp_ntz")
    a = market.coin_aggregates(_prices(spark, base), as_of).orderBy("coin_id").collect()
    b = market.coin_aggregates(_prices(spark, later), as_of).orderBy("coin_id").collect()
    assert a == b


def test_rotate_ranks(spark):
    coins = spark.createDataFrame(
        [(1, 1, 2, "A", "a"), (2, 2, 1, "B", "b"), (3, 3, 9, "C", "c")], schemas.COINS)
    quotes = spark.createDataFrame(
        [("A", 2, dt.date(2024, 1, 1), 5), ("B", 1, dt.date(2024, 1, 1), 5),
         ("Z", 3, dt.date(2024, 1, 1), 5), ("C", 1, dt.date(2024, 1, 1), 4)],
        "symbol string, rank int, date date, hour int")
    as_of = F.lit(dt.datetime(2024, 1, 1, 5)).cast("timestamp_ntz")
    out = rotate_ranks(coins, quotes, as_of)
    got = sorted((r["symbol"], r["rank"], r["previous_rank"]) for r in out.collect())
    assert got == [("A", 2, 1), ("B", 1, 2), ("C", 3, 3)]
    again = rotate_ranks(coins, quotes, as_of)
    assert sorted(again.collect()) == sorted(out.collect())


@pytest.mark.parametrize("compat,kept", [(False, {"01-10 06"}), (True, {"01-09 20", "01-10 06"})])
def test_retention(spark, compat, kept):
    stamps = [dt.datetime(2024, 1, 9, 3), dt.datetime(2024, 1, 9, 20),
              dt.datetime(2024, 1, 10, 5), dt.datetime(2024, 1, 10, 6)]
    rows = [(1, "A", 1, 1.0, t.date(), t.hour) for t in stamps]
    as_of = F.lit(dt.datetime(2024, 2, 10, 5)).cast("timestamp_ntz")
    out = apply_retention(_prices(spark, rows), as_of, 31, compat=compat)
    assert {f"{r['date']:%m-%d} {r['hour']:02d}" for r in out.collect()} == kept


def test_coin_hour_gaps(spark):
    from tickerflow.operators.maintenance import coin_hour_gaps

    day = dt.date(2024, 1, 1)
    # Made-up fact: coin 1 quoted at hours 0, 3 and 5; coin 2 only at hour 2.
    # The feed delivered hours 0, 1, 2, 3 and 5; hour 4 is missing for all.
    prices = _prices(spark, [(1, "A", 1, 1.0, day, 0), (1, "A", 1, None, day, 3),
                             (1, "A", 1, 2.0, day, 5), (2, "B", 2, 3.0, day, 2)])
    quotes = spark.createDataFrame([(day, h) for h in (0, 1, 2, 3, 5, 5)], "date date, hour int")
    got = sorted(tuple(r) for r in coin_hour_gaps(prices, quotes).collect())
    assert got == [(1, "A", day, 1), (1, "A", day, 2)]


def test_rank_movers(spark):
    from tickerflow.operators.maintenance import rank_movers
    from tickerflow.operators.prices import ts_literal

    day = dt.date(2024, 1, 1)
    # Made-up fact: the feed skipped hours 3 and 4, so hour 2 is the
    # previous batch hour of hour 5. Coin 3 is absent at hour 2, coin 4 has
    # no rank at hour 5.
    prices = _prices(spark, [(1, "A", 5, 1.0, day, 2), (1, "A", 2, 1.0, day, 5),
                             (2, "B", 2, 1.0, day, 2), (2, "B", 6, 1.0, day, 5),
                             (3, "C", 9, 1.0, day, 5),
                             (4, "D", 7, 1.0, day, 2), (4, "D", None, 1.0, day, 5),
                             (5, "E", 1, 1.0, day, 1)])
    got = sorted(tuple(r) for r in rank_movers(prices, ts_literal(dt.datetime(2024, 1, 1, 5)),
                                                 ts_literal(dt.datetime(2024, 1, 1, 2))).collect())
    assert got == [(1, "A", 5, 2, 3), (2, "B", 2, 6, -4), (4, "D", 7, None, None)]


def test_backfill_equals_each_hour_after_large_price_steps(spark):
    """One coin turns constant, one falls from 3e8 to about 1: no window keeps traces of older prices."""
    start = dt.datetime(2026, 1, 1)
    rows = []
    for h in range(24 * 40):
        at = start + dt.timedelta(hours=h)
        for coin, price in ((1, 7.3 if h > 700 else 123.456), (2, 3e8 if h < 700 else 1 + h % 3 / 100), (3, 5.0 + h % 7)):
            rows.append((coin, f"C{coin}", 1, price, at.date(), at.hour))
    prices = _prices(spark, rows)
    last = start + dt.timedelta(hours=24 * 40 - 1)
    as_of = lambda at: F.lit(at).cast("timestamp_ntz")
    history = market.coin_aggregates_history(prices, as_of(last), 4).collect()
    for back in (0, 3):
        at = last - dt.timedelta(hours=back)
        want = sorted(map(tuple, market.coin_aggregates(prices, as_of(at)).collect()))
        got = sorted(tuple(r)[1:] for r in history if r["as_of"] == at)
        assert [r[6:] for r in got] == [r[6:] for r in want]
        assert [r[3:6] for r in got] == [pytest.approx(r[3:6]) for r in want]
    constant = next(r for r in history if r["coin_id"] == 1 and r["as_of"] == last)
    assert constant["min_week_volatility"] == 1
