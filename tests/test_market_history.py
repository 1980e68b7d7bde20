"""Risk, streak outcomes, token links, price versions, article search and jump alerts against plain versions."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tickerflow.operators import market_wide, news_search, prices as P, token_links, trends
from tickerflow.operators.price_versions import known_at, price_versions
from tickerflow.sources.tables import read_table
from tickerflow.streaming.jump_alerts import read_alerts, update_alerts

from conftest import assert_same_rows, data_root

DAY = dt.date(2026, 1, 5)
PRICES = "coin_id long, symbol string, price double, date date, hour int"


def market(spark, scale="odd"):
    return read_table(spark, data_root(scale), "hourly_quotes"), read_table(spark, data_root(scale), "coin_listing")


def test_risk_of_hand_worked_prices(spark):
    inf = float("inf")
    # Made-up prices: coin 1 doubles the market's moves, 2 never falls, 3 has a gap, 4 has one price, 5 falls twice alike.
    series = {1: [100, 120, 96, 134.4], 2: [5, 5, 5, 5], 3: [8, None, 4, 2], 4: [None, 1, inf, 0], 5: [4, 2, 4, 2]}
    prices = spark.createDataFrame([(c, str(c), None if p is None else float(p), DAY, h) for c, ps in series.items() for h, p in enumerate(ps)], PRICES)
    index = spark.createDataFrame([(DAY, h, v) for h, v in enumerate([100.0, 110.0, 99.0, 118.8])], "date date, hour int, index_value double")
    rows = {r["coin_id"]: r for r in market_wide.coin_market_risk(prices, index).collect()}
    at = lambda hour: dt.datetime(2026, 1, 5, hour)
    assert rows[1]["beta"] == pytest.approx(2) and rows[1]["correlation"] == pytest.approx(1) and rows[1]["hours"] == 3
    assert tuple(rows[1])[5:] == (pytest.approx(0.2), at(1), at(2))
    assert tuple(rows[2])[2:] == (3, 0.0, None, 0.0, None, None)
    assert tuple(rows[3])[2:] == (1, None, None, 0.75, at(0), at(3))
    assert tuple(rows[4])[2:] == (0, None, None, 0.0, None, None)
    assert tuple(rows[5])[5:] == (0.5, at(0), at(1))


def test_later_prices_never_lower_a_drawdown(spark):
    quotes, coins = market(spark)
    prices, index = P.canonical_prices(quotes, coins), market_wide.market_index(quotes, coins)
    worst = lambda rows: {r["coin_id"]: r["worst_drawdown"] for r in market_wide.coin_market_risk(rows, index).collect()}
    whole, early = worst(prices), worst(prices.where("date < '2026-02-15'"))
    assert early and all(whole[coin] >= fall for coin, fall in early.items())


def test_streak_outcomes_equal_a_plain_count(spark):
    rows = trends.daily_trends(P.canonical_prices(*market(spark))).cache()
    found = rows.collect()
    medians = {(r["coin_id"], r["date"]): r["price_median"] for r in found}
    groups, usual = defaultdict(list), defaultdict(list)
    for r in found:
        for days in (1, 7, 30):
            later = medians.get((r["coin_id"], r["date"] + dt.timedelta(days)))
            if later is None or not r["price_median"]:
                continue
            change = later / r["price_median"] * 100 - 100
            usual[days].append(change)
            for tier in ("small", "medium", "high"):
                groups[tier, days, r[f"consecutive_{tier}_change"]].append(change)
    want = [(*key, len(v), sum(c > 0 for c in v) / len(v), sum(v) / len(v), sum(usual[key[1]]) / len(usual[key[1]])) for key, v in groups.items()]
    assert want
    assert_same_rows(trends.trend_outcomes(rows), ["tier", "days", "length", "outcomes", "rose", "mean_change", "usual_change"], want)


def test_token_links_equal_a_plain_search(spark):
    quotes, coins = market(spark)
    # Made-up coins: other spellings, a name alone, and nothing at all.
    some = coins.select("symbol", "name").where("symbol is not null and name is not null").first()
    extra = [(1, f" {some[0].lower()}　", some[1].upper()), (2, "no such", some[1]), (3, some[0], "no such"), (4, None, " "), (5, "no such", None)]
    coins = coins.select("coin_id", "symbol", "name").union(spark.createDataFrame(extra, "coin_id long, symbol string, name string"))
    plain = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), (text or "").strip()) or None
    tokens = [(plain(r["symbol"]), plain(r["name"]), r) for r in quotes.select("symbol", "name", "id", "rank", "date", "hour").distinct().collect()]
    want = []
    for coin in coins.collect():
        symbol, name = plain(coin["symbol"]), plain(coin["name"])
        ways = {"both": lambda s, n: s == symbol and n == name and s and n, "symbol": lambda s, n: s and s == symbol, "name": lambda s, n: n and n == name}
        way, taken = next(((way, rows) for way, fits in ways.items() if (rows := [r for s, n, r in tokens if fits(s, n)])), (None, []))
        hours = defaultdict(list)
        for r in taken:
            hours[r["date"], r["hour"]].append((r["rank"], r["id"]))
        led = Counter(min(rows)[1] for rows in hours.values())
        best = min(led, key=lambda token: (-led[token], token)) if led else None
        want.append((*coin, best, way, len({r["id"] for r in taken})))
    assert {row[4] for row in want} >= {"both", "symbol", "name", None}
    got = token_links.coin_token_links(coins, quotes.union(quotes).repartition(3))
    assert_same_rows(got, ["coin_id", "symbol", "name", "id", "matched_on", "candidates"], want)


def test_versions_repeat_the_prices_of_any_moment(spark):
    at = lambda minute: dt.datetime(2026, 1, 5, 0, minute)
    # Made-up quotes: a correction, a better token landing late, a worse one, a repeat, a price that is no number.
    rows = [("A", "x", 3, 1.0, 1), ("A", "x", 3, 1.0, 2), ("A", "x", 3, 1.5, 4), ("A", "y", 5, 9.0, 5), ("A", "w", 2, math.nan, 7), ("A", "w", 2, None, 8),
            ("A", "w", 2, 2.0, 9), ("A", "w", 2, 3.0, 9), ("B", "b", 1, 1.0, 1), (None, "n", 1, 1.0, 1)]
    quotes = spark.createDataFrame([(s, i, r, p, DAY, 0, at(m)) for s, i, r, p, m in rows],
                                   "symbol string, id string, rank int, price double, date date, hour int, landed_at timestamp_ntz")
    coins = spark.createDataFrame([(1, "A"), (2, "A")], "coin_id long, symbol string")
    got = [tuple(r)[4:] for r in price_versions(quotes.union(quotes), coins).where("coin_id = 2").orderBy("known_from").collect()]
    assert got == [(at(1), at(4), "x", 3, 1.0), (at(4), at(7), "x", 3, 1.5), (at(7), at(9), "w", 2, None), (at(9), None, "w", 2, 3.0)]

    quotes, coins = market(spark)
    # Quotes that differ in nothing but the price leave the hourly prices a choice.
    quotes = (quotes.groupBy("symbol", "id", "rank", "date", "hour", "landed_at").agg(F.max(P.nan_to_null("price")).alias("price")))
    versions = price_versions(quotes, coins).cache()
    columns = ["coin_id", "date", "hour", "rank", "price"]
    for moment in (dt.datetime(2026, 2, 23, 12, 30), dt.datetime(2026, 3, 1), dt.datetime(2100, 1, 1)):
        then = P.canonical_prices(quotes.where(F.col("landed_at") <= F.lit(moment)), coins).select(columns)
        known = known_at(versions, F.lit(moment)).select(columns)
        assert known.count() and known.exceptAll(then).count() == then.exceptAll(known).count() == 0


def test_search_scores_and_reads_only_its_words(spark, tmp_path):
    texts = ["Coin coin news", "news of Étoile, coin2x", "", "42 !", "the the the the the the news"]
    articles = spark.createDataFrame([(f"u{i}", "s", DAY, t) for i, t in enumerate(texts)], "url string, source string, date date, content string")
    words = [[w.lower() for w in re.findall(r"[^\W\d_]+", t)] for t in texts]
    mean = sum(map(len, words)) / len(words)
    want = []
    for i, held in enumerate(words):
        for word, f in Counter(held).items():
            n = sum(word in other for other in words)
            score = math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(held) / mean))
            want.append((word, f"u{i}", "s", DAY, f, score))
    index = news_search.index_words(articles)
    assert_same_rows(index, ["word", "url", "source", "date", "occurrences", "score"], want)
    news_search.write_index(index, str(tmp_path / "index"))
    found = news_search.search(spark, str(tmp_path / "index"), ["COIN", "étoile"])
    assert [r["url"] for r in found.collect()] == ["u1", "u0"]
    scan = next(line for line in found._jdf.queryExecution().toString().splitlines() if "FileScan" in line)
    assert "PartitionFilters: [isnotnull(shard" in scan or "PartitionFilters: [shard" in scan, scan


def test_alerts_need_no_history_before_the_batch(spark, tmp_path):
    # Made-up prices; coin 2 pauses for two days, and the third batch corrects the second day.
    day = lambda n: DAY + dt.timedelta(days=n)
    rows = [(1, "a", 10.0, day(0), 5), (2, "b", 1.0, day(0), 5), (1, "a", 10.5, day(1), 3), (3, "c", None, day(1), 3),
            (1, "a", 20.0, day(2), 1), (2, "b", 3.0, day(3), 0)]
    table = lambda some: spark.createDataFrame(some, PRICES)
    update = lambda some, n: update_alerts(spark, table(some), day(n), str(tmp_path / "alerts"), str(tmp_path / "closings"))
    told = lambda: sorted((r["coin_id"], r["date"], r["earlier_price"]) for r in read_alerts(spark, str(tmp_path / "alerts")).collect())
    update(rows[:4], 0)
    assert told() == []
    update(rows[4:], 2)  # neither this batch nor the next one is given the days before it
    assert told() == [(1, day(2), 10.5), (2, day(3), 1.0)]
    corrected = [(1, "a", 19.0, day(1), 3), *rows[4:]]
    for _ in range(2):  # a repeated batch changes nothing
        update(corrected, 1)
        assert told() == [(1, day(1), 10.0), (2, day(3), 1.0)]
    update([(1, "a", 50.0, day(4), 0)], 4)
    assert told() == [(1, day(1), 10.0), (1, day(4), 20.0), (2, day(3), 1.0)]
