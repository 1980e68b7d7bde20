"""Reports on prices and news together: laws and hand-worked cases on made-up rows, plain searches on tables."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from tickerflow.operators import market_wide, news as N, news_terms, prices as P, range_forecast, trends
from tickerflow.operators.maintenance import add_unlisted_coins
from tickerflow.plans import insights, market
from tickerflow.sources.tables import read_table

from conftest import assert_same_rows, data_root, duck_rows

DAY = dt.date(2026, 1, 5)
QUOTES = "symbol string, id string, name string, rank int, price double, market_cap double, date date, hour int, landed_at timestamp_ntz"


def tables(spark, scale, *names):
    return [read_table(spark, data_root(scale), name) for name in names]


def _wordlike(char):
    return unicodedata.category(char)[0] == "L" or unicodedata.category(char) == "Nd"


def mentions(text, term):
    at = text.find(term)
    while at >= 0:
        if not (at and _wordlike(text[at - 1])) and not _wordlike(text[at + len(term):][:1] or " "):
            return True
        at = text.find(term, at + 1)
    return False


def test_mentions_equal_a_plain_search(spark):
    texts = ["Buy Blue Coin now", "BlueCoin", "Blue  Coin", "éBTC", "BTC2 BTC", "$ up", "$5", "C++ and C", "a\\Eb", "(BTC)", "漢BTC字 漢 BTC",
             "Blue Coins", "x.y", "btc", "Net Coin", ""]
    terms = ["Blue Coin", "BTC", "$", "C++", "a\\Eb", "x.y", "漢", " ", None, "Net", "Coin", "C"]
    coins = spark.createDataFrame([(i, t, "BTC" if i == 3 else None) for i, t in enumerate(terms)], "coin_id long, name string, symbol string")
    articles = spark.createDataFrame([(str(i), DAY, t) for i, t in enumerate(texts)], "url string, date date, content string")
    got = sorted((int(r["url"]), r["coin_id"]) for r in news_terms.coin_mentions(articles, coins).collect())
    assert got == sorted((i, j) for i, text in enumerate(texts) for j, term in enumerate(terms)
                         if any(t and t.strip() and mentions(text, t) for t in (term, "BTC" if j == 3 else None)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_news_impact_counts_first_fetches(spark, scale):
    pages, sources, coins, quotes = tables(spark, scale, "web_pages", "news_sources", "coin_listing", "hourly_quotes")
    first = {}
    for r in N.extract_articles(N.article_fetches(pages, sources), sources).where("content is not null").collect():
        key = (r["scrape_time"], r["page_id"])
        if r["url"] not in first or key < first[r["url"]][0]:
            first[r["url"]] = (key, r["date"], r["content"])
    want = {}
    for coin in coins.collect():
        for _, date, content in first.values():
            if any(t and t.strip() and mentions(content, t) for t in (coin["name"], coin["symbol"])):
                want[coin["coin_id"], date] = want.get((coin["coin_id"], date), 0) + 1
    got = insights.run_coin_news_impact(spark, data_root(scale)).orderBy("coin_id", "date").collect()
    assert len(got) == trends.daily_trends(P.canonical_prices(quotes, coins)).count()
    assert all(r["articles"] == want.get((r["coin_id"], r["date"]), 0) for r in got)
    for r, after in zip(got, [*got[1:], None]):
        assert r["next_change"] == (after["day_change"] if after and after["coin_id"] == r["coin_id"] else None)
    again = pages.withColumns({"page_id": F.col("page_id") + 10**9, "fetched_at": F.timestamp_add("DAY", F.lit(3), "fetched_at")})
    texts = N.first_articles(pages, sources)
    assert sorted(texts.collect()) == sorted(N.first_articles(pages.union(again.select(pages.columns)), sources).collect())


def test_trending_terms_with_ties_and_date_gaps(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    rows = [(0, "Old old news"), (0, "old"), (3, "b A old"), (3, "a b2é"), (9, "old"), (9, "A")]
    articles = spark.createDataFrame([(str(i), day(n), text) for i, (n, text) in enumerate(rows)], "url string, date date, content string")
    got = [tuple(r) for r in news_terms.trending_terms(articles, days=1, top=2).orderBy("date", "position").collect()]
    # Day 3 against day 0: a and b both rise by 1, é by a half. Day 9 against day 3 only: a falls, old stays.
    assert got == [(day(3), 1, "a", 2, 1.0, 0.0, 1.0), (day(3), 2, "b", 2, 1.0, 0.0, 1.0)]
    wide = news_terms.trending_terms(articles, days=7).where(F.col("date") == day(9)).collect()
    assert wide == []  # both at a half now, and at 3 and 2 of 4 articles before
    assert news_terms.trending_terms(articles.where("false")).count() == 0


def test_forecasts_beat_the_last_range_and_ignore_the_future(spark):
    def errors(rows):
        known = [r for r in rows if r["actual_range"] is not None]
        return [sum(abs(r[c] - r["actual_range"]) for r in known) / len(known) for c in ("predicted_range", "last_range")]

    quotes, coins = tables(spark, "sf0.1", "hourly_quotes", "coin_listing")
    summary = trends.daily_summary(P.canonical_prices(quotes, coins)).cache()
    rows = range_forecast.forecast_ranges(summary).collect()
    ours, last = errors(rows)
    assert ours <= 0.9 * last, (ours, last)
    assert all(r["predicted_range"] >= 0 for r in rows) and len({(r["coin_id"], r["date"]) for r in rows}) == len(rows)
    latest = max(r["date"] for r in rows)
    assert {r["actual_range"] for r in rows if r["date"] == latest} == {None} and len({r["date"] for r in rows}) == 15

    cut = latest - dt.timedelta(days=5)
    changed = summary.withColumn("max_price", F.when(F.col("date") >= cut, F.col("max_price") * 3).otherwise(F.col("max_price")))
    before = lambda found: {(r["coin_id"], r["date"]): r["predicted_range"] for r in found if r["date"] <= cut}
    assert before(range_forecast.forecast_ranges(changed.repartition(5)).collect()) == before(rows)
    assert range_forecast.forecast_ranges(summary.where("false")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_market_index_equals_sql(spark, scale):
    assert_same_rows(insights.run_market_index(spark, data_root(scale)), *duck_rows(data_root(scale), insights.MARKET_INDEX_SQL))


def test_market_index_ignores_units_and_links_across_gaps(spark):
    at = dt.datetime(2026, 1, 5)
    # Made-up quotes: A misses an hour, B changes its token in the last one.
    rows = [("A", "a", 1.0, 30.0, 0), ("B", "b", 5.0, 10.0, 0), ("B", "b", 10.0, 10.0, 1), ("A", "a", 2.0, 1.0, 2), ("B", "c", 9.0, 1.0, 2)]
    make = lambda by: spark.createDataFrame([(s, i, None, 1, p * by.get(i, 1), c, DAY, h, at) for s, i, p, c, h in rows], QUOTES)
    coins = spark.createDataFrame([(1, "A"), (2, "B"), (3, "B")], "coin_id long, symbol string")
    got = [tuple(r)[2:] for r in market_wide.market_index(make({}), coins).orderBy("hour").collect()]
    assert got == [(2, 40.0, 1.0, 100.0), (1, 10.0, 2.0, 200.0), (2, 2.0, 2.0, 400.0)]
    assert got == [tuple(r)[2:] for r in market_wide.market_index(make({"a": 8}), coins).orderBy("hour").collect()]


def test_population_matches_the_flags_and_never_looks_ahead(spark):
    root = data_root("sf0.01")
    quotes, coins = tables(spark, "sf0.01", "hourly_quotes", "coin_listing")
    prices, as_of = P.canonical_prices(quotes, coins), P.find_latest_listed_hour(quotes, coins)
    all_hours = {(r["as_of"], r["metric"]): tuple(r)[2:] for r in insights.run_population_aggregates(spark, root).collect()}
    latest = max(hour for hour, _ in all_hours)
    flags = {r["coin_id"]: r for r in market.run_coin_aggregates(spark, root).collect()}
    for metric, column, stem in (("day_change", "day_change", "24h_change"), ("month_change", "month_change", "_month_change")):
        n, least, p25, p50, p75, most = all_hours[latest, metric]
        values = [(r[column], r) for r in flags.values() if r[column] is not None]
        assert n == len(values)
        for value, r in values:
            want = [value == least, value < p25, value < p50, value < p75, value == most]
            assert [bool(r[f"{level}{stem}"]) for level in market.market.LEVELS] == want
    earlier = latest - dt.timedelta(hours=30)
    then = market_wide.population_aggregates(prices.where(P.hour_ts() <= F.lit(earlier)), F.lit(earlier)).collect()
    assert len(then) > 6 and all(all_hours[r["as_of"], r["metric"]] == pytest.approx(tuple(r)[2:], rel=1e-12, abs=1e-15) for r in then)


def test_constant_prices_have_no_volatility(spark):
    hours = spark.range(24 * 31).select(F.lit(1).cast("long").alias("coin_id"), F.lit("A").alias("symbol"), F.lit(0.1).alias("price"),
                                        F.date_add(F.lit(DAY), (F.col("id") / 24).cast("int")).alias("date"), (F.col("id") % 24).cast("int").alias("hour"))
    last = F.lit(dt.datetime(2026, 2, 4, 23))
    got = market_wide.population_aggregates(hours, last).collect()
    assert len(got) == 6 * 24 and all(r["coins"] == 1 and r["min_value"] == r["max_value"] == 0.0 for r in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_update_adds_each_unlisted_symbol_once(spark, scale):
    quotes, coins = tables(spark, scale, "hourly_quotes", "coin_listing")
    updated = insights.run_coin_listing_update(spark, data_root(scale))
    names, new = duck_rows(data_root(scale), insights.UNLISTED_COINS_SQL)
    assert_same_rows(updated.join(coins, "coin_id", "left_anti").select(*names), names, new)
    assert new and coins.select(updated.columns).exceptAll(updated).count() == 0
    assert updated.groupBy("coin_id").count().where("count > 1").count() == coins.groupBy("coin_id").count().where("count > 1").count()
    assert sorted(add_unlisted_coins(updated, quotes).collect(), key=str) == sorted(updated.collect(), key=str)


def test_alike_spellings_become_one_coin(spark):
    at = dt.datetime(2026, 1, 5)
    # Made-up tickers: three spellings of one, one like a listed coin, one blank.
    quotes = [("new", "b", "B", 3, 1), ("new", "a", None, 2, 2), ("NEW ", "c", "C", 1, 3), ("NEW ", "d", "D", 1, 3), ("　New", "e", "E", 1, 9),
              (" old\t", "f", "F", 1, 1), (" ", "g", "G", 1, 1), ("ÉN", "h", "H", 1, 1), ("én", "i", "I", 2, 1)]
    table = spark.createDataFrame([(s, i, n, r, 1.0, 1.0, DAY, h, at) for s, i, n, r, h in quotes], QUOTES)
    coins = spark.createDataFrame([(7, 1, 1, "Old", "Old coin")], "coin_id long, rank int, previous_rank int, symbol string, name string")
    got = add_unlisted_coins(coins, table).collect()
    assert sorted((r["symbol"], r["rank"], r["name"]) for r in got) == [("NEW ", 1, "C"), ("Old", 1, "Old coin"), ("ÉN", 1, "H"), ("én", 2, "I")]
    assert len({r["coin_id"] for r in got}) == 4
