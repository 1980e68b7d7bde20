"""Reports that combine prices, the coin listing and the news.

Like the other reports, each ``run_*`` takes a session and the folder holding
the tables. ``*_SQL`` constants state results in plain SQL where it can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.operators import (market_wide, news as N, news_search, news_terms, price_versions, prices as P, range_forecast,
                                  token_links, trends)
from tickerflow.operators.maintenance import add_unlisted_coins
from tickerflow.session import materialize, scratch_dir
from tickerflow.sources.tables import read_table
from tickerflow.sources.tables_rw import read_current, replace_table
from tickerflow.streaming.jump_alerts import read_alerts, start_jump_alerts


def _market(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "hourly_quotes"), read_table(spark, root, "coin_listing")


def _articles(spark: SparkSession, root: str) -> DataFrame:
    return materialize(N.first_articles(read_table(spark, root, "web_pages"), read_table(spark, root, "news_sources")))


def run_coin_news_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per coin and day, how many articles mention it, beside its price change that day and the next."""
    quotes, coins = _market(spark, root)
    return news_terms.coin_news_impact(_articles(spark, root), coins, trends.daily_trends(P.canonical_prices(quotes, coins)))


def run_news_trending_terms(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the words whose share of articles rose most."""
    return news_terms.trending_terms(_articles(spark, root))


def run_price_range_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each coin's price range on the next day, and the forecasts of the last two weeks beside what came."""
    quotes, coins = _market(spark, root)
    return range_forecast.forecast_ranges(trends.daily_summary(P.canonical_prices(quotes, coins)))


def run_market_index(spark: SparkSession, root: str) -> DataFrame:
    """Hourly index of the listed market."""
    return market_wide.market_index(*_market(spark, root))


def run_population_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """How all coins' changes and volatilities are distributed at every hour of the history."""
    quotes, coins = _market(spark, root)
    return market_wide.population_aggregates(P.canonical_prices(quotes, coins), P.find_latest_listed_hour(quotes, coins))


def run_coin_listing_update(spark: SparkSession, root: str) -> DataFrame:
    """Write the listing with the quoted coins it lacks as a new committed version; returns that version."""
    quotes, coins = _market(spark, root)
    path = f"{scratch_dir(spark, 'warehouse')}/coin_listing"
    replace_table(add_unlisted_coins(coins, quotes), path)
    return read_current(spark, path).select("coin_id", "rank", "previous_rank", "symbol", "name")


def run_coin_market_risk(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each coin moves with the market, and its deepest fall."""
    quotes, coins = _market(spark, root)
    return market_wide.coin_market_risk(P.canonical_prices(quotes, coins), market_wide.market_index(quotes, coins))


def run_trend_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How prices moved after rising streaks of each length, beside how they usually move."""
    return trends.trend_outcomes(trends.daily_trends(P.canonical_prices(*_market(spark, root))))


def run_coin_token_links(spark: SparkSession, root: str) -> DataFrame:
    """The feed token that each listed coin stands for."""
    quotes, coins = _market(spark, root)
    return token_links.coin_token_links(coins, quotes)


def run_price_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each coin's hourly price, with the time in which it was the known one."""
    return price_versions.price_versions(*_market(spark, root))


def run_news_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the articles' words with their relevance, split by word for searches; returns the stored index."""
    path = scratch_dir(spark, "news-index")
    news_search.write_index(news_search.index_words(_articles(spark, root)), path)
    return spark.read.parquet(path).drop("shard")


def run_price_jump_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream all landed feed responses and return the alerts on price jumps."""
    warehouse = scratch_dir(spark, "jump-alerts")
    start_jump_alerts(spark, f"{root}/price_payloads*.parquet", read_table(spark, root, "coin_listing"), warehouse).awaitTermination()
    return read_alerts(spark, f"{warehouse}/alerts")


MARKET_INDEX_SQL = """
WITH valid AS (
    SELECT * FROM hourly_quotes
    WHERE symbol IN (SELECT symbol FROM coin_listing)
      AND price > 0 AND isfinite(price) AND market_cap > 0 AND isfinite(market_cap)
), kept AS (
    SELECT * FROM valid QUALIFY row_number() OVER (
        PARTITION BY symbol, date, hour ORDER BY rank, id, landed_at DESC, price DESC, market_cap DESC) = 1
), linked AS (
    SELECT *, lag(id) OVER w AS before_id, lag(price) OVER w AS before_price, lag(market_cap) OVER w AS before_cap
    FROM kept WINDOW w AS (PARTITION BY symbol ORDER BY date, hour)
), hours AS (
    SELECT date, hour, count(*) AS coins, sum(market_cap) AS market_cap,
           coalesce(sum(before_cap * (price / before_price)) FILTER (id = before_id)
                    / sum(before_cap) FILTER (id = before_id), 1) AS growth
    FROM linked GROUP BY ALL
)
SELECT *, 100 * product(growth) OVER (ORDER BY date, hour) AS index_value FROM hours"""

UNLISTED_COINS_SQL = r"""
WITH spelled AS (
    SELECT *, translate(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS alike,
           count(*) OVER (PARTITION BY symbol) AS n
    FROM hourly_quotes
), listed AS (
    SELECT translate(regexp_replace(symbol, '^\s+|\s+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS alike
    FROM coin_listing
)
SELECT rank, symbol, name FROM spelled WHERE alike <> '' AND alike NOT IN (SELECT alike FROM listed)
QUALIFY row_number() OVER (PARTITION BY alike ORDER BY n DESC, symbol, date DESC, hour DESC, rank, id, landed_at DESC, name) = 1"""
