"""The scheduled jobs: hourly market refresh, daily trends, news harvest.

Each job takes its inputs as DataFrames and a warehouse folder, writes its
tables there idempotently (partition replacement or committed versions),
and returns the main result read back from storage. A rerun for the same
hour or day leaves the same tables.

Warehouse layout::

    prices/date=/hour=              the prices fact
    coin_listing/version=           rank-rotated coin listings, committed versions
    coin_aggregates/version=        latest aggregates, committed versions
    exports/coin_aggregates/snapshot_date=/snapshot_hour=
    daily_quotes/date=              compacted days of landed quotes
    daily_summary/date=             five-number summaries per coin and day
    daily_trends/version=           latest trends, committed versions
    exports/daily_trends/snapshot_date=/snapshot_hour=
    quarantine/payloads/date=/hour= unloadable responses with a reason
    retention/                      retention cutoffs applied to prices
    articles/source=/date=/hour=    extracted articles
    scrape_ledger/                  URLs already harvested
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow import schemas
from tickerflow.functions.timecols import hour_ts
from tickerflow.operators import market, news as N, payloads as PL, prices as P, trends
from tickerflow.operators.maintenance import (compact_day, expired_hours, find_complete_day,
                                              retention_cutoff, rotate_ranks)
from tickerflow.session import materialize, scratch_dir
from tickerflow.sources.files import append_partitioned, dataset_exists, write_partitioned
from tickerflow.sources.tables import read_table
from tickerflow.sources.tables_rw import (append_rows, create_partitioned_table, drop_partitions,
                                          export_snapshot_at, read_current, replace_table)

RETENTION_DAYS = 31


def _p(warehouse: str, *parts: str) -> str:
    return "/".join([warehouse.rstrip("/"), *parts])


def read_prices(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored prices fact, without rows past the recorded retention."""
    prices = spark.read.schema(schemas.PRICES).parquet(_p(warehouse, "prices"))
    if not dataset_exists(spark, _p(warehouse, "retention")):
        return prices.select(*P.PRICE_COLUMNS)
    cut = spark.read.parquet(_p(warehouse, "retention")).agg(F.max("cutoff")).scalar()
    return prices.where(F.coalesce(hour_ts() > cut, F.lit(True))).select(*P.PRICE_COLUMNS)


def load_quote_history(quotes: DataFrame, coins: DataFrame, warehouse: str) -> None:
    """Key landed quotes to coins and write the prices fact by date and hour;
    reloading an hour replaces it."""
    write_partitioned(P.canonical_prices(quotes, coins), _p(warehouse, "prices"))


def load_payloads(payloads: DataFrame, coins: DataFrame, warehouse: str) -> None:
    """Quarantine unloadable responses with a reason and write the rest into
    the prices fact by date and hour; reloading an hour replaces it."""
    bad = (PL.quarantine(payloads).withColumn("date", F.to_date("batch_ts"))
           .withColumn("hour", F.hour("batch_ts").cast("int")))
    write_partitioned(bad, _p(warehouse, "quarantine", "payloads"))
    write_partitioned(PL.load_prices(payloads, coins), _p(warehouse, "prices"))


def publish_aggregates(spark: SparkSession, aggregates: DataFrame, warehouse: str) -> DataFrame:
    """Replace the aggregates table with ``aggregates`` (which carry their
    ``as_of``) in one committed version, export them under their hour, and
    return the committed table."""
    aggregates = materialize(aggregates)
    replace_table(aggregates.drop("as_of"), _p(warehouse, "coin_aggregates"))
    export_snapshot_at(aggregates, _p(warehouse, "exports", "coin_aggregates"))
    return read_current(spark, _p(warehouse, "coin_aggregates"))


def publish_trends(spark: SparkSession, result: DataFrame, warehouse: str, date) -> DataFrame:
    """Replace the trends table with ``result`` in one committed version,
    export it under ``date``, and return the committed table."""
    result = materialize(result)
    replace_table(result, _p(warehouse, "daily_trends"))
    stamped = result.withColumn("as_of", F.lit(date).cast("date").cast("timestamp_ntz"))
    export_snapshot_at(stamped, _p(warehouse, "exports", "daily_trends"))
    return read_current(spark, _p(warehouse, "daily_trends"))


def hourly_market_refresh(spark: SparkSession, payloads: DataFrame, coins: DataFrame,
                          warehouse: str, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """The hourly job, for the hours present in ``payloads``.

    Load the responses into the prices fact, quarantine the unloadable ones,
    rotate coin ranks by the latest hour's quotes into a new listing version,
    compute the coin aggregates at the latest hour, replace the aggregates
    table and export the snapshot, and only then apply retention, so the
    month anchor is never expired before the aggregates that need it.
    """
    load_payloads(payloads, coins, warehouse)

    records = PL.stamp_batch(PL.loadable_records(payloads))
    latest = P.resolve_hour(P.latest_hour(records), records)
    replace_table(rotate_ranks(coins, records, latest), _p(warehouse, "coin_listing"))

    prices = read_prices(spark, warehouse)
    as_of = P.resolve_hour(P.latest_hour(prices), prices)
    recent = P.since(prices, as_of, 24 * 30)
    publish_aggregates(spark, market.coin_aggregates(recent, as_of).withColumn("as_of", as_of),
                       warehouse)

    cutoff = spark.range(1).select(retention_cutoff(as_of, retention_days).alias("cutoff"))
    cutoff.write.mode("append").parquet(_p(warehouse, "retention"))
    return read_current(spark, _p(warehouse, "coin_aggregates"))


def expired_partitions(spark: SparkSession, warehouse: str,
                       retention_days: int = RETENTION_DAYS) -> DataFrame:
    """The stored ``(date, hour)`` partitions past retention at the latest
    hour, for a storage lifecycle rule to remove."""
    prices = spark.read.schema(schemas.PRICES).parquet(_p(warehouse, "prices"))
    return expired_hours(prices, P.latest_hour(prices), retention_days)


def _day_prints(quotes: DataFrame) -> DataFrame:
    """(date, quotes): a short print per day that changes when the day's stored quotes do.

    Made of the files that hold the day and its row count, so of the quotes
    only the date is read, and nothing but file footers where tables are
    partitioned by it. Rows that do not come straight from files are hashed.
    """
    days = quotes.where(F.col("date").isNotNull())
    total = lambda *cols: F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).cast("string")
    try:
        days = days.select("date", *(f"_metadata.file_{c}" for c in ("path", "size", "modification_time")))
        source = total("file_path", "file_size", "file_modification_time")
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise
        source = total("id", "symbol", "rank", "price", "hour", "landed_at")
    return days.groupBy("date").agg(F.concat_ws("/", F.count(F.lit(1)), source).alias("quotes"))


def refresh_daily_summaries(spark: SparkSession, quotes: DataFrame, coins: DataFrame,
                            warehouse: str, date) -> DataFrame:
    """Store the per coin and day summaries of every day whose input changed,
    and return the stored summaries of all listed coins.

    Beside the summaries lies a record per day: a print of the quotes and of the
    coin listing it was computed from, and whether it has any summary. Late or
    corrected quotes change their day's print, a new listing changes all of
    them; ``date`` is always computed again. A day that lost its quotes or all
    its valid prices is left out of the result, although its old summaries are
    still stored. Records are written after the summaries, so a run that fails
    in between is repeated.
    """
    path, record_path = _p(warehouse, "daily_summary"), _p(warehouse, "daily_summary_inputs")
    listing = coins.agg(F.concat_ws("/", F.count(F.lit(1)), F.sum(F.xxhash64("coin_id", "symbol").cast("decimal(38,0)"))
                                    .cast("string")).alias("listing"))
    # Fixed before the writes below replace what it is compared with.
    prints = materialize(_day_prints(quotes).crossJoin(F.broadcast(listing)))
    record = "quotes string, listing string, filled boolean, date date"
    todo = prints
    if dataset_exists(spark, record_path):
        known = spark.read.schema(record).parquet(record_path).where("filled is not null")
        todo = prints.join(known, ["date", "quotes", "listing"], "left_anti")
    todo = materialize(todo.union(prints.where(F.col("date") == F.lit(date).cast("date"))).distinct())
    changed = quotes.join(todo.select("date"), "date", "left_semi")
    fresh = materialize(trends.daily_summary(P.canonical_prices(changed, coins)))
    write_partitioned(fresh, path, by=("date",))
    filled = fresh.select("date", F.lit(True).alias("filled")).distinct()
    write_partitioned(todo.join(filled, "date", "left").fillna(False, ["filled"]), record_path, by=("date",))
    days = (spark.read.schema(record).parquet(record_path).where("filled")
            .join(prints.select("date"), "date", "left_semi").select("date"))
    return (spark.read.schema(schemas.DAILY_SUMMARY).parquet(path).join(days, "date", "left_semi")
            .join(coins.select("coin_id").distinct(), "coin_id", "left_semi")
            .select(*[f.name for f in schemas.DAILY_SUMMARY.fields]))


def daily_market_refresh(spark: SparkSession, quotes: DataFrame, coins: DataFrame,
                         warehouse: str, date=None) -> DataFrame:
    """The daily job for ``date`` (default: the latest day with all 24 hours).

    Refuse a day with a missing hour (naming the hours), compact the day's
    landed quotes into one dataset, store the day's per-coin summaries,
    compute daily trends over all stored summaries, replace the trends
    table and export it under the day.
    """
    if date is None:
        date = find_complete_day(quotes)
        if date is None:
            raise ValueError("no day has rows for all 24 hours")
    day = compact_day(quotes, date)
    write_partitioned(day, _p(warehouse, "daily_quotes"), by=("date",))

    summary = refresh_daily_summaries(spark, quotes, coins, warehouse, date)
    return publish_trends(spark, trends.trends_from_summary(summary), warehouse, date)


def news_harvest(spark: SparkSession, sources: DataFrame, pages: DataFrame,
                 ledger: DataFrame, warehouse: str) -> DataFrame:
    """The news job: new links from the seed pages, their stored fetches as
    cleaned articles (failed fetches kept with their error), articles
    appended by source, date and hour, then the ledger extended with the
    successfully fetched URLs. Articles are keyed by fetch: a fetch already
    stored is not written again, so a rerun (or a retry after a failure
    between the two writes) adds nothing. Stored articles are read only
    through the source, date and hour partitions of this run's fetches."""
    ledger_path = _p(warehouse, "scrape_ledger")
    if not dataset_exists(spark, ledger_path):
        ledger.select("url", "scrape_time").write.mode("errorifexists").parquet(ledger_path)
    current = spark.read.schema(schemas.LEDGER).parquet(ledger_path)

    new_links = N.discover_new_links(sources, pages, current).select("url").distinct()
    fetches = materialize(pages.join(new_links, "url", "left_semi"))
    # Articles of these fetches can only sit in the partitions of their fetch
    # times, so stored articles are read through those partitions alone.
    touched = fetches.select("source", F.to_date("fetched_at").alias("date"),
                             F.hour("fetched_at").cast("int").alias("hour")).distinct()
    first, last = touched.agg(F.min("date"), F.max("date")).first()
    # Literal dates reach the partition filter; source and hour are matched after it.
    in_reach = F.col("date").between(F.lit(first), F.lit(last)) | F.col("date").isNull()
    articles = N.extract_articles(fetches, sources)
    articles_path = _p(warehouse, "articles")
    if dataset_exists(spark, articles_path):
        stored_ids = (spark.read.schema(schemas.ARTICLES).parquet(articles_path).where(in_reach)
                      .join(touched, ["source", "date", "hour"], "left_semi").select("page_id"))
        articles = articles.join(stored_ids, "page_id", "left_anti")
    append_partitioned(materialize(articles), articles_path, by=("source", "date", "hour"))

    stored = spark.read.schema(schemas.ARTICLES).parquet(articles_path)
    candidates = stored.where(in_reach).join(touched, ["source", "date", "hour"], "left_semi")
    additions = materialize(N.ledger_additions_from_articles(candidates, current))
    append_rows(additions, ledger_path)
    return stored


# --- the jobs over a folder of tables, writing to a fresh warehouse ---------

def run_quote_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Load landed quotes into a fresh prices fact and read it back."""
    warehouse = scratch_dir(spark, "warehouse")
    load_quote_history(read_table(spark, root, "hourly_quotes"),
                       read_table(spark, root, "coin_listing"), warehouse)
    return spark.read.schema(schemas.PRICES).parquet(_p(warehouse, "prices")).select(*P.PRICE_COLUMNS)


def run_hourly_market_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Seed prices from the quote history, then run the hourly job over the
    landed responses; returns the refreshed coin aggregates."""
    warehouse = scratch_dir(spark, "warehouse")
    coins = read_table(spark, root, "coin_listing")
    load_quote_history(read_table(spark, root, "hourly_quotes"), coins, warehouse)
    return hourly_market_refresh(spark, read_table(spark, root, "price_payloads"), coins, warehouse)


def run_daily_market_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily job for the latest complete day; returns the trends."""
    warehouse = scratch_dir(spark, "warehouse")
    return daily_market_refresh(spark, read_table(spark, root, "hourly_quotes"),
                                read_table(spark, root, "coin_listing"), warehouse)


def run_news_harvest(spark: SparkSession, root: str) -> DataFrame:
    """Run the news job over the stored fetches; returns the articles."""
    warehouse = scratch_dir(spark, "warehouse")
    return news_harvest(spark, read_table(spark, root, "news_sources"),
                        read_table(spark, root, "web_pages"),
                        read_table(spark, root, "scrape_ledger"), warehouse)


# --- single steps with their storage effects, over a folder of tables ------
#
# Each writes into a fresh warehouse and returns what it reads back, so the
# result is the stored table, not just the computed one.

def run_hourly_price_load_stored(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine and load the landed responses into the prices fact by
    date and hour; returns the stored prices."""
    warehouse = scratch_dir(spark, "warehouse")
    load_payloads(read_table(spark, root, "price_payloads"), read_table(spark, root, "coin_listing"),
                  warehouse)
    return spark.read.schema(schemas.PRICES).parquet(_p(warehouse, "prices")).select(*P.PRICE_COLUMNS)


def run_hourly_rank_refresh_stored(spark: SparkSession, root: str) -> DataFrame:
    """Write the rank-rotated coin listing as a new committed version, never
    over the listing being read; returns the committed listing."""
    warehouse = scratch_dir(spark, "warehouse")
    quotes, coins = read_table(spark, root, "hourly_quotes"), read_table(spark, root, "coin_listing")
    latest = P.find_latest_hour(quotes)
    replace_table(rotate_ranks(coins, P.since(quotes, latest, 0), latest), _p(warehouse, "coin_listing"))
    return read_current(spark, _p(warehouse, "coin_listing"))


def run_coin_aggregates_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Coin aggregates at the latest hour: replace the aggregates table and
    export under the hour; returns the committed table."""
    warehouse = scratch_dir(spark, "warehouse")
    quotes, coins = read_table(spark, root, "hourly_quotes"), read_table(spark, root, "coin_listing")
    as_of = P.find_latest_listed_hour(quotes, coins)
    prices = P.canonical_prices(P.since(quotes, as_of, 24 * 30), coins)
    return publish_aggregates(spark, market.coin_aggregates(prices, as_of).withColumn("as_of", as_of),
                              warehouse)


def run_daily_trends_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Daily trends over the whole history: replace the trends table and
    export under the latest trend date; returns the committed table."""
    warehouse = scratch_dir(spark, "warehouse")
    quotes, coins = read_table(spark, root, "hourly_quotes"), read_table(spark, root, "coin_listing")
    result = materialize(trends.daily_trends(P.canonical_prices(quotes, coins)))
    latest = result.agg(F.max("date").alias("d")).first()["d"]
    return publish_trends(spark, result, warehouse, latest)


def run_daily_compaction_stored(spark: SparkSession, root: str) -> DataFrame:
    """Compact the latest day with all 24 hours into one dataset (a day with
    a missing hour is refused, naming the hours); returns the stored day."""
    warehouse = scratch_dir(spark, "warehouse")
    quotes = read_table(spark, root, "hourly_quotes")
    names = [f.name for f in schemas.QUOTES.fields]
    date = find_complete_day(quotes)
    if date is None:
        return quotes.where(F.lit(False)).select(*names)
    write_partitioned(compact_day(quotes, date), _p(warehouse, "daily_quotes"), by=("date",))
    stored = spark.read.schema(schemas.QUOTES).parquet(_p(warehouse, "daily_quotes"))
    return stored.where(F.col("date") == F.lit(date)).select(*names)


def store_articles(spark: SparkSession, articles: DataFrame, warehouse: str) -> DataFrame:
    """Append articles by source, date and hour (failed fetches kept with
    their error); returns the stored articles."""
    path = _p(warehouse, "articles")
    append_partitioned(materialize(articles), path, by=("source", "date", "hour"))
    return (spark.read.schema(schemas.ARTICLES).parquet(path)
            .select(*[f.name for f in schemas.ARTICLES.fields]))


def run_article_extract_stored(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text of every stored article fetch, written by source, date
    and hour; returns the stored articles."""
    warehouse = scratch_dir(spark, "warehouse")
    sources = read_table(spark, root, "news_sources")
    articles = N.extract_articles(N.article_fetches(read_table(spark, root, "web_pages"), sources),
                                  sources)
    return store_articles(spark, articles, warehouse)


def run_news_ledger_update_stored(spark: SparkSession, root: str) -> DataFrame:
    """Write the article fetches first, then append the successfully fetched
    URLs the ledger lacks; returns the stored ledger."""
    warehouse = scratch_dir(spark, "warehouse")
    sources = read_table(spark, root, "news_sources")
    ledger_path = _p(warehouse, "scrape_ledger")
    read_table(spark, root, "scrape_ledger").select("url", "scrape_time").write.parquet(ledger_path)
    current = spark.read.schema(schemas.LEDGER).parquet(ledger_path)
    articles = N.extract_articles(N.article_fetches(read_table(spark, root, "web_pages"), sources),
                                  sources)
    stored = store_articles(spark, articles, warehouse)
    append_rows(materialize(N.ledger_additions_from_articles(stored, current)), ledger_path)
    return spark.read.schema(schemas.LEDGER).parquet(ledger_path).select("url", "scrape_time")


def run_price_retention_stored(spark: SparkSession, root: str,
                               retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Retention on a prices fact this run builds: load the fact by date and
    hour into a table of the catalog, publish the aggregates of its latest hour
    first (they need the month anchor), then drop the expired date and hour
    partitions; returns the retained prices. Nothing is rewritten.
    """
    warehouse = scratch_dir(spark, "warehouse")
    table = f"prices_{uuid.uuid4().hex}"
    quotes, coins = read_table(spark, root, "hourly_quotes"), read_table(spark, root, "coin_listing")
    prices = create_partitioned_table(P.canonical_prices(quotes, coins), table, _p(warehouse, "prices"), ("date", "hour"))
    as_of = P.resolve_hour(P.latest_hour(prices), prices)
    recent = P.since(prices, as_of, 24 * 30)
    publish_aggregates(spark, market.coin_aggregates(recent, as_of).withColumn("as_of", as_of),
                       warehouse)
    return drop_partitions(spark, table, expired_hours(prices, as_of, retention_days)).select(*P.PRICE_COLUMNS)
