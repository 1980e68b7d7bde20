"""The scheduled jobs: reruns change nothing, refused days name their hours."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tickerflow import schemas
from tickerflow.operators.maintenance import MissingHoursError, compact_day
from tickerflow.plans import jobs
from tickerflow.sources.tables import read_table
from tickerflow.sources.tables_rw import read_current

from conftest import data_root


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_news_harvest_second_run_finds_nothing_new(spark):
    root = data_root("odd")
    warehouse = tempfile.mkdtemp(prefix="tickerflow-news-")
    args = (read_table(spark, root, "news_sources"), read_table(spark, root, "web_pages"),
            read_table(spark, root, "scrape_ledger"), warehouse)
    first = _rows(jobs.news_harvest(spark, *args))
    ledger_after_first = spark.read.parquet(f"{warehouse}/scrape_ledger").count()
    second = _rows(jobs.news_harvest(spark, *args))
    assert first and first == second
    assert spark.read.parquet(f"{warehouse}/scrape_ledger").count() == ledger_after_first
    ok = [r for r in first if r[5] is None]
    assert all(r[4] is not None for r in ok)


def test_hourly_refresh_rerun_changes_nothing(spark):
    root = data_root("odd")
    warehouse = tempfile.mkdtemp(prefix="tickerflow-hourly-")
    coins = read_table(spark, root, "coin_listing")
    jobs.load_quote_history(read_table(spark, root, "hourly_quotes"), coins, warehouse)
    payloads = read_table(spark, root, "price_payloads")
    first = _rows(jobs.hourly_market_refresh(spark, payloads, coins, warehouse))
    prices_first = _rows(jobs.read_prices(spark, warehouse))
    second = _rows(jobs.hourly_market_refresh(spark, payloads, coins, warehouse))
    assert first and first == second
    assert _rows(jobs.read_prices(spark, warehouse)) == prices_first
    listing = read_current(spark, f"{warehouse}/coin_listing")
    assert listing.count() == coins.count()
    exported = spark.read.parquet(f"{warehouse}/exports/coin_aggregates")
    assert exported.select("snapshot_date", "snapshot_hour").distinct().count() == 1
    assert jobs.expired_partitions(spark, warehouse).count() > 0


def test_compaction_refuses_a_day_with_missing_hours(spark):
    day = dt.date(2026, 1, 5)
    rows = [("a", "A", "AAA", 1, 1.0, None, None, None, None, day, h, dt.datetime(2026, 1, 5, h))
            for h in range(24) if h not in (3, 17)]
    quotes = spark.createDataFrame(rows, schemas.QUOTES)
    with pytest.raises(MissingHoursError) as err:
        compact_day(quotes, day)
    assert err.value.hours == [3, 17]
    full = spark.createDataFrame(rows + [("a", "A", "AAA", 1, 1.0, None, None, None, None, day, h,
                                          dt.datetime(2026, 1, 5, h)) for h in (3, 17, 17)],
                                 schemas.QUOTES)
    assert compact_day(full, day).where(F.col("hour") == 17).count() == 2


def test_daily_refresh_keeps_summaries_and_matches_a_full_recompute(spark):
    from tickerflow.operators import prices as P, trends

    root = data_root("sf0.01")
    quotes = read_table(spark, root, "hourly_quotes")
    coins = read_table(spark, root, "coin_listing")
    full_days = (quotes.groupBy("date").agg(F.countDistinct("hour").alias("n"))
                 .where("n = 24").orderBy("date").collect())
    early, late = full_days[len(full_days) // 2]["date"], full_days[-1]["date"]
    assert early < late
    warehouse = tempfile.mkdtemp(prefix="tickerflow-daily-")

    jobs.daily_market_refresh(spark, quotes.where(F.col("date") <= early), coins, warehouse, early)
    stored = spark.read.parquet(f"{warehouse}/daily_summary").select("date").distinct()
    assert stored.agg(F.max("date")).first()[0] == early

    result = _rows(jobs.daily_market_refresh(spark, quotes, coins, warehouse, late))
    expected = _rows(trends.daily_trends(P.canonical_prices(quotes, coins)))
    assert result and result == expected
    rerun = _rows(jobs.daily_market_refresh(spark, quotes, coins, warehouse, late))
    assert rerun == expected


def test_stored_articles_equal_computed_and_are_laid_out_by_source_date_hour(spark):
    import os

    from tickerflow.plans import news
    from tickerflow.session import local_path

    root = data_root("odd")
    stored = jobs.run_article_extract_stored(spark, root)
    assert _rows(stored) == _rows(news.run_article_extract(spark, root))
    assert stored.where(F.col("error").isNotNull()).count() > 0
    files = [f for f in stored.inputFiles() if f.endswith(".parquet")]
    assert files
    for f in files:
        parts = local_path(f).split(os.sep)
        assert [p.split("=")[0] for p in parts[-4:-1]] == ["source", "date", "hour"], f


def test_news_harvest_retry_after_articles_stored_records_them(spark):
    from tickerflow.operators import news as N
    from tickerflow.sources.files import append_partitioned

    root = data_root("odd")
    sources, pages = read_table(spark, root, "news_sources"), read_table(spark, root, "web_pages")
    ledger = read_table(spark, root, "scrape_ledger")
    done = tempfile.mkdtemp(prefix="tickerflow-news-done-")
    articles_done = _rows(jobs.news_harvest(spark, sources, pages, ledger, done))
    ledger_done = _rows(spark.read.parquet(f"{done}/scrape_ledger"))

    # The state a failure between the two writes leaves: articles stored,
    # ledger not yet extended.
    broken = tempfile.mkdtemp(prefix="tickerflow-news-broken-")
    ledger.select("url", "scrape_time").write.parquet(f"{broken}/scrape_ledger")
    new_links = N.discover_new_links(sources, pages, ledger).select("url").distinct()
    fetched = N.extract_articles(pages.join(new_links, "url", "left_semi"), sources)
    append_partitioned(fetched, f"{broken}/articles", by=("source", "date", "hour"))

    assert _rows(jobs.news_harvest(spark, sources, pages, ledger, broken)) == articles_done
    assert _rows(spark.read.parquet(f"{broken}/scrape_ledger")) == ledger_done


def test_daily_refresh_follows_late_quotes_and_new_listings(spark):
    root = data_root("odd")
    quotes = read_table(spark, root, "hourly_quotes").where("date <= DATE'2026-01-09'")
    coins = read_table(spark, root, "coin_listing")
    late = quotes.where("date = DATE'2026-01-06' AND hour >= 12")
    warehouse = tempfile.mkdtemp(prefix="tickerflow-late-")
    day = dt.date(2026, 1, 8)
    jobs.refresh_daily_summaries(spark, quotes.exceptAll(late), coins.where("coin_id % 2 = 0"), warehouse, day)
    got = jobs.refresh_daily_summaries(spark, quotes, coins, warehouse, day)
    fresh = jobs.refresh_daily_summaries(spark, quotes, coins, tempfile.mkdtemp(prefix="tickerflow-fresh-"), day)
    assert _rows(got) == _rows(fresh) != []


def test_daily_refresh_reads_changed_days_only_and_forgets_emptied_ones(spark, tmp_path):
    import os

    quotes = read_table(spark, data_root("odd"), "hourly_quotes").where("date <= DATE'2026-01-09'")
    coins = read_table(spark, data_root("odd"), "coin_listing")
    landed, warehouse = str(tmp_path / "quotes"), str(tmp_path / "warehouse")
    store = lambda rows: rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(landed)
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(f"{warehouse}/daily_summary") for f in names if f.startswith("part-")}
    refresh = lambda: jobs.refresh_daily_summaries(spark, spark.read.parquet(landed), coins, warehouse, dt.date(2026, 1, 9))
    store(quotes)
    assert refresh().where("date = DATE'2026-01-07'").count() > 0
    before = files()

    # A correction makes all prices of one day invalid; another day gets a new price.
    day = quotes.where("date = DATE'2026-01-07'")
    store(day.withColumn("price", F.lit(0.0)))
    store(quotes.where("date = DATE'2026-01-06'").withColumn("price", F.col("price") * 2))
    got = refresh()
    fresh = jobs.refresh_daily_summaries(spark, spark.read.parquet(landed), coins, str(tmp_path / "fresh"), dt.date(2026, 1, 9))
    assert _rows(got) == _rows(fresh) != []
    assert got.where("date = DATE'2026-01-07'").count() == 0
    # Only the corrected day and the requested one are written again; the emptied one writes nothing.
    assert len(before - files()) == 2


def test_dropped_partitions_leave_kept_files_alone(spark, tmp_path):
    import os

    from tickerflow.sources.tables_rw import create_partitioned_table, drop_partitions

    rows = spark.range(48).selectExpr("id", "date_add(DATE'2026-01-05', cast(id div 24 as int)) date", "cast(id % 24 as int) hour")
    stored = create_partitioned_table(rows, "retention_test", str(tmp_path / "t"), ("date", "hour"))
    times = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(tmp_path) for f in names}
    before = times()
    left = drop_partitions(spark, "retention_test", stored.where("id < 30").select("date", "hour"))
    assert sorted(r["id"] for r in left.collect()) == list(range(30, 48)) and times() == before
