"""Physical plans keep their shape: JVM-only market jobs, partitioned
windows, pruned scans, no pair explosion, one parse per feed body."""

from __future__ import annotations

import re

import pytest

from tickerflow.plans import market

from conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", [market.run_daily_trends, market.run_coin_aggregates,
                                 market.run_coin_aggregates_backfill, market.run_daily_quartiles,
                                 market.run_coin_hour_gaps])
def test_market_plans_stay_on_the_jvm(spark, run):
    plan = _plan(run(spark, data_root("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_trend_windows_are_partitioned_by_coin(spark):
    plan = _plan(market.run_daily_trends(spark, data_root("sf0.01")))
    windows = [line for line in plan.splitlines() if "+- Window [" in line or line.startswith("Window [")]
    assert windows
    for line in windows:
        partition_spec = re.search(r"\], \[([^\]]*)\], \[", line)
        assert partition_spec and "coin_id" in partition_spec.group(1), line


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(market.run_daily_trends(spark, data_root("sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*(?:<[^>]*>[^>]*)*>)", plan)
    quotes = [s for s in schemas if "landed_at" in s]
    assert quotes, schemas
    for s in quotes:
        for unused in ("market_cap", "volume_24h", "platform", "last_updated"):
            assert unused not in s


def test_hot_group_quantiles_spread_by_range(spark, monkeypatch):
    from tickerflow.functions import quantiles

    sliced = []
    monkeypatch.setattr(quantiles, "materialize", lambda df: sliced.append(df) or df)
    plan = _plan(market.run_daily_quartiles(spark, data_root("sf0.01")))
    assert len(sliced) == 1 and "percentile(" not in plan
    # Cut by value inside a symbol and day, so one of them can fill several tasks.
    assert re.search(r"rangepartitioning\(symbol#\d+ ASC NULLS FIRST, date#\d+ ASC NULLS FIRST, _v#\d+", _plan(sliced[0]))


def _full_scan_latest(quotes, coins):
    from tickerflow.operators import prices as P
    return quotes.sparkSession.range(1).select(P.latest_listed_hour(quotes, coins)).first()[0]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_hour_search_equals_full_scan(spark, scale):
    from tickerflow.operators import prices as P
    from tickerflow.sources.tables import read_table

    quotes = read_table(spark, data_root(scale), "hourly_quotes")
    coins = read_table(spark, data_root(scale), "coin_listing")
    found = spark.range(1).select(P.find_latest_listed_hour(quotes, coins)).first()[0]
    assert found == _full_scan_latest(quotes, coins)
    any_hour = spark.range(1).select(P.find_latest_hour(quotes)).first()[0]
    assert any_hour == spark.range(1).select(P.latest_hour(quotes)).first()[0]


def test_latest_hour_search_walks_back_past_unlisted_days(spark):
    import datetime as dt

    from tickerflow.operators import prices as P

    # Made-up quotes: only the oldest day holds a listed symbol, so the
    # search must widen its span several times before finding it.
    rows = [("ZZZ", dt.date(2024, 1, d), h) for d in range(2, 12) for h in (0, 23)]
    rows += [("AAA", dt.date(2024, 1, 1), 5), ("AAA", dt.date(2024, 1, 1), 7), (None, dt.date(2024, 1, 12), 1)]
    quotes = spark.createDataFrame(rows, "symbol string, date date, hour int")
    coins = spark.createDataFrame([(1, "AAA")], "coin_id long, symbol string")
    found = spark.range(1).select(P.find_latest_listed_hour(quotes, coins)).first()[0]
    assert found == dt.datetime(2024, 1, 1, 7) == _full_scan_latest(quotes, coins)
    assert spark.range(1).select(P.find_latest_hour(quotes)).first()[0] == dt.datetime(2024, 1, 12, 1)
    none = spark.createDataFrame([(2, "QQQ")], "coin_id long, symbol string")
    assert spark.range(1).select(P.find_latest_listed_hour(quotes, none)).first()[0] is None
    empty = quotes.where("false")
    assert spark.range(1).select(P.find_latest_listed_hour(empty, coins)).first()[0] is None
