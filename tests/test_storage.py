"""Readers and writers: exact round trips, partition replacement, appends by
name, atomic refresh and snapshot export, on small rows built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow import schemas
from tickerflow.operators.columns import union_batches
from tickerflow.sources import files as FS
from tickerflow.sources.tables_rw import (append_rows, export_snapshot, read_current,
                                          read_snapshots, replace_table)


def _quotes(spark):
    # Made-up quotes with awkward text: separators, quotes, line breaks,
    # non-ASCII letters, empty strings, NULLs, NaN and repeated rows.
    t = dt.datetime(2026, 1, 5, 0, 1, 2, 345678)
    rows = [
        ("a-1", "Alpha, \"the\" coin", "AAA", 1, 1.5, 10.0, 2.0, t, ("L2", "0xab"), dt.date(2026, 1, 5), 0, t),
        ("b-2", "Bé\nta", "bbb ", 2, float("nan"), None, None, None, None, dt.date(2026, 1, 5), 1, t),
        ("c-3", "", "C\tC", 3, 0.0, -1.0, 3.25, t, (None, "0xcd"), dt.date(2026, 1, 6), 0, t),
        ("c-3", "", "C\tC", 3, 0.0, -1.0, 3.25, t, (None, "0xcd"), dt.date(2026, 1, 6), 0, t),
        ("d-4", None, "DDD", None, -2.0, 1e300, 5e-324, t, ("ñ", None), dt.date(2026, 1, 6), 23, t),
    ]
    return spark.createDataFrame(rows, schemas.QUOTES)


def _rows(df):
    def norm(v):
        if isinstance(v, float) and v != v:
            return "NaN"
        if hasattr(v, "asDict"):
            return tuple(norm(x) for x in v)
        return v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="tickerflow-store-")


def test_parquet_round_trip_replaces(spark, folder):
    q = _quotes(spark)
    path = os.path.join(folder, "q")
    FS.write_parquet(q, path)
    FS.write_parquet(q, path)
    back = FS.scan_parquet(spark, path)
    assert back.schema == q.schema
    assert _rows(back) == _rows(q)


@pytest.mark.parametrize("fmt", ["csv", "tsv"])
def test_delimited_round_trip(spark, folder, fmt):
    flat = _quotes(spark).drop("platform")
    path = os.path.join(folder, fmt)
    FS.write(flat, path, fmt)
    back = FS.scan(spark, path, fmt, schemas.FLAT_QUOTES)
    assert back.schema == flat.schema
    assert _rows(back) == _rows(flat)


def test_delimited_by_header_name(spark, folder):
    flat = _quotes(spark).drop("platform")
    path = os.path.join(folder, "reordered")
    FS.write_csv(flat.select(*reversed(flat.columns)), path)
    back = FS.scan_delimited(spark, path, schemas.FLAT_QUOTES)
    assert _rows(back) == _rows(flat)


def test_json_lines_and_arrays(spark, folder):
    q = _quotes(spark)
    lines = os.path.join(folder, "jl")
    FS.write_json(q, lines)
    assert _rows(FS.scan_json(spark, lines, schemas.QUOTES)) == _rows(q)
    arrays = os.path.join(folder, "arr")
    os.makedirs(arrays)
    with open(os.path.join(arrays, "part-0.json"), "w", encoding="utf-8") as fh:
        fh.write('[{"id": "x", "symbol": "X", "rank": 1, "platform": {"name": "n"}},'
                 ' {"id": "y", "price": 2.5, "date": "2026-01-05", "hour": 3}]')
    back = FS.scan_json(spark, arrays, schemas.QUOTES, form="array").orderBy("id").collect()
    assert [r["id"] for r in back] == ["x", "y"]
    assert back[0]["platform"]["name"] == "n" and back[1]["price"] == 2.5
    with pytest.raises(ValueError):
        FS.scan(spark, arrays, "xml", schemas.QUOTES)


def test_scan_parquet_merges_missing_columns(spark, folder):
    q = _quotes(spark)
    path = os.path.join(folder, "parts")
    q.write.parquet(os.path.join(path, "a"))
    q.drop("market_cap", "platform").write.parquet(os.path.join(path, "b"))
    back = FS.scan_parquet(spark, [os.path.join(path, "a"), os.path.join(path, "b")])
    assert back.count() == 2 * q.count()
    assert back.where(F.col("platform").isNull()).count() >= q.count()


def test_partitioned_write_replaces_only_rewritten(spark, folder):
    q = _quotes(spark)
    path = os.path.join(folder, "by_hour")
    FS.write_partitioned(q, path)
    FS.write_partitioned(q.where(F.col("date") == "2026-01-06"), path)
    back = FS.scan_parquet(spark, path).select(*q.columns)
    assert _rows(back) == _rows(q)
    day = FS.scan_date(spark, path, "2026-01-06")
    assert day.count() == 3
    assert "PartitionFilters: [isnotnull(date" in day._jdf.queryExecution().executedPlan().toString()
    assert FS.scan_date(spark, path, "2030-01-01").count() == 0


def test_append_by_name_and_union(spark, folder):
    coins = spark.createDataFrame([(1, 1, 2, "A", "a"), (2, 2, None, "B", None)], schemas.COINS)
    path = os.path.join(folder, "coins")
    append_rows(coins, path)
    append_rows(coins.select(*reversed(coins.columns)), path)
    back = spark.read.parquet(path)
    assert back.columns == coins.columns
    assert _rows(back) == sorted(_rows(coins) * 2, key=repr)
    u = union_batches(coins, coins.select("symbol", "coin_id"))
    assert u.columns == coins.columns and u.where(F.col("rank").isNull()).count() == 2


def test_replace_table_keeps_one_committed_version(spark, folder):
    coins = spark.createDataFrame([(1, 1, 2, "A", "a"), (2, 2, 1, "B", "b")], schemas.COINS)
    path = os.path.join(folder, "agg")
    replace_table(coins, path)
    replace_table(coins.where("coin_id > 1"), path)
    assert [r["coin_id"] for r in read_current(spark, path).collect()] == [2]


def test_export_snapshot_replaces_same_snapshot(spark, folder):
    df = spark.createDataFrame([(1, 0.5)], "coin_id long, DayChange double")
    path = os.path.join(folder, "exports")
    export_snapshot(df, path, "2026-01-05", 3)
    export_snapshot(df, path, "2026-01-05", 3)
    export_snapshot(df, path, "2026-01-05", 4)
    back = read_snapshots(spark, path)
    assert back.columns == ["coin_id", "day_change", "snapshot_date", "snapshot_hour"]
    assert back.count() == 2


def test_partitioned_write_splits_a_hot_value_over_tasks(spark, folder):
    # A third of the rows share one hour; the others spread over four hours.
    rows = spark.range(120_000).select(
        F.lit(dt.date(2024, 1, 1)).alias("date"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 4 + 1).cast("int").alias("hour"),
        F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("pad"))
    clustered = FS.clustered_for_write(rows, ("date", "hour"))
    assert "REBALANCE_PARTITIONS_BY_COL" in clustered._jdf.queryExecution().executedPlan().toString()
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        FS.write_partitioned(rows, f"{folder}/t")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    hot = f"{folder}/t/date=2024-01-01/hour=0"
    assert len([f for f in os.listdir(hot) if f.endswith(".parquet")]) > 1
    assert spark.read.parquet(f"{folder}/t").count() == 120_000


def test_scan_date_ignores_files_of_other_dates(spark, tmp_path):
    path = str(tmp_path / "dated")
    spark.sql("SELECT 1 AS n, DATE'2026-01-05' AS date UNION ALL SELECT 2, DATE'2026-01-06'") \
        .write.partitionBy("date").parquet(path)
    # Deliberately corrupted for the test.
    (tmp_path / "dated" / "date=2026-01-07").mkdir()
    (tmp_path / "dated" / "date=2026-01-07" / "part-0.parquet").write_bytes(b"not parquet")
    assert [r["n"] for r in FS.scan_date(spark, path, "2026-01-06").collect()] == [2]


def test_delimited_files_with_other_headers_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,x\n")
    (tmp_path / "b.csv").write_text("name,id\ny,2\n")
    with pytest.raises(Exception, match="(?i)header"):
        FS.scan_delimited(spark, str(tmp_path), T.StructType().add("id", "string").add("name", "string")).collect()


def test_parquet_with_a_schema_equals_merged_footers(spark, tmp_path):
    spark.range(3).selectExpr("id", "'x' AS a").write.parquet(str(tmp_path / "t" / "part=1"))
    spark.range(3, 5).selectExpr("id").write.parquet(str(tmp_path / "t" / "part=2"))
    schema = T.StructType().add("id", "long").add("a", "string").add("part", "integer")
    merged = FS.scan_parquet(spark, str(tmp_path / "t"))
    given = FS.scan_parquet(spark, str(tmp_path / "t"), schema)
    assert given.schema == schema
    assert sorted(map(tuple, given.collect()), key=str) == sorted(map(tuple, merged.select("id", "a", "part").collect()), key=str)


def test_large_delimited_files_are_split_between_records(spark, tmp_path):
    # Made-up rows: quoted line breaks, quotes, separators, empty and missing fields, one field longer than a block.
    texts = ['a\nb', 'say "x"\n\n"y", z', "", None, "plain", "\n", '"', "é\r\nü", "long\n" * 200, " edge "]
    rows = [(i, texts[i % len(texts)] if i % 7 else "row", f"n{i}") for i in range(600)]
    schema = "id int, text string, name string"
    table = spark.createDataFrame(rows, schema)
    FS.write_csv(table.coalesce(2), str(tmp_path / "rows"))
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        wanted = table.schema
        split = FS.scan_delimited(spark, str(tmp_path / "rows"), wanted, large_file=0)
        assert FS._split_records(spark, str(tmp_path / "rows")).count() == 602
        assert spark.read.text(str(tmp_path / "rows")).rdd.getNumPartitions() > 20
        whole = FS.scan_delimited(spark, str(tmp_path / "rows"), wanted)
        assert sorted(split.collect(), key=str) == sorted(whole.collect(), key=str) == sorted(table.collect(), key=str)

        (tmp_path / "other").mkdir()
        (tmp_path / "other" / "1.csv").write_bytes(b"\xef\xbb\xbfname,id\r\nx,1\r\n\r\n\"p\r\nq\",2\r\n")
        (tmp_path / "other" / "2.csv").write_text("name,id\ny,3")
        got = FS.scan_delimited(spark, str(tmp_path / "other"), wanted, large_file=0).collect()
        assert sorted(map(tuple, got)) == [(1, None, "x"), (2, None, "p\r\nq"), (3, None, "y")]
        (tmp_path / "other" / "3.csv").write_text("id,name\n4,z")
        with pytest.raises(Exception, match="header"):
            FS.scan_delimited(spark, str(tmp_path / "other"), wanted, large_file=0).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
