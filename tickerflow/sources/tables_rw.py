"""Result tables: append by name, atomic full refresh, snapshot export.

Parquet folders cannot be updated in place, so a full refresh writes a new
version folder and then records it in a small commit log. Readers resolve
the latest committed version, so they see the old table or the new one,
never an empty or half-written one. Old versions are left in place for
readers still holding them; pruning them is a storage policy.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.names import snake_name
from tickerflow.operators.columns import rename_columns
from tickerflow.sources.files import clustered_for_write, dataset_exists, scan_parquet, write_partitioned

COMMITS = "_commits"
PARTITIONS_PER_STATEMENT = 500


def append_rows(df: DataFrame, path: str) -> None:
    """Append to a Parquet table, matching columns by name.

    A new table takes ``df`` as it is. For an existing one, every target
    column must be present in ``df``; rows are reordered to the target's
    column order so values land in the right columns.
    """
    spark = df.sparkSession
    if not dataset_exists(spark, path):
        df.write.mode("append").parquet(path)
        return
    target = spark.read.parquet(path).columns
    missing = [c for c in target if c not in df.columns]
    if missing:
        raise ValueError(f"rows lack target columns: {missing}")
    df.select(*target).write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str) -> str:
    """Full refresh: write a new version, then commit it. Returns the version."""
    version = f"{int(time.time() * 1e6):020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{path}/version={version}")
    spark = df.sparkSession
    (spark.createDataFrame([(version,)], "version string")
     .write.mode("append").parquet(f"{path}/{COMMITS}"))
    return version


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The latest committed version of a table written by :func:`replace_table`."""
    latest = spark.read.parquet(f"{path}/{COMMITS}").agg(F.max("version")).scalar()
    return (spark.read.parquet(path).where(F.col("version") == latest).drop("version"))


def create_partitioned_table(df: DataFrame, table: str, path: str, by: Sequence[str]) -> DataFrame:
    """Write ``df`` to ``path`` as a table of the session's catalog, which knows its partitions."""
    clustered_for_write(df, by).write.partitionBy(*by).option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def drop_partitions(spark: SparkSession, table: str, expired: DataFrame) -> DataFrame:
    """Take the partitions listed in ``expired`` (one row each, its columns the partition columns) out of ``table``.

    Only the catalog changes: kept partitions keep their files, and nothing is
    rewritten. The files of dropped ones lie outside the table from then on and
    are left to the storage's lifecycle rules.
    """
    specs = ["PARTITION (" + ", ".join(f"`{name}` = '{value}'" for name, value in row.asDict().items()) + ")"
             for row in expired.collect()]
    for lo in range(0, len(specs), PARTITIONS_PER_STATEMENT):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(specs[lo:lo + PARTITIONS_PER_STATEMENT]))
    return spark.table(table)


def export_snapshot(df: DataFrame, root: str, snapshot_date, snapshot_hour) -> None:
    """Save a whole result table under its snapshot date and hour with
    file-style column names; exporting the same snapshot again replaces it."""
    out = (rename_columns(df, snake_name)
           .withColumn("snapshot_date", F.lit(snapshot_date).cast("date"))
           .withColumn("snapshot_hour", F.lit(snapshot_hour).cast("int")))
    write_partitioned(out, root, by=("snapshot_date", "snapshot_hour"))


def export_snapshot_at(df: DataFrame, root: str, as_of_col: str = "as_of") -> None:
    """Like :func:`export_snapshot`, with date and hour taken from a column
    of ``df`` (so no value is collected to the Spark driver)."""
    out = (rename_columns(df, snake_name)
           .withColumn("snapshot_date", F.to_date(as_of_col))
           .withColumn("snapshot_hour", F.hour(as_of_col).cast("int"))
           .drop(as_of_col))
    write_partitioned(out, root, by=("snapshot_date", "snapshot_hour"))


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return scan_parquet(spark, root)
