"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerflow.session import scratch_dir

#: Lets Spark delete the shuffle files of a query as soon as it has ended.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` as a table of this run and read it back.

    Cuts the lineage, survives lost executors, and tells Spark the size, so
    that later joins broadcast small tables and small files share a task.
    Nothing reads the shuffles behind a table once it is written, so their
    files go at once and do not add up over the steps of an operator.
    """
    spark = rows.sparkSession
    store = scratch_dir(spark, label)
    usual = spark.conf.get(RELEASE_SHUFFLES)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        rows.write.parquet(store)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, usual)
    return spark.read.schema(rows.schema).parquet(store)
