"""Database tables over JDBC, read and written in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int = 8,
              properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a table or a query result. With a numeric ``partition_column``
    and bounds, ``num_partitions`` tasks each read one stride of it."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    reader = reader.option("dbtable", table) if table is not None else reader.option("query", query)
    if partition_column is not None:
        if lower is None or upper is None:
            raise ValueError("partitioned reads need lower and upper bounds")
        if query is not None:
            reader = (spark.read.format("jdbc").option("url", url)
                      .option("dbtable", f"({query}) AS q").option("fetchsize", str(fetch_size)))
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 5_000, num_partitions: int | None = None) -> None:
    """Append rows by column name, in batches, from ``num_partitions`` tasks."""
    out = df if num_partitions is None else df.repartition(num_partitions)
    writer = (out.write.format("jdbc").mode("append").option("url", url)
              .option("dbtable", table).option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
