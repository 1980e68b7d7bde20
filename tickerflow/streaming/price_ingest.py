"""Incremental load of landed feed responses with Structured Streaming.

Landed response files are read as a file stream; the checkpoint records
which files were taken, so each file is read once and a stopped run resumes
where it left off. Each micro-batch:

1. writes unloadable responses, with a reason, to the quarantine;
2. stages the batch's keyed records under ``date/hour/batch=<id>``;
3. recomputes the touched hours from all staged records of those hours and
   replaces exactly those hour partitions of the prices fact.

Every write is keyed by the batch id or by the hour and replaces what it
keys, so a micro-batch replayed after a failure leaves the same tables, and
responses arriving late for an hour already loaded re-decide that hour by
the same rule over all its responses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickerflow import schemas
from tickerflow.operators.payloads import loadable_records, quarantine, stamp_batch
from tickerflow.operators.prices import PRICE_COLUMNS, key_to_coins, nan_to_null, pick_hourly_quote
from tickerflow.sources.files import clustered_for_write


# Keyed feed records as staged per hour and micro-batch.
STAGED = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("batch", T.LongType()),
])


def _replace_partitions(df: DataFrame, path: str, by) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def ingest_batch(batch: DataFrame, batch_id: int, coins: DataFrame, prices_path: str,
                 staging_path: str, quarantine_path: str) -> None:
    """Load one micro-batch of landed responses (idempotent per batch id)."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        bad = quarantine(batch).withColumn("batch", F.lit(batch_id).cast("long"))
        _replace_partitions(bad, quarantine_path, ["batch"])

        recs = (stamp_batch(loadable_records(batch))
                .select("id", "symbol", "rank", nan_to_null("price").alias("price"),
                        "date", "hour", "landed_at")
                .withColumn("batch", F.lit(batch_id).cast("long")))
        _replace_partitions(recs, staging_path, ["date", "hour", "batch"])

        touched = recs.select("date", "hour").distinct()
        first, last = touched.agg(F.min("date"), F.max("date")).first()
        # Literal dates reach the partition filter; the exact hours are matched after it.
        staged = (spark.read.schema(STAGED).parquet(staging_path).drop("batch")
                  .where(F.col("date").between(F.lit(first), F.lit(last))))
        candidates = staged.join(touched, ["date", "hour"], "left_semi")
        winners = key_to_coins(pick_hourly_quote(candidates), coins)
        _replace_partitions(clustered_for_write(winners, ["date", "hour"]), prices_path, ["date", "hour"])
    finally:
        batch.unpersist()


def start_price_ingest(spark: SparkSession, landing_path: str, coins: DataFrame,
                       prices_path: str, staging_path: str, quarantine_path: str,
                       checkpoint_path: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None,
                       after_batch: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Start the stream over ``landing_path``; returns the running query.

    ``after_batch`` is called with each micro-batch once its prices are stored;
    after a stop in between, both are done again.

    ``available_now=True`` processes everything landed so far, in as many
    micro-batches as ``max_files_per_trigger`` allows, then stops.
    """
    reader = spark.readStream.schema(schemas.PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, coins, prices_path, staging_path, quarantine_path)
        if after_batch is not None:
            after_batch(batch)

    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_prices(spark: SparkSession, prices_path: str) -> DataFrame:
    """The prices fact as written by the stream."""
    return spark.read.schema(schemas.PRICES).parquet(prices_path).select(*PRICE_COLUMNS)
