"""Alerts on price jumps, kept up to date while feed responses land.

Each micro-batch first loads its responses into the prices fact. Alerts are then
decided anew from the batch's earliest day on, with each coin's last price
before that day, and committed as a new version of the alerts table. These last
prices are stored for each day, so a batch reads no older history. A late
response thus adds, corrects or removes alerts, whatever the order of landing,
and a batch repeated after a stop gives the same table.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerflow.functions.arith import pct
from tickerflow.functions.timecols import hour_ts
from tickerflow.operators.market_wide import usable
from tickerflow.session import materialize
from tickerflow.sources.files import clustered_for_write, dataset_exists
from tickerflow.sources.tables_rw import COMMITS, read_current, replace_table
from tickerflow.streaming.price_ingest import read_prices, start_price_ingest

ALERTS = ("coin_id long, symbol string, date date, hour int, price double, "
          "earlier_at timestamp_ntz, earlier_price double, change double")
CLOSING = "coin_id long, date date, hour int, symbol string, price double"


def price_jumps(prices: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Prices that differ from the coin's latest earlier one by ``threshold`` percent or more."""
    before = Window.partitionBy("coin_id").orderBy("date", "hour")
    return (prices.where(usable("price")).select(
        "coin_id", "symbol", "date", "hour", "price", F.lag(hour_ts()).over(before).alias("earlier_at"),
        F.lag("price").over(before).alias("earlier_price"))
        .withColumn("change", pct(F.col("price"), F.col("earlier_price"))).where(F.abs("change") >= threshold))


def earlier_prices(spark: SparkSession, prices: DataFrame, day: date, closings_path: str) -> DataFrame:
    """Each coin's last usable price before ``day``, as an earlier batch stored it.

    Only where none did, as before the first batch or after a day without any,
    is it looked up in the history of ``prices``.
    """
    folder = f"{closings_path}/day={day}"
    if dataset_exists(spark, folder):
        return spark.read.schema(CLOSING).parquet(folder).where("coin_id is not null")
    return materialize(prices.where((F.col("date") < F.lit(day)) & usable("price")).groupBy("coin_id")
                       .agg(F.max(F.struct("date", "hour", "symbol", "price")).alias("last")).select("coin_id", "last.*"))


def store_closings(recent: DataFrame, last: DataFrame, first_day: date, closings_path: str) -> None:
    """Store each coin's last price before every day after ``first_day``, up to the day after the latest price.

    ``recent`` are the prices from ``first_day`` on and ``last`` those before
    it. The day ``first_day`` itself is not written, so a repeated batch starts
    from the same prices. A row without a coin marks days before which no coin
    had a price.
    """
    latest = recent.agg(F.max("date")).first()[0] or first_day
    start, end = F.lit(first_day + timedelta(days=1)), F.lit(latest + timedelta(days=1))
    daily = (recent.where(usable("price")).groupBy("coin_id", "date")
             .agg(F.max(F.struct("hour", "symbol", "price")).alias("close")).select("coin_id", "date", "close.*"))
    following = F.lead("date").over(Window.partitionBy("coin_id").orderBy("date"))
    known = (last.unionByName(daily).withColumn("from", F.greatest(F.date_add("date", 1), start))
             .withColumn("to", F.coalesce(following, end)).where(F.col("from") <= F.col("to"))
             .withColumn("day", F.explode(F.sequence("from", "to"))).drop("from", "to"))
    marks = recent.sparkSession.range(1).select(F.explode(F.sequence(start, end)).alias("day"))
    (clustered_for_write(known.unionByName(marks, allowMissingColumns=True), ["day"]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(closings_path))


def update_alerts(spark: SparkSession, prices: DataFrame, first_day: date, alerts_path: str, closings_path: str,
                  threshold: float = 10.0) -> None:
    """Decide all alerts from ``first_day`` on anew and commit them with the earlier ones."""
    day = F.lit(first_day)
    last = earlier_prices(spark, prices, first_day, closings_path)
    recent = prices.where(F.col("date") >= day).select("coin_id", "date", "hour", "symbol", "price")
    alerts = price_jumps(recent.unionByName(last), threshold).where(F.col("date") >= day)
    replace_table(read_alerts(spark, alerts_path).where(F.col("date") < day).union(alerts), alerts_path)
    store_closings(recent, last, first_day, closings_path)


def start_jump_alerts(spark: SparkSession, landing_path: str, coins: DataFrame, warehouse: str,
                      threshold: float = 10.0, **stream_options) -> StreamingQuery:
    """Start the stream over ``landing_path``, with all its tables and its checkpoint under ``warehouse``.

    ``stream_options`` are those of :func:`start_price_ingest`.
    """
    def after_batch(batch: DataFrame) -> None:
        first_day = batch.agg(F.min(F.to_date("batch_ts"))).first()[0]
        if first_day is not None:
            update_alerts(spark, read_prices(spark, f"{warehouse}/prices"), first_day, f"{warehouse}/alerts",
                          f"{warehouse}/closings", threshold)

    return start_price_ingest(spark, landing_path, coins, f"{warehouse}/prices", f"{warehouse}/staging", f"{warehouse}/quarantine",
                              f"{warehouse}/checkpoint", after_batch=after_batch, **stream_options)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The current alerts; none before the first batch."""
    if not dataset_exists(spark, f"{alerts_path}/{COMMITS}"):
        return spark.createDataFrame([], ALERTS)
    return read_current(spark, alerts_path)
