"""Every version of the hourly prices, as late and corrected quotes changed them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.timecols import epoch_micros
from tickerflow.operators.prices import nan_to_null


def price_versions(quotes: DataFrame, coins: DataFrame) -> DataFrame:
    """One row per coin, hour and stretch of time in which the same quote was the valid one.

    ``known_from`` is the landing that began the stretch, ``known_to`` the one
    that ended it (NULL for the last). Of quotes that differ in nothing but the
    price the highest counts. Quotes are reduced to the best of each
    landing time first; one ordered group then holds the landings of one ticker
    and hour, and coins are joined last, so tickers never multiply before that.
    """
    price = nan_to_null("price")
    best = F.min(F.struct(F.col("rank").isNull().alias("no_rank"), "rank", F.col("id").isNull().alias("no_id"), "id",
                          (-epoch_micros("landed_at")).alias("late_first"), price.isNull().alias("no_price"), (-price).alias("price")))
    landings = quotes.where("symbol is not null").groupBy("symbol", "date", "hour", "landed_at").agg(best.alias("best"))
    in_time = Window.partitionBy("symbol", "date", "hour").orderBy("landed_at")
    valid = landings.withColumn("best", F.min("best").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    shown = F.struct("best.id", "best.rank", "best.price")
    changed = (valid.withColumn("earlier", F.lag(shown).over(in_time)).where(~shown.eqNullSafe(F.col("earlier")))
               .withColumn("known_to", F.lead("landed_at").over(in_time)))
    return changed.join(coins.select("coin_id", "symbol").where("symbol is not null"), "symbol").select(
        "coin_id", "symbol", "date", "hour", F.col("landed_at").alias("known_from"), "known_to",
        "best.id", "best.rank", (-F.col("best.price")).alias("price"))


def known_at(versions: DataFrame, moment: Column) -> DataFrame:
    """The prices as they were known at ``moment``."""
    return versions.where((F.col("known_from") <= moment) & (F.col("known_to").isNull() | (F.col("known_to") > moment)))
