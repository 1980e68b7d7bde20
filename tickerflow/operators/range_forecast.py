"""Forecast of how widely a coin's price will range on its next day.

A day's range is its highest price over its lowest, less 1. Ranges vary by
factors, so logarithms are fitted: next range from the coin's last one, its
recent and long-run level, and the whole market's last day. Each forecast date
has its own weights, learned from the days before it alone.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.session import materialize

RECENT = 7
#: Ranges below it count as this wide when logarithms are taken.
LEAST = 1e-4
FEATURES = ["one", "last", "recent", "always", "market"]
#: Pull of the weights towards "as the recent level"; decides alone where nothing is known yet.
PRIOR, PRIOR_WEIGHT = np.array([0.0, 0.0, 1.0, 0.0, 0.0]), 1.0


def daily_ranges(summary: DataFrame) -> DataFrame:
    """(coin_id, date, range) from five-number summaries; days with a negative price have none."""
    return summary.where("min_price > 0").select("coin_id", "date", (F.col("max_price") / F.col("min_price") - 1).alias("range"))


def _features(ranges: DataFrame) -> DataFrame:
    """Each coin's dates with a range, and one open date after the last, beside what was known before."""
    last_date = ranges.agg(F.max("date").alias("last_date"))
    level = ranges.withColumn("level", F.log(F.greatest("range", F.lit(LEAST)))).join(F.broadcast(last_date))
    ahead = level.where("date = last_date").select("coin_id", F.date_add("date", 1).alias("date"), F.lit(None).cast("double").alias("range"),
                                                   F.lit(None).cast("double").alias("level"), "last_date")
    # The market's level on each date, moved to the next date that has one.
    market = level.groupBy("date").agg((F.sum(F.col("level").cast("decimal(28,12)")) / F.count(F.lit(1))).cast("double").alias("level"))
    moved = (market.select("date", "level").union(last_date.select(F.date_add("last_date", 1), F.lit(None).cast("double")))
             .withColumn("market", F.lag("level").over(Window.orderBy("date"))).select("date", "market"))
    past = Window.partitionBy("coin_id").orderBy("date")
    before = past.rowsBetween(Window.unboundedPreceding, -1)
    return (level.select("coin_id", "date", "range", "level", "last_date").union(ahead)
            .withColumns({"last_range": F.lag("range").over(past), "last": F.lag("level").over(past),
                          "recent": F.avg("level").over(past.rowsBetween(-RECENT, -1)), "always": F.avg("level").over(before)})
            .where("last is not null").join(moved, "date").withColumn("one", F.lit(1.0)))


def _weights(rows: DataFrame, dates: int) -> list[tuple]:
    """(date, one weight per feature) for the latest ``dates`` dates, each from earlier days.

    Days send sums of fixed size to the driver. They are summed as decimals, so
    the order of rows does not show in the last digits.
    """
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in [*FEATURES[i:], "level"]]
    exact = lambda a, b: F.sum((F.col(a) * F.col(b)).cast("decimal(28,12)")).cast("double")
    days = rows.groupBy("date").agg(*(exact(a, b).alias(f"{a}_{b}") for a, b in pairs)).orderBy("date").collect()
    gram, target, out = np.diag([PRIOR_WEIGHT] * len(FEATURES)), PRIOR * PRIOR_WEIGHT, []
    for day in days:
        out.append((day["date"], *np.linalg.solve(gram, target).tolist()))
        if day["one_level"] is None:
            continue
        for a, b in pairs:
            i = FEATURES.index(a)
            if b == "level":
                target[i] += day[f"{a}_{b}"]
            else:
                j = FEATURES.index(b)
                gram[i, j] += day[f"{a}_{b}"]
                gram[j, i] = gram[i, j]
    return out[-dates:]


def forecast_ranges(summary: DataFrame, days: int = 14) -> DataFrame:
    """Forecasts for the ``days`` dates up to the latest one with a range, beside what came, and for the day after.

    One row per coin and date on which the coin has a range and had one before;
    for the day after, per coin with a range on the latest date.
    """
    rows = materialize(_features(daily_ranges(summary)))
    spark = rows.sparkSession
    last = rows.agg(F.max("last_date")).first()[0]
    wanted = F.lit(None) if last is None else F.lit(last - timedelta(days=days - 1))
    weights = spark.createDataFrame(_weights(rows, days + 1), ", ".join(["date date", *(f"w_{f} double" for f in FEATURES)]))
    predicted = F.exp(sum((F.col(f) * F.col(f"w_{f}") for f in FEATURES[1:]), F.col("w_one")))
    return (rows.where(F.col("date") >= wanted).join(F.broadcast(weights), "date")
            .select("coin_id", "date", F.col("range").alias("actual_range"), "last_range", predicted.alias("predicted_range")))
