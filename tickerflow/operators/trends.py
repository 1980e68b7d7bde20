"""Daily price trends: quartiles, change against the previous day, streaks.

Every window is partitioned by coin (or by coin and streak), so each task
holds one coin's daily series: its length is bounded by the retained
history, not by the number of quotes or coins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.arith import pct
from tickerflow.functions.quantiles import LINEAR, exact_quantiles
from tickerflow.operators.prices import nan_to_null, valid_prices

STATS = ["min_price", "price25_perc", "price_median", "price75_perc", "max_price"]
PREVIOUS = ["previous_min", "previous25_perc", "previous_median", "previous75_perc", "previous_max"]

# The three streak tiers and the previous-day statistic each compares with.
TIERS = {"small": "previous_median", "medium": "previous75_perc", "high": "previous_max"}

TREND_COLUMNS = [
    "symbol", "date", *STATS, *PREVIOUS,
    "overall_change", "small_perc_change", "medium_perc_change", "high_perc_change",
    "median_change", "median75_perc_change", "median_max_change",
    "consecutive_small_change", "consecutive_medium_change", "consecutive_high_change",
    "coin_id",
]


def _usable(df: DataFrame) -> DataFrame:
    return valid_prices(df.withColumn("price", nan_to_null("price")))


def daily_range(quotes: DataFrame) -> DataFrame:
    """Min and max usable price per exact symbol and date."""
    return (_usable(quotes).groupBy("symbol", "date")
            .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price")))


def daily_quartiles(quotes: DataFrame) -> DataFrame:
    """Exact interpolated quartiles of usable prices per exact symbol and date.

    Grouped by raw symbol, so one ticker shared by many tokens is one large
    group; the distributed exact quantile plan keeps it off a single task.
    """
    return exact_quantiles(_usable(quotes), ["symbol", "date"], "price",
                           [0.25, 0.5, 0.75],
                           ["price25_perc", "price_median", "price75_perc"], LINEAR)


def daily_summary(prices: DataFrame) -> DataFrame:
    """Five-number summary of usable prices per coin and date.

    ``prices`` is the prices fact (one row per coin and hour), so a group
    holds at most 24 values and the built-in exact percentile is safe.
    """
    q = F.percentile(F.col("price"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (valid_prices(prices).groupBy("coin_id", "symbol", "date")
            .agg(F.min("price").alias("min_price"), q.alias("_q"),
                 F.max("price").alias("max_price"))
            .select("coin_id", "symbol", "date", "min_price",
                    F.col("_q")[0].alias("price25_perc"), F.col("_q")[1].alias("price_median"),
                    F.col("_q")[2].alias("price75_perc"), "max_price"))


def previous_day(summary: DataFrame) -> DataFrame:
    """Each day's statistics beside the coin's previous observed day.

    The previous day is the latest earlier date with values, however far
    back; each coin's first date has none and is dropped.
    """
    w = Window.partitionBy("coin_id").orderBy("date")
    lagged = summary.withColumn("_prev_date", F.lag("date").over(w))
    for stat, prev in zip(STATS, PREVIOUS):
        lagged = lagged.withColumn(prev, F.lag(stat).over(w))
    return lagged.where(F.col("_prev_date").isNotNull()).drop("_prev_date")


def median_changes(df: DataFrame) -> DataFrame:
    """Median against the previous median, p75 and max, in percent."""
    return (df.withColumn("median_change", pct(F.col("price_median"), F.col("previous_median")))
            .withColumn("median75_perc_change", pct(F.col("price_median"), F.col("previous75_perc")))
            .withColumn("median_max_change", pct(F.col("price_median"), F.col("previous_max"))))


def streak_ids(df: DataFrame) -> DataFrame:
    """Per tier, the running count of falls: days whose median is strictly
    below the tier's baseline. A tie or rise keeps the streak going, and
    calendar gaps do not break it."""
    upto = (Window.partitionBy("coin_id").orderBy("date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = df
    for tier, base in TIERS.items():
        fall = (F.col("price_median") < F.col(base)).cast("long")
        out = out.withColumn(f"{tier}_streak", F.coalesce(F.sum(fall).over(upto), F.lit(0)))
    return out


def streak_lengths(df: DataFrame) -> DataFrame:
    """Per tier, the position of each day within its streak, from 1."""
    out = df
    for tier in TIERS:
        w = Window.partitionBy("coin_id", f"{tier}_streak").orderBy("date")
        out = out.withColumn(f"consecutive_{tier}_change", F.row_number().over(w).cast("int"))
    return out


def streak_gains(df: DataFrame) -> DataFrame:
    """Per tier, percent gain of the running max median over the running min
    baseline, within the streak up to the current day (falling day included)."""
    out = df
    for tier, base in TIERS.items():
        w = (Window.partitionBy("coin_id", f"{tier}_streak").orderBy("date")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        out = out.withColumn(f"{tier}_perc_change",
                             pct(F.max("price_median").over(w), F.min(base).over(w)))
    return out


def streak_columns(df: DataFrame) -> DataFrame:
    """Lengths and gains of all tiers; each tier's two windows share one
    sort over ``(coin_id, streak, date)``."""
    out = df
    for tier, base in TIERS.items():
        w = Window.partitionBy("coin_id", f"{tier}_streak").orderBy("date")
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumns({
            f"consecutive_{tier}_change": F.row_number().over(w).cast("int"),
            f"{tier}_perc_change": pct(F.max("price_median").over(upto), F.min(base).over(upto)),
        })
    return out


def trends_from_summary(summary: DataFrame) -> DataFrame:
    """Daily trends from stored five-number summaries (one row per coin and
    day, as :func:`daily_summary` returns). The summaries are the only
    input the windows need, so a daily run can keep them and compute just
    the new day's."""
    steps = previous_day(summary)
    steps = median_changes(steps).withColumn("overall_change", F.col("median_change"))
    return streak_columns(streak_ids(steps)).select(*TREND_COLUMNS)


def daily_trends(prices: DataFrame) -> DataFrame:
    """Daily quartiles, change against the previous observed day, and three
    tiers of rising streaks, per coin and day, from the prices fact."""
    return trends_from_summary(daily_summary(prices))


def trend_outcomes(trends: DataFrame, horizons: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """How medians moved after each length of streak, beside how they usually move.

    A row's outcome is the coin's median exactly so many days later against its
    own. Later medians are found in the coin's own ordered days, so trends are
    never joined with themselves; all means come from one table of sums.
    """
    by_day = Window.partitionBy("coin_id").orderBy(F.unix_date("date"))
    later = [F.struct(F.lit(days).alias("days"),
                      pct(F.first("price_median").over(by_day.rangeBetween(days, days)), F.col("price_median")).alias("outcome"))
             for days in horizons]
    lengths = [F.struct(F.lit(tier).alias("tier"), F.col(f"consecutive_{tier}_change").alias("length")) for tier in TIERS]
    moved = (trends.select(F.array(*lengths).alias("lengths"), F.array(*later).alias("later")).select("lengths", F.inline("later"))
             .where("outcome is not null").select("days", "outcome", F.inline("lengths")))
    summed = moved.groupBy("tier", "days", "length").agg(
        F.count(F.lit(1)).alias("outcomes"), F.count_if(F.col("outcome") > 0).alias("risen"), F.sum("outcome").alias("total"))
    usual = Window.partitionBy("tier", "days")
    return summed.select("tier", "days", "length", "outcomes", (F.col("risen") / F.col("outcomes")).alias("rose"),
                         (F.col("total") / F.col("outcomes")).alias("mean_change"),
                         (F.sum("total").over(usual) / F.sum("outcomes").over(usual)).alias("usual_change"))
