"""Table maintenance: rank rotation, retention, hour audits, daily compaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.timecols import epoch_micros, hour_ts, hours_before
from tickerflow.operators.prices import search_back


def rotate_ranks(coins: DataFrame, quotes: DataFrame, as_of: Column) -> DataFrame:
    """New coin listing: every rank moves to ``previous_rank``; coins quoted
    at ``as_of`` take the lowest quoted rank among their exact-symbol quotes,
    the others keep theirs. No coin is added or removed, and the result
    depends only on the inputs, so a rerun gives the same listing.
    """
    quoted = (quotes.where(hour_ts() == as_of)
              .groupBy("symbol").agg(F.min("rank").alias("_new_rank")))
    return (coins.join(quoted, "symbol", "left")
            .select("coin_id",
                    F.coalesce(F.col("_new_rank"), F.col("rank")).cast("int").alias("rank"),
                    F.col("rank").alias("previous_rank"), "symbol", "name"))


def alike(symbol: str = "symbol") -> Column:
    """Equal for symbols that differ only in outer white space or the case of A to Z."""
    trimmed = F.regexp_replace(symbol, r"(?U)^\s+|\s+$", "")
    return F.translate(trimmed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def add_unlisted_coins(coins: DataFrame, quotes: DataFrame) -> DataFrame:
    """The coin listing plus one row per quoted symbol that it lacks.

    Alike spellings are one symbol, written as in most quotes (the lowest on a
    tie); rank and name come from that spelling's latest quote. New coins get
    ids above all present ones, and present rows stay as they are, so running it
    on its own output adds nothing. Quotes are reduced per spelling before
    spellings are compared.
    """
    latest = F.min(F.struct(
        (-F.unix_date("date")).alias("day"), (-F.col("hour")).alias("hour"), F.col("rank").isNull().alias("no_rank"), "rank",
        F.col("id").isNull().alias("no_id"), "id", (-epoch_micros("landed_at")).alias("landed"),
        F.col("name").isNull().alias("no_name"), "name"))
    spellings = (quotes.where("symbol is not null").groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), latest.alias("quote"))
                 .withColumn("alike", alike()).where("alike != ''"))
    unlisted = spellings.join(coins.select(alike().alias("alike")).distinct(), "alike", "left_anti")
    chosen = (unlisted.groupBy("alike").agg(F.min(F.struct((-F.col("n")).alias("n"), "symbol", "quote")).alias("best"))
              .repartitionByRange("alike").sortWithinPartitions("alike"))
    above = coins.agg(F.coalesce(F.max("coin_id"), F.lit(0)).alias("top"))
    new = chosen.withColumn("nth", F.monotonically_increasing_id()).join(F.broadcast(above)).select(
        (F.col("top") + 1 + F.col("nth")).alias("coin_id"), F.col("best.quote.rank").cast("int").alias("rank"),
        F.lit(None).cast("int").alias("previous_rank"), "best.symbol", "best.quote.name")
    return coins.select("coin_id", "rank", "previous_rank", "symbol", "name").union(new)


def rank_movers(prices: DataFrame, as_of: Column, previous: Column) -> DataFrame:
    """Coins with a row in the prices fact at both ``previous`` and
    ``as_of``: their rank at each hour and ``rank_change`` (previous minus
    current, so a climb is positive; NULL when either rank is missing)."""
    ts = hour_ts()
    now = prices.where(ts == as_of).select("coin_id", "symbol", "rank")
    before = prices.where(ts == previous).select("coin_id", F.col("rank").alias("previous_rank"))
    return (now.join(before, "coin_id")
            .select("coin_id", "symbol", "previous_rank", "rank",
                    (F.col("previous_rank") - F.col("rank")).alias("rank_change")))


def retention_cutoff(as_of: Column, days: int) -> Column:
    return hours_before(as_of, 24 * days)


def expired(as_of: Column, days: int, compat: bool = False) -> Column:
    """Whether a row of a date/hour table is past retention.

    Default: the row's hour timestamp is at or before ``as_of - days``.
    ``compat=True`` is the legacy split test ``date <= cutoff date AND hour
    <= cutoff hour``, under which later hours of older days survive.
    """
    cutoff = retention_cutoff(as_of, days)
    if compat:
        return (F.col("date") <= F.to_date(cutoff)) & (F.col("hour") <= F.hour(cutoff))
    return hour_ts() <= cutoff


def apply_retention(df: DataFrame, as_of: Column, days: int = 31, compat: bool = False) -> DataFrame:
    """Rows still retained at ``as_of``."""
    return df.where(~expired(as_of, days, compat))


def expired_hours(df: DataFrame, as_of: Column, days: int = 31, compat: bool = False) -> DataFrame:
    """Distinct ``(date, hour)`` pairs of a date/hour table past retention:
    the partitions a storage lifecycle rule may remove."""
    return df.select("date", "hour").distinct().where(expired(as_of, days, compat))


def hour_gaps(quotes: DataFrame) -> DataFrame:
    """Batch hours with no rows between the first and the last batch hour.

    The hour grid is generated from the two bounds (its size is the time
    span in hours, not the data size) and anti-joined with the distinct
    batch hours, which a partial aggregate reduces before shuffling.
    """
    seen = quotes.select(hour_ts().alias("ts")).distinct()
    bounds = seen.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    grid = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    return (grid.join(seen, "ts", "left_anti")
            .select(F.to_date("ts").alias("date"), F.hour("ts").cast("int").alias("hour")))


def coin_hour_gaps(prices: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per coin, the batch hours between its first and last row in the
    prices fact where the feed delivered quotes but the coin has no row.

    Hours the whole feed missed are left to :func:`hour_gaps`. Each coin's
    span is exploded to its hours (the grid is as large as the fact, and a
    coin's span is bounded by the history, not by quote volume), kept to the
    hours the feed delivered and anti-joined with the fact on coin and
    hour: equi-joins only, no pairing of coins with hours.
    """
    have = prices.select("coin_id", "symbol", hour_ts().alias("ts"))
    spans = have.groupBy("coin_id", "symbol").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    grid = spans.select("coin_id", "symbol",
                        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    delivered = quotes.select(hour_ts().alias("ts")).distinct()
    return (grid.join(delivered, "ts", "left_semi")
            .join(have.select("coin_id", "ts"), ["coin_id", "ts"], "left_anti")
            .select("coin_id", "symbol", F.to_date("ts").alias("date"),
                    F.hour("ts").cast("int").alias("hour")))


def hours_present(quotes: DataFrame) -> DataFrame:
    """Distinct ``(date, hour)`` pairs that have rows."""
    return quotes.select("date", "hour").distinct()


def find_complete_day(quotes: DataFrame):
    """The latest date whose 24 hours all have rows, searched from the newest day backwards; None if there is none."""
    def latest(part: DataFrame):
        per_day = hours_present(part).groupBy("date").agg(F.count("hour").alias("n"))
        return per_day.where(F.col("n") == 24).agg(F.max("date").alias("d")).first()["d"]

    return search_back(quotes.select("date", "hour"), latest)


class MissingHoursError(ValueError):
    """A day cannot be compacted because some batch hours have no rows."""

    def __init__(self, date, hours):
        self.date, self.hours = date, list(hours)
        super().__init__(f"{date}: no rows for hour(s) {', '.join(map(str, self.hours))}")


def missing_hours_of(quotes: DataFrame, date) -> list[int]:
    """The hours 0-23 of ``date`` without rows (at most 24 values)."""
    have = hours_present(quotes.where(F.col("date") == F.lit(date)))
    grid = quotes.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    gaps = grid.join(have.select("hour"), "hour", "left_anti").orderBy("hour")
    return [r["hour"] for r in gaps.collect()]


def compact_day(quotes: DataFrame, date) -> DataFrame:
    """All rows of ``date`` as one dataset, refusing a day with a missing
    hour. Nothing is deduplicated: repeats and corrections are kept."""
    gaps = missing_hours_of(quotes, date)
    if gaps:
        raise MissingHoursError(date, gaps)
    return quotes.where(F.col("date") == F.lit(date))
