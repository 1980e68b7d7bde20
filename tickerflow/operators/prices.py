"""From landed quotes to the hourly prices fact, and simple slices of it.

The prices fact holds one row per ``(coin_id, date, hour)``. A quote belongs
to every coin whose symbol equals its own exactly (case and spaces count,
NULL never matches). When a coin has several quotes in one batch hour
(bridged copies sharing a ticker, corrections, repeated landings) the lowest
``(rank, id)`` wins and, among equal ones, the latest landing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.timecols import epoch_micros, hour_ts, hours_before

PRICE_COLUMNS = ["coin_id", "symbol", "rank", "price", "date", "hour"]


def nan_to_null(col: str = "price") -> Column:
    """NaN becomes NULL; it would otherwise pass ``!= 0`` and sort highest."""
    return F.when(F.isnan(F.col(col)), F.lit(None).cast("double")).otherwise(F.col(col))


def listed_prices(quotes: DataFrame, coins: DataFrame) -> DataFrame:
    """Quotes whose symbol is in the coin dimension, each once (semi-join)."""
    listed = coins.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    return quotes.join(listed, "symbol", "left_semi").select(*quotes.columns)


def attach_coin_id(quotes: DataFrame, coins: DataFrame) -> DataFrame:
    """Inner join on exact symbol; a symbol listed twice gives two rows."""
    keyed = coins.select("coin_id", "symbol").where(F.col("symbol").isNotNull())
    return (quotes.join(keyed, "symbol")
            .select("coin_id", "id", "symbol", "rank", "price", "date", "hour"))


def pick_hourly_quote(quotes: DataFrame) -> DataFrame:
    """One row per symbol and batch hour: lowest rank, lowest id, latest landing.

    Which quote wins depends on the quotes alone, so it is picked before coins
    are joined and a busy symbol never multiplies with its coins.

    A partial aggregate of a struct minimum, so a hot symbol-hour is reduced on
    every map task before the shuffle instead of being sorted in one task.
    A missing rank or id ranks after every present one.
    ``quotes`` needs ``symbol, id, rank, price, date, hour, landed_at``.
    """
    best = F.min(F.struct(
        F.col("rank").isNull().alias("no_rank"),
        F.col("rank").alias("rank"),
        F.col("id").isNull().alias("no_id"),
        F.col("id").alias("id"),
        (-epoch_micros("landed_at")).alias("late_first"),
        nan_to_null("price").alias("price"),
    ))
    return (quotes.where(F.col("symbol").isNotNull()).groupBy("symbol", "date", "hour")
            .agg(best.alias("_best"))
            .select("symbol", F.col("_best.rank").alias("rank"),
                    F.col("_best.price").alias("price"), "date", "hour"))


def key_to_coins(picked: DataFrame, coins: DataFrame) -> DataFrame:
    """Picked quotes for every coin listed under their exact symbol."""
    keyed = coins.select("coin_id", "symbol").where(F.col("symbol").isNotNull())
    return picked.join(keyed, "symbol").select(*PRICE_COLUMNS)


def canonical_prices(quotes: DataFrame, coins: DataFrame) -> DataFrame:
    """The prices fact from landed quotes and the coin dimension."""
    slim = quotes.select("id", "symbol", "rank", "price", "date", "hour", "landed_at")
    return key_to_coins(pick_hourly_quote(slim), coins)


def with_ts(prices: DataFrame) -> DataFrame:
    """Add the batch hour timestamp ``ts``."""
    return prices.withColumn("ts", hour_ts())


def latest_hour(df: DataFrame) -> Column:
    """Scalar subquery: the latest ``date + hour`` of a table."""
    return df.select(hour_ts().alias("ts")).agg(F.max("ts")).scalar()


def ts_literal(value) -> Column:
    """A naive timestamp as a literal column (NULL for None), built from its
    text so no time zone is involved."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def resolve_hour(hour: Column, df: DataFrame) -> Column:
    """Evaluate a one-value scalar (such as :func:`latest_hour`) once and
    return it as a literal. Literal bounds reach the Parquet reader, which
    then prunes partitions and skips row groups by their statistics."""
    return ts_literal(df.sparkSession.range(1).select(hour.alias("v")).first()["v"])


def since(quotes: DataFrame, as_of: Column, hours: int) -> DataFrame:
    """Rows of a date/hour table from the day of ``as_of - hours`` on: a
    date bound the scan can prune with; exact hours are filtered later."""
    return quotes.where(F.col("date") >= F.to_date(hours_before(as_of, hours)))


def latest_listed_hour(quotes: DataFrame, coins: DataFrame) -> Column:
    """Latest batch hour among quotes that key to some coin.

    Equal to the latest hour of the prices fact, computed without the
    per-hour pick: picking never removes a coin-hour.
    """
    return latest_hour(listed_prices(quotes.select("symbol", "date", "hour"), coins))


def find_latest_listed_hour(quotes: DataFrame, coins: DataFrame) -> Column:
    """:func:`latest_listed_hour` resolved to a literal without reading the
    whole history (see :func:`find_latest_hour`)."""
    return find_latest_hour(quotes, coins)


def find_latest_hour(quotes: DataFrame, coins: DataFrame | None = None) -> Column:
    """The latest batch hour of ``quotes`` (of those keying to ``coins``
    when given) as a literal, without reading the whole history; the answer is
    the same as over all rows (see :func:`search_back`)."""
    cols = ["date", "hour"] if coins is None else ["symbol", "date", "hour"]

    def latest(part: DataFrame):
        part = part if coins is None else listed_prices(part, coins)
        return part.agg(F.max(hour_ts()).alias("v")).first()["v"]

    return ts_literal(search_back(quotes.select(*cols), latest))


def search_back(rows: DataFrame, find: Callable[[DataFrame], object]):
    """What ``find`` returns for the newest days of ``rows`` that give anything; None if none do.

    The newest day is searched first, then spans twice as long each time, each
    step reading only the days not yet seen, until something turns up or the
    first day is passed. A scheduled run over a date-partitioned history thus
    reads about one day, and never more than twice the days it needs.
    """
    dates = rows.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    first, upper = dates["lo"], dates["hi"]
    span, stop = 1, None
    while upper is not None:
        start = upper - timedelta(days=span - 1)
        part = rows.where(F.col("date") >= F.lit(start))
        if stop is not None:
            part = part.where(F.col("date") < F.lit(stop))
        found = find(part)
        if found is not None or start <= first:
            return found
        stop, span = start, span * 2
    return None


def valid_prices(df: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """Rows with a usable price: not NULL, not NaN, not zero; negatives stay."""
    out = df.where(F.col("price").isNotNull() & ~F.isnan("price") & (F.col("price") != 0))
    if symbols is not None:
        out = out.where(F.col("symbol").isin(list(symbols)))
    return out


def at_hour(prices: DataFrame, ts: Column) -> DataFrame:
    """Rows of the prices fact at exactly one batch hour."""
    return prices.where(hour_ts() == ts)


def trailing(prices: DataFrame, as_of: Column, days: int) -> DataFrame:
    """Rows whose batch hour lies in ``[as_of - days, as_of]``, ends included."""
    ts = hour_ts()
    return prices.where((ts >= hours_before(as_of, 24 * days)) & (ts <= as_of))
