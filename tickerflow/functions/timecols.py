"""Time columns without time-zone arithmetic.

All batch times are naive (``TIMESTAMP_NTZ``): the wall clock of the feed.
Every helper here works on the naive value directly, so results do not
depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_ts(date_col: str = "date", hour_col: str = "hour") -> Column:
    """Midnight of ``date`` plus ``hour`` hours, as a naive timestamp."""
    return F.expr(f"timestampadd(HOUR, `{hour_col}`, cast(`{date_col}` AS TIMESTAMP_NTZ))")


def _days(col: Column) -> Column:
    return F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("long")


def _micro_of_second(col: Column) -> Column:
    return (F.extract(F.lit("SECOND"), col) * F.lit(1_000_000)).cast("long")


def hour_index(ts: Column | str) -> Column:
    """Whole hours since the epoch: a long key for range frames and joins.

    Built from the date and hour fields, so it needs no time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return _days(col) * F.lit(24) + F.hour(col).cast("long")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a naive timestamp, from its fields."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return ((_days(col) * F.lit(24) + F.hour(col)) * F.lit(60) + F.minute(col)) \
        * F.lit(60_000_000) + _micro_of_second(col)


def truncate_to_second(ts: Column | str) -> Column:
    """Cut a naive timestamp down to its whole second (NULL stays NULL)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    frac = F.pmod(_micro_of_second(col), F.lit(1_000_000))
    return F.timestamp_add("MICROSECOND", -frac, col)


def hours_before(ts: Column, hours: int) -> Column:
    """``ts`` moved back by a whole number of hours."""
    return F.timestamp_add("HOUR", F.lit(-hours), ts)


def with_hour_ts(df, date_col: str = "date", hour_col: str = "hour", out: str = "ts"):
    """Add the hour timestamp ``out`` built from a date and an hour column."""
    return df.withColumn(out, hour_ts(date_col, hour_col))


def with_scrape_time(df, col: str = "scrape_time"):
    """Parse a fetch or scrape time and cut it to whole seconds.

    Text input is parsed with ``try_cast`` (ISO forms with ``T`` or a space);
    timestamps pass straight through. Unparsable text gives NULL.
    """
    field = df.schema[col].dataType.typeName()
    parsed = F.col(col)
    if field == "string":
        parsed = F.try_to_timestamp(F.regexp_replace(F.col(col), "T", " ")).cast("timestamp_ntz")
    elif field == "timestamp":
        parsed = F.col(col).cast("timestamp_ntz")
    return df.withColumn(col, truncate_to_second(parsed))
