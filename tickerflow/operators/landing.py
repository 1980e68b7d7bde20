"""Landed quote text to typed quotes.

The feed lands each hour as delimited text with the host platform flattened
into ``platform.name`` and ``platform.token_address`` columns. Reading it
back by header name rebuilds the typed quote table; the platform struct is
NULL when both of its parts are empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow import schemas
from tickerflow.sources.files import scan_delimited, write_partitioned

PLATFORM_PARTS = ["platform.name", "platform.token_address"]

# The landed text layout: flat quote columns plus the two platform parts.
LANDED_TEXT = T.StructType(
    [f for f in schemas.QUOTES.fields if f.name not in ("platform", "date", "hour", "landed_at")]
    + [T.StructField(p, T.StringType()) for p in PLATFORM_PARTS]
    + [schemas.QUOTES["date"], schemas.QUOTES["hour"], schemas.QUOTES["landed_at"]])


def flatten_platform(quotes: DataFrame) -> DataFrame:
    """Quotes in the landed text layout."""
    return quotes.select(*[F.col(f.name) for f in LANDED_TEXT.fields if f.name not in PLATFORM_PARTS
                           and f.name not in ("date", "hour", "landed_at")],
                         F.col("platform.name").alias(PLATFORM_PARTS[0]),
                         F.col("platform.token_address").alias(PLATFORM_PARTS[1]),
                         "date", "hour", "landed_at")


def quotes_from_text(landed: DataFrame) -> DataFrame:
    """Typed quotes from the landed text layout; empty platform parts are
    NULL, and a platform with no part at all is NULL."""
    name = F.nullif(F.col(f"`{PLATFORM_PARTS[0]}`"), F.lit(""))
    addr = F.nullif(F.col(f"`{PLATFORM_PARTS[1]}`"), F.lit(""))
    platform = F.when(name.isNull() & addr.isNull(), F.lit(None).cast(schemas.PLATFORM)) \
        .otherwise(F.struct(name.alias("name"), addr.alias("token_address")))
    return landed.select(*[platform.alias("platform") if f.name == "platform" else F.col(f.name)
                           for f in schemas.QUOTES.fields])


def ingest_hour(spark: SparkSession, text_path: str, out_path: str, sep: str = ",") -> DataFrame:
    """Convert one landed hour of quote text to Parquet partitioned by date
    and hour; a rerun of the hour replaces its partition."""
    quotes = quotes_from_text(scan_delimited(spark, text_path, LANDED_TEXT, sep))
    write_partitioned(quotes, out_path)
    return quotes
