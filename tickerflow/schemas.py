"""Explicit schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

PLATFORM = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("token_address", T.StringType()),
])

# Flattened hourly quotes as landed from the price feed.
QUOTES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("volume_24h", T.DoubleType()),
    T.StructField("last_updated", T.TimestampNTZType()),
    T.StructField("platform", PLATFORM),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

# The same quotes without the nested column, for flat text formats.
FLAT_QUOTES = T.StructType([f for f in QUOTES.fields if f.name != "platform"])

# The coin dimension.
COINS = T.StructType([
    T.StructField("coin_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("previous_rank", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
])

# The hourly prices fact, one row per coin and batch hour.
PRICES = T.StructType([
    T.StructField("coin_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
])

# Five-number summary of one coin's usable prices on one day.
DAILY_SUMMARY = T.StructType([
    T.StructField("coin_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("min_price", T.DoubleType()),
    T.StructField("price25_perc", T.DoubleType()),
    T.StructField("price_median", T.DoubleType()),
    T.StructField("price75_perc", T.DoubleType()),
    T.StructField("max_price", T.DoubleType()),
])

# Landed raw feed responses.
PAYLOADS = T.StructType([
    T.StructField("batch_ts", T.TimestampNTZType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

# One record of a feed response body, as the feed sends it.
FEED_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("circulating_supply", T.DoubleType()),
    T.StructField("quote", T.StructType([
        T.StructField("USD", T.StructType([
            T.StructField("market_cap", T.DoubleType()),
            T.StructField("volume_24h", T.DoubleType()),
        ])),
    ])),
    T.StructField("platform", PLATFORM),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("last_updated", T.StringType()),
    T.StructField("self_reported:supply", T.DoubleType()),
])

# A whole feed response body.
FEED_BODY = T.StructType([
    T.StructField("status", T.StructType([
        T.StructField("timestamp", T.StringType()),
        T.StructField("error_code", T.IntegerType()),
        T.StructField("elapsed", T.IntegerType()),
        T.StructField("error_message", T.StringType()),
    ])),
    T.StructField("result", T.StructType([
        T.StructField("rows", T.ArrayType(FEED_RECORD)),
        T.StructField("count", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("pages", T.IntegerType()),
    ])),
])

NEWS_SOURCES = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("subsections", T.StringType()),
    T.StructField("rule_family", T.StringType()),
])

WEB_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

LEDGER = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("scrape_time", T.TimestampNTZType()),
])

ARTICLES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("scrape_time", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
])
