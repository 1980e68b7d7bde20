"""Which feed token a listed coin stands for, since many tokens share a ticker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.operators.maintenance import alike


def leading_tokens(quotes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per value of ``keys``: the token id that leads most hours, and the number of ids.

    The lowest rank leads an hour, then the lowest id. Quotes are reduced to one
    row per value and hour, and to one per value and id, before any are compared.
    """
    known = quotes.where(" and ".join(f"{key} <> ''" for key in keys))
    leaders = (known.groupBy(*keys, "date", "hour").agg(F.min(F.struct("rank", "id"))["id"].alias("id"))
               .select(*keys, "id", F.lit(1).alias("led")))
    hours = leaders.union(known.select(*keys, "id").distinct().withColumn("led", F.lit(0))).groupBy(*keys, "id").agg(F.sum("led").alias("led"))
    return (hours.groupBy(*keys).agg(F.min(F.struct((-F.col("led")).alias("led"), "id"))["id"].alias("id"), F.count("id").alias("candidates")))


def coin_token_links(coins: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each listed coin with its token's id, what they were matched on, and the number of tokens to choose from.

    Tokens with the coin's symbol and name come first, then those with its
    symbol, then those with its name; outer white space and the case of A to Z
    do not count. Coins meet one row per symbol or name, never single quotes.
    """
    spelled = quotes.select(alike("symbol").alias("like_symbol"), alike("name").alias("like_name"), "id", "rank", "date", "hour")
    linked = coins.select("coin_id", "symbol", "name", alike("symbol").alias("like_symbol"), alike("name").alias("like_name"))
    ways = {"both": ["like_symbol", "like_name"], "symbol": ["like_symbol"], "name": ["like_name"]}
    for way, keys in ways.items():
        found = leading_tokens(spelled, keys).select(*keys, F.struct("id", F.lit(way).alias("matched_on"), "candidates").alias(f"by_{way}"))
        linked = linked.join(found, keys, "left")
    best = F.coalesce(*(f"by_{way}" for way in ways))
    return linked.select("coin_id", "symbol", "name", best["id"].alias("id"), best["matched_on"].alias("matched_on"),
                         F.coalesce(best["candidates"], F.lit(0)).alias("candidates"))
