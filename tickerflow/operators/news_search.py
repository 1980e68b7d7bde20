"""A stored index of the articles' words, and searches that read only their part of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators.news_terms import LETTERS
from tickerflow.session import materialize
from tickerflow.sources.files import clustered_for_write

SHARDS = 64


def index_words(articles: DataFrame) -> DataFrame:
    """One row per article (url, source, date, content) and distinct word, with its count and relevance.

    Relevance is BM25 with k1 = 1.2 and b = 0.75: words that few articles hold
    weigh more, and so do repeated words, less so in long articles.
    """
    words = articles.select("url", "source", "date", F.transform(
        F.regexp_extract_all("content", F.lit(LETTERS), F.lit(0)), F.lower).alias("words"))
    counted = materialize(words.select("url", "source", "date", F.size("words").alias("length"), F.explode("words").alias("word"))
                          .groupBy("url", "source", "date", "length", "word").agg(F.count(F.lit(1)).alias("occurrences")))
    holding = counted.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    corpus = words.agg(F.count(F.lit(1)).alias("total"), F.avg(F.size("words")).alias("mean_length"))
    rarity = F.log(1 + (F.col("total") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = F.col("occurrences") * 2.2 / (F.col("occurrences") + 1.2 * (0.25 + 0.75 * F.col("length") / F.col("mean_length")))
    # The corpus is one row.
    return (counted.join(holding, "word").join(F.broadcast(corpus))
            .select("word", "url", "source", "date", "occurrences", (rarity * weight).alias("score")))


def _shard(word: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(shards)).cast("int")


def write_index(index: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Store the index in one folder per shard of words, each file sorted by word."""
    (clustered_for_write(index.withColumn("shard", _shard(F.col("word"), shards)), ["shard"])
     .sortWithinPartitions("shard", "word").write.partitionBy("shard").parquet(path))


def search(spark: SparkSession, path: str, words: Sequence[str], shards: int = SHARDS) -> DataFrame:
    """Articles holding any of ``words``, the most relevant first. Only the words' shards are read."""
    wanted = [F.lower(F.lit(word)) for word in words]
    found = spark.read.parquet(path).where(F.col("shard").isin([_shard(word, shards) for word in wanted]) & F.col("word").isin(wanted))
    return found.groupBy("url", "source", "date").agg(F.sum("score").alias("score")).orderBy(F.desc("score"), "url")
