"""What the articles write about: coins they mention, and words on the rise.

Articles come as one row per URL (url, date, content), see
:func:`tickerflow.operators.news.first_articles`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.session import materialize

# A word of letters and digits of any script, or one other sign.
TOKEN = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}\s]"
EDGE = r"[\p{L}\p{Nd}]"
LETTERS = r"\p{L}+"


def coin_terms(coins: DataFrame) -> DataFrame:
    """(coin_id, term): each coin's name and symbol as written; blank ones are left out."""
    return (coins.select("coin_id", F.explode(F.array("name", "symbol")).alias("term"))
            .where(F.col("term").isNotNull() & F.col("term").rlike(r"[^\s\p{Z}]")).distinct())


def coin_mentions(articles: DataFrame, coins: DataFrame) -> DataFrame:
    """Distinct (url, date, coin_id): articles that hold a coin's name or symbol.

    A term counts where it stands as written with no letter or digit next to
    it. Such a place holds every word of the term as a word of the article, so
    terms are looked up by one of their words, the one that fewest terms share:
    articles never meet coins they have nothing in common with, and "network"
    does not bring half the listing. A term of several words is then looked for
    in the texts of those articles alone.
    """
    words = coin_terms(coins).select("term").distinct().select(
        "term", F.explode(F.array_distinct(F.regexp_extract_all("term", F.lit(TOKEN), F.lit(0)))).alias("word"))
    shared = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    terms = (words.join(shared, "word").groupBy("term")
             .agg(F.min(F.struct("n", (-F.length("word")).alias("short"), "word")).alias("rarest"))
             .select("term", "rarest.word"))
    held = articles.select("url", F.explode(F.array_distinct(F.regexp_extract_all(
        "content", F.lit(TOKEN), F.lit(0)))).alias("word"))
    met = held.join(terms, "word")
    one_word = (F.col("word") == F.col("term")) & F.col("word").rlike(EDGE)
    whole = met.where(one_word).select("url", "term")
    quoted = F.concat(F.lit(r"\Q"), F.replace("term", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    pattern = F.concat(F.lit(f"(?<!{EDGE})"), quoted, F.lit(f"(?!{EDGE})"))
    longer = (met.where(~one_word).select("url", "term").join(articles.select("url", "content"), "url")
              .where(F.regexp_like("content", pattern)).select("url", "term"))
    return (whole.union(longer).join(coin_terms(coins), "term").select("url", "coin_id").distinct()
            .join(articles.select("url", "date"), "url"))


def coin_news_impact(articles: DataFrame, coins: DataFrame, trends: DataFrame) -> DataFrame:
    """Daily trends with the number of that day's articles mentioning the coin,
    and the coin's change that day and on its next day with prices."""
    counts = coin_mentions(articles, coins).groupBy("coin_id", "date").agg(F.count(F.lit(1)).alias("articles"))
    later = Window.partitionBy("coin_id").orderBy("date")
    return (trends.withColumn("next_change", F.lead("overall_change").over(later))
            .join(counts, ["coin_id", "date"], "left")
            .select("coin_id", "symbol", "date", F.coalesce("articles", F.lit(0)).cast("long").alias("articles"),
                    F.col("overall_change").alias("day_change"), "next_change"))


def trending_terms(articles: DataFrame, days: int = 7, top: int = 20) -> DataFrame:
    """Per date the ``top`` words whose share of articles rose most against the
    ``days`` latest earlier dates that have articles, taken together.

    Words are runs of letters in lower case. Each article is reduced to its
    distinct words and those to one count per date before anything is ordered.
    """
    words = F.array_distinct(F.transform(F.regexp_extract_all("content", F.lit(LETTERS), F.lit(0)), F.lower))
    counted = materialize(articles.select("date", F.explode(words).alias("word"))
                          .groupBy("date", "word").agg(F.count(F.lit(1)).alias("articles")))
    # A few rows: one per date.
    by_date = Window.orderBy("date")
    dates = (articles.groupBy("date").agg(F.count(F.lit(1)).alias("total"))
             .withColumn("day", F.row_number().over(by_date))
             .withColumn("earlier_total", F.sum("total").over(by_date.rowsBetween(-days, -1))))
    before = Window.partitionBy("word").orderBy("day").rangeBetween(-days, -1)
    share, earlier = F.col("articles") / F.col("total"), F.coalesce("earlier", F.lit(0)) / F.col("earlier_total")
    best = Window.partitionBy("date").orderBy(F.desc("rise"), "word")
    return (counted.join(dates, "date").withColumn("earlier", F.sum("articles").over(before))
            .where("earlier_total is not null")
            .select("date", "word", "articles", share.alias("share"), earlier.alias("earlier_share"),
                    F.round(share - earlier, 9).alias("rise"))
            .where("rise > 0").withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
            .select("date", "position", "word", "articles", "share", "earlier_share", "rise"))
