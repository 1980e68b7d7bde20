"""News reports read from stored tables (``news_sources``, ``web_pages``,
``scrape_ledger``). ``*_SQL`` constants state the results that need no HTML
parsing in plain SQL over tables of the same names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions import html as H
from tickerflow.functions import links as L
from tickerflow.functions import text as X
from tickerflow.functions.timecols import with_scrape_time
from tickerflow.operators import news as N
from tickerflow.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


def run_pick_sources(spark: SparkSession, root: str) -> DataFrame:
    """One settings row per source."""
    return N.pick_sources(_t(spark, root, "news_sources"))


def run_expand_sections(spark: SparkSession, root: str) -> DataFrame:
    """Seed URL per section of every settings row."""
    return N.expand_sections(_t(spark, root, "news_sources")).select("source", "url", "seed_url")


def run_unseen_links(spark: SparkSession, root: str) -> DataFrame:
    """Stored fetches whose URL the ledger has not recorded."""
    pages = _t(spark, root, "web_pages").select("page_id", "url")
    return N.unseen(pages, _t(spark, root, "scrape_ledger")).select("page_id", "url")


def run_with_scrape_time(spark: SparkSession, root: str) -> DataFrame:
    """Ledger times cut to whole seconds."""
    return with_scrape_time(_t(spark, root, "scrape_ledger"))


def run_longest_line(spark: SparkSession, root: str) -> DataFrame:
    """Longest line of each stored page body."""
    pages = _t(spark, root, "web_pages").where(F.col("html").isNotNull())
    return pages.select("page_id", X.longest_line("html").alias("line"))


def _texts(spark, root) -> DataFrame:
    pages = _t(spark, root, "web_pages").where(F.col("html").isNotNull())
    return pages.select("page_id", "source", H.html_text(F.col("html")).alias("text"))


def run_html_text(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every stored page."""
    return _texts(spark, root).select("page_id", "text")


def run_normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Visible text split into clean lines."""
    return _texts(spark, root).select("page_id", X.normalize_text("text").alias("content"))


def run_strip_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Normalised text without ticker-widget remnants."""
    return _texts(spark, root).select(
        "page_id", X.strip_boilerplate(X.normalize_text("text")).alias("content"))


def run_title_and_body(spark: SparkSession, root: str) -> DataFrame:
    """Normalised text reduced to its first and longest lines."""
    return _texts(spark, root).select(
        "page_id", X.title_and_body(X.normalize_text("text")).alias("content"))


def _ok_pages(spark, root) -> DataFrame:
    return _t(spark, root, "web_pages").where(F.col("status") == 200)


def run_slug_links(spark: SparkSession, root: str) -> DataFrame:
    """Anchors of status-200 pages that look like article slugs."""
    links = N.page_links(_ok_pages(spark, root), drop_self=False)
    return links.where(L.is_slug(F.col("href"))).select("page_id", "source", "href")


def run_unblocked_links(spark: SparkSession, root: str) -> DataFrame:
    """Anchors of status-200 pages that pass their source's block list."""
    links = N.with_family(N.page_links(_ok_pages(spark, root), drop_self=False),
                          _t(spark, root, "news_sources"))
    href = F.col("href")
    keep = F.when(F.col("rule_family") == L.SHORT, L.is_unblocked(href, L.SHORT_BLOCKLIST)) \
        .otherwise(L.is_unblocked(href, L.LONG_BLOCKLIST))
    return links.where(keep).select("page_id", "source", "href")


def _section_links(spark, root) -> DataFrame:
    sources = _t(spark, root, "news_sources")
    return N.page_links(N.section_pages(_t(spark, root, "web_pages"), sources))


def run_extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Raw hrefs of section pages, outside script, style and nav."""
    return _section_links(spark, root).select("page_id", "source", "href")


def run_resolve_on_base(spark: SparkSession, root: str) -> DataFrame:
    """Section-page hrefs resolved on the page URL."""
    links = _section_links(spark, root)
    return links.select("page_id", "href",
                        L.resolve_on_base(F.col("href"), F.col("page_url")).alias("url"))


def run_resolve_on_origin(spark: SparkSession, root: str) -> DataFrame:
    """Section-page hrefs resolved on the page origin."""
    links = _section_links(spark, root)
    return links.select("page_id", "href",
                        L.resolve_on_origin(F.col("href"), F.col("page_url")).alias("url"))


def run_apply_site_rules(spark: SparkSession, root: str) -> DataFrame:
    """Section-page links kept and resolved by their source's rule family."""
    links = N.with_family(_section_links(spark, root), _t(spark, root, "news_sources"))
    return N.site_links(links).select("page_id", "source", "href", "url")


def run_distinct_links(spark: SparkSession, root: str) -> DataFrame:
    """Each source's section-page links, kept and resolved by its rules, once per URL."""
    return run_apply_site_rules(spark, root).select("source", "url").distinct()


def run_discover_new_links(spark: SparkSession, root: str) -> DataFrame:
    """Article links on the seed pages that the ledger has not seen."""
    return N.discover_new_links(_t(spark, root, "news_sources"), _t(spark, root, "web_pages"),
                                _t(spark, root, "scrape_ledger"))


def run_article_extract(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned article text per stored article fetch."""
    sources = _t(spark, root, "news_sources")
    return N.extract_articles(N.article_fetches(_t(spark, root, "web_pages"), sources), sources)


def run_news_ledger_update(spark: SparkSession, root: str) -> DataFrame:
    """The ledger plus successfully fetched article URLs it lacks."""
    sources = _t(spark, root, "news_sources")
    fetches = N.article_fetches(_t(spark, root, "web_pages"), sources)
    return N.update_ledger(_t(spark, root, "scrape_ledger"), fetches)


def run_ledger_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per source and fetch hour, how much of the fetched articles the ledger holds."""
    sources = _t(spark, root, "news_sources")
    fetches = N.article_fetches(_t(spark, root, "web_pages"), sources)
    return N.ledger_coverage(fetches, _t(spark, root, "scrape_ledger"))


_SEEDS_SQL = """
WITH picked AS (
    SELECT source, url, subsections, rule_family FROM (
        SELECT *, row_number() OVER (PARTITION BY source ORDER BY url) AS rn FROM news_sources) AS s
    WHERE rn = 1
),
seeds AS (
    SELECT source, CASE WHEN piece IS NULL THEN url ELSE replace(url, '{}', piece) END AS url
    FROM (SELECT source, url, unnest(CASE WHEN subsections IS NULL THEN [NULL]
                                          ELSE string_split(subsections, ',') END) AS piece
          FROM picked) AS e
),
fetches AS (SELECT * FROM web_pages WHERE url NOT IN (SELECT url FROM seeds)),
ok AS (SELECT * FROM fetches WHERE status = 200 AND html IS NOT NULL)
"""

PICK_SOURCES_SQL = _SEEDS_SQL + "SELECT source, url, subsections, rule_family FROM picked"

EXPAND_SECTIONS_SQL = """
SELECT source, url, CASE WHEN piece IS NULL THEN url ELSE replace(url, '{}', piece) END AS seed_url
FROM (SELECT source, url, unnest(CASE WHEN subsections IS NULL THEN [NULL]
                                      ELSE string_split(subsections, ',') END) AS piece
      FROM news_sources) AS e"""

UNSEEN_LINKS_SQL = """
SELECT page_id, url FROM web_pages
WHERE url NOT IN (SELECT url FROM scrape_ledger WHERE url IS NOT NULL)"""

WITH_SCRAPE_TIME_SQL = "SELECT url, date_trunc('second', scrape_time) AS scrape_time FROM scrape_ledger"

LONGEST_LINE_SQL = """
WITH lines AS (
    SELECT page_id, unnest(string_split(html, chr(10))) AS line,
           generate_subscripts(string_split(html, chr(10)), 1) AS pos
    FROM web_pages WHERE html IS NOT NULL
)
SELECT page_id, arg_min(line, [-length(line), pos]) AS line FROM lines GROUP BY page_id"""

NEWS_LEDGER_UPDATE_SQL = _SEEDS_SQL + """
SELECT url, scrape_time FROM scrape_ledger
UNION ALL
SELECT url, date_trunc('second', min(fetched_at)) FROM ok
WHERE url NOT IN (SELECT url FROM scrape_ledger WHERE url IS NOT NULL)
GROUP BY url"""

LEDGER_COVERAGE_SQL = _SEEDS_SQL + """
SELECT source, CAST(fetched_at AS DATE) AS date, CAST(hour(fetched_at) AS INTEGER) AS hour,
       count(DISTINCT url) AS fetched,
       count(DISTINCT CASE WHEN url IN (SELECT url FROM scrape_ledger WHERE url IS NOT NULL)
                           THEN url END) AS recorded,
       count(DISTINCT url) = count(DISTINCT CASE WHEN url IN (SELECT url FROM scrape_ledger
                                                              WHERE url IS NOT NULL)
                                                 THEN url END) AS complete
FROM ok GROUP BY ALL"""
