"""News harvest: seeds, section links, unseen articles, cleaned text, ledger.

Stored fetches (``web_pages``) stand in for the network: a section page or
an article is the stored fetch of its URL. Links are filtered on the raw
href, resolved, deduplicated per source and checked against the ledger of
URLs already harvested; the ledger is shared by all sources. Only HTML
parsing runs in Python (Arrow batches); everything else is JVM expressions,
joins and aggregates, keyed by URL or page so no source lands on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions import html as H
from tickerflow.functions import links as L
from tickerflow.functions import text as X
from tickerflow.functions.timecols import truncate_to_second


# --- sources and seeds -----------------------------------------------------

def pick_sources(sources: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """One settings row per named source (all when ``names`` is None): the
    row with the lowest URL in code-point order."""
    if names is not None:
        sources = sources.where(F.col("source").isin(list(names)))
    best = F.min(F.struct("url", "subsections", "rule_family"))
    return (sources.groupBy("source").agg(best.alias("_b"))
            .select("source", "_b.url", "_b.subsections", "_b.rule_family"))


def expand_sections(sources: DataFrame) -> DataFrame:
    """One seed URL per comma piece of ``subsections`` (untrimmed, empty
    pieces kept): ``{}`` in the URL becomes the piece; NULL subsections give
    the URL unchanged."""
    piece = F.col("_piece")
    return (sources.withColumn("_piece", F.explode_outer(F.split("subsections", ",")))
            .withColumn("seed_url", F.when(piece.isNull(), F.col("url"))
                        .otherwise(F.replace(F.col("url"), F.lit("{}"), piece)))
            .drop("_piece"))


def seeds(sources: DataFrame) -> DataFrame:
    """Seed URLs of the picked settings row of every source, with its family."""
    return (expand_sections(pick_sources(sources))
            .select("source", "rule_family", F.col("seed_url").alias("url")).distinct())


def families(sources: DataFrame) -> DataFrame:
    """Rule family of every source, from its picked settings row."""
    return pick_sources(sources).select("source", "rule_family")


# --- pages and links -------------------------------------------------------

def section_pages(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Fetches with status 200 of any source's seed URL."""
    seed_urls = expand_sections(sources).select(F.col("seed_url").alias("url")).distinct()
    return pages.where(F.col("status") == 200).join(seed_urls, "url", "left_semi")


def latest_fetch(pages: DataFrame) -> DataFrame:
    """The latest status-200 fetch of every URL (later page id on a tie)."""
    ok = pages.where(F.col("status") == 200)
    latest = (ok.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("_l"))
              .select(F.col("_l.page_id").alias("page_id")))
    return ok.join(latest, "page_id", "left_semi")


def page_links(pages: DataFrame, skip_nav: bool = True, drop_self: bool = True) -> DataFrame:
    """One row per anchor href of each page, in document order (``pos``),
    repeats kept. ``skip_nav`` leaves out anchors inside nav; ``drop_self``
    drops hrefs equal to the page's own URL."""
    hrefs = H.content_hrefs if skip_nav else H.all_hrefs
    out = (pages.where(F.col("html").isNotNull())
           .select("page_id", "source", F.col("url").alias("page_url"),
                   F.posexplode(hrefs(F.col("html"))).alias("pos", "href")))
    if drop_self:
        out = out.where(F.col("href") != F.col("page_url"))
    return out


def with_family(links: DataFrame, sources: DataFrame) -> DataFrame:
    return links.join(families(sources), "source", "left")


def site_links(links: DataFrame) -> DataFrame:
    """Links kept by their family's filter, resolved by its resolver on the
    page URL. Needs ``rule_family``, ``href`` and ``page_url``."""
    fam, href, base = F.col("rule_family"), F.col("href"), F.col("page_url")
    return (links.where(L.family_filter(fam, href))
            .withColumn("url", L.family_resolver(fam, href, base)))


def unseen(links: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows whose ``url`` the ledger has not recorded (exact match)."""
    known = ledger.select("url").where(F.col("url").isNotNull()).distinct()
    return links.join(known, "url", "left_anti")


def discover_new_links(sources: DataFrame, pages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct ``(source, url)`` article links on each source's seed pages
    that the ledger has not seen."""
    seed = seeds(sources)
    seed_pages = (latest_fetch(pages.join(seed.select("url").distinct(), "url", "left_semi"))
                  .drop("source")
                  .join(seed, "url"))
    links = page_links(seed_pages.select("page_id", "source", "url", "html"))
    links = with_family(links, sources)
    found = site_links(links).select("source", "url").distinct()
    return unseen(found, ledger)


# --- articles --------------------------------------------------------------

def clean_text(content, family) -> F.Column:
    """The site cleaner of a rule family applied to normalised text."""
    return (F.when(family == L.SLUG, X.strip_boilerplate(content))
            .when(family.isin(L.LONG, L.SHORT), X.title_and_body(content))
            .otherwise(content))


def article_fetches(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Fetches of article URLs: every stored fetch whose URL is not a seed."""
    seed_urls = seeds(sources).select("url").distinct()
    return pages.join(seed_urls, "url", "left_anti")


def fetch_error():
    status = F.col("status")
    return (F.when(status.isNull(), F.lit("fetch failed"))
            .when(status != 200, F.concat(F.lit("HTTP status "), status.cast("string")))
            .when(F.col("html").isNull(), F.lit("empty body")))


def extract_articles(fetches: DataFrame, sources: DataFrame) -> DataFrame:
    """Cleaned article text per fetch, with a per-row error.

    A successful fetch (status 200 with a body) gets its visible text,
    normalised and cleaned by its source's rule; a failed one keeps its row
    with ``content`` NULL and the reason in ``error``.
    """
    fam = families(sources)
    rows = (fetches.join(fam, "source", "left")
            .withColumn("error", fetch_error()))
    text = F.when(F.col("error").isNull(), X.normalize_text(H.html_text(F.col("html"))))
    # A column of its own: the cleaners read the text several times, it is normalised once.
    return (rows.withColumn("_text", text)
            .withColumn("content", clean_text(F.col("_text"), F.col("rule_family")))
            .select("page_id", "url", "source",
                    truncate_to_second("fetched_at").alias("scrape_time"),
                    "content", "error",
                    F.to_date("fetched_at").alias("date"),
                    F.hour("fetched_at").cast("int").alias("hour")))


def first_articles(pages: DataFrame, sources: DataFrame) -> DataFrame:
    """Each article once (url, date, content, source): its earliest successful fetch,
    to the second, the lowest page_id on a tie. The fetch is chosen before any
    page is parsed, so fetching an article again costs and changes nothing."""
    fetches = successful(article_fetches(pages, sources))
    first = (fetches.groupBy("url").agg(F.min(F.struct(truncate_to_second("fetched_at"), "page_id")).alias("_f"))
             .select(F.col("_f.page_id").alias("page_id")))
    # Every successful fetch has content; a filter on it would parse each page a second time.
    return (extract_articles(fetches.join(first, "page_id", "left_semi"), sources)
            .select("url", "date", "content", "source"))


def successful(fetches: DataFrame) -> DataFrame:
    return fetches.where((F.col("status") == 200) & F.col("html").isNotNull())


def ledger_additions(fetches: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per successfully fetched URL the ledger lacks, stamped with
    its earliest successful fetch cut to whole seconds."""
    first = (successful(fetches).groupBy("url")
             .agg(F.min("fetched_at").alias("fetched_at")))
    return unseen(first, ledger).select("url", truncate_to_second("fetched_at").alias("scrape_time"))


def ledger_additions_from_articles(articles: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows for stored articles without an error that the ledger
    lacks, stamped with their earliest scrape time."""
    first = (articles.where(F.col("error").isNull()).groupBy("url")
             .agg(F.min("scrape_time").alias("scrape_time")))
    return unseen(first, ledger).select("url", "scrape_time")


def update_ledger(ledger: DataFrame, fetches: DataFrame) -> DataFrame:
    """The ledger as it is plus the additions; rerunning adds nothing."""
    return ledger.select("url", "scrape_time").unionByName(ledger_additions(fetches, ledger))


def ledger_coverage(fetches: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per source and fetch hour: distinct successful URLs, how many the
    ledger records, and whether all are recorded."""
    known = (ledger.select("url").where(F.col("url").isNotNull()).distinct()
             .withColumn("_recorded", F.lit(1)))
    urls = (successful(fetches)
            .select("source", F.to_date("fetched_at").alias("date"),
                    F.hour("fetched_at").cast("int").alias("hour"), "url")
            .distinct()
            .join(known, "url", "left"))
    return (urls.groupBy("source", "date", "hour")
            .agg(F.count("url").alias("fetched"), F.count("_recorded").alias("recorded"))
            .withColumn("complete", F.col("fetched") == F.col("recorded")))
