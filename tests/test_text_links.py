"""Text clean-up, link rules and HTML scanning against hand-worked strings."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickerflow import schemas
from tickerflow.functions import html as H
from tickerflow.functions import links as L
from tickerflow.functions import text as X
from tickerflow.functions.names import pascal_name, snake_name
from tickerflow.functions.timecols import truncate_to_second
from tickerflow.operators import news as N
from tickerflow.plans import news


# Made-up article snippets with awkward white space for the test, and their clean form.
ODD_TEXTS = {
    " T \n\n a b  c\t": "T\na b\nc",
    "Title\r\nline one line  two   three\x1cend": "Title\nline one line\ntwo\nthree\nend",
    "\xa0lead\xa0\n\tTab\tin\t\n\u3000wide\u3000": "lead\nTab\tin\nwide",
    "x\x1f\ny\x0bz\x0cw\x85v": "x\ny\nz\nw\nv",
    "": "",
    "only": "only",
    "a   b    c": "a\nb\nc",
    "één  twee drie": "één\ntwee drie",
}


def test_normalize_text(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "t string")
    assert {r["t"]: r["c"] for r in df.select("t", X.normalize_text("t").alias("c")).collect()} == ODD_TEXTS


def test_title_and_body(spark):
    want = {
        "T\nb b\naaa": "T\nb b",  # the first of two longest lines
        "only": "only\nonly",
        "T\xa0x\nlong\xa0line here\nshort": "T\xa0x\nlong line here",
        "a\nbb\ncc": "a\nbb",
        "": "\n",
    }
    df = spark.createDataFrame([(t,) for t in want], "t string")
    assert {r["t"]: r["c"] for r in df.select("t", X.title_and_body("t").alias("c")).collect()} == want


@pytest.mark.parametrize("page", ["<p>kept<![foo[x]]>", "<p>kept<![ x]>"])  # made-up malformed declarations
def test_malformed_declaration_keeps_the_text_before_it(page):
    assert H.visible_text(page).startswith("kept")


@pytest.mark.parametrize("declaration", ["<![foo[x]]>", "<![ x]>", "<![]>"])  # made-up malformed declarations
def test_malformed_declaration_keeps_text_and_links_after_it(declaration):
    page = f"<p>a</p><p>b</p>{declaration}<p>c</p><a href='/k'>d</a>"
    assert H.visible_text(page) == "abcd"
    assert H.anchor_hrefs(page) == ["/k"]


def test_unclosed_tags_take_linear_time():
    page = H.scan("<nav><p>" + "<p>word" * 50_000 + "<a href='x'>" + "</nav><a href='y'>")
    assert page.anchors == [("x", True), ("y", False)]


def test_longest_line_and_boilerplate(spark):
    df = spark.createDataFrame([("ab\nxyz\nuvw",), ("a$0%b",), ("24h$0n/aNaN%x24h$0NaN%",)], "t string")
    rows = df.select(X.longest_line("t").alias("l"),
                     X.strip_boilerplate("t").alias("s"),
                     X.strip_boilerplate("t", ["$0%"]).alias("s2")).collect()
    assert rows[0]["l"] == "xyz"
    assert rows[1]["s2"] == "ab"
    assert rows[2]["s"] == "x"


LINK_CASES = [
    # href, slug keeps, blocklist (authors, #) keeps, resolved on base, resolved on origin
    ("/", False, False, "https://n.example/news/", "https://n.example/"),
    ("/big-move", True, True, "https://n.example/news/big-move", "https://n.example/big-move"),
    ("/big-move/", False, True, "https://n.example/news/big-move", "https://n.example/big-move"),
    ("/authors/a-b", False, False, "https://n.example/news/authors/a-b",
     "https://n.example/authors/a-b"),
    ("https://n.example/news/x-y/", False, True, "https://n.example/news/x-y",
     "https://n.example/https://n.example/news/x-y"),
]


def test_link_rules(spark):
    base = "https://n.example/news/"
    df = spark.createDataFrame([(c[0],) for c in LINK_CASES], "href string")
    h, b = F.col("href"), F.lit(base)
    out = df.select("href", L.is_slug(h).alias("slug"),
                    L.is_unblocked(h, ["authors", "#"]).alias("open"),
                    L.resolve_on_base(h, b).alias("on_base"),
                    L.resolve_on_origin(h, b).alias("on_origin")).collect()
    got = {r["href"]: (r["slug"], r["open"], r["on_base"], r["on_origin"]) for r in out}
    for href, slug, open_, on_base, on_origin in LINK_CASES:
        assert got[href] == (slug, open_, on_base, on_origin), href


def test_origin_keeps_port_and_spaces(spark):
    df = spark.createDataFrame([("https://q.example:8443/r/",), ("https://w.example/c/ d/",)], "u string")
    got = [r[0] for r in df.select(L.resolve_on_origin(F.lit("/a-b/"), F.col("u"))).collect()]
    assert got == ["https://q.example:8443/a-b", "https://w.example/a-b"]


def test_html_scan_golden():
    page = "<title>T</title><script>x</script><nav>N</nav><!--c--><p>a &amp; b</p>"
    assert H.visible_text(page) == "TNa & b"
    links = '<nav><a href="/n">N</a></nav><a>x</a><a href="/k">K</a>'
    assert H.anchor_hrefs(links) == ["/k"]
    assert H.anchor_hrefs(links, skip_nav=False) == ["/n", "/k"]


def test_html_scan_odd_markup():
    # Made-up markup: a script holding a fake anchor and a closing tag, an
    # unclosed nav closed by its parent, entities and an unclosed paragraph.
    page = ('<div><nav><a href="/in-nav">x</a></div><a href="/after">y</a>'
            '<script>var s = "<a href=\'/fake\'></a></p>";</script>'
            '<p>caf&eacute;&nbsp;&#8217;q<p>open<style>.a{}</style>end')
    assert H.anchor_hrefs(page) == ["/after"]
    assert H.visible_text(page) == "xycaf\xe9\xa0’qopenend"
    assert H.anchor_hrefs(None) is None
    assert H.anchor_hrefs('<a href>e</a><a href="">f</a>') == ["", ""]


def test_html_udfs_match_helpers(spark):
    pages = ["<p>a<b>b</b></p>", None, "<a href='/x-y'>k</a><nav><a href='/n'>n</a></nav>"]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, h string")
    out = {r["i"]: r for r in df.select("i", H.html_text("h").alias("t"),
                                       H.content_hrefs("h").alias("a")).collect()}
    for i, p in enumerate(pages):
        assert out[i]["t"] == H.visible_text(p)
        assert (out[i]["a"] if out[i]["a"] is None else list(out[i]["a"])) == H.anchor_hrefs(p)


@pytest.mark.parametrize("udf,plain", [(H.html_text, H.visible_text), (H.content_hrefs, H.anchor_hrefs)])
def test_large_batches_come_back_in_small_pieces(udf, plain):
    pages = [None if i % 7 == 0 else f"<p>page {i}<a href='/a-{i}'>x</a></p>" for i in range(3 * H.PIECE_ROWS + 5)]
    pieces = list(udf.func(iter([pa.array(pages[:300]), pa.array(pages[300:])])))
    assert max(map(len, pieces)) <= H.PIECE_ROWS
    assert [value for piece in pieces for value in piece.to_pylist()] == [plain(page) for page in pages]


def test_articles_are_parsed_once(spark):
    sources = spark.createDataFrame([("s", "http://s/", None, "slug")], "source string, url string, subsections string, rule_family string")
    pages = spark.createDataFrame([(1, "s", "http://s/a-b", dt.datetime(2026, 1, 5), 200, "<p>text</p>")], schemas.WEB_PAGES)
    articles = N.first_articles(pages, sources)
    assert [r["content"] for r in articles.collect()] == ["text"]
    plan = articles._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_sections_and_sources(spark):
    sources = spark.createDataFrame(
        [("s", "https://n.example/{}", "a,b", "slug"), ("s", "https://z.example/{}", "c", "slug"),
         ("t", "https://t.example/", None, "blocklist_short"),
         ("u", "https://u.example/{}/", "x,", "blocklist_long")],
        "source string, url string, subsections string, rule_family string")
    seeds = sorted((r["source"], r["seed_url"]) for r in N.expand_sections(sources).collect())
    assert ("s", "https://n.example/a") in seeds and ("s", "https://n.example/b") in seeds
    assert ("t", "https://t.example/") in seeds and ("u", "https://u.example//") in seeds
    picked = {r["source"]: r["url"] for r in N.pick_sources(sources).collect()}
    assert picked["s"] == "https://n.example/{}"
    assert N.pick_sources(sources, ["t", "nope"]).count() == 1


def test_names_and_scrape_time(spark):
    assert [pascal_name(n) for n in ("coin_id", "marketCap", "volume_24h")] == \
        ["CoinId", "MarketCap", "Volume24h"]
    assert [snake_name(n) for n in ("Price25Perc", "Min24hChange", "already_snake")] == \
        ["price25_perc", "min24h_change", "already_snake"]
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 20, 30, 999999),), (None,)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(truncate_to_second("t")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 10, 20, 30), None]


@pytest.mark.parametrize("family,href,kept", [
    ("slug", "/a-b", True), ("slug", "/a/b-c", False), ("blocklist_long", "/page-2", False),
    ("blocklist_long", "/x-y", True), ("blocklist_short", "/tags/x", False),
    ("blocklist_short", "/page-2", True), ("unknown", "/x-y", False)])
def test_family_filter(spark, family, href, kept):
    row = spark.range(1).select(L.family_filter(F.lit(family), F.lit(href)).alias("k")).first()
    assert row["k"] is kept


def test_distinct_links_are_the_ruled_links_once(spark, tmp_path):
    # Made-up section pages of one source that takes article slugs.
    page = '<nav><a href="in-nav">n</a></nav><a href="/a-b/">x</a><a href="/a-b">x</a><a href="about">y</a><a href="c-d">z</a>'
    at = dt.datetime(2026, 1, 5)
    spark.createDataFrame([("s", "http://s/{}/", "x,y", "slug"), ("t", "http://t/", None, "slug")],
                          "source string, url string, subsections string, rule_family string"
                          ).write.parquet(str(tmp_path / "news_sources.parquet"))
    spark.createDataFrame([(1, "s", "http://s/x/", at, 200, page), (2, "s", "http://s/x/", at, 200, page),
                           (3, "t", "http://t/", at, 200, page), (4, "t", "http://t/", at, 404, "<a href='e-f'>")],
                          schemas.WEB_PAGES).write.parquet(str(tmp_path / "web_pages.parquet"))
    links = news.run_distinct_links(spark, str(tmp_path))
    ruled = news.run_apply_site_rules(spark, str(tmp_path))
    assert links.columns == ["source", "url"]
    got = sorted(map(tuple, links.collect()))
    assert got == sorted({(r["source"], r["url"]) for r in ruled.collect()})
    assert len(got) == 4 and not any("nav" in url for _, url in got)
