"""Link filters and resolvers of the news sites, as column expressions.

Each site follows one rule family, naming its link filter, its resolver and
its article cleaner:

* ``slug``            slug filter, resolve on the page URL, strip boilerplate
* ``blocklist_long``  long block list, resolve on the page URL, title and body
* ``blocklist_short`` short block list, resolve on the page origin, title and body

Filters test the raw href; terms are case-sensitive substrings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path fragments of links that are not articles, per block list.
LONG_BLOCKLIST = [
    "facebook", "twitter", "pinterest", "instagram", "youtube", "linkedin", "about", "authors",
    "job-openings", "advertise-with-us", "contact-us", "terms-and-conditions", "privacy-policy",
    "page", "#", "category",
]
SHORT_BLOCKLIST = [
    "price-index", "authors", "youtube", "advertise-with-bitcoins", "login", "careers", "tags", "#",
]

SLUG, LONG, SHORT = "slug", "blocklist_long", "blocklist_short"
FAMILIES = (SLUG, LONG, SHORT)


def is_slug(href: Column) -> Column:
    """A hyphen, no ``http``, and no ``/`` after the first character."""
    return (href.contains("-") & ~href.contains("http")
            & ~F.substring(href, 2, 1 << 30).contains("/") & (href != "/"))


def is_unblocked(href: Column, terms: Sequence[str]) -> Column:
    """Not the root link and containing none of ``terms``."""
    hit = F.lit(False)
    for term in terms:
        hit = hit | href.contains(term)
    return (href != "/") & ~hit


def strip_slashes(href: Column) -> Column:
    return F.btrim(href, F.lit("/"))


def resolve_on_base(href: Column, base: Column) -> Column:
    """The slash-stripped href if it contains ``base``, else ``base`` directly
    followed by it (an off-site absolute link still gets the prefix)."""
    h = strip_slashes(href)
    return F.when(h.contains(base), h).otherwise(F.concat(base, h))


def url_origin(url: Column) -> Column:
    """``scheme://authority`` of a URL, authority (host and port) as written.

    A pattern rather than a URI parser, so a section path with a space in it
    does not make the whole URL unreadable.
    """
    scheme = F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1))
    authority = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    return F.concat(scheme, F.lit("://"), authority)


def resolve_on_origin(href: Column, base: Column) -> Column:
    """Origin of ``base``, ``/``, then the slash-stripped href (absolute hrefs
    get the prefix too)."""
    return F.concat(url_origin(base), F.lit("/"), strip_slashes(href))


def family_filter(family: Column, href: Column) -> Column:
    return (F.when(family == SLUG, is_slug(href))
            .when(family == LONG, is_unblocked(href, LONG_BLOCKLIST))
            .when(family == SHORT, is_unblocked(href, SHORT_BLOCKLIST))
            .otherwise(F.lit(False)))


def family_resolver(family: Column, href: Column, base: Column) -> Column:
    return (F.when(family == SHORT, resolve_on_origin(href, base))
            .otherwise(resolve_on_base(href, base)))
