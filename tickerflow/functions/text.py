"""Article text clean-up as JVM column expressions (no Python per row).

Line breaks follow the Unicode rules: LF, CR, CR LF, VT, FF, NEL, the line
and paragraph separators and the file/group/record separators. White space
is Unicode white space plus the unit separator, so tabs and no-break spaces
are trimmed too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAK = r"\R|[\x1c-\x1e]"
EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
NBSP = "\u00a0"

# Remnants of a ticker widget that leak into article text, removed in order.
TICKER_REMNANTS = ["24h$0n/aNaN%", "24h$0NaN%"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column) -> Column:
    """Trim Unicode white space from both ends."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def normalize_text(c: Column | str) -> Column:
    """Split on line breaks, trim each line, split lines on two spaces, trim
    each piece, drop empty pieces, join with newlines."""
    lines = F.transform(F.split(_col(c), LINE_BREAK), strip_space)
    pieces = F.flatten(F.transform(lines, lambda line: F.split(line, "  ")))
    kept = F.filter(F.transform(pieces, strip_space), lambda p: F.length(p) > 0)
    return F.array_join(kept, "\n")


def strip_boilerplate(c: Column | str, literals: Sequence[str] = tuple(TICKER_REMNANTS)) -> Column:
    """Remove literal strings (not patterns) one after the other."""
    out = _col(c)
    for lit in literals:
        out = F.replace(out, F.lit(lit), F.lit(""))
    return out


def longest(lines: Column) -> Column:
    """The longest element of an array of strings; the first wins a tie."""
    return F.aggregate(lines, F.element_at(lines, 1),
                       lambda best, x: F.when(F.length(x) > F.length(best), x).otherwise(best))


def longest_line(c: Column | str) -> Column:
    """Longest line of a text split on newline characters (code points)."""
    return longest(F.split(_col(c), "\n"))


def title_and_body(c: Column | str) -> Column:
    """First line, a newline, then the longest line with no-break spaces
    turned into spaces. A one-line text comes out twice."""
    lines = F.split(_col(c), "\n")
    body = F.translate(longest(lines), NBSP, " ")
    return F.concat(F.element_at(lines, 1), F.lit("\n"), body)
