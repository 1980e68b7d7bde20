"""Column-name conventions: database style and file style."""

from __future__ import annotations


def pascal_name(name: str) -> str:
    """Database style: split on ``_``, capitalise each part's first letter,
    keep the rest as is, join (``volume_24h`` -> ``Volume24h``)."""
    return "".join(part[:1].upper() + part[1:] for part in name.split("_"))


def snake_name(name: str) -> str:
    """File style: ``_`` before every upper-case letter that is not first,
    then lower case (``Price25Perc`` -> ``price25_perc``)."""
    out = []
    for i, ch in enumerate(name):
        if i > 0 and ch.isupper():
            out.append("_")
        out.append(ch)
    return "".join(out).lower()
