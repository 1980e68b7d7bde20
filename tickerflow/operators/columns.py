"""Schema-level steps: flatten, prune, rename, stack by name."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.functions.names import pascal_name, snake_name


def _quoted(path: list[str]) -> str:
    return ".".join(f"`{p}`" for p in path)


def flatten(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested structs become columns named by their path (``quote.USD.market_cap``);
    arrays and maps stay whole. One ``select``; no data moves."""
    cols = []

    def walk(field: T.StructField, path: list[str]):
        if isinstance(field.dataType, T.StructType):
            for child in field.dataType.fields:
                walk(child, path + [child.name])
        else:
            cols.append(F.col(_quoted(path)).alias(sep.join(path)))

    for f in df.schema.fields:
        walk(f, [f.name])
    return df.select(*cols)


def prune_columns(df: DataFrame, keep: Iterable[str] | None = None,
                  drop: Iterable[str] = (), drop_containing: str | None = ":") -> DataFrame:
    """Keep the named columns (all when ``keep`` is None), then drop the
    named ones and any whose name contains ``drop_containing``."""
    names = list(df.columns) if keep is None else [c for c in keep if c in df.columns]
    if keep is not None:
        missing = [c for c in keep if c not in df.columns]
        if missing:
            raise ValueError(f"columns not found: {missing}")
    dropped = set(drop)
    names = [c for c in names if c not in dropped
             and not (drop_containing and drop_containing in c)]
    return df.select(*[F.col(f"`{c}`") for c in names])


def rename_columns(df: DataFrame, rule) -> DataFrame:
    """Rename every top-level column by ``rule``; refuse to lose a column."""
    new = [rule(c) for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"renaming would merge columns: {df.columns} -> {new}")
    return df.toDF(*new)


def to_pascal_columns(df: DataFrame) -> DataFrame:
    """Database-style names (``landed_at`` -> ``LandedAt``)."""
    return rename_columns(df, pascal_name)


def to_snake_columns(df: DataFrame) -> DataFrame:
    """File-style names (``MarketCap`` -> ``market_cap``)."""
    return rename_columns(df, snake_name)


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Stack batches by column name; columns missing from a batch are NULL.
    Column order follows the first batch, then new columns as they appear."""
    if not dfs:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
