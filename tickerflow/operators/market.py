"""Coin aggregates: multi-horizon change, volatility and market-relative flags.

For an ``as_of`` hour, a coin qualifies when the prices fact has a row at
``as_of`` and exactly 1, 7 and 30 days earlier (a month is 30 days). Its
changes are percent changes against those anchors; its d-day volatility is
the sample standard deviation over the mean of prices timed in
``[as_of - d days, as_of]`` (zeros count, NULLs are ignored). Each of the six
metrics then gets five flags against all qualifying coins of the same hour:
``min``/``max`` (equal to the extreme), and ``small``/``medium``/``high``
(strictly below the discrete 25th/50th/75th percentile). The flags are
cumulative, not buckets; a NULL metric gets 0 everywhere.

The per-coin metrics are computed in one pass over the last 30 days: one
conditional aggregate replaces a self-join per anchor and a scan per
horizon. Thresholds are computed once per hour in long form and joined back
as one row per hour.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.functions.arith import pct, relative_spread
from tickerflow.functions.quantiles import DISCRETE, exact_quantiles
from tickerflow.functions.timecols import hour_index, hours_before
from tickerflow.operators.joins import bounded_broadcast
from tickerflow.operators.prices import with_ts

WINDOWS_AT_ONCE = 1_000
HORIZONS = {1: "1d", 7: "7d", 30: "30d"}

# Metric column -> the stem its five flag columns share, in output order.
FLAG_STEMS = [
    ("vol_1d", "24h_volatility"),
    ("day_change", "24h_change"),
    ("vol_7d", "_week_volatility"),
    ("week_change", "_week_change"),
    ("month_change", "_month_change"),
    ("vol_30d", "_month_volatility"),
]
METRICS = [m for m, _ in FLAG_STEMS]
LEVELS = ["min", "small", "medium", "high", "max"]
QUARTILE_OF = {"small": "p25", "medium": "p50", "high": "p75"}

AGGREGATE_COLUMNS = (["coin_id", "symbol", "price", "day_change", "week_change", "month_change"]
                     + [f"{lvl}{stem}" for _, stem in FLAG_STEMS for lvl in LEVELS])


def coin_metrics(prices: DataFrame, as_of: Column, bounded: bool = True) -> DataFrame:
    """Per coin at one ``as_of``: anchor prices, changes and volatilities.

    One aggregate over the prices of the last 30 days. ``bounded=False``
    drops the upper time bound of the volatility windows, so prices after
    ``as_of`` count too. Output has one row per coin with a price row in
    the widest window; anchor counts ``n_*`` tell whether anchors exist.
    """
    p = with_ts(prices)
    widest = max(HORIZONS)
    window = p["ts"] >= hours_before(as_of, 24 * widest)
    if bounded:
        window = window & (p["ts"] <= as_of)
    p = p.where(window)
    ts, price = F.col("ts"), F.col("price")

    aggs = [F.count(F.when(ts == as_of, 1)).alias("n_now"),
            F.max(F.when(ts == as_of, price)).alias("price")]
    for days, tag in HORIZONS.items():
        anchor = hours_before(as_of, 24 * days)
        aggs += [F.count(F.when(ts == anchor, 1)).alias(f"n_{tag}"),
                 F.max(F.when(ts == anchor, price)).alias(f"price_{tag}"),
                 relative_spread(F.when(ts >= anchor, price)).alias(f"vol_{tag}")]
    return (p.groupBy("coin_id", "symbol").agg(*aggs)
            .withColumn("as_of", as_of))


def has_all_anchors(metrics: DataFrame) -> DataFrame:
    """Coins with a price row at ``as_of`` and at every anchor."""
    cond = F.col("n_now") > 0
    for tag in HORIZONS.values():
        cond = cond & (F.col(f"n_{tag}") > 0)
    return metrics.where(cond)


def price_changes(metrics: DataFrame) -> DataFrame:
    """Day, week and month percent change against the anchors."""
    return (metrics.withColumn("day_change", pct(F.col("price"), F.col("price_1d")))
            .withColumn("week_change", pct(F.col("price"), F.col("price_7d")))
            .withColumn("month_change", pct(F.col("price"), F.col("price_30d"))))


def coin_metrics_history(prices: DataFrame, last_as_of: Column, hours: int) -> DataFrame:
    """Per coin and each of ``hours`` hourly ``as_of`` values ending at
    ``last_as_of``: anchors, changes and volatilities as that hour saw them.

    Anchors are one-row range frames 24, 168 and 720 hours back, and each
    volatility is computed from the rows of its own window, so no digits are
    lost to prices outside it. Only prices up to each ``as_of`` are ever seen.
    """
    last_h = hour_index(last_as_of)
    first_h = last_h - F.lit(hours - 1)
    p = (with_ts(prices).withColumn("_h", hour_index("ts"))
         .where((F.col("_h") >= first_h - F.lit(24 * max(HORIZONS))) & (F.col("_h") <= last_h)))
    w = Window.partitionBy("coin_id").orderBy("_h")
    cols = {}
    for days, tag in HORIZONS.items():
        anchor = w.rangeBetween(-24 * days, -24 * days)
        cols[f"n_{tag}"] = F.count(F.lit(1)).over(anchor)
        cols[f"price_{tag}"] = F.max("price").over(anchor)
    p = p.withColumns(cols).withColumn("_asked", F.col("_h") >= first_h)
    schema = T.StructType([*p.schema.fields, *(T.StructField(f"vol_{tag}", T.DoubleType()) for tag in HORIZONS.values())])
    return (p.groupBy("coin_id").applyInArrow(_with_volatilities, schema).drop("_h", "_asked")
            .withColumn("n_now", F.lit(1)).withColumn("as_of", F.col("ts")))


def _with_volatilities(coin: pa.Table) -> pa.Table:
    """The asked hours of one coin with the volatility of each window that ends there.

    A coin has one price an hour, so this is a short array; every window is a
    view of it.
    """
    hour = coin.column("_h").to_numpy()
    asked = coin.filter(coin.column("_asked"))
    ends = asked.column("_h").to_numpy() - hour.min()
    for days, tag in HORIZONS.items():
        back = 24 * days
        by_hour = np.full(hour.max() - hour.min() + 1 + back, np.nan)
        by_hour[hour - hour.min() + back] = coin.column("price").to_numpy()
        windows = np.lib.stride_tricks.sliding_window_view(by_hour, back + 1)
        # Some windows at a time, so memory does not grow with the history.
        parts = [_relative_spreads(windows[ends[lo:lo + WINDOWS_AT_ONCE]]) for lo in range(0, len(ends), WINDOWS_AT_ONCE)]
        spread = np.concatenate([np.zeros(0), *parts])
        asked = asked.append_column(f"vol_{tag}", pa.array(spread, mask=np.isnan(spread)))
    return asked


def _relative_spreads(window: np.ndarray) -> np.ndarray:
    """Sample deviation over mean of each row; NaN with fewer than two prices or a mean of 0."""
    present = ~np.isnan(window)
    n = present.sum(axis=1)
    # Taken from the window's least price on, so equal prices have no spread at all.
    least = np.where(present, window, np.inf).min(axis=1, initial=np.inf)
    above = np.where(present, window - least[:, None], 0.0)
    mean = above.sum(axis=1) / np.maximum(n, 1)
    squares = np.where(present, (above - mean[:, None]) ** 2, 0.0).sum(axis=1)
    centre = np.where(n > 0, least, 0.0) + mean
    known = (n >= 2) & (centre != 0)
    return np.where(known, np.sqrt(squares / np.maximum(n - 1, 1)) / np.where(known, centre, 1.0), np.nan)


def thresholds(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per ``by`` group, min, max and discrete quartiles of every metric.

    Metrics are unpivoted to one long column so a single exact-quantile plan
    serves all six; the discrete quantiles at 0 and 1 are the minimum and
    maximum, so the same pass gives the extremes. The result is pivoted back
    to one row per group with columns ``<metric>_<min|max|p25|p50|p75>``.
    """
    by = list(by)
    long = (metrics.select(*by, "coin_id", *[F.col(m).cast("double") for m in METRICS])
            .unpivot([*by, "coin_id"], METRICS, "metric", "value")
            .where(F.col("value").isNotNull()))
    th = exact_quantiles(long, [*by, "metric"], "value", [0.0, 0.25, 0.5, 0.75, 1.0],
                         ["min", "p25", "p50", "p75", "max"], DISCRETE)
    return (th.groupBy(*by).pivot("metric", METRICS)
            .agg(F.first("min").alias("min"), F.first("max").alias("max"),
                 F.first("p25").alias("p25"), F.first("p50").alias("p50"),
                 F.first("p75").alias("p75")))


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def flag_columns(compat: bool = False) -> list[Column]:
    """The 30 flag columns, as expressions over metrics joined to thresholds.

    ``compat=True`` keeps the legacy flag definitions, which earlier reports
    used: the week volatility ``max`` flag tests against the maximum day
    volatility, and the three month change and month volatility quartile
    flags test the week metric against the month thresholds.
    """
    cols = []
    for metric, stem in FLAG_STEMS:
        for level in LEVELS:
            tested, basis = metric, metric
            if compat and metric == "vol_7d" and level == "max":
                basis = "vol_1d"
            if compat and metric in ("month_change", "vol_30d") and level in QUARTILE_OF:
                tested = "week_change" if metric == "month_change" else "vol_7d"
            m = F.col(tested)
            if level in ("min", "max"):
                cond = m == F.col(f"{basis}_{level}")
            else:
                cond = m < F.col(f"{basis}_{QUARTILE_OF[level]}")
            cols.append(_flag(m.isNotNull() & F.coalesce(cond, F.lit(False))).alias(f"{level}{stem}"))
    return cols


def market_flags(metrics: DataFrame, by: Sequence[str], compat: bool = False) -> DataFrame:
    """Metrics joined to their group's thresholds, with the 30 flags.

    ``metrics`` must be materialised (checkpointed) by the caller: flags
    compare doubles for equality, so thresholds and rows must see the very
    same values, not two recomputations with a different summation order.
    """
    th = bounded_broadcast(thresholds(metrics, by), "one row per as_of hour")
    return metrics.join(th, list(by)).select(*metrics.columns, *flag_columns(compat))


def volatility_columns() -> list[Column]:
    return [F.col(f"vol_{tag}") for tag in HORIZONS.values()]


def coin_aggregates(prices: DataFrame, as_of: Column, compat: bool = False) -> DataFrame:
    """The 36-column coin aggregates at one ``as_of`` hour.

    ``compat=True`` also leaves the volatility windows without an upper
    bound and uses the mistaken flag columns of :func:`flag_columns`.
    """
    from tickerflow.session import materialize

    metrics = price_changes(has_all_anchors(coin_metrics(prices, as_of, bounded=not compat)))
    metrics = materialize(metrics.select("as_of", "coin_id", "symbol", "price", *METRICS))
    return market_flags(metrics, ["as_of"], compat).select(*AGGREGATE_COLUMNS)


def coin_aggregates_history(prices: DataFrame, last_as_of: Column, hours: int = 168) -> DataFrame:
    """Coin aggregates for each of ``hours`` hours ending at ``last_as_of``,
    each computed only from prices up to that hour, with flags per hour."""
    from tickerflow.session import materialize

    metrics = price_changes(has_all_anchors(coin_metrics_history(prices, last_as_of, hours)))
    metrics = materialize(metrics.select("as_of", "coin_id", "symbol", "price", *METRICS))
    return market_flags(metrics, ["as_of"]).select("as_of", *AGGREGATE_COLUMNS)
