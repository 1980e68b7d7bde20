"""Market reports read straight from the stored tables.

Each ``run_*`` function takes a session and the folder holding the tables
(``hourly_quotes``, ``coin_listing`` ...) and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in plain SQL over tables of the
same names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.timecols import hour_ts, hours_before, with_hour_ts
from tickerflow.operators import market, prices as P, trends
from tickerflow.operators.maintenance import (apply_retention, coin_hour_gaps,
                                              expired_hours, find_complete_day, hour_gaps, rank_movers, rotate_ranks)
from tickerflow.sources.tables import read_table


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "hourly_quotes"), read_table(spark, root, "coin_listing")


def _prices(spark: SparkSession, root: str, as_of=None, back_hours: int | None = None) -> DataFrame:
    """The prices fact; with ``as_of`` and ``back_hours``, only from the day
    of ``as_of - back_hours`` on, read with a date bound the scan prunes by."""
    quotes, coins = _inputs(spark, root)
    if as_of is not None and back_hours is not None:
        quotes = P.since(quotes, as_of, back_hours)
    return P.canonical_prices(quotes, coins)


def _as_of(spark: SparkSession, root: str):
    """The latest batch hour of the prices fact, resolved once to a literal."""
    quotes, coins = _inputs(spark, root)
    return P.find_latest_listed_hour(quotes, coins)


def _recent(spark: SparkSession, root: str, back_hours: int):
    """``(prices since as_of - back_hours, as_of)``."""
    as_of = _as_of(spark, root)
    return _prices(spark, root, as_of, back_hours), as_of


MONTH = 24 * 30
BACKFILL_HOURS = 168


# --- the prices fact and its slices ---------------------------------------

def run_listed_prices(spark: SparkSession, root: str) -> DataFrame:
    """Quotes whose symbol is in the coin dimension."""
    quotes, coins = _inputs(spark, root)
    return P.listed_prices(quotes, coins)


def run_attach_coin_id(spark: SparkSession, root: str) -> DataFrame:
    """Quotes keyed to every coin sharing their exact symbol."""
    quotes, coins = _inputs(spark, root)
    return P.attach_coin_id(quotes, coins)


def run_prices(spark: SparkSession, root: str) -> DataFrame:
    """The prices fact: one row per coin and batch hour."""
    return _prices(spark, root).select(*P.PRICE_COLUMNS)


def run_at_hour(spark: SparkSession, root: str) -> DataFrame:
    """Prices at the latest batch hour."""
    prices, as_of = _recent(spark, root, 0)
    return P.at_hour(prices, as_of).select(*P.PRICE_COLUMNS)


def run_trailing(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Prices of the trailing ``days`` ending at the latest batch hour."""
    prices, as_of = _recent(spark, root, 24 * days)
    return P.trailing(prices, as_of, days).select(*P.PRICE_COLUMNS)


def run_valid_prices(spark: SparkSession, root: str, symbols=None) -> DataFrame:
    """Quotes with a usable price, optionally for given symbols."""
    return P.valid_prices(read_table(spark, root, "hourly_quotes"), symbols)


def run_with_hour_ts(spark: SparkSession, root: str) -> DataFrame:
    """Quotes with their batch hour timestamp."""
    return with_hour_ts(read_table(spark, root, "hourly_quotes"))


# --- coin aggregates -------------------------------------------------------

def run_coin_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Coin aggregates at the latest batch hour of the prices fact."""
    prices, as_of = _recent(spark, root, MONTH)
    return market.coin_aggregates(prices, as_of)


def run_coin_aggregates_compat(spark: SparkSession, root: str) -> DataFrame:
    """Coin aggregates with the legacy flag columns and open volatility windows."""
    prices, as_of = _recent(spark, root, MONTH)
    return market.coin_aggregates(prices, as_of, compat=True)


def run_coin_aggregates_backfill(spark: SparkSession, root: str,
                                 hours: int = BACKFILL_HOURS) -> DataFrame:
    """Coin aggregates for each of the last ``hours`` hours, as each saw them."""
    prices, as_of = _recent(spark, root, MONTH + hours)
    return market.coin_aggregates_history(prices, as_of, hours)


def _anchored(spark: SparkSession, root: str) -> DataFrame:
    prices, as_of = _recent(spark, root, MONTH)
    return market.price_changes(market.has_all_anchors(market.coin_metrics(prices, as_of)))


def run_lookback_prices(spark: SparkSession, root: str) -> DataFrame:
    """Current price beside the prices exactly 1, 7 and 30 days earlier."""
    return _anchored(spark, root).select("coin_id", "price", "price_1d", "price_7d", "price_30d")


def run_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Day, week and month percent change per coin."""
    return _anchored(spark, root).select("coin_id", "day_change", "week_change", "month_change")


def run_attach_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Volatilities of the coins having all four anchors."""
    return _anchored(spark, root).select("coin_id", "price", "vol_1d", "vol_7d", "vol_30d")


def run_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Relative volatility over 1, 7 and 30 days of every coin in the window."""
    prices, as_of = _recent(spark, root, MONTH)
    return market.coin_metrics(prices, as_of).select("coin_id", "vol_1d", "vol_7d", "vol_30d")


def run_extreme_flags(spark: SparkSession, root: str) -> DataFrame:
    """The min and max flags of the coin aggregates."""
    cols = [f"{lvl}{stem}" for _, stem in market.FLAG_STEMS for lvl in ("min", "max")]
    return run_coin_aggregates(spark, root).select("coin_id", *cols)


def run_quartile_flags(spark: SparkSession, root: str) -> DataFrame:
    """The small, medium and high flags of the coin aggregates."""
    cols = [f"{lvl}{stem}" for _, stem in market.FLAG_STEMS for lvl in ("small", "medium", "high")]
    return run_coin_aggregates(spark, root).select("coin_id", *cols)


# --- daily trends ----------------------------------------------------------

def run_daily_trends(spark: SparkSession, root: str) -> DataFrame:
    """Daily quartiles, changes and rising streaks per coin and day."""
    return trends.daily_trends(_prices(spark, root))


def run_daily_range(spark: SparkSession, root: str) -> DataFrame:
    """Min and max usable price per raw symbol and day."""
    return trends.daily_range(read_table(spark, root, "hourly_quotes"))


def run_daily_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact interpolated quartiles per raw symbol and day."""
    return trends.daily_quartiles(read_table(spark, root, "hourly_quotes"))


def run_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Five-number summary per coin and day."""
    return trends.daily_summary(_prices(spark, root)).drop("symbol")


def _previous(spark: SparkSession, root: str) -> DataFrame:
    return trends.previous_day(trends.daily_summary(_prices(spark, root)))


def run_previous_day(spark: SparkSession, root: str) -> DataFrame:
    """Each day's statistics beside the previous observed day's."""
    return _previous(spark, root).select("coin_id", "date", *trends.STATS, *trends.PREVIOUS)


def run_median_changes(spark: SparkSession, root: str) -> DataFrame:
    """Median against the previous median, p75 and max."""
    return trends.median_changes(_previous(spark, root)).select(
        "coin_id", "date", "median_change", "median75_perc_change", "median_max_change")


def run_streak_ids(spark: SparkSession, root: str) -> DataFrame:
    """Running count of falls per tier."""
    return trends.streak_ids(_previous(spark, root)).select(
        "coin_id", "date", "small_streak", "medium_streak", "high_streak")


def run_streak_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Position of each day within its streak, per tier."""
    return trends.streak_lengths(trends.streak_ids(_previous(spark, root))).select(
        "coin_id", "date", "consecutive_small_change", "consecutive_medium_change",
        "consecutive_high_change")


def run_streak_gains(spark: SparkSession, root: str) -> DataFrame:
    """Percent gain within each streak, per tier."""
    return trends.streak_gains(trends.streak_ids(_previous(spark, root))).select(
        "coin_id", "date", "small_perc_change", "medium_perc_change", "high_perc_change")


# --- maintenance -----------------------------------------------------------

def run_price_retention(spark: SparkSession, root: str, days: int = 31) -> DataFrame:
    """Prices still retained at the latest hour."""
    prices, as_of = _recent(spark, root, 24 * days)
    return apply_retention(prices, as_of, days).select(*P.PRICE_COLUMNS)


def run_price_retention_compat(spark: SparkSession, root: str, days: int = 31) -> DataFrame:
    """Prices retained under the legacy split date and hour test."""
    return apply_retention(_prices(spark, root), _as_of(spark, root), days,
                           compat=True).select(*P.PRICE_COLUMNS)


def run_expired_partitions(spark: SparkSession, root: str, days: int = 31) -> DataFrame:
    """Date and hour partitions of the prices fact past retention at the
    latest hour, for a lifecycle rule to remove."""
    return expired_hours(_prices(spark, root), _as_of(spark, root), days)


def run_hourly_rank_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The coin listing with ranks rotated by the latest hour's quotes."""
    quotes, coins = _inputs(spark, root)
    latest = P.find_latest_hour(quotes)
    return rotate_ranks(coins, P.since(quotes, latest, 0), latest)


def run_rank_movers(spark: SparkSession, root: str) -> DataFrame:
    """Rank of every coin at the latest batch hour against the previous
    batch hour of the prices fact. Both hours are found by the backwards
    search and only their days are read."""
    quotes, coins = _inputs(spark, root)
    as_of = P.find_latest_listed_hour(quotes, coins)
    earlier = quotes.where((F.col("date") <= F.to_date(as_of)) & (hour_ts() < as_of))
    previous = P.find_latest_listed_hour(earlier, coins)
    days = quotes.where((F.col("date") == F.to_date(as_of)) | (F.col("date") == F.to_date(previous)))
    return rank_movers(P.canonical_prices(days, coins), as_of, previous)


def run_hour_gap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Batch hours without any quote between the first and last one."""
    return hour_gaps(read_table(spark, root, "hourly_quotes"))


def run_coin_hour_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hours inside each coin's span where the feed delivered but the coin
    has no row in the prices fact."""
    return coin_hour_gaps(_prices(spark, root), read_table(spark, root, "hourly_quotes"))


def run_daily_compaction(spark: SparkSession, root: str) -> DataFrame:
    """All quotes of the latest date whose 24 hours all have rows."""
    quotes = read_table(spark, root, "hourly_quotes")
    return quotes.where(F.col("date") == F.lit(find_complete_day(quotes)).cast("date"))


# --- plain SQL statements of the same results ------------------------------

PRICES_SQL = """
WITH keyed AS (
    SELECT c.coin_id, c.symbol, q.id, q.rank,
           CASE WHEN isnan(q.price) THEN NULL ELSE q.price END AS price,
           q.date, q.hour, q.landed_at
    FROM hourly_quotes q JOIN coin_listing c ON q.symbol = c.symbol
),
prices AS (
    SELECT coin_id, symbol, rank, price, date, hour,
           CAST(date AS TIMESTAMP) + hour * INTERVAL 1 HOUR AS ts
    FROM (SELECT *, row_number() OVER (PARTITION BY coin_id, date, hour
                                       ORDER BY rank NULLS LAST, id NULLS LAST, landed_at DESC, price NULLS FIRST) AS rn
          FROM keyed) AS k
    WHERE rn = 1
),
anchor_hour AS (SELECT max(ts) AS t FROM prices)
"""

PRICES_FACT_SQL = PRICES_SQL + "SELECT coin_id, symbol, rank, price, date, hour FROM prices"

AT_HOUR_SQL = PRICES_SQL + """
SELECT coin_id, symbol, rank, price, date, hour FROM prices, anchor_hour WHERE ts = anchor_hour.t"""

TRAILING_SQL = PRICES_SQL + """
SELECT coin_id, symbol, rank, price, date, hour FROM prices, anchor_hour
WHERE ts >= anchor_hour.t - INTERVAL 7 DAY AND ts <= anchor_hour.t"""

RETENTION_SQL = PRICES_SQL + """
SELECT coin_id, symbol, rank, price, date, hour FROM prices, anchor_hour
WHERE ts > anchor_hour.t - INTERVAL 31 DAY"""

RETENTION_COMPAT_SQL = PRICES_SQL + """
SELECT coin_id, symbol, rank, price, date, hour FROM prices, anchor_hour
WHERE NOT (date <= CAST(anchor_hour.t - INTERVAL 31 DAY AS DATE)
           AND hour <= hour(anchor_hour.t - INTERVAL 31 DAY))"""

EXPIRED_PARTITIONS_SQL = PRICES_SQL + """
SELECT DISTINCT date, hour FROM prices, anchor_hour WHERE ts <= anchor_hour.t - INTERVAL 31 DAY"""

LISTED_PRICES_SQL = """
SELECT * FROM hourly_quotes q
WHERE EXISTS (SELECT 1 FROM coin_listing c WHERE c.symbol = q.symbol)"""

ATTACH_COIN_ID_SQL = """
SELECT c.coin_id, q.id, q.symbol, q.rank, q.price, q.date, q.hour
FROM hourly_quotes q JOIN coin_listing c ON q.symbol = c.symbol"""

VALID_PRICES_SQL = """
SELECT * FROM hourly_quotes WHERE price IS NOT NULL AND NOT isnan(price) AND price <> 0"""

WITH_HOUR_TS_SQL = """
SELECT *, CAST(date AS TIMESTAMP) + hour * INTERVAL 1 HOUR AS ts FROM hourly_quotes"""

_METRICS_SQL = PRICES_SQL + """,
cur AS (SELECT p.coin_id, p.symbol, p.price FROM prices p, anchor_hour WHERE p.ts = anchor_hour.t),
d1 AS (SELECT p.coin_id, p.price FROM prices p, anchor_hour WHERE p.ts = anchor_hour.t - INTERVAL 1 DAY),
d7 AS (SELECT p.coin_id, p.price FROM prices p, anchor_hour WHERE p.ts = anchor_hour.t - INTERVAL 7 DAY),
d30 AS (SELECT p.coin_id, p.price FROM prices p, anchor_hour WHERE p.ts = anchor_hour.t - INTERVAL 30 DAY),
vol AS (
    SELECT coin_id,
      stddev_samp(CASE WHEN p.ts >= a.t - INTERVAL 1 DAY THEN price END)
        / NULLIF(avg(CASE WHEN p.ts >= a.t - INTERVAL 1 DAY THEN price END), 0) AS vol_1d,
      stddev_samp(CASE WHEN p.ts >= a.t - INTERVAL 7 DAY THEN price END)
        / NULLIF(avg(CASE WHEN p.ts >= a.t - INTERVAL 7 DAY THEN price END), 0) AS vol_7d,
      stddev_samp(price) / NULLIF(avg(price), 0) AS vol_30d
    FROM prices p, anchor_hour a
    WHERE p.ts >= a.t - INTERVAL 30 DAY {upper}
    GROUP BY coin_id
),
m AS (
    SELECT cur.coin_id, cur.symbol, cur.price,
           d1.price AS price_1d, d7.price AS price_7d, d30.price AS price_30d,
           cur.price / NULLIF(d1.price, 0) * 100 - 100 AS day_change,
           cur.price / NULLIF(d7.price, 0) * 100 - 100 AS week_change,
           cur.price / NULLIF(d30.price, 0) * 100 - 100 AS month_change,
           vol.vol_1d, vol.vol_7d, vol.vol_30d
    FROM cur JOIN d1 USING (coin_id) JOIN d7 USING (coin_id) JOIN d30 USING (coin_id)
         JOIN vol USING (coin_id)
)
"""
METRICS_SQL = _METRICS_SQL.replace("{upper}", "AND p.ts <= a.t")
METRICS_OPEN_SQL = _METRICS_SQL.replace("{upper}", "")

LOOKBACK_PRICES_SQL = METRICS_SQL + "SELECT coin_id, price, price_1d, price_7d, price_30d FROM m"
PRICE_CHANGES_SQL = METRICS_SQL + "SELECT coin_id, day_change, week_change, month_change FROM m"
ATTACH_VOLATILITY_SQL = METRICS_SQL + "SELECT coin_id, price, vol_1d, vol_7d, vol_30d FROM m"
VOLATILITY_SQL = METRICS_SQL + "SELECT coin_id, vol_1d, vol_7d, vol_30d FROM vol"


def _threshold_sql() -> str:
    parts = []
    for metric in market.METRICS:
        parts += [f"min({metric}) AS {metric}_min", f"max({metric}) AS {metric}_max",
                  f"quantile_disc({metric}, 0.25) AS {metric}_p25",
                  f"quantile_disc({metric}, 0.5) AS {metric}_p50",
                  f"quantile_disc({metric}, 0.75) AS {metric}_p75"]
    return ", th AS (SELECT " + ", ".join(parts) + " FROM m)\n"


def _flags_sql(compat: bool) -> str:
    cols = []
    for metric, stem in market.FLAG_STEMS:
        for level in market.LEVELS:
            tested, basis = metric, metric
            if compat and metric == "vol_7d" and level == "max":
                basis = "vol_1d"
            if compat and metric in ("month_change", "vol_30d") and level in market.QUARTILE_OF:
                tested = "week_change" if metric == "month_change" else "vol_7d"
            if level in ("min", "max"):
                cond = f"{tested} = {basis}_{level}"
            else:
                cond = f"{tested} < {basis}_{market.QUARTILE_OF[level]}"
            cols.append(f"CASE WHEN {cond} THEN 1 ELSE 0 END AS {level}{stem}")
    return ("SELECT coin_id, symbol, price, day_change, week_change, month_change, "
            + ", ".join(cols) + " FROM m, th")


COIN_AGGREGATES_SQL = METRICS_SQL + _threshold_sql() + _flags_sql(False)
COIN_AGGREGATES_COMPAT_SQL = METRICS_OPEN_SQL + _threshold_sql() + _flags_sql(True)

_TRENDS_BASE_SQL = PRICES_SQL + """,
summary AS (
    SELECT coin_id, symbol, date, min(price) AS min_price,
           quantile_cont(price, 0.25) AS price25_perc, quantile_cont(price, 0.5) AS price_median,
           quantile_cont(price, 0.75) AS price75_perc, max(price) AS max_price
    FROM prices WHERE price IS NOT NULL AND price <> 0
    GROUP BY coin_id, symbol, date
),
lagged AS (
    SELECT *, lag(date) OVER w AS prev_date,
           lag(min_price) OVER w AS previous_min, lag(price25_perc) OVER w AS previous25_perc,
           lag(price_median) OVER w AS previous_median, lag(price75_perc) OVER w AS previous75_perc,
           lag(max_price) OVER w AS previous_max
    FROM summary WINDOW w AS (PARTITION BY coin_id ORDER BY date)
),
body AS (SELECT * FROM lagged WHERE prev_date IS NOT NULL),
streaks AS (
    SELECT *,
      sum(CASE WHEN price_median < previous_median THEN 1 ELSE 0 END) OVER u AS small_streak,
      sum(CASE WHEN price_median < previous75_perc THEN 1 ELSE 0 END) OVER u AS medium_streak,
      sum(CASE WHEN price_median < previous_max THEN 1 ELSE 0 END) OVER u AS high_streak
    FROM body WINDOW u AS (PARTITION BY coin_id ORDER BY date ROWS UNBOUNDED PRECEDING)
),
full_trends AS (
    SELECT *,
      price_median / NULLIF(previous_median, 0) * 100 - 100 AS median_change,
      price_median / NULLIF(previous75_perc, 0) * 100 - 100 AS median75_perc_change,
      price_median / NULLIF(previous_max, 0) * 100 - 100 AS median_max_change,
      row_number() OVER (PARTITION BY coin_id, small_streak ORDER BY date) AS consecutive_small_change,
      row_number() OVER (PARTITION BY coin_id, medium_streak ORDER BY date) AS consecutive_medium_change,
      row_number() OVER (PARTITION BY coin_id, high_streak ORDER BY date) AS consecutive_high_change,
      max(price_median) OVER (PARTITION BY coin_id, small_streak ORDER BY date ROWS UNBOUNDED PRECEDING)
        / NULLIF(min(previous_median) OVER (PARTITION BY coin_id, small_streak ORDER BY date
                                            ROWS UNBOUNDED PRECEDING), 0) * 100 - 100 AS small_perc_change,
      max(price_median) OVER (PARTITION BY coin_id, medium_streak ORDER BY date ROWS UNBOUNDED PRECEDING)
        / NULLIF(min(previous75_perc) OVER (PARTITION BY coin_id, medium_streak ORDER BY date
                                            ROWS UNBOUNDED PRECEDING), 0) * 100 - 100 AS medium_perc_change,
      max(price_median) OVER (PARTITION BY coin_id, high_streak ORDER BY date ROWS UNBOUNDED PRECEDING)
        / NULLIF(min(previous_max) OVER (PARTITION BY coin_id, high_streak ORDER BY date
                                         ROWS UNBOUNDED PRECEDING), 0) * 100 - 100 AS high_perc_change
    FROM streaks
)
"""

DAILY_TRENDS_SQL = _TRENDS_BASE_SQL + """
SELECT symbol, date, min_price, price25_perc, price_median, price75_perc, max_price,
       previous_min, previous25_perc, previous_median, previous75_perc, previous_max,
       median_change AS overall_change, small_perc_change, medium_perc_change, high_perc_change,
       median_change, median75_perc_change, median_max_change,
       consecutive_small_change, consecutive_medium_change, consecutive_high_change, coin_id
FROM full_trends"""

DAILY_SUMMARY_SQL = _TRENDS_BASE_SQL + """
SELECT coin_id, date, min_price, price25_perc, price_median, price75_perc, max_price FROM summary"""

PREVIOUS_DAY_SQL = _TRENDS_BASE_SQL + """
SELECT coin_id, date, min_price, price25_perc, price_median, price75_perc, max_price,
       previous_min, previous25_perc, previous_median, previous75_perc, previous_max FROM body"""

MEDIAN_CHANGES_SQL = _TRENDS_BASE_SQL + """
SELECT coin_id, date, median_change, median75_perc_change, median_max_change FROM full_trends"""

STREAK_IDS_SQL = _TRENDS_BASE_SQL + """
SELECT coin_id, date, small_streak, medium_streak, high_streak FROM streaks"""

STREAK_LENGTHS_SQL = _TRENDS_BASE_SQL + """
SELECT coin_id, date, consecutive_small_change, consecutive_medium_change, consecutive_high_change
FROM full_trends"""

STREAK_GAINS_SQL = _TRENDS_BASE_SQL + """
SELECT coin_id, date, small_perc_change, medium_perc_change, high_perc_change FROM full_trends"""

DAILY_RANGE_SQL = """
SELECT symbol, date, min(price) AS min_price, max(price) AS max_price
FROM hourly_quotes WHERE price IS NOT NULL AND NOT isnan(price) AND price <> 0
GROUP BY symbol, date"""

DAILY_QUARTILES_SQL = """
SELECT symbol, date, quantile_cont(price, 0.25) AS price25_perc,
       quantile_cont(price, 0.5) AS price_median, quantile_cont(price, 0.75) AS price75_perc
FROM hourly_quotes WHERE price IS NOT NULL AND NOT isnan(price) AND price <> 0
GROUP BY symbol, date"""

HOUR_GAP_AUDIT_SQL = """
WITH hours AS (SELECT DISTINCT CAST(date AS TIMESTAMP) + hour * INTERVAL 1 HOUR AS ts FROM hourly_quotes),
grid AS (SELECT unnest(generate_series((SELECT min(ts) FROM hours), (SELECT max(ts) FROM hours),
                                       INTERVAL 1 HOUR)) AS ts)
SELECT CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour
FROM grid WHERE ts NOT IN (SELECT ts FROM hours)"""

COIN_HOUR_GAPS_SQL = PRICES_SQL + """,
spans AS (SELECT coin_id, symbol, min(ts) AS lo, max(ts) AS hi FROM prices GROUP BY coin_id, symbol),
grid AS (SELECT coin_id, symbol, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM spans),
delivered AS (SELECT DISTINCT CAST(date AS TIMESTAMP) + hour * INTERVAL 1 HOUR AS ts FROM hourly_quotes)
SELECT g.coin_id, g.symbol, CAST(g.ts AS DATE) AS date, CAST(hour(g.ts) AS INTEGER) AS hour
FROM grid AS g
WHERE g.ts IN (SELECT ts FROM delivered)
  AND NOT EXISTS (SELECT 1 FROM prices AS p WHERE p.coin_id = g.coin_id AND p.ts = g.ts)"""

RANK_MOVERS_SQL = PRICES_SQL + """,
prev_hour AS (SELECT max(p.ts) AS t FROM prices AS p, anchor_hour WHERE p.ts < anchor_hour.t)
SELECT n.coin_id, n.symbol, b.rank AS previous_rank, n.rank, b.rank - n.rank AS rank_change
FROM prices AS n, anchor_hour, prices AS b, prev_hour
WHERE n.ts = anchor_hour.t AND b.ts = prev_hour.t AND b.coin_id = n.coin_id"""

DAILY_COMPACTION_SQL = """
WITH full_days AS (SELECT date FROM hourly_quotes GROUP BY date HAVING count(DISTINCT hour) = 24)
SELECT * FROM hourly_quotes WHERE date = (SELECT max(date) FROM full_days)"""

HOURLY_RANK_REFRESH_SQL = """
WITH latest AS (SELECT max(CAST(date AS TIMESTAMP) + hour * INTERVAL 1 HOUR) AS t FROM hourly_quotes),
quoted AS (
    SELECT q.symbol, min(q.rank) AS new_rank FROM hourly_quotes q, latest
    WHERE CAST(q.date AS TIMESTAMP) + q.hour * INTERVAL 1 HOUR = latest.t
    GROUP BY q.symbol
)
SELECT c.coin_id, coalesce(quoted.new_rank, c.rank) AS rank, c.rank AS previous_rank,
       c.symbol, c.name
FROM coin_listing c LEFT JOIN quoted ON c.symbol = quoted.symbol"""

COIN_AGGREGATES_BACKFILL_SQL = PRICES_SQL + """,
grid AS (SELECT t - i * INTERVAL 1 HOUR AS as_of FROM anchor_hour, range(168) AS r(i)),
cur AS (SELECT g.as_of, p.coin_id, p.symbol, p.price FROM grid g JOIN prices p ON p.ts = g.as_of),
anch AS (
    SELECT g.as_of, p.coin_id,
           max(CASE WHEN p.ts = g.as_of - INTERVAL 1 DAY THEN p.price END) AS price_1d,
           count(CASE WHEN p.ts = g.as_of - INTERVAL 1 DAY THEN 1 END) AS n_1d,
           max(CASE WHEN p.ts = g.as_of - INTERVAL 7 DAY THEN p.price END) AS price_7d,
           count(CASE WHEN p.ts = g.as_of - INTERVAL 7 DAY THEN 1 END) AS n_7d,
           max(CASE WHEN p.ts = g.as_of - INTERVAL 30 DAY THEN p.price END) AS price_30d,
           count(CASE WHEN p.ts = g.as_of - INTERVAL 30 DAY THEN 1 END) AS n_30d,
           stddev_samp(CASE WHEN p.ts >= g.as_of - INTERVAL 1 DAY THEN p.price END)
             / NULLIF(avg(CASE WHEN p.ts >= g.as_of - INTERVAL 1 DAY THEN p.price END), 0) AS vol_1d,
           stddev_samp(CASE WHEN p.ts >= g.as_of - INTERVAL 7 DAY THEN p.price END)
             / NULLIF(avg(CASE WHEN p.ts >= g.as_of - INTERVAL 7 DAY THEN p.price END), 0) AS vol_7d,
           stddev_samp(p.price) / NULLIF(avg(p.price), 0) AS vol_30d
    FROM grid g JOIN prices p ON p.ts >= g.as_of - INTERVAL 30 DAY AND p.ts <= g.as_of
    GROUP BY g.as_of, p.coin_id
),
m AS (
    SELECT cur.as_of, cur.coin_id, cur.symbol, cur.price,
           cur.price / NULLIF(a.price_1d, 0) * 100 - 100 AS day_change,
           cur.price / NULLIF(a.price_7d, 0) * 100 - 100 AS week_change,
           cur.price / NULLIF(a.price_30d, 0) * 100 - 100 AS month_change,
           a.vol_1d, a.vol_7d, a.vol_30d
    FROM cur JOIN anch a USING (as_of, coin_id)
    WHERE a.n_1d > 0 AND a.n_7d > 0 AND a.n_30d > 0
)
"""


def _threshold_by_hour_sql() -> str:
    parts = []
    for metric in market.METRICS:
        parts += [f"min({metric}) AS {metric}_min", f"max({metric}) AS {metric}_max",
                  f"quantile_disc({metric}, 0.25) AS {metric}_p25",
                  f"quantile_disc({metric}, 0.5) AS {metric}_p50",
                  f"quantile_disc({metric}, 0.75) AS {metric}_p75"]
    return ", th AS (SELECT as_of, " + ", ".join(parts) + " FROM m GROUP BY as_of)\n"


COIN_AGGREGATES_BACKFILL_SQL = (COIN_AGGREGATES_BACKFILL_SQL + _threshold_by_hour_sql()
                                + _flags_sql(False).replace("SELECT coin_id", "SELECT m.as_of, coin_id")
                                .replace("FROM m, th", "FROM m JOIN th ON m.as_of = th.as_of"))
