"""The listed market as a whole: a capitalisation-weighted index, each coin's
risk beside it, and how all coins' changes and volatilities are distributed at
every hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.quantiles import DISCRETE, exact_quantiles
from tickerflow.functions.timecols import epoch_micros, hour_index, hours_before
from tickerflow.operators import market
from tickerflow.operators.prices import listed_prices, with_ts
from tickerflow.session import materialize

METRIC_NAMES = {"day_change": "day_change", "week_change": "week_change", "month_change": "month_change",
                "vol_1d": "day_volatility", "vol_7d": "week_volatility", "vol_30d": "month_volatility"}


def usable(column: str) -> Column:
    return (F.col(column) > 0) & (F.col(column) < F.lit(float("inf")))


def market_index(quotes: DataFrame, coins: DataFrame) -> DataFrame:
    """Hourly index of all listed symbols, weighted by market capitalisation.

    Each symbol's quote is set against its latest earlier one, across gaps; the
    pair counts when both are of the same token. Growth is the mean of price
    over earlier price, weighted by the earlier capitalisation. The index starts
    at 100 and is multiplied by each hour's growth. Quotes are reduced to one
    per symbol and hour first, and only one row per hour is ever put in a single
    order.
    """
    valid = listed_prices(quotes.where(usable("price") & usable("market_cap"))
                          .select("symbol", "id", "rank", "price", "market_cap", "date", "hour", "landed_at"), coins)
    best = F.min(F.struct(F.col("rank").isNull().alias("no_rank"), "rank", F.col("id").isNull().alias("no_id"), "id",
                          (-epoch_micros("landed_at")).alias("late_first"), (-F.col("price")).alias("price"),
                          (-F.col("market_cap")).alias("market_cap")))
    kept = (valid.groupBy("symbol", "date", "hour").agg(best.alias("b"))
            .select("symbol", "date", "hour", "b.id", (-F.col("b.price")).alias("price"), (-F.col("b.market_cap")).alias("market_cap")))
    earlier = Window.partitionBy("symbol").orderBy("date", "hour")
    linked = kept.withColumns({f"before_{c}": F.lag(c).over(earlier) for c in ("id", "price", "market_cap")})
    weight = F.when(F.col("id") == F.col("before_id"), F.col("before_market_cap"))
    hours = linked.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("coins"), F.sum("market_cap").alias("market_cap"),
        F.coalesce(F.sum(weight * (F.col("price") / F.col("before_price"))) / F.sum(weight), F.lit(1.0)).alias("growth"))
    so_far = Window.orderBy("date", "hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return materialize(hours).withColumn("index_value", F.lit(100.0) * F.product("growth").over(so_far))


def population_aggregates(prices: DataFrame, last_as_of: Column) -> DataFrame:
    """For every hour up to ``last_as_of``, the extremes and discrete quartiles of each metric over all coins.

    A coin counts at an hour when it has price rows then and 1, 7 and 30 days
    before. Every hour is computed from the prices up to it.
    """
    first, last = with_ts(prices).agg(F.min(hour_index("ts")), F.max(hour_index(last_as_of))).first()
    hours = 1 if first is None else last - first + 1
    metrics = market.price_changes(market.has_all_anchors(market.coin_metrics_history(prices, last_as_of, hours)))
    long = materialize(metrics.select("as_of", *(F.col(m).cast("double").alias(name) for m, name in METRIC_NAMES.items()))
                       .unpivot("as_of", list(METRIC_NAMES.values()), "metric", "value").where("value is not null"))
    spread = exact_quantiles(long, ["as_of", "metric"], "value", [0.0, 0.25, 0.5, 0.75, 1.0],
                             ["min_value", "perc25", "median", "perc75", "max_value"], DISCRETE)
    counts = long.groupBy("as_of", "metric").agg(F.count(F.lit(1)).alias("coins"))
    return spread.join(counts, ["as_of", "metric"]).select(
        "as_of", "metric", "coins", "min_value", "perc25", "median", "perc75", "max_value")


def coin_market_risk(prices: DataFrame, index: DataFrame) -> DataFrame:
    """Per coin, how its hourly returns move with those of the market index, and its deepest fall.

    A return needs a value exactly one hour earlier. The deepest fall is from the
    highest price so far to a later one; of equal falls the earliest counts.
    """
    def hourly_return(value: str, order: Window) -> Column:
        follows = F.lag("ts").over(order) == hours_before(F.col("ts"), 1)
        return F.when(follows, F.col(value) / F.lag(value).over(order) - 1)

    # One row per hour.
    market_returns = with_ts(index).select("ts", hourly_return("index_value", Window.orderBy("ts")).alias("market"))
    in_time = Window.partitionBy("coin_id").orderBy("ts")
    peak = F.max(F.struct("price", (-hour_index("ts")).alias("first"), "ts")).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    coins = (with_ts(prices.where(usable("price")))
             .select("coin_id", "symbol", "price", "ts", hourly_return("price", in_time).alias("own"), peak.alias("peak"))
             .join(market_returns, "ts", "left"))
    both = F.col("own").isNotNull() & F.col("market").isNotNull()
    own, market_return = F.when(both, F.col("own")), F.when(both, F.col("market"))
    fall = F.struct((F.col("price") / F.col("peak.price") - 1).alias("change"), F.col("ts").alias("trough"), F.col("peak.ts").alias("peak"))
    totals = coins.groupBy("coin_id", "symbol").agg(
        F.count_if(both).alias("hours"), F.covar_pop(own, market_return).alias("shared"), F.stddev_pop(own).alias("own_spread"),
        F.stddev_pop(market_return).alias("spread"), F.var_pop(market_return).alias("variance"), F.min(fall).alias("fall"))
    fell, enough = F.col("fall.change") < 0, F.col("hours") > 1
    return totals.select(
        "coin_id", "symbol", "hours", F.when(enough, F.try_divide("shared", "variance")).alias("beta"),
        F.when(enough, F.try_divide(F.col("shared"), F.col("own_spread") * F.col("spread"))).alias("correlation"),
        F.when(fell, -F.col("fall.change")).otherwise(0.0).alias("worst_drawdown"),
        F.when(fell, F.col("fall.peak")).alias("peak_at"), F.when(fell, F.col("fall.trough")).alias("trough_at"))
