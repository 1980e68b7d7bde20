"""Exact quantiles per group that never gather a group into one task.

Spark's ``percentile`` is exact but merges every distinct value of a group
into one buffer on one task. When a single key can hold a large share of all
rows (one ticker shared by hundreds of bridged tokens, or one threshold over
every coin), that task becomes the job. The plan here stays exact and spreads
a hot group over many tasks:

1. collapse equal values to ``(value, weight)`` with a partial aggregate;
2. range-partition on ``(keys, value)`` so every task holds one contiguous,
   ordered slice, and a hot group spans several slices;
3. number the slice's rows with a running sum inside ``(slice, keys)``;
4. turn per-slice totals (a table of about #keys + #slices rows) into
   offsets, so every value knows its global position range in its group;
5. keep only the values covering the wanted positions and aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.session import materialize

LINEAR = "linear"
DISCRETE = "discrete"


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: Sequence[float], names: Sequence[str],
                    method: str = LINEAR) -> DataFrame:
    """Exact quantiles of ``value`` per ``keys`` group; NULL values ignored.

    ``method=LINEAR`` interpolates between the two closest ranks, as the SQL
    ``percentile`` / ``quantile_cont`` do (for 10, 20, 30, 40 the quartiles
    are 17.5, 25, 32.5). ``method=DISCRETE`` returns the smallest value whose
    cumulative share reaches p, as ``percentile_disc`` does (10, 20, 30).
    Every row counts, repeats included. One output row per group that has a
    non-NULL value, with columns ``keys`` plus ``names``.
    """
    if method not in (LINEAR, DISCRETE):
        raise ValueError(f"unknown quantile method: {method}")
    keys = list(keys)
    v = F.col("_v")
    weighted = (df.select(*keys, F.col(value).alias("_v"))
                .where(v.isNotNull())
                .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_w")))
    # Stored once: both uses below must see the same slices.
    sliced = materialize(weighted.repartitionByRange(*keys, "_v")
                         .withColumn("_slice", F.spark_partition_id()))
    in_slice = (Window.partitionBy("_slice", *keys).orderBy("_v")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = sliced.withColumn("_upto", F.sum("_w").over(in_slice))

    blocks = runs.groupBy("_slice", *keys).agg(F.max("_upto").alias("_block"))
    before = (Window.partitionBy(*keys).orderBy("_slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    blocks = (blocks
              .withColumn("_offset", F.coalesce(F.sum("_block").over(before), F.lit(0)))
              .withColumn("_n", F.sum("_block").over(Window.partitionBy(*keys)))
              .drop("_block"))

    # NULL keys match each other, so they form a group as in any GROUP BY.
    blocks = blocks.withColumnsRenamed({c: f"_its_{c}" for c in ["_slice", *keys]})
    same_group = [F.col("_slice") == F.col("_its__slice"),
                  *(F.col(k).eqNullSafe(F.col(f"_its_{k}")) for k in keys)]
    placed = (runs.join(blocks, same_group)
              .withColumn("_end", F.col("_offset") + F.col("_upto"))
              .withColumn("_start", F.col("_end") - F.col("_w") + 1))
    start, end, n = F.col("_start"), F.col("_end"), F.col("_n")

    def covers(k):
        return (start <= k) & (k <= end)

    targets, aggs, finals = [], [], []
    for i, p in enumerate(probs):
        if method == LINEAR:
            pos = F.lit(float(p)) * (n - 1)
            lo_k, hi_k = F.floor(pos) + 1, F.ceil(pos) + 1
            targets += [covers(lo_k), covers(hi_k)]
            aggs += [F.max(F.when(covers(lo_k), v)).alias(f"_lo{i}"),
                     F.max(F.when(covers(hi_k), v)).alias(f"_hi{i}"),
                     F.max(pos).alias(f"_pos{i}")]
        else:
            k = F.greatest(F.ceil(F.lit(float(p)) * n), F.lit(1))
            targets.append(covers(k))
            aggs.append(F.max(F.when(covers(k), v)).alias(f"_k{i}"))
    wanted = targets[0]
    for t in targets[1:]:
        wanted = wanted | t
    picked = placed.where(wanted).groupBy(*keys).agg(*aggs)

    for i, name in enumerate(names):
        if method == LINEAR:
            lo, hi, pos = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_pos{i}")
            low, high = F.floor(pos), F.ceil(pos)
            finals.append(F.when(low == high, lo)
                          .otherwise((high - pos) * lo + (pos - low) * hi).alias(name))
        else:
            finals.append(F.col(f"_k{i}").alias(name))
    return picked.select(*keys, *finals)
