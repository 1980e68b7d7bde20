"""Join helpers.

Dimension tables (coins, news sources) are small today but grow with the
feed, so they are never broadcast on faith. Joining them plainly lets the
adaptive planner measure the materialised side at run time and switch to a
broadcast only when it is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``;
otherwise the join stays a shuffle join whose skewed partitions (a ticker
holding a large share of all quotes) are split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, bound: str) -> DataFrame:
    """Broadcast a side whose row count is bounded by construction.

    ``bound`` states the bound (e.g. one row per as-of hour) so the reason
    stays next to the hint.
    """
    if not bound:
        raise ValueError("state why the side is bounded")
    return F.broadcast(df)
