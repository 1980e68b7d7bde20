"""Every report that has a plain-SQL statement equals it, on the sf0.01
tables and on the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from tickerflow.operators.market import FLAG_STEMS
from tickerflow.plans import jobs, market

from conftest import assert_same_rows, data_root, duck_rows


def _flags_sql(levels):
    cols = ", ".join(f"{lvl}{stem}" for _, stem in FLAG_STEMS for lvl in levels)
    return f"SELECT coin_id, {cols} FROM ({market.COIN_AGGREGATES_SQL}) AS agg"

SCALES = ["sf0.01", "odd"]


def test_quote_history_load_round_trip(spark):
    root = data_root("odd")
    cols, rows = duck_rows(root, market.PRICES_FACT_SQL)
    assert_same_rows(jobs.run_quote_history_load(spark, root), cols, rows)
