"""Exact distributed quantiles against a brute-force statement."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tickerflow.functions.quantiles import DISCRETE, LINEAR, exact_quantiles


def _discrete(values, p):
    s = sorted(values)
    k = max(math.ceil(p * len(s)), 1)
    return s[k - 1]


def _linear(values, p):
    return float(np.quantile(np.array(values, dtype=float), p, method="linear"))


def _groups(seed=7):
    rnd = random.Random(seed)
    rows = []
    # A hot group with many repeats, spread over several slices.
    rows += [("hot", float(rnd.choice(range(50)))) for _ in range(3000)]
    rows += [("one", 5.0)]
    rows += [("two", 1.0), ("two", 3.0)]
    rows += [("neg", float(rnd.randint(-100, 100))) for _ in range(37)]
    rows += [("nulls", None), ("nulls", 2.0), ("nulls", None)]
    rows += [("allnull", None)]
    rows += [(None, 4.0), (None, 7.0), (None, None)]
    return rows


@pytest.mark.parametrize("method", [LINEAR, DISCRETE])
def test_matches_brute_force(spark, method):
    rows = _groups()
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    names = ["lo", "a", "b", "c", "hi"]
    out = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", probs, names, method).collect()}
    by_key = {}
    for k, v in rows:
        if v is not None:
            by_key.setdefault(k, []).append(v)
    assert set(out) == set(by_key)
    ref = _linear if method == LINEAR else _discrete
    for k, values in by_key.items():
        for name, p in zip(names, probs):
            assert out[k][name] == pytest.approx(ref(values, p)), (k, p)
        assert (out[k]["lo"], out[k]["hi"]) == (min(values), max(values))


def test_known_values(spark):
    df = spark.createDataFrame([(x,) for x in (10.0, 20.0, 30.0, 40.0)], "v double")
    lin = exact_quantiles(df, [], "v", [0.25, 0.5, 0.75], ["a", "b", "c"], LINEAR).first()
    dis = exact_quantiles(df, [], "v", [0.25, 0.5, 0.75], ["a", "b", "c"], DISCRETE).first()
    assert (lin["a"], lin["b"], lin["c"]) == (17.5, 25.0, 32.5)
    assert (dis["a"], dis["b"], dis["c"]) == (10.0, 20.0, 30.0)


def test_partitioning_does_not_change_result(spark):
    rows = _groups(11)
    base = spark.createDataFrame(rows, "k string, v double")
    a = exact_quantiles(base.repartition(1), ["k"], "v", [0.5], ["m"]).orderBy("k").collect()
    b = exact_quantiles(base.repartition(13), ["k"], "v", [0.5], ["m"]).orderBy("k").collect()
    assert a == b
