"""The trie of conversations against plain dictionaries, on small made-up chats."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tickerflow.llm.prefix_trie import ordered_turns, prefix_trie, trie_nodes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(talks):
    """Rows of the trie of ``talks`` (conv_id: list of (role, text))."""
    members = {(): sorted(talks)} if talks else {}
    for conv_id in sorted(talks):
        for d in range(len(talks[conv_id])):
            members.setdefault(tuple(talks[conv_id][:d + 1]), []).append(conv_id)
    children, leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        saved[path] += (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        if path:
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    ends = {path: ",".join(str(c) for c in ids if len(talks[c]) == len(path)) for path, ids in members.items()}
    return [(ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), children[path], leaves[path], saved[path],
             hashlib.sha256(ends[path].encode()).hexdigest()) for path, ids in members.items()]


@pytest.fixture(scope="module")
def talks():
    # Made-up chats: one very common first turn, long shared beginnings, equal ones, some without turns.
    draw = random.Random(5)
    turn = lambda n: (draw.choice(("user", "assistant", "")), "word " * draw.randrange(n))
    long = [turn(3) for _ in range(40)]
    out = {i: [("user", "hi"), *(turn(4) for _ in range(draw.randrange(5)))] for i in range(300)}
    out |= {i: long[:draw.randrange(41)] + [turn(2)] * draw.randrange(2) for i in range(300, 420)}
    out |= {i: list(out[7]) for i in range(420, 500)}
    return out | {500: [], -3: [], 10**12: [("user", "漢字 \U0001f600")]}


@pytest.mark.parametrize("shard", [5, 60, 20_000])
def test_trie_equals_plain_dictionaries(spark, talks, shard, monkeypatch):
    monkeypatch.setattr("tickerflow.llm.prefix_trie.IDS_PER_PIECE", 7)
    rows = [(c, turns, "clash") for c, turns in talks.items()] + [(None, [("user", "x")], None)]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>, depth string").repartition(5)
    got = prefix_trie(table, shard)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_trie(talks), key=str)


def test_empty_tables_and_null_turns(spark):
    kind = "conv_id long, turns array<struct<role:string,text:string>>"
    assert prefix_trie(spark.createDataFrame([], kind)).count() == 0
    assert sorted(map(tuple, prefix_trie(spark.createDataFrame([(4, None), (2, [])], kind)).collect())) == plain_trie({2: [], 4: []})


def test_turns_are_ordered_with_missing_numbers_first(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 2, "user", "b"), (1, 2, "user", "b"), (None, 1, "user", "x")]
    got = ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [[tuple(t) for t in r["turns"]] for r in got] == [[("", "a"), ("user", ""), ("user", "b"), ("user", "b"), ("user", "c")]]


def test_double_array_keeps_children_of_many_turns_apart():
    draw = np.random.default_rng(1)
    paths = {tuple(draw.integers(0, 30, draw.integers(1, 6)).tolist()) for _ in range(3000)}
    bounds = np.cumsum([0, *map(len, paths)])
    keys = np.concatenate([np.array(p) for p in paths])
    found = trie_nodes(keys, np.ones(len(keys), int), bounds, np.ones(len(paths), int), np.arange(len(paths)))
    assert len(found["level"]) == len({p[:d + 1] for p in paths for d in range(len(p))})
    assert sorted(found["last"][found["last"] >= 0]) == list(range(len(paths)))
