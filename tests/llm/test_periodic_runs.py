"""Periodic runs against a plain search, on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from tickerflow.llm.periodic_runs import collapse_runs, run_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    """Every maximal run, found period by period."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if i > start and length >= max(6, 4 * q) and not any(
                    all(words[j] == words[j + r] for j in range(start, start + length - r)) for r in range(1, q)):
                found.append((start, length, q))
            i += i == start
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    out = [None, "", " \n", "one", "a a a a a", "a a a a a a", "x " * 3000, "漢 字 " * 9 + "end", "same text", "same text"]
    for _ in range(300):
        words = [draw.choice("abc"[:draw.choice((1, 2, 3))]) for _ in range(draw.randrange(70))]
        if len(words) > 8:
            a, p = draw.randrange(len(words)), draw.randrange(1, 9)
            words = [w if i < a else words[a + (i - a) % p] if a + p <= len(words) else w for i, w in enumerate(words)]
        out.append(draw.choice((" ", "\t\n")).join(words))
    return out


def test_runs_equal_a_plain_search(spark, texts):
    rows = [(i, t, "clash", "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, source string").repartition(3)
    got = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = plain_runs(words)
        gone = {j for start, length, q in runs for j in range(start + q, start + length)}
        assert [tuple(r) for r in got[i]["runs"]] == runs
        assert got[i]["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in gone)
        assert (got[i]["text"], got[i]["source"]) == (text, "mine")
    assert collapse_runs(docs.where("false")).count() == 0


def test_digest_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a " * 6 + "b c " * 4), (2, "b c " * 4 + "a " * 8), (3, None)], "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:6] for r in run_digests(docs).collect()}
    assert got == {1: (2, 6, 8, 2, 4000), 2: (2, 0, 8, 2, 4000), 3: (0, None, None, None, None)}
