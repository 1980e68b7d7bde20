"""Personal data: certain spans against plain patterns, the model on held-back spellings. All data is made up."""

from __future__ import annotations

import random
import re
import time

import pytest

from tickerflow.llm.personal_data import KINDS, certain_spans, find_personal_data, run_personal_data, stretches

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                found.append((m.start(), m.end(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def test_certain_spans_equal_plain_patterns():
    draw = random.Random(2)
    pieces = ["a.b", "@", "x", ".", "-", " ", "+", "(", ")", "12", "255", "7", "4111 1111 1111 1111", "+1 (202) 555-0143", "é", "300", "@@", "0"]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randrange(14)))
        assert sorted(certain_spans(text), key=lambda s: (s[0], KINDS.index(s[2]))) == plain_spans(text), text


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(4)
    number = lambda n: "".join(draw.choices("123456789", k=n))
    def card():
        start = number(15)
        return next(start + str(d) for d in range(10) if luhn(start + str(d)))
    rows = [f"wörds {w} und more" for _ in range(400) for w in (
        f"u{number(3)}@mail.example.com", f"+1 ({number(3)}) {number(3)}-{number(4)}", card(), f"10.{number(2)}.{number(2)}.9",
        f"order {number(9)}", f"key {number(4)}ab{number(7)}f{number(5)}")]
    odd = [None, "", "no data", "same 10.0.0.1", "same 10.0.0.1", "+1 (202) 555-0143 " + card(), "write joe [at] example.com today"]
    table = spark.createDataFrame([(i, t, "mine") for i, t in enumerate([*odd, *rows])], "doc_id long, text string, personal string")
    return table.repartition(4)


def test_model_adds_respelled_data_and_keeps_certain_spans(docs):
    got = {r["doc_id"]: r for r in find_personal_data(docs).collect()}
    assert len(got) == docs.count()
    added = 0
    for row in got.values():
        text = row["text"] or ""
        sure = [(s["start"], s["end"], s["kind"]) for s in row["personal"] if s["certain"]]
        assert sure == plain_spans(text)
        added += len(row["personal"]) - len(sure) if row["doc_id"] > 6 else 0
    assert added <= 5  # numbers that are no personal data stay alone
    # The card pattern starts inside the phone number here and fails; the model tells them apart.
    assert [s["kind"] for s in got[5]["personal"]] == ["phone", "card"]
    assert [got[6]["text"][s["start"]:s["end"]] for s in got[6]["personal"]] == ["joe [at] example.com"]


def test_empty_table_and_digests(spark, docs, tmp_path):
    assert find_personal_data(docs.where("false")).count() == 0
    docs.where("doc_id < 5").drop("personal").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in run_personal_data(spark, str(tmp_path)).collect()}
    assert got[3]["n_ip"] == 1 and got[3]["spans"] == "ip:5:13" and got[0]["spans"] == got[2]["spans"] == ""


def test_long_texts_take_time_in_proportion():
    start = time.time()
    for text in ("1" * 200_000, "a" * 200_000 + "@", "( " * 100_000, "+" * 100_000, "1." * 100_000):
        certain_spans(text), stretches(text)
    assert time.time() - start < 20
