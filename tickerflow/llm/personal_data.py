"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns give the spans that are certain. People also write numbers and
addresses in other ways, so a semi-Markov conditional random field looks at
every stretch of text that may hold one: features of whole spans score each
candidate segment, and dynamic programming over segments of bounded length
chooses boundaries and kinds together. It learns from stretches of a bounded
sample of the documents, labelled by the strict patterns, some of them respelled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import exp, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.text_arrays import text_chunks, text_column

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start:bigint,end:bigint,kind:string,certain:boolean>>"
#: About so many documents are looked at, and so many of their stretches at most, to fit the model.
SAMPLED_DOCUMENTS = 20_000
SAMPLED_STRETCHES = 2_000
EPOCHS = 12
#: Tokens of one entity at most.
MAX_TOKENS = 20
MIN_DIGITS = 7
MAX_DIGITS = 24

LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a number, which keeps the search linear.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBERS = re.compile(r"[+(]?[0-9](?:[ ().+_-]{0,3}[0-9])+")
AT = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?(?:@|[\[({] ?at ?[\])}]) ?[A-Za-z0-9.-]{1,100}")
TOKEN = re.compile(r"[0-9]+|[A-Za-z]+|.", re.DOTALL)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_byte(number: str) -> bool:
    significant = number.lstrip("0")
    return len(significant) < 4 and int(significant or 0) < 256


def certain_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of everything the strict patterns match, each kind from left to right without overlap."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            found.append((start, domain.end(), "email"))
        done = domain.end() if start < at and domain else at + 1
        at = text.find("@", done)
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", CARD, 14, 19), ("phone", PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = _digits(m[0])
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                found.append((*m.span(), kind))
    return found


def stretches(text: str) -> list[tuple[int, int]]:
    """Stretches that may hold an entity, from left to right; those that touch are one."""
    spans = [m.span() for m in NUMBERS.finditer(text) if len(_digits(m[0])) >= MIN_DIGITS]
    if "@" in text or re.search(r"at ?[\])}]", text):
        spans = sorted(spans + [m.span() for m in AT.finditer(text)])
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _beside(char: str) -> str:
    return "edge" if not char else "letter" if char.isalpha() else "digit" if char.isdigit() else "space" if char.isspace() else char


def candidates(text: str, lo: int, hi: int) -> tuple[int, list[tuple[int, int, int, int, str, list[str]]]]:
    """Token count of ``text[lo:hi]`` and its candidate segments: first and last token, start, end, kind, features."""
    tokens = [(m.start(), m.end()) for m in TOKEN.finditer(text, lo, hi)]
    out = []
    for i, (start, _) in enumerate(tokens):
        if not (text[start].isascii() and text[start].isalnum() or text[start] in "+("):
            continue
        n_digits, letters, dots = 0, False, 0
        for j in range(i, min(i + MAX_TOKENS, len(tokens))):
            at, end = tokens[j]
            n_digits += (end - at) * ("0" <= text[at] <= "9")
            letters |= text[at].isalpha()
            dots += text[at] == "."
            if n_digits > MAX_DIGITS and not letters:
                break
            if not (text[at].isascii() and text[at].isalnum()) or not letters and n_digits < MIN_DIGITS and dots != 3:
                continue
            span = text[start:end]
            digits = _digits(span)
            marks = "".join(sorted({c for c in span if not c.isalnum()}))
            shared = [f"left {_beside(text[start - 1:start])}", f"right {_beside(text[end:end + 1])}", f"marks {marks}"]
            if letters:
                sides = re.split(r" ?(?:@|[\[({] ?at ?[\])}]) ?", span)
                if len(sides) == 2 and sides[0] and "." in sides[1]:
                    tail = sides[1].rsplit(".", 1)[1]
                    out.append((i, j, start, end, "email", [*shared[:2], "email", f"tail {tail.isalpha() and len(tail) > 1}",
                                                            f"space {' ' in sides[0] or ' ' in sides[1]}"]))
            else:
                groups = re.findall("[0-9]+", span)
                shape = [*shared, f"digits {min(len(digits), 20)}", f"groups {min(len(groups), 6)}", f"first {span[0] if span[0] in '+(' else 0}",
                         f"quad {marks == '.' and len(groups) == 4 and all(map(_is_byte, groups))}",
                         f"luhn {len(digits) > 13 and passes_luhn(digits)}"]
                out += [(i, j, start, end, kind, [kind, *(f"{kind} {s}" for s in shape)]) for kind in KINDS[1:]]
    return len(tokens), out


def _plus(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return max(a, b) + log1p(exp(-abs(a - b)))


class SpanModel:
    """Weights of span features; text outside entities scores 0."""

    def __init__(self):
        self.weights: dict[str, float] = {}

    def score(self, features: list[str]) -> float:
        return sum(self.weights.get(f, -0.5) for f in features)

    def decode(self, text: str, lo: int, hi: int) -> list[tuple[int, int, str]]:
        """The best set of segments of ``text[lo:hi]`` that do not overlap."""
        n, segments = candidates(text, lo, hi)
        best: list[tuple[float, tuple | None]] = [(0.0, None)] * (n + 1)
        ending: dict[int, list] = {}
        for segment in segments:
            ending.setdefault(segment[1], []).append(segment)
        for j in range(n):
            best[j + 1] = (best[j][0], None)
            for segment in ending.get(j, ()):
                total = best[segment[0]][0] + self.score(segment[5])
                if total > best[j + 1][0]:
                    best[j + 1] = (total, segment)
        out, j = [], n
        while j:
            segment = best[j][1]
            j = j - 1 if segment is None else segment[0]
            if segment:
                out.append(segment[2:5])
        return out[::-1]

    def fit(self, examples: list[tuple[str, int, int, set[tuple[int, int, str]]]]) -> "SpanModel":
        """Raise the likelihood of the labelled segments of each stretch, by Adagrad."""
        squares: dict[str, float] = {}
        lattices = [(*candidates(text, lo, hi), gold) for text, lo, hi, gold in examples]
        for _ in range(EPOCHS):
            for n, segments, gold in lattices:
                scores = [self.score(s[5]) for s in segments]
                ahead, back = [0.0] * (n + 1), [0.0] * (n + 1)
                order = sorted(range(len(segments)), key=lambda k: segments[k][1])
                at = 0
                for j in range(n):
                    ahead[j + 1] = ahead[j]
                    while at < len(order) and segments[order[at]][1] == j:
                        k = order[at]
                        ahead[j + 1] = _plus(ahead[j + 1], ahead[segments[k][0]] + scores[k])
                        at += 1
                order.sort(key=lambda k: -segments[k][0])
                at = 0
                for i in reversed(range(n)):
                    back[i] = back[i + 1]
                    while at < len(order) and segments[order[at]][0] == i:
                        k = order[at]
                        back[i] = _plus(back[i], back[segments[k][1] + 1] + scores[k])
                        at += 1
                slope: dict[str, float] = {}
                for (i, j, start, end, kind, features), score in zip(segments, scores):
                    miss = ((start, end, kind) in gold) - exp(min(0.0, ahead[i] + score + back[j + 1] - ahead[n]))
                    if abs(miss) > 1e-4:
                        for f in features:
                            slope[f] = slope.get(f, 0.0) + miss
                for f, g in slope.items():
                    squares[f] = squares.get(f, 1e-2) + g * g
                    self.weights[f] = self.weights.get(f, -0.5) + 0.3 * g / squares[f] ** 0.5
        return self


def respell(text: str, kind: str, way: int) -> tuple[str, bool]:
    """Another usual spelling of an entity, or a look-alike that is none (False)."""
    if kind == "email":
        return text.replace("@", (" [at] ", "(at)", " (at) ")[way % 3]), True
    digits = _digits(text)
    if kind == "phone":
        ten = digits[-10:]
        return ((f"({ten[:3]}) {ten[3:6]}-{ten[6:]}", True), (f"{ten[:3]}-{ten[3:6]}-{ten[6:]}", True),
                (f"{ten[:3]}.{ten[3:6]}.{ten[6:]}", True), (ten, False))[way % 4]
    if kind == "card":
        wrong = digits[:-1] + str((int(digits[-1]) + 1 + way % 9) % 10)
        return ((".".join(re.findall("....?", digits)), True), (wrong, False), (" ".join(re.findall("....?", wrong)), False))[way % 3]
    return (".".join([*text.split("."), "7"]), False) if way % 2 else (text.replace(".", "-"), False)


def fit_personal_data(docs: DataFrame) -> SpanModel:
    """A model from stretches of at most about SAMPLED_DOCUMENTS documents.

    Every other entity is respelled, and look-alikes teach what to leave alone.
    """
    n_docs = docs.count()
    share = int(min(1.0, SAMPLED_DOCUMENTS / max(n_docs, 1)) * (1 << 20))

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(text[max(0, lo - 1):hi + 1], min(lo, 1), hi - max(0, lo - 1)) for text in _suspects(text_column(batch)).values()
                    for lo, hi in stretches(text) if hi - lo < 500]
            yield pa.RecordBatch.from_pylist([dict(zip(("text", "lo", "hi"), row)) for row in rows],
                                             pa.schema([("text", pa.string()), ("lo", pa.int64()), ("hi", pa.int64())]))

    picked = docs.where(F.pmod(F.xxhash64(F.lit("personal"), "text"), F.lit(1 << 20)) < share)
    rows = (picked.select("text").mapInArrow(sampled, "text string, lo long, hi long").distinct()
            .orderBy(F.xxhash64("text"), "text").limit(SAMPLED_STRETCHES).collect())
    examples = []
    for way, (text, lo, hi) in enumerate(rows):
        gold = {s for s in certain_spans(text) if lo <= s[0] and s[1] <= hi}
        examples.append((text, lo, hi, gold))
        for start, end, kind in sorted(gold)[:1]:
            other, real = respell(text[start:end], kind, way)
            changed = text[:start] + other + text[end:]
            examples.append((changed, lo, hi + len(changed) - len(text), {(start, start + len(other), kind)} if real else set()))
    return SpanModel().fit(examples)


def _suspects(column: pa.Array) -> dict[int, str]:
    """Texts with enough digits or an address sign, by row."""
    out = {}
    for lo, data, offsets in text_chunks(column):
        digit = (data >= 0x30) & (data <= 0x39)
        marks = np.append(0, np.cumsum(digit + MIN_DIGITS * np.isin(data, np.frombuffer(b"@[{(", np.uint8)), dtype=np.int64))
        for i in np.flatnonzero(marks[offsets[1:]] - marks[offsets[:-1]] >= 4).tolist():
            out[lo + i] = column[lo + i].as_py()
    return out


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal``: every span of personal data with its kind, sorted by start, then kind.

    Start and end count characters, the end is exclusive. ``certain`` marks what
    the strict patterns match; the model adds spans that overlap none of those.
    Null and empty texts have no spans. A column already named ``personal`` is
    replaced, all others stay.
    """
    model = fit_personal_data(docs)
    plain = docs.drop("personal")
    names = plain.columns
    kind_of = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("certain", pa.bool_())]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for row, text in _suspects(text_column(batch)).items():
                spans = [(*s, True) for s in certain_spans(text)]
                for lo, hi in stretches(text):
                    near = [s for s in spans if s[0] < hi and s[1] > lo]
                    spans += [(*s, False) for s in model.decode(text, lo, hi) if not any(s[0] < c[1] and s[1] > c[0] for c in near)]
                spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
                found[row] = [dict(zip(("start", "end", "kind", "certain"), s)) for s in spans]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(found, kind_of)], [*names, "personal"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema), f"personal {SPANS}"])
    return plain.mapInArrow(searched, schema)


def run_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: certain spans counted by kind, their digest, and all spans."""
    rows = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    sure = F.filter("personal", lambda s: s["certain"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(sure, lambda s: s["kind"])
    return rows.select(
        "doc_id", *((F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(sure).cast("binary"), 256).alias("base_sha256"), listed("personal").alias("spans"))
