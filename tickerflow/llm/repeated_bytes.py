"""Removal of long repeated byte strings, through suffix order and common-prefix intervals.

Candidate places come from anchors. The contexts that follow the anchors of
one gram are sorted as in a suffix array, with the length that neighbours have
in common. A stack scan over these lengths walks the tree of intervals; in
each interval the contexts before the anchors are compared, which tells how far
its common string extends to the left and for which members. So every maximal
repeat is found with all of its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.anchors import Repeats, compare_contexts, covered_units, read_bytes, repeat_spans, repeated_anchors
from tickerflow.llm.tables import stored
from tickerflow.llm.text_arrays import text_column

REPEATED_BYTES = Repeats(read=read_bytes, length=400, gram=64)


def _cut_bytes(data: np.ndarray, _values: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[bytes]:
    content = data.tobytes()
    return [content[a:b] for a, b in zip(left.tolist(), right.tolist())]


def _common(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many leading bytes each row has in common with the next one."""
    if len(rows) < 2:
        return np.zeros(0, np.int64)
    differs = rows[1:] != rows[:-1]
    first = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
    return np.minimum(first, np.minimum(sizes[1:], sizes[:-1]))


def _padded(parts: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(p.ljust(width, b"\0") for p in parts), np.uint8).reshape(len(parts), width)


class _RangeMinimum:
    """Least value of any stretch of an array."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << (len(self.levels) - 1):
            step, last = 1 << (len(self.levels) - 1), self.levels[-1]
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        level = np.frexp((hi - lo).astype(float))[1] - 1
        out = np.empty(len(lo), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][lo[at]], self.levels[k][hi[at] - (1 << k)])
        return out


def repeat_extents(before: list[bytes], after: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far strings of at least ``length`` bytes, shared with another row, reach on either side.

    ``before`` and ``after`` are the bytes on either side of each anchor.
    """
    n = len(after)
    if n == 2:  # the usual case, without a tree
        ahead = _common(_padded(after, length), np.array([len(a) for a in after]))[0]
        back = _common(_padded([b[::-1] for b in before], length), np.array([len(b) for b in before]))[0]
        hit = back + ahead >= length
        return np.full(2, back * hit), np.full(2, ahead * hit)
    order = sorted(range(n), key=after.__getitem__)
    after, backward = [after[i] for i in order], [before[i][::-1] for i in order]
    common = _common(_padded(after, length), np.array([len(a) for a in after])).tolist()
    by_left = np.array(sorted(range(n), key=backward.__getitem__))
    place = np.empty(n, np.int64)
    place[by_left] = np.arange(n)
    left = [backward[i] for i in by_left]
    shared_left = _RangeMinimum(_common(_padded(left, length), np.array([len(b) for b in left])))
    reach_before, reach_after = np.zeros(n, np.int64), np.zeros(n, np.int64)

    def settle(lo: int, hi: int, depth: int) -> None:
        """One interval: its members have exactly ``depth`` bytes in common from the anchor on."""
        members = np.sort(place[lo:hi])
        between = shared_left(members[:-1], members[1:])
        farthest = np.maximum(np.append(between, 0), np.append(0, between))
        hit = farthest + depth >= length
        rows = by_left[members[hit]]
        reach_before[rows] = np.maximum(reach_before[rows], farthest[hit])
        reach_after[rows] = np.maximum(reach_after[rows], depth)

    stack: list[tuple[int, int]] = []  # (first row, common length) of open intervals
    for row, depth in enumerate([*common, -1], start=1):
        first = row - 1
        while stack and stack[-1][1] > depth:
            first, deep = stack.pop()
            settle(first, row, deep)
        if not stack or stack[-1][1] < depth:
            stack.append((first, depth))
    out = np.zeros((2, n), np.int64)
    out[0, order], out[1, order] = reach_before, reach_after
    return out[0], out[1]


def _compare(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = np.column_stack([rows.column(c).to_numpy() for c in ("gram", "low", "high")])
    cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
    before, content = rows.column("before").to_pylist(), rows.column("content").to_pylist()
    out = np.zeros((2, len(keys)), np.int64)
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        if hi - lo > 1:
            out[:, lo:hi] = repeat_extents([c[:b] for c, b in zip(content[lo:hi], before[lo:hi])],
                                           [c[b:] for c, b in zip(content[lo:hi], before[lo:hi])],
                                           REPEATED_BYTES.length)
    return out[0], out[1]


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans covered by repeated strings: doc_id, text_key, spans (array of start and end in bytes)."""
    kind = REPEATED_BYTES
    anchors = repeated_anchors(texts, kind, "n > 1")
    classes = stored(anchors.groupBy("gram", "context")
                     .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_key", "place")).alias("one"))
                     .select("gram", "context", "n", "one.*"), "context-classes")
    extents = compare_contexts(texts, classes.drop("n"), kind, _cut_bytes, _compare)
    whole = (F.col("n") > 1) & (F.col("before") + F.col("after") >= kind.length)
    return repeat_spans(anchors, classes.select("gram", "context", "n"), extents, whole)


def _runs(covered: np.ndarray) -> int:
    return int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum())


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove every byte of ``docs`` (doc_id, text) inside a 400-byte string that starts twice or more.

    Returns doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes;
    they need not be valid text), one row per row of ``docs``. Null texts count
    as empty, repeated rows repeat each other, other columns are ignored.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                        F.col("doc_id").alias("own_id")).withColumn("text_key", F.xxhash64("text"))
    spans = repeated_spans(texts.drop("own_id"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 200):
                part, out = batch.slice(row, 200), []
                for text, found in zip(text_column(part), part.column("spans")):
                    data = np.frombuffer(text.as_buffer(), np.uint8) if len(text.as_py()) else np.zeros(0, np.uint8)
                    covered = np.zeros(len(data), bool)
                    if found.is_valid:
                        covered = covered_units(*(found.values.field(i).to_numpy() for i in (0, 1)), len(data))
                    out.append((len(data), int(covered.sum()), _runs(covered), data[~covered].tobytes()))
                yield pa.RecordBatch.from_arrays([part.column("own_id"), *map(pa.array, zip(*out))],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, ["doc_id", "text_key"], "left").select("own_id", "text", "spans").mapInArrow(
        kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def run_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without its repeated strings, as digests."""
    cleaned = remove_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
