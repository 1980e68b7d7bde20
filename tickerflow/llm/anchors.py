"""Anchors: a thin sample of positions through which all long repeats can be found.

A text is read as a sequence of units, bytes or words. In every window of
``length`` units the short gram with the least hash is an anchor. The choice
depends on the window's content alone, so wherever a window is repeated, its
anchor is repeated too. Around an anchor lies its context, the units that any
window through it can cover. Anchors with equal contexts form a class: their
repeats are settled, and only one context of each class has to travel to be
compared with the others of the same gram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.tables import stored
from tickerflow.llm.text_arrays import byte_values, mix, span_hashes, text_chunks, text_column, window_hashes, word_hashes, words


def read_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return byte_values(data), offsets


def read_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = words(data, offsets)
    return word_hashes(data, starts, ends), first


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat: units, the least length, and the gram length of anchors.

    ``tile`` classes of one gram are compared in one piece; more are split into
    tiles of two such parts, so a task's memory does not grow with a gram.
    """

    read: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    length: int
    gram: int
    tile: int = 20_000

    @property
    def before(self) -> int:
        """Units of context before an anchor; ``length`` units follow from its start."""
        return self.length - self.gram


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` over every run of ``width`` values, from running values within blocks."""
    n = len(values)
    padded = np.concatenate([values, np.repeat(values[-1:], -n % width)]).reshape(-1, width)
    ahead = best.accumulate(padded, axis=1).ravel()
    back = best.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[:n - width + 1], ahead[width - 1:n])


def find_anchors(values: np.ndarray, bounds: np.ndarray, kind: Repeats) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all texts in one chunk."""
    n, width = len(values), kind.length - kind.gram + 1
    if n < kind.length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = window_hashes(values, kind.gram) | np.uint64(1)
    least = _sliding(np.minimum, grams, width)
    # Windows that cross into the next text choose nothing.
    start = np.arange(len(least))
    end_of_text = np.repeat(bounds[1:], np.diff(bounds))[:len(least)]
    least[start + kind.length > end_of_text] = 0
    edge = np.zeros(width - 1, np.uint64)
    chosen = _sliding(np.maximum, np.concatenate([edge, least, edge]), width)
    at = np.flatnonzero(chosen == grams)
    return at, grams[at]


def _context_bounds(at: np.ndarray, bounds: np.ndarray, kind: Repeats) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text = np.searchsorted(bounds, at, "right") - 1
    return text, np.maximum(at - kind.before, bounds[text]), np.minimum(at + kind.length, bounds[text + 1])


def repeated_anchors(texts: DataFrame, kind: Repeats, repeated: str) -> DataFrame:
    """Anchors of ``texts`` (doc_id, text_key, text) whose gram is repeated.

    ``repeated`` is the condition on a gram's ``n`` anchors, ``low`` and
    ``high`` doc_id. Returns gram, context (a hash), doc_id, text_key, place
    (in units), before and after (units of context on either side).

    The repeated grams are stored before the join: between two plain tables
    Spark splits the anchors of a very common gram over several tasks, which it
    cannot do above an aggregate.
    """
    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, data, offsets in text_chunks(text_column(batch)):
                values, bounds = kind.read(data, offsets)
                at, grams = find_anchors(values, bounds, kind)
                text, left, right = _context_bounds(at, bounds, kind)
                context = mix(span_hashes(values, left, right) ^ mix(((at - left) << 32 | (right - at)).astype(np.uint64)))
                rows = pa.array(text + lo)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams.view(np.int64)), pa.array(context.view(np.int64)),
                     batch.column("doc_id").take(rows), batch.column("text_key").take(rows),
                     pa.array((at - bounds[text]).astype(np.int32)), pa.array((at - left).astype(np.int32)),
                     pa.array((right - at).astype(np.int32))],
                    ["gram", "context", "doc_id", "text_key", "place", "before", "after"])

    anchors = stored(texts.mapInArrow(anchored, "gram long, context long, doc_id long, text_key long, place int, "
                                                "before int, after int"), "anchors")
    shared = stored(anchors.groupBy("gram").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"),
                                                F.max("doc_id").alias("high")).where(repeated).select("gram"),
                    "repeated-grams")
    return stored(anchors.join(shared, "gram"), "repeated-anchors")


def compare_contexts(texts: DataFrame, classes: DataFrame, kind: Repeats,
                     cut: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[bytes]],
                     compare: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Extent of the repeats through each class's anchor: gram, context, reach_before, reach_after.

    ``classes`` has gram, context and the doc_id, text_key and place of one
    anchor each. Only grams with several classes are looked at. ``cut`` gives
    the content of contexts as bytes; ``compare`` gets rows (gram, context,
    doc_id, before, content) of whole grams, sorted by gram, and returns both
    extents of each row, zero where nothing is repeated.
    """
    several = stored(classes.groupBy("gram").count().where("count > 1"), "grams-of-several-classes")
    wanted = (classes.join(several, "gram")
              .groupBy("doc_id", "text_key")
              .agg(F.collect_list(F.struct("place", "gram", "context", "count")).alias("anchors")))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = batch.column("anchors")
            counts = np.diff(anchors.offsets.to_numpy())
            first = np.concatenate([[0], np.cumsum(counts)])
            fields = anchors.flatten()
            place, gram, context, count = (fields.field(i) for i in range(4))
            for lo, data, offsets in text_chunks(text_column(batch)):
                values, bounds = kind.read(data, offsets)
                mine = slice(first[lo], first[lo + len(offsets) - 1])
                text = np.repeat(np.arange(len(offsets) - 1), counts[lo:lo + len(offsets) - 1])
                at = place.to_numpy()[mine] + bounds[text]
                _, left, right = _context_bounds(at, bounds, kind)
                size = mine.stop - mine.start
                for part in range(0, size, 5000):
                    some = slice(part, part + 5000)
                    yield pa.RecordBatch.from_arrays(
                        [*(f.slice(mine.start + part, len(at[some])) for f in (gram, context, count)),
                         batch.column("doc_id").take(pa.array(text[some] + lo)),
                         pa.array((at - left)[some].astype(np.int32)),
                         pa.array(cut(data, values, left[some], right[some]), pa.binary())],
                        ["gram", "context", "count", "doc_id", "before", "content"])

    travelling = (texts.join(wanted, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"])
                  .select("doc_id", "text", "anchors")
                  .mapInArrow(contexts, "gram long, context long, count long, doc_id long, before int, content binary"))
    parts = F.ceil(F.col("count") / kind.tile).cast("int")
    tiled = (travelling.withColumn("parts", parts)
             .withColumn("part", F.pmod(F.xxhash64("context"), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("gram", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     "context", "doc_id", "before", "content"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["gram", "low", "high"]):
            before, after = compare(rows)
            hit = np.flatnonzero(after)
            yield pa.RecordBatch.from_arrays(
                [rows.column(c).combine_chunks().take(pa.array(hit)) for c in ("gram", "context")]
                + [pa.array(before[hit].astype(np.int32)), pa.array(after[hit].astype(np.int32))],
                ["gram", "context", "reach_before", "reach_after"])

    return (tiled.repartition("gram", "low", "high").sortWithinPartitions("gram", "low", "high")
            .mapInArrow(compared, "gram long, context long, reach_before int, reach_after int")
            .groupBy("gram", "context").agg(F.max("reach_before").alias("reach_before"),
                                            F.max("reach_after").alias("reach_after")))


def repeat_spans(anchors: DataFrame, classes: DataFrame, extents: DataFrame, settled: Column) -> DataFrame:
    """Spans of repeats in each text: doc_id, text_key, spans (array of start and end in units).

    An anchor for which ``settled`` holds has its whole context repeated; the
    others reach as far as ``extents`` says for their class. ``settled`` may use
    the columns of ``classes`` beside those of ``anchors``.
    """
    reaches = stored(classes.join(extents, ["gram", "context"], "left")
                     .fillna(0, ["reach_before", "reach_after"]), "reaches")
    reach = lambda side: F.when(settled, F.col(side)).otherwise(F.col(f"reach_{side}"))
    return (anchors.join(reaches, ["gram", "context"])
            .select("doc_id", "text_key", (F.col("place") - reach("before")).alias("start"),
                    (F.col("place") + reach("after")).alias("end"))
            .where("start < end").groupBy("doc_id", "text_key")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], least_rows: int = 4000) -> Iterator[pa.Table]:
    """Sorted batches as tables that never split a group of equal ``keys``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < least_rows:
            continue
        rows = pa.Table.from_batches(held)
        values = np.column_stack([rows.column(k).to_numpy() for k in keys])
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1))
        if len(cuts):
            yield rows.slice(0, cuts[-1] + 1)
            held = rows.slice(cuts[-1] + 1).combine_chunks().to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def covered_units(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` units whether some span [start, end) covers it."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0
