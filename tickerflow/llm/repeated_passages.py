"""Removal of word passages that an earlier document already holds.

Anchors bring together places that may share a passage. Each task builds an
FM-index over the passages it was dealt and streams the same passages through
it: a backward search for every window of 50 words gives all its occurrences,
and the earliest document among them keeps the window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.anchors import Repeats, compare_contexts, covered_units, read_words, repeat_spans, repeated_anchors
from tickerflow.llm.tables import stored
from tickerflow.llm.passage_index import PassageIndex
from tickerflow.llm.text_arrays import text_column, words

REPEATED_WORDS = Repeats(read=read_words, length=50, gram=10, tile=5_000)
BLOCK_WORDS = 10
#: Passages per index where their grams allow it, and passages whose windows are searched together.
INDEXED_AT_ONCE = 2_000
SEARCHED_AT_ONCE = 2_000


def _cut_words(_data: np.ndarray, values: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[bytes]:
    content = values.tobytes()
    return [content[8 * a:8 * b] for a, b in zip(left.tolist(), right.tolist())]


def earlier_extents(passages: list[bytes], before: np.ndarray, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far windows that a passage of a smaller doc_id also holds reach around each anchor.

    All passages go into one index and are then searched a few at a time.
    """
    length = REPEATED_WORDS.length
    sizes = np.array([len(p) // 8 for p in passages])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    index = PassageIndex(np.frombuffer(b"".join(passages), np.uint64), bounds, BLOCK_WORDS)
    reach_before, reach_after = np.zeros(len(passages), np.int64), np.zeros(len(passages), np.int64)
    for lo in range(0, len(passages), SEARCHED_AT_ONCE):
        windows = np.maximum(sizes[lo:lo + SEARCHED_AT_ONCE] - length + 1, 0)
        passage = lo + np.repeat(np.arange(len(windows)), windows)
        shift = np.arange(len(passage)) - np.repeat(np.cumsum(windows) - windows, windows)
        owner = index.least(doc_ids, *index.search(bounds[passage] + shift, length // BLOCK_WORDS))
        taken = owner < doc_ids[passage]
        passage, shift = passage[taken], shift[taken]
        np.maximum.at(reach_before, passage, before[passage] - shift)
        np.maximum.at(reach_after, passage, shift + length - before[passage])
    return reach_before, reach_after


def _compare(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Extents for ``rows`` sorted by gram, from indexes of about INDEXED_AT_ONCE passages.

    Passages of one gram always share an index.
    """
    gram = rows.column("gram").to_numpy()
    ends = np.append(np.flatnonzero(gram[1:] != gram[:-1]) + 1, len(gram))
    found, lo = [], 0
    while lo < len(gram):
        hi = int(ends[min(np.searchsorted(ends, lo + INDEXED_AT_ONCE), len(ends) - 1)])
        part = rows.slice(lo, hi - lo)
        found.append(earlier_extents(part.column("content").to_pylist(), part.column("before").to_numpy().astype(np.int64),
                                     part.column("doc_id").to_numpy()))
        lo = hi
    return tuple(np.concatenate(side) for side in zip(*found))


def passage_spans(texts: DataFrame) -> DataFrame:
    """Words held by earlier documents: doc_id, text_key, spans (array of start and end in words)."""
    kind = REPEATED_WORDS
    anchors = repeated_anchors(texts, kind, "low < high")
    classes = stored(anchors.groupBy("gram", "context").agg(F.min(F.struct("doc_id", "text_key", "place")).alias("one"))
                     .select("gram", "context", "one.*"), "context-classes")
    extents = compare_contexts(texts, classes, kind, _cut_words, _compare)
    return repeat_spans(anchors, classes.select("gram", "context", F.col("doc_id").alias("first_id")), extents,
                        F.col("doc_id") > F.col("first_id"))


def _keep_words(data: np.ndarray, spans: pa.StructScalar | None) -> tuple[int, int, bytes]:
    """Word count, removed words, and the remaining words joined by single spaces."""
    starts, ends, _ = words(data, np.array([0, len(data)]))
    covered = np.zeros(len(starts), bool)
    if spans is not None:
        covered = covered_units(*(spans.field(i).to_numpy() for i in (0, 1)), len(starts))
    starts, ends = starts[~covered], ends[~covered]
    if not len(starts):
        return len(covered), len(covered), b""
    edges = np.zeros(len(data) + 2, np.int8)
    edges[starts] = 1
    edges[ends + 1] -= 1  # the byte after a word is white space and becomes its separator
    joined = np.append(data, np.uint8(0x20))
    joined[ends] = 0x20
    kept = joined[np.cumsum(edges[:-1]) > 0]
    return len(covered), int(covered.sum()), kept[:-1].tobytes()


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word of ``docs`` in a run of 50 words that a document with a smaller doc_id holds.

    Adds n_words, n_removed and kept (the remaining words joined by one space)
    to every row; columns already named so are replaced, all others stay. Null
    texts have no words. Rows that share a doc_id do not take passages from
    each other, and rows without a doc_id are compared with nothing.
    """
    plain = docs.drop("n_words", "n_removed", "kept")
    keyed = plain.withColumn("_text_key", F.xxhash64("text"))
    texts = keyed.where("doc_id is not null and text is not null").select("doc_id", "text", F.col("_text_key").alias("text_key"))
    spans = passage_spans(texts).select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_key"),
                                        F.col("spans").alias("_spans"))
    names = plain.columns

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 200):
                part, out = batch.slice(row, 200), []
                for text, found in zip(text_column(part), part.column("_spans")):
                    content = text.as_buffer() if text.is_valid else b""
                    data = np.frombuffer(content, np.uint8) if len(content or b"") else np.zeros(0, np.uint8)
                    out.append(_keep_words(data, found.values if found.is_valid else None))
                counts, removed, left = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, names), pa.array(counts), pa.array(removed),
                     pa.array(left, pa.binary()).cast(pa.string())], [*names, "n_words", "n_removed", "kept"])

    joined = keyed.join(spans, (F.col("doc_id") == F.col("_doc_id")) & (F.col("_text_key") == F.col("_key")), "left")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema),
                        "n_words long, n_removed long, kept string"])
    return joined.select(*names, "_spans").mapInArrow(kept, schema)


def run_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones, as digests."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
