"""Stretches of a text that repeat the same words over and over, and the text without the repeats.

A run has the same word again every ``period`` words, for at least four periods
and six words. Runs are found by a dictionary of basic factors: all factors of
one, two, four ... words get names, so that equal factors have equal names. In
a run, each factor no shorter than the period comes again exactly one period
later. Consecutive factors whose successors lie equally far ahead thus form a
run, and where they begin and end, the run begins and ends too. Factors that
occur once are dropped before the next length, so most texts end early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.anchors import covered_units
from tickerflow.llm.text_arrays import join_words, mix, text_chunks, text_column, word_hashes, words

MIN_PERIODS = 4
MIN_WORDS = 6
RUN_FIELDS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def find_runs(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every maximal run of ``values``, by start, then period.

    ``bounds`` holds where each text begins and ends; runs never cross texts.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    text_end = bounds[1:][text]
    # Naming words by text as well keeps successors inside their text.
    name = mix(values) ^ mix(~text.astype(np.uint64))
    at, width = np.arange(len(values)), 1
    named = np.zeros(len(values), np.int64)
    found = [np.zeros((0, 3), np.int64)]
    while len(at):
        order = np.argsort(name, kind="stable")
        same = name[order[1:]] == name[order[:-1]]
        earlier, later = order[:-1][same], order[1:][same]
        ahead = np.zeros(len(at), np.int64)
        ahead[earlier] = at[later] - at[earlier]
        found.append(_chains(at, ahead, width))

        again = np.zeros(len(at), bool)
        again[earlier] = again[later] = True
        named[:] = 0
        named[at[order]] = np.cumsum(np.append(True, ~same))
        named[at[~again]] = 0
        at = at[again]
        at = at[at + 2 * width <= text_end[at]]
        at = at[named[at + width] > 0]
        name = named[at] << 32 | named[at + width]
        width *= 2
    runs = np.concatenate(found)
    return tuple(runs[np.lexsort((runs[:, 2], runs[:, 0]))].T)


def _chains(at: np.ndarray, ahead: np.ndarray, width: int) -> np.ndarray:
    """Runs whose period is at most ``width`` and over half of it."""
    near = np.flatnonzero((ahead > width // 2) & (ahead <= width))
    if not len(near):
        return np.zeros((0, 3), np.int64)
    at, period = at[near], ahead[near]
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(period) != 0)) + 1
    first, last = np.append(0, breaks), np.append(breaks, len(at)) - 1
    start, period = at[first], period[first]
    length = at[last] + width + period - start
    long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    return np.column_stack([start, length, period])[long]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Add the runs of every text and the text with each run cut to its first period.

    ``runs`` is an array of start (word number from 0), length and period in
    words, sorted by start, then period; ``collapsed`` holds the remaining words
    joined by one space. Words are what stands between white space. Null and
    empty texts have no runs and collapse to an empty text. Columns already
    named so are replaced, all others stay.
    """
    plain = docs.drop("runs", "collapsed")
    names = plain.columns

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, data, offsets in text_chunks(text_column(batch)):
                starts, ends, first = words(data, offsets)
                start, length, period = find_runs(word_hashes(data, starts, ends), first)
                gone = covered_units(start + period, start + length, len(starts))
                owner = np.searchsorted(first, start, "right") - 1
                fields = [pa.array(v) for v in (start - first[owner], length, period)]
                runs = pa.ListArray.from_arrays(np.searchsorted(start, first).astype(np.int32),
                                                pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                left = join_words(data, starts, ends, first, ~gone)
                rows = batch.slice(lo, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([*map(rows.column, names), runs, left], [*names, "runs", "collapsed"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema),
                        f"runs {RUN_FIELDS}, collapsed string"])
    return plain.mapInArrow(collapsed, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text) how many runs it has, its longest one, and digests of all runs and of what is left."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"),
                                                                 (-r["period"]).alias("short"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
                                      .alias("run")), "\n")
    rows = collapse_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    length, period = F.col("longest.length"), -F.col("longest.short")
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"),
        length.alias("length"), period.alias("period"), F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
