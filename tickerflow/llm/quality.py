"""Quality scores from document statistics: a Gaussian-kernel ridge with isotonic calibration.

Statistics of each whole text are computed once. Random Fourier features of
them approximate a Gaussian kernel; each partition of labelled rows sums its
share of the normal equations, and only these sums, of fixed size, reach the
driver. Isotonic regression then turns fitted values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.text_arrays import LETTERS, text_chunks, text_column, word_hashes, words
from tickerflow.session import scratch_dir

N_FOURIER = 256
KERNEL_WIDTH = 3.0
RIDGE = 1.0
#: Fitted values are calibrated in this many steps between 0 and 1.
SCORE_STEPS = 1000
#: Partitions that sum normal equations; each sends one matrix to the driver.
SUM_PARTITIONS = 16

_CLASSES = ("upper", "lower", "other_letter", "digit", "space", "line_end", "stop", "exclaim",
            "bar", "markup", "symbol", "quote")
_CLASS_OF = np.full(256, _CLASSES.index("symbol"))
for _name, _bytes in {
    "upper": range(65, 91), "lower": range(97, 123), "other_letter": range(128, 256),
    "digit": range(48, 58), "space": b" \t", "line_end": b"\r\n\x0b\x0c", "stop": b".,;:",
    "exclaim": b"!?", "bar": b"|", "markup": b"<>{}[]/\\=_", "quote": b"'\"()-",
}.items():
    _CLASS_OF[list(_bytes)] = _CLASSES.index(_name)
N_STATISTICS = len(_CLASSES) + 8


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text: shares of kinds of characters, word and line shape, repetition."""
    n, sizes = len(offsets) - 1, np.diff(offsets)
    text_of = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(text_of * len(_CLASSES) + _CLASS_OF[data], minlength=n * len(_CLASSES))
    shares = kinds.reshape(n, -1) / np.maximum(sizes, 1)[:, None]
    starts, ends, first = words(data, offsets)
    counts, lengths = np.diff(first), (ends - starts).astype(float)
    word_text = np.repeat(np.arange(n), counts)
    per_word = np.maximum(counts, 1)
    mean = np.bincount(word_text, lengths, n) / per_word
    spread = np.sqrt(np.maximum(np.bincount(word_text, lengths ** 2, n) / per_word - mean ** 2, 0))
    hashes = word_hashes(data, starts, ends, lower=True)
    distinct, most = np.zeros(n), np.zeros(n)
    for i in np.flatnonzero(counts):
        _, repeats = np.unique(hashes[first[i]:first[i + 1]], return_counts=True)
        distinct[i], most[i] = len(repeats), repeats.max()
    bare = np.bincount(word_text, ~LETTERS[data[ends - 1]], n) / per_word if len(ends) else np.zeros(n)
    lines = kinds.reshape(n, -1)[:, _CLASSES.index("line_end")] + 1
    return np.column_stack([
        np.sqrt(shares), np.log1p(sizes), np.log1p(mean), np.log1p(spread), distinct / per_word,
        distinct / np.sqrt(per_word), most / per_word, bare, np.log1p(counts / lines)]).astype(np.float32)


def _statistics_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, data, offsets in text_chunks(text_column(batch)):
            values = text_statistics(data, offsets)
            ids = batch.column("doc_id").slice(lo, len(values))
            lists = pa.ListArray.from_arrays(
                np.arange(0, values.size + 1, N_STATISTICS, dtype=np.int32), values.ravel())
            yield pa.RecordBatch.from_arrays([ids, lists], ["doc_id", "stats"])


def in_fold(doc_id: Column, folds: int, held_out: int) -> Column:
    """Whether a document is held out from learning, by the CRC of its id as text."""
    rest = F.crc32(doc_id.cast("string").cast("binary")) % folds
    return F.coalesce(rest == held_out, F.lit(False))


class FourierRidge:
    """Weights over random Fourier features, with calibrated scores."""

    def __init__(self, centre: np.ndarray, scale: np.ndarray):
        draw = np.random.default_rng(7)
        self.centre, self.scale = centre, scale
        self.directions = draw.normal(0, 1 / KERNEL_WIDTH, (len(centre), N_FOURIER))
        self.phases = draw.uniform(0, 2 * np.pi, N_FOURIER)
        self.weights = np.zeros(N_FOURIER + 1)
        self.steps = np.linspace(0, 1, SCORE_STEPS)

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.centre) / self.scale, -8, 8)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / N_FOURIER)
        return np.column_stack([waves, np.ones(len(x))])

    def step(self, stats: np.ndarray) -> np.ndarray:
        fitted = np.clip(self.features(stats) @ self.weights, 0, 1)
        return np.rint(fitted * (SCORE_STEPS - 1)).astype(int)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return self.steps[self.step(stats)]


def isotonic(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Non-decreasing rates closest to positives/totals, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for good, total in zip(positives, totals):
        pools.append([good, total, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            good, total, width = pools.pop()
            pools[-1] = [pools[-1][0] + good, pools[-1][1] + total, pools[-1][2] + width]
    return np.concatenate([np.full(width, good / total) for good, total, width in pools])


def fit_quality(labelled: DataFrame) -> FourierRidge:
    """Fit on rows of (stats, label); the driver gets sums only."""
    wide = labelled.select("label", *[F.col("stats")[i].alias(f"s{i}") for i in range(N_STATISTICS)])
    moments = wide.agg(*[f(f"s{i}") for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS)]).first()
    numbers = np.array([m or 0.0 for m in moments], float)
    model = FourierRidge(numbers[:N_STATISTICS], np.maximum(numbers[N_STATISTICS:], 1e-3))

    def rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        stats = np.asarray(batch.column("stats").flatten(), dtype=float).reshape(-1, N_STATISTICS)
        return stats, np.asarray(batch.column("label"), dtype=float)

    def normal_sums(batches):
        total = np.zeros((N_FOURIER + 1, N_FOURIER + 2))
        for batch in batches:
            stats, label = rows(batch)
            z = model.features(stats)
            total += z.T @ np.column_stack([z, label])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    def step_counts(batches):
        for batch in batches:
            stats, label = rows(batch)
            yield pa.RecordBatch.from_arrays([pa.array(model.step(stats)), pa.array(label)], ["step", "label"])

    spread = labelled.select("stats", "label").repartition(SUM_PARTITIONS)
    parts = spread.mapInArrow(normal_sums, "sums binary").collect()
    total = sum((np.frombuffer(p.sums).reshape(N_FOURIER + 1, -1) for p in parts),
                np.zeros((N_FOURIER + 1, N_FOURIER + 2)))
    if not total[-1, -2]:  # no labelled rows: nothing is known about any text
        model.steps = np.full(SCORE_STEPS, 0.5)
        return model
    ridge = np.diag([RIDGE] * N_FOURIER + [1e-9])
    model.weights = np.linalg.solve(total[:, :-1] + ridge, total[:, -1])
    counts = (spread.mapInArrow(step_counts, "step long, label double")
              .groupBy("step").agg(F.sum("label").alias("good"), F.count("*").alias("n")).collect())
    # A light pull towards the fitted value keeps steps without rows defined.
    totals = np.full(SCORE_STEPS, 1e-3)
    positives = totals * np.linspace(0, 1, SCORE_STEPS)
    for row in counts:
        positives[row.step] += row.good
        totals[row.step] += row.n
    model.steps = isotonic(positives, totals)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) for quality.

    ``labels`` (doc_id, quality) teaches the model, without the held-out fold;
    of repeated labels the lowest counts, and null ones are left out. Returns
    doc_id, held_out, score and predicted, one row per row of ``docs``. Null
    and empty texts get the score of a text without characters; without any
    labels all scores are 0.5. Other columns are ignored.
    """
    spark = docs.sparkSession
    store = scratch_dir(spark, "text-statistics")
    docs.select("doc_id", "text").mapInArrow(
        _statistics_of, "doc_id long, stats array<float>").write.parquet(store)
    stats = spark.read.parquet(store)
    known = (labels.where(F.col("quality").isNotNull() & ~in_fold(F.col("doc_id"), folds, held_out))
             .groupBy("doc_id").agg(F.min("quality").cast("double").alias("label")))
    model = fit_quality(stats.join(known, "doc_id"))

    def scored(batches):
        for batch in batches:
            values = np.asarray(batch.column("stats").flatten(), dtype=float).reshape(-1, N_STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(values))],
                                             ["doc_id", "score"])

    return (stats.mapInArrow(scored, "doc_id long, score double")
            .select("doc_id", in_fold(F.col("doc_id"), folds, held_out).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def run_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    return score_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                         spark.read.parquet(f"{sf_dir}/labels.parquet"))
