"""Toxicity scores by non-negative positive-unlabelled learning.

The classifier is fitted on confirmed toxic texts and a plain sample of the
corpus; which words it looks at depends on their frequency in all documents. With the share of toxic texts known, the risk on clean text is the risk
on the sample less what its toxic part adds; where that estimate would fall
below zero, training steps back from it instead of overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.llm.quality import in_fold
from tickerflow.llm.text_arrays import LETTERS, text_chunks, text_column, word_hashes, words

#: The classifier is fitted on about so many confirmed texts and so many of the corpus at most.
MAX_POSITIVE = 5_000
MAX_UNLABELLED = 10_000
MAX_WORDS = 2_000
#: Standard errors by which a word must be more frequent in confirmed texts.
MIN_SURPLUS = 5
EPOCHS = 500
RATE = 0.05
DECAY = 1e-5


def _word_sets(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Distinct word hashes of each text, as (first row, one array per text)."""
    for lo, data, offsets in text_chunks(column):
        starts, ends, first = words(data, offsets, LETTERS)
        hashes = word_hashes(data, starts, ends, lower=True)
        yield lo, [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]


def _sampled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, sets in _word_sets(text_column(batch)):
            yield pa.RecordBatch.from_arrays(
                [batch.column("positive").slice(lo, len(sets)),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["positive", "words"])


class WordModel:
    """A linear classifier over the presence of chosen words."""

    def __init__(self, vocabulary: np.ndarray, weights: np.ndarray, bias: float):
        self.vocabulary, self.weights, self.bias = vocabulary, weights, bias

    def scores(self, hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """Probability for each of ``n`` texts, given the word hashes each one owns."""
        total = np.full(n, self.bias)
        if len(self.vocabulary) and len(hashes):
            at = np.searchsorted(self.vocabulary, hashes).clip(max=len(self.vocabulary) - 1)
            hit = np.flatnonzero(self.vocabulary[at] == hashes)
            pairs = np.unique(owner[hit] * len(self.vocabulary) + at[hit])
            total += np.bincount(pairs // len(self.vocabulary),
                                 self.weights[pairs % len(self.vocabulary)], n)
        return 1 / (1 + np.exp(-total.clip(-30, 30)))


def frequent_words(positive: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Words that several confirmed texts hold, sorted, and how many texts hold each."""
    if not positive:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    found, counts = np.unique(np.concatenate(positive), return_counts=True)
    often = counts >= max(3, len(positive) // 1000)
    return found[often], counts[often]


def document_frequencies(docs: DataFrame, found: np.ndarray) -> np.ndarray:
    """How many of all ``docs`` hold each of the sorted words ``found``.

    Each task counts its own documents first; one row per word reaches the driver.
    """
    if not len(found):
        return np.zeros(0, np.int64)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(found), np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(text_column(batch)):
                starts, ends, first = words(data, offsets, LETTERS)
                hashes = word_hashes(data, starts, ends, lower=True)
                at = np.searchsorted(found, hashes).clip(max=len(found) - 1)
                hit = np.flatnonzero(found[at] == hashes)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                total += np.bincount(np.unique(owner[hit] * len(found) + at[hit]) % len(found), minlength=len(found))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["word", "n"])

    rows = docs.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    there = np.zeros(len(found), np.int64)
    there[rows.column("word").to_numpy()] = rows.column("n").to_numpy()
    return there


def choose_words(found: np.ndarray, counts: np.ndarray, n_positive: int, there: np.ndarray, n_docs: int,
                 limit: int) -> np.ndarray:
    """Words that confirmed texts hold clearly more often than the corpus does."""
    p, u = counts / max(n_positive, 1), (there + 1) / (n_docs + 1)
    pooled = (counts + there + 1) / (n_positive + n_docs + 1)
    surplus = (p - u) / np.sqrt(pooled * (1 / max(n_positive, 1) + 1 / max(n_docs, 1)))
    best = np.argsort(-surplus, kind="stable")[:limit]
    return np.sort(found[best[surplus[best] > MIN_SURPLUS]])


def fit_positive_unlabelled(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                            vocabulary: np.ndarray) -> WordModel:
    """Minimise the non-negative risk of a linear classifier with logistic loss."""
    start_bias = float(np.log(prior / (1 - prior))) if 0 < prior < 1 else -5.0
    if not positive or not unlabelled or not len(vocabulary):
        return WordModel(vocabulary, np.zeros(0), start_bias)

    def presence(sets: list[np.ndarray]) -> np.ndarray:
        table = np.zeros((len(sets), len(vocabulary)), np.float32)
        for i, s in enumerate(sets):
            table[i, np.isin(vocabulary, s, assume_unique=True)] = 1
        return table

    p, u = presence(positive), presence(unlabelled)
    weights, bias = np.zeros(len(vocabulary), np.float32), np.float32(start_bias)
    first, second = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    for epoch in range(1, EPOCHS + 1):
        fp, fu = (p @ weights + bias).clip(-30, 30), (u @ weights + bias).clip(-30, 30)
        clean_risk = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        pull_p, push_p = -1 / (1 + np.exp(fp)), 1 / (1 + np.exp(-fp))
        push_u = 1 / (1 + np.exp(-fu)) / len(fu)
        if clean_risk >= 0:
            on_p, on_u = prior * (pull_p - push_p) / len(fp), push_u
        else:
            on_p, on_u = prior * push_p / len(fp), -push_u
        slope = np.append(on_p.astype(np.float32) @ p + on_u.astype(np.float32) @ u + DECAY * weights, on_p.sum() + on_u.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        move = RATE * (first / (1 - 0.9 ** epoch)) / (np.sqrt(second / (1 - 0.999 ** epoch)) + 1e-8)
        weights, bias = weights - move[:-1].astype(np.float32), bias - np.float32(move[-1])
    return WordModel(vocabulary, weights, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> WordModel:
    """Learn from the labels outside the held-out fold.

    At most about MAX_POSITIVE confirmed and MAX_UNLABELLED other texts take
    part in the fit; how common their words are is counted over all documents.
    """
    known = (labels.where(F.col("toxic").isNotNull() & ~in_fold(F.col("doc_id"), folds, held_out))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    n_known, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    n_docs = docs.count()
    if not n_toxic:
        return fit_positive_unlabelled([], [], 0.0, np.zeros(0, np.uint64))
    share = lambda bound, of: F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) < int(
        min(1.0, bound / max(of, 1)) * (1 << 20))
    texts = docs.select("doc_id", "text")
    # About MAX_POSITIVE ids whatever the corpus, so the texts stay where they are.
    confirmed = F.broadcast(known.where((F.col("toxic") == 1) & share(MAX_POSITIVE, n_toxic)).select("doc_id"))
    positive = texts.join(confirmed, "doc_id", "left_semi").withColumn("positive", F.lit(True))
    unlabelled = texts.where(~in_fold(F.col("doc_id"), folds, held_out)
                             & share(MAX_UNLABELLED, n_docs)).withColumn("positive", F.lit(False))
    rows = positive.union(unlabelled).mapInArrow(_sampled_words, "positive boolean, words binary").toArrow()
    sets = [np.frombuffer(w.as_buffer(), np.uint64) for w in rows.column("words")]
    marks = rows.column("positive").to_pylist()
    confirmed_sets = [s for s, m in zip(sets, marks) if m]
    found, counts = frequent_words(confirmed_sets)
    vocabulary = choose_words(found, counts, len(confirmed_sets), document_frequencies(docs, found), n_docs, MAX_WORDS)
    return fit_positive_unlabelled(confirmed_sets, [s for s, m in zip(sets, marks) if not m], n_toxic / n_known, vocabulary)


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row of ``docs``; its other columns stay.

    ``labels`` has doc_id and toxic; of repeated labels the highest counts,
    null ones are left out. Null and empty texts hold no words and score as
    clean. Without confirmed texts all scores are near 0.
    """
    model = fit_toxicity(docs, labels, folds, held_out)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for lo, data, offsets in text_chunks(text_column(batch)):
                starts, ends, first = words(data, offsets, LETTERS)
                n = len(offsets) - 1
                owner = np.repeat(np.arange(n), np.diff(first))
                scores[lo:lo + n] = model.scores(word_hashes(data, starts, ends, lower=True), owner, n)
            kept = [c for c in batch.schema.names if c != "toxicity"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(scores)],
                                             [*kept, "toxicity"])

    plain = docs.drop("toxicity")
    return plain.mapInArrow(scored, T.StructType([*plain.schema.fields, T.StructField("toxicity", T.DoubleType())]))


def run_toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.select("doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"),
                         F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
