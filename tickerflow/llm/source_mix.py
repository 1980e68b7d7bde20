"""Mixing sources to target weights by weighted fair queueing, in DataFrame functions only.

Every source is a queue. Its documents wait in an order fixed by a hash and
are served at most ``max_repeats`` times over; a document's virtual finish
time is the number of source words served up to its end, divided by the
source's target. All queues reach virtual time 1 together, when the words
served add up to the total budget: the mix ends there, and the document in
service at that moment contributes the words served so far. The mix is sorted
by finish time, so every stretch of it holds the sources in their shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MAX_REPEATS = 2
#: Rows of one source that one task sums in order.
ROWS_PER_SLOT = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights=WEIGHTS, budget: float = BUDGET,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source should give, from rows of (source, size).

    Sources sorted by code point, null last, take the weights in turn. A
    source's share stops at ``max_repeats`` times its own words; what it
    cannot give is shared out again by weight. That fixed point is found
    directly: with sources ordered by limit per weight, the limited ones come
    first, and one level of words per weight serves all the others.
    """
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                             F.count("*").alias("n_docs"))
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weighted = (
        per_source
        .withColumn("turn", (F.row_number().over(in_turn) - 1) % len(weights))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                           (F.col("turn") + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("limit_per_weight", F.col("limit") / F.col("weight")))
    levelled = (
        weighted
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(budget)))
        .withColumn("limits_before", F.coalesce(F.sum("limit").over(
            by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weights_left", F.sum("weight").over(
            by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("limits_before")) / F.col("weights_left"))
        .withColumn("shared_level", F.max(
            F.when(F.col("level") <= F.col("limit_per_weight"), F.col("level"))).over(everything)))
    return levelled.select(
        "source", "source_size", "n_docs",
        F.least("limit", F.coalesce(F.col("shared_level") * F.col("weight"), F.col("limit")))
        .alias("target"))


def served_words(docs: DataFrame, weights=WEIGHTS, budget: float = BUDGET,
                 max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Every document with its size, its source's target and the words taken.

    Keeps all rows of ``docs`` (doc_id, source, size; rows may repeat).
    ``finish`` is the virtual finish time of its last served copy, null when
    nothing is taken, and ``end`` the source words up to its end. Running sums are made in two steps, within slots of the
    hashed order and over the slots, so no source sits in one task.
    """
    targets = source_targets(docs, weights, budget, max_repeats)
    slots = F.ceil(F.col("n_docs") / F.lit(ROWS_PER_SLOT)).cast("long")
    placed = (
        docs.withColumn("draw", F.xxhash64(F.lit("mix"), "doc_id"))
        .join(targets.withColumnRenamed("source", "its_source"),
              F.col("source").eqNullSafe(F.col("its_source")))
        .drop("its_source")
        .withColumn("slot", F.pmod(F.shiftrightunsigned("draw", 20), slots)))
    before = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slot_starts = (
        placed.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
        .select(F.col("source").alias("its_source"), F.col("slot").alias("its_slot"),
                F.coalesce(F.sum("slot_size").over(before), F.lit(0)).alias("slot_start")))
    in_slot = (Window.partitionBy("source", "slot").orderBy("draw", "doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    queued = (
        placed.withColumn("end_in_slot", F.sum("size").over(in_slot))
        .join(slot_starts, F.col("source").eqNullSafe(F.col("its_source"))
              & (F.col("slot") == F.col("its_slot")))
        .withColumn("end", F.col("slot_start") + F.col("end_in_slot")))

    def served_in(copy: int) -> Column:
        end = F.col("end") + F.col("source_size") * copy
        stop = F.floor("target")
        return F.greatest(F.least(end, stop) - F.least(end - F.col("size"), stop), F.lit(0))

    def finish_of(copy: int) -> Column:
        end = F.col("end") + F.col("source_size") * copy
        return F.when(served_in(copy) > 0, F.least(F.try_divide(end, F.col("target")), F.lit(1.0)))

    copies = range(max_repeats)
    taken = sum((served_in(c) for c in copies), F.lit(0)).cast("long")
    finish = F.coalesce(*[finish_of(c) for c in reversed(copies)], F.lit(None).cast("double"))
    return (queued.withColumn("taken", taken).withColumn("finish", finish)
            .drop("draw", "slot", "its_source", "its_slot", "slot_start", "end_in_slot", "n_docs"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The words each document of ``docs`` gives to the mix.

    Returns doc_id, source, size, source_size, target, taken and finish. A
    null text counts no words, a null source is a source of its own, an empty
    table gives an empty result, other columns are ignored, and repeated rows
    each take their own place. Rows are sorted by finish, those that give
    nothing last.
    """
    served = served_words(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    # The second key spreads the rows without a finish time over tasks.
    return served.drop("end").orderBy(F.col("finish").asc_nulls_last(), "doc_id")


def draw_mixture(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself, with the columns of ``docs`` (doc_id, text and source among them).

    A document taken twice appears twice, one taken in part ends at its last
    taken word, and one of which nothing is taken is left out. Copies are
    sorted by their own virtual finish time.
    """
    size = word_count(F.col("text"))
    served = served_words(docs.select("doc_id", "source", size.alias("size"), F.struct("*").alias("row")))
    copies = (served.where(F.col("taken") > 0)
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size")))))
              .withColumn("words", F.least(F.col("size"), F.col("taken") - F.col("copy") * F.col("size")).cast("int"))
              .withColumn("finish", F.least((F.col("end") + F.col("copy") * F.col("source_size")) / F.col("target"), F.lit(1.0)))
              .orderBy("finish", "doc_id"))
    text = F.col("row.text")
    part = F.array_join(F.slice(F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+"),
                                F.lit(1), F.col("words")), " ")
    return copies.select(*[
        F.when(F.col("words") < F.col("size"), part).otherwise(text).alias("text") if name == "text"
        else F.col("row")[name].alias(name) for name in docs.columns])


def run_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that each document gives to a mix of 150% of the corpus."""
    mixed = mix_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "finish")
