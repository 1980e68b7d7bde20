"""Near-duplicate embeddings by cross-polytope hashing with multiprobe buckets.

Each vector is turned by fast Hadamard rotations with random signs; the axis it
then lies closest to, sign included, is its hash. Every table of buckets joins
several such hashes, and a vector also looks into the buckets of its second
nearest axes. Pairs that meet are compared by cosine before they count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.components import connected_components
from tickerflow.llm.text_arrays import mix
from tickerflow.llm.vectors import matrix, usable_vectors
from tickerflow.session import materialize, scratch_dir

COSINE = 0.95
#: Chance that one link at the threshold is missed by all tables.
MISS = 1e-6
#: Rows of a bucket that are compared in one piece; larger buckets are split into tiles.
TILE_ROWS = 4096
#: Rows of a tile compared with the others at once, and pairs kept before they are handed on.
BLOCK_ROWS = 256
PAIRS_AT_ONCE = 1_000_000
#: Slack for vectors kept in half precision.
HALF_SLACK = 2e-3


class CrossPolytope:
    """Bucket codes of vectors: for each table the home bucket, then the probes."""

    def __init__(self, width: int, rows: int):
        self.width = max(8, 1 << (width - 1).bit_length())
        # About as many buckets as vectors, so buckets stay small at every size.
        self.hashes = max(2, round(math.log(max(rows, 2)) / math.log(2 * self.width)))
        # Measured chance to meet in one table at the threshold: 0.74 for two hashes, 0.63 for three.
        meet = 0.74 * 0.84 ** (self.hashes - 2)
        self.tables = math.ceil(math.log(MISS) / math.log(1 - meet))
        self.probes = 1 << self.hashes
        self.signs = np.random.default_rng(5).choice([-1.0, 1.0], (self.tables, self.hashes, 3, self.width))

    def rotate(self, x: np.ndarray, signs: np.ndarray) -> np.ndarray:
        for flips in signs:
            x = x * flips
            step = 1
            while step < self.width:  # fast Hadamard transform
                x = x.reshape(len(x), -1, 2, step)
                x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
                step *= 2
            x = x.reshape(len(x), self.width) / math.sqrt(self.width)
        return x

    def codes(self, x: np.ndarray) -> np.ndarray:
        x = np.pad(x, ((0, 0), (0, self.width - x.shape[1])))
        out = np.zeros((len(x), self.tables, self.probes), np.uint64)
        rows = np.arange(len(x))
        for table in range(self.tables):
            out[:, table] = np.uint64(table + 1)
            for k in range(self.hashes):
                turned = self.rotate(x, self.signs[table, k])
                size = np.abs(turned)
                first = size.argmax(axis=1)
                axes = [2 * first + (turned[rows, first] < 0)]
                size[rows, first] = -1
                second = size.argmax(axis=1)
                axes.append(2 * second + (turned[rows, second] < 0))
                for probe in range(self.probes):
                    out[:, table, probe] = mix(out[:, table, probe] * np.uint64(1031) + axes[probe >> k & 1].astype(np.uint64))
        return out.reshape(len(x), -1).view(np.int64)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _pairs_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of close vectors from rows sorted by tile; a tile may span batches."""
    left = None
    for batch, last in _with_last(batches):
        rows = pa.Table.from_batches([batch]) if left is None else pa.concat_tables([left, pa.Table.from_batches([batch])])
        keys = np.column_stack([rows.column(c).to_numpy() for c in ("code", "low", "high")])
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        ends = [*cuts.tolist(), len(keys)] if last else cuts.tolist()
        ids, home, part = (rows.column(c).to_numpy() for c in ("vec_id", "home", "part"))
        width = len(rows.column("half")[0].as_py()) // 2
        x = np.frombuffer(b"".join(rows.column("half").to_pylist()), np.float16).reshape(-1, width).astype(np.float32)
        found, n_found, start = [], 0, 0
        for end in ends:
            own = start + np.flatnonzero(home[start:end])
            same_part = keys[start, 1] == keys[start, 2]
            # A block of rows at a time: a full bucket of close vectors never stands in memory as pairs.
            for lo in range(0, len(own) if end - start > 1 else 0, BLOCK_ROWS):
                block = own[lo:lo + BLOCK_ROWS]
                i, j = np.nonzero(x[block] @ x[start:end].T >= COSINE - HALF_SLACK)
                i, j = block[i], start + j
                fits = (ids[i] != ids[j]) & ((part[i] != part[j]) | same_part)
                found.append(np.column_stack([np.maximum(ids[i[fits]], ids[j[fits]]), np.minimum(ids[i[fits]], ids[j[fits]])]))
                n_found += len(found[-1])
                if n_found > PAIRS_AT_ONCE:
                    yield _as_batch(found)
                    found, n_found = [], 0
            start = end
        left = rows.slice(start)
        if n_found:
            yield _as_batch(found)


def _as_batch(found: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.unique(np.concatenate(found), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _with_last(items: Iterator) -> Iterator[tuple]:
    """Each item with whether it is the last one."""
    items = (x for x in items if x.num_rows)
    held = next(items, None)
    for item in items:
        yield held, False
        held = item
    if held is not None:
        yield held, True


def link_embeddings(table: DataFrame) -> DataFrame:
    """Links between the vectors of ``table`` (vec_id, embedding) with cosine of at least 0.95.

    Returns one row per row of ``table``: vec_id, n_links (other vectors linked
    directly), component_id (least vec_id reachable by links) and kept (the
    row's vector is its component's first). Vectors that are null, zero or not
    finite link with nothing and are kept. Equal vectors are compared as one.
    """
    spark = table.sparkSession
    vectors = materialize(usable_vectors(table))
    rows, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    classes = materialize(vectors.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    hashing = CrossPolytope(width or 1, rows)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 2000):
                part = batch.slice(lo, 2000)
                x = _unit(matrix(part.column("embedding"), width))
                yield pa.RecordBatch.from_arrays(
                    [part.column("first_id"), pa.array([h.tobytes() for h in x.astype(np.float16)], pa.binary()),
                     pa.array(list(hashing.codes(x)), pa.list_(pa.int64()))], ["vec_id", "half", "codes"])

    store = scratch_dir(spark, "vector-codes")
    classes.mapInArrow(hashed, "vec_id long, half binary, codes array<long>").write.parquet(store)
    coded = spark.read.parquet(store)
    entries = (coded.select("vec_id", "half", F.posexplode("codes").alias("place", "code"))
               .select("vec_id", "half", "code", (F.col("place") % hashing.probes == 0).alias("home")))
    crowded = (coded.select(F.explode("codes").alias("code")).groupBy("code").count().where(F.col("count") > TILE_ROWS)
               .select("code", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("parts")))
    placed = (entries.join(crowded, "code", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("vec_id", "half", "code", "home", "part", F.least("part", "other").alias("low"),
                      F.greatest("part", "other").alias("high")))
    candidates = (placed.repartition("code", "low", "high").sortWithinPartitions("code", "low", "high")
                  .mapInArrow(_pairs_within, "a long, b long").distinct())

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (_unit(matrix(batch.column(c), width)) for c in ("left", "right"))
            close = np.flatnonzero((left * right).sum(axis=1) >= COSINE)
            yield batch.select(["a", "b", "copies_a", "copies_b"]).take(pa.array(close))

    one = lambda side, vector: classes.select(F.col("first_id").alias(side), F.col("embedding").alias(vector),
                                              F.col("copies").alias(f"copies_{side}"))
    links = materialize(candidates.join(one("a", "left"), "a").join(one("b", "right"), "b").mapInArrow(
        exact, "a long, b long, copies_a long, copies_b long")
        if rows else spark.createDataFrame([], "a long, b long, copies_a long, copies_b long"))
    linked = (links.select(F.col("a").alias("first_id"), F.col("copies_b").alias("n"))
              .union(links.select("b", "copies_a")).groupBy("first_id").agg(F.sum("n").alias("linked")))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "first_id")
    per_class = classes.join(linked, "first_id", "left").join(groups, "first_id", "left")
    found = vectors.join(per_class, "embedding").select(
        "vec_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"))
    return (table.select("vec_id").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id"))))


def run_embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
