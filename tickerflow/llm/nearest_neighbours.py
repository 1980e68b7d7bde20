"""Nearest neighbours by inner product with multi-index hashing.

Rotations learned from a bounded sample turn vectors into binary codes. A code
is split into bytes, each with an index from its value to the rows that hold
it. Two codes within a Hamming radius agree on some byte up to the radius
divided by the number of bytes, so probing that closely in every index finds
all codes within the radius; those are compared by their original vectors.

Queries meet all rows in tiles of bounded size, so neither side has to fit in
one task; each tile returns its best rows only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.llm.vectors import matrix, usable_vectors
from tickerflow.session import materialize

NEIGHBOURS = 20
#: The rotations and the radius are learned from about so many vectors at most.
MAX_SAMPLE = 8_000
CODE_BITS = 256
#: Share of true neighbours in the sample that the radius has to cover.
COVERED = 0.98
TILE_VECTORS = 16_384
TILE_QUERIES = 4_096

_BYTE_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


class BinaryCodes:
    """Learned rotations to codes, and the Hamming radius to search."""

    def __init__(self, sample: np.ndarray, longest: float):
        self.longest = longest
        draw = np.random.default_rng(3)
        rows = self._lift(sample)
        width = rows.shape[1]
        turns = []
        while sum(t.shape[1] for t in turns) < CODE_BITS:
            turn = np.linalg.qr(draw.normal(size=(width, width)))[0]
            for _ in range(10):  # turn the axes towards the corners that the data lies at
                left, _, right = np.linalg.svd(rows.T @ np.sign(rows @ turn))
                turn = left @ right
            turns.append(turn)
        self.turns = np.hstack(turns)[:, :CODE_BITS]
        self.radius = self._radius(sample)

    def _lift(self, x: np.ndarray) -> np.ndarray:
        """Add a coordinate that gives all rows one length, so angles rank like inner products."""
        x = x / self.longest
        return np.column_stack([x, np.sqrt(np.maximum(1 - (x ** 2).sum(axis=1), 0))])

    def rows(self, x: np.ndarray) -> np.ndarray:
        return np.packbits(self._lift(x) @ self.turns > 0, axis=1)

    def queries(self, q: np.ndarray) -> np.ndarray:
        return np.packbits(np.column_stack([q, np.zeros(len(q))]) @ self.turns > 0, axis=1)

    def _radius(self, sample: np.ndarray) -> int:
        asked = sample[:500]
        scores = asked @ sample.T
        np.fill_diagonal(scores, -np.inf)
        near = np.argsort(-scores, axis=1)[:, :min(NEIGHBOURS, max(len(sample) - 1, 1))]
        apart = np.bitwise_count(self.queries(asked)[:, None] ^ self.rows(sample)[near]).sum(axis=2)
        return int(np.quantile(apart, COVERED))


def _posting_bits(codes: np.ndarray, reach: int) -> np.ndarray:
    """For each byte place and value, a bitmap of the rows within ``reach`` bits of the value."""
    n = len(codes)
    held = np.zeros((codes.shape[1], 256, -(-n // 8)), np.uint8)
    for place in range(codes.shape[1]):
        near = _BYTE_DISTANCE[:, codes[:, place]] <= reach
        held[place] = np.packbits(near, axis=1)
    return held


def search_tile(model: BinaryCodes, ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray,
                q: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of one tile for each query: (query id, row id, score)."""
    codes, asked = model.rows(x), model.queries(q)
    postings = _posting_bits(codes, model.radius // codes.shape[1])
    wide, wide_asked = codes.view(np.uint64), asked.view(np.uint64)
    out: tuple[list, list, list] = ([], [], [])
    for i in range(len(q)):
        met = np.bitwise_or.reduce(postings[np.arange(codes.shape[1]), asked[i]], axis=0)
        found = np.flatnonzero(np.unpackbits(met, count=len(x)))
        found = found[np.bitwise_count(wide[found] ^ wide_asked[i]).sum(axis=1) <= model.radius]
        found = found[ids[found] != query_ids[i]]
        if len(found) < k:  # too few within the radius: compare with the whole tile
            found = np.flatnonzero(ids != query_ids[i])
        scores = x[found] @ q[i]
        if len(found) > k:
            close = scores >= np.partition(scores, -k)[-k] - 1e-9 * abs(scores).max()
            found = found[close]
        scores = (x[found] * q[i]).sum(axis=1)  # the same rounding for equal vectors
        best = np.lexsort((ids[found], -scores))[:k]
        out[0].append(np.full(len(best), query_ids[i]))
        out[1].append(ids[found[best]])
        out[2].append(scores[best])
    return tuple(np.concatenate(part) for part in out)


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product for each row of ``queries``.

    Both have vec_id and embedding. A row is no neighbour of the query with its
    own vec_id; ties go to the smaller vec_id. Vectors that are null, zero or
    not finite take no part. Returns query_id, rank (from 1), vec_id and score.
    """
    spark = table.sparkSession
    vectors, asked = materialize(usable_vectors(table)), materialize(usable_vectors(queries))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, v: total + v * v)
    rows, width, longest = vectors.agg(F.count("*"), F.max(F.size("embedding")), F.max(F.sqrt(squares))).first()
    n_asked = asked.count()
    if not rows or not n_asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = int(min(1.0, MAX_SAMPLE / rows) * (1 << 20))
    sample = vectors.where(F.pmod(F.xxhash64(F.lit("fit"), "vec_id"), F.lit(1 << 20)) < share).toArrow()
    if not sample.num_rows:
        sample = vectors.limit(1).toArrow()
    model = BinaryCodes(matrix(sample.column("embedding"), width), longest)
    blocks, chunks = -(-rows // TILE_VECTORS), -(-n_asked // TILE_QUERIES)
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    tiles = (vectors.select("*", F.lit(False).alias("asks"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                            spread(chunks).alias("chunk"))
             .union(asked.select("*", F.lit(True), spread(blocks).alias("block"),
                                 F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int"))))

    def searched(tile: pa.Table) -> pa.Table:
        asks = tile.column("asks").to_numpy()
        ids, x = tile.column("vec_id").to_numpy(), matrix(tile.column("embedding"), width)
        if asks.all() or not asks.any():
            found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        else:
            found = search_tile(model, ids[~asks], x[~asks], ids[asks], x[asks], k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (tiles.groupBy("block", "chunk").applyInArrow(searched, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nearest embeddings of every twentieth vector, among all vectors."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(table, table.where("vec_id % 20 = 0"))
