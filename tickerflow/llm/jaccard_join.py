"""Near copies by the Jaccard similarity of word n-grams, all links found and checked exactly.

Documents are dealt into tiles: those that agree on a group of minimum hashes
and whose set sizes allow the threshold. Inside a tile a bitmap signature of
each set bounds the overlap of two sets from above; only pairs within that
bound have their sorted arrays of hashes intersected.

With 40 groups of four minimum hashes, two sets at the threshold of 0.8 share
no tile with a probability below 1e-9. Sets are compared by 64-bit hashes of
their n-grams. Documents with equal sets count as one from the start, and
pairs already known to be connected are not compared again, so a group of
thousands of near copies costs little more than its number of members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.anchors import whole_groups
from tickerflow.llm.components import connected_components
from tickerflow.llm.tables import stored
from tickerflow.llm.text_arrays import mix, text_chunks, text_column, window_hashes, word_hashes, words

SHINGLE_WORDS = 5
#: Two sets link when PERCENT * union <= 100 * intersection.
PERCENT = 80
TILE_GROUPS = 40
HASHES_PER_TILE = 4
SIGNATURE_WORDS = 16
#: Rows of one tile that are compared in one piece; larger tiles are split.
TILE_ROWS = 8192

_draw = np.random.default_rng(11)
_MULTIPLIERS = _draw.integers(1, 1 << 63, TILE_GROUPS * HASHES_PER_TILE, np.uint64) * np.uint64(2) + np.uint64(1)
_TILE_SALT = mix(np.arange(1, TILE_GROUPS + 1, dtype=np.uint64))


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text is one n-gram."""
    for _, data, offsets in text_chunks(column):
        starts, ends, first = words(data, offsets)
        hashes = word_hashes(data, starts, ends, lower=True)
        grams = window_hashes(hashes, SHINGLE_WORDS)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(grams[a:b - SHINGLE_WORDS + 1])
            else:
                yield window_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def tile_keys(grams: np.ndarray) -> np.ndarray:
    least = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max)
    for lo in range(0, len(grams), 512):
        least = np.minimum(least, (grams[lo:lo + 512, None] * _MULTIPLIERS).min(axis=0))
    keys = _TILE_SALT.copy()
    for part in least.reshape(HASHES_PER_TILE, TILE_GROUPS):
        keys = mix(keys ^ part)
    return keys


def signature(grams: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of members fall on each place.

    Members common to two sets cancel out, so the bits that differ are never
    more than the members that differ.
    """
    places = np.bincount((grams >> np.uint64(54)).astype(np.int64), minlength=SIGNATURE_WORDS * 64) & 1
    return np.packbits(places.astype(np.uint8)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, keys, marks = [], [], [], []
        for grams in shingle_sets(text_column(batch)):
            sizes.append(len(grams))
            prints.append(np.concatenate([[grams.sum()], [np.bitwise_xor.reduce(mix(grams))]]).tobytes()
                          if len(grams) else None)
            keys.append(tile_keys(grams).view(np.int64) if len(grams) else None)
            marks.append(signature(grams) if len(grams) else None)
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
             pa.array(keys, longs), pa.array(marks, longs)],
            ["doc_id", "n_shingles", "fingerprint", "keys", "marks"])


def _sorted_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, 500):
            part = batch.slice(lo, 500)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([g.tobytes() for g in shingle_sets(text_column(part))], pa.binary())],
                ["doc_id", "grams"])


def _exact_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for left, right in zip(batch.column("left_grams"), batch.column("right_grams")):
            left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
            if len(left) > len(right):
                left, right = right, left
            at = np.searchsorted(right, left).clip(max=len(right) - 1)
            both = int((right[at] == left).sum())
            linked.append(100 * both >= PERCENT * (len(left) + len(right) - both))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked)],
                                         ["a", "b", "linked"])


def pairs_in_tile(sizes: np.ndarray, marks: np.ndarray, groups: np.ndarray, best_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of one tile whose sets may link, of different groups, as two arrays of row numbers.

    Rows are taken by size, so each meets only those that are not too large for
    it. With ``best_only`` a row names just the partner that differs in the
    fewest bits.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, marks, groups = sizes[order], marks[order], groups[order]
    left, right = [], []
    for lo in range(0, len(order), 256):
        hi = min(lo + 256, len(order))
        end = int(np.searchsorted(sizes, 100 * sizes[hi - 1] // PERCENT, "right"))
        differ = np.zeros((hi - lo, end - lo), np.int64)
        for word in range(marks.shape[1]):
            differ += np.bitwise_count(marks[lo:hi, word, None] ^ marks[lo:end, word])
        both = sizes[lo:hi, None] + sizes[lo:end]
        # overlap <= (both - differ) / 2 and union = both - overlap
        fits = ((100 * (both - differ) >= PERCENT * (both + differ)) & (groups[lo:hi, None] != groups[lo:end])
                & (100 * sizes[lo:hi, None] >= PERCENT * sizes[lo:end]) & (np.arange(end - lo) > np.arange(hi - lo)[:, None]))
        if best_only:
            best = np.where(fits, differ, np.iinfo(np.int64).max).argmin(axis=1)
            i = np.flatnonzero(fits[np.arange(hi - lo), best])
            j = best[i]
        else:
            i, j = np.nonzero(fits)
        left.append(order[lo + i])
        right.append(order[lo + j])
    return np.concatenate(left), np.concatenate(right)


def _tile_pairs(best_only: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["tile", "low", "high"]):
            keys = np.column_stack([rows.column(c).to_numpy() for c in ("tile", "low", "high")])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            ids, sizes, groups = (rows.column(c).to_numpy() for c in ("doc_id", "n_shingles", "component"))
            marks = np.concatenate([c.flatten().to_numpy() for c in rows.column("marks").chunks])
            marks = marks.view(np.uint64).reshape(-1, SIGNATURE_WORDS)
            found = [[lo + side for side in pairs_in_tile(sizes[lo:hi], marks[lo:hi], groups[lo:hi], best_only)]
                     for lo, hi in zip(cuts[:-1], cuts[1:]) if hi - lo > 1]
            if found:
                i, j = (ids[np.concatenate(side)] for side in zip(*found))
                pairs = np.unique(np.column_stack([np.maximum(i, j), np.minimum(i, j)]), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
    return run


def near_copies(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by links of near-equal text.

    Returns doc_id, n_shingles and component_id (the least doc_id reachable by
    links), one row per row of ``docs``. Texts without words, null ones
    included, link with nothing. Rows that share a doc_id are one node; rows
    without a doc_id stand alone and have no component. Other columns are
    ignored.
    """
    texts = docs.select("doc_id", "text")
    sketches = stored(texts.mapInArrow(_sketches, "doc_id long, n_shingles long, fingerprint binary, "
                                                  "keys array<long>, marks array<long>"), "shingle-sketches")
    known = sketches.where("doc_id is not null")
    copies = (known.where("n_shingles > 0").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    same_set = known.join(copies, "fingerprint").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    # One row stands for each distinct set; a row of the first document with that set.
    firsts = (known.join(copies, (known["fingerprint"] == copies["fingerprint"]) & (known["doc_id"] == copies["first_id"]),
                         "left_semi"))
    tiles = firsts.select("doc_id", "n_shingles", F.explode("keys").alias("tile"))
    shared = tiles.groupBy("tile").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).where("pivot < last")
    members = stored(tiles.join(shared.select("tile", "pivot"), "tile").select("tile", "doc_id", "pivot"), "tiles")
    marks = stored(firsts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
                   .select("doc_id", "n_shingles", "marks"), "signatures")
    arrays = stored(texts.join(marks.select("doc_id").distinct(), "doc_id", "left_semi")
                    .mapInArrow(_sorted_arrays, "doc_id long, grams binary"), "shingle-arrays")

    def verified(pairs: DataFrame) -> DataFrame:
        """Every pair with whether its sets link."""
        left = arrays.select(F.col("doc_id").alias("a"), F.col("grams").alias("left_grams"))
        right = arrays.select(F.col("doc_id").alias("b"), F.col("grams").alias("right_grams"))
        return stored(pairs.select("a", "b").join(left, "a").join(right, "b")
                      .select("a", "b", "left_grams", "right_grams")
                      .mapInArrow(_exact_links, "a long, b long, linked boolean"), "compared-pairs")

    # First every document against the least one of its tiles.
    checked = verified(members.where("doc_id > pivot").groupBy("doc_id").agg(F.min("pivot").alias("b"))
                       .select(F.col("doc_id").alias("a"), "b"))
    links = checked.where("linked").select("a", "b")
    # Then, in tiles whose members are not all connected yet, each document's likeliest partner, then all pairs.
    for best_only in (True, False):
        groups = connected_components(links).withColumnRenamed("node", "doc_id")
        placed = (members.join(groups, "doc_id", "left")
                  .select("tile", "doc_id", F.coalesce("component", "doc_id").alias("component")))
        open_tiles = (placed.groupBy("tile").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                                 F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts"))
                      .where("least < most").select("tile", "parts"))
        pairs = (placed.join(open_tiles, "tile").join(marks, "doc_id")
                 .withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                 .select("tile", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                         "doc_id", "component", "n_shingles", "marks")
                 .repartition("tile", "low", "high").sortWithinPartitions("tile", "low", "high")
                 .mapInArrow(_tile_pairs(best_only), "a long, b long").distinct())
        found = verified(pairs.join(checked, ["a", "b"], "left_anti"))
        checked = checked.union(found)
        links = links.union(found.where("linked").select("a", "b"))
    reached = connected_components(links.union(same_set))
    return (sketches.select("doc_id", "n_shingles").join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def run_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy groups of all documents."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
