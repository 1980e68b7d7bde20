"""How conversations share their beginnings: one row per distinct sequence of first turns.

Equal conversations become one sequence with a count. A beginning that leads to
more than ``SHARD_SEQUENCES`` sequences is an upper node; below the upper nodes
hang shards small enough for one task each, however common a beginning is. A
task packs its shard into a double-array trie: turns get dense ids, and the
child of node s by turn id c sits at ``BASE[s] + c``, where ``CHECK`` names s.
Walking the arrays gives each node's figures, and those of the shards' tops are
added up along the upper nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.anchors import whole_groups
from tickerflow.llm.tables import stored
from tickerflow.llm.text_arrays import prefix_hashes

SHARD_SEQUENCES = 20_000
#: Ids that are joined into one piece of text before they are hashed.
IDS_PER_PIECE = 50_000
FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def ordered_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation (conv_id, turns) from rows of conv_id, turn, role and text.

    Turns stand in order of their number, those without one first; equal
    numbers are ordered by role and text, and repeated rows are turns of their
    own. Null roles and texts become empty. Rows without conv_id take no part.
    """
    said = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
                    .alias("turns")))


def _paths(conversations: DataFrame) -> DataFrame:
    """Conversations as hashes: per turn its key and size and the 128-bit id (a, b) of the sequence up to it."""
    each = lambda what: F.transform(F.coalesce("turns", F.array()), what)
    hashed = conversations.where("conv_id is not null").select(
        "conv_id", each(lambda t: F.xxhash64(t["role"], t["text"])).alias("key"),
        each(lambda t: F.xxhash64(F.lit("twin"), t["text"], t["role"])).alias("twin"),
        each(lambda t: F.char_length(t["text"]).cast("long")).alias("size"))

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, twin = batch.column("key"), batch.column("twin")
            bounds = key.offsets.to_numpy() - key.offsets[0].as_py()
            sides = [prefix_hashes(c.flatten().to_numpy().view(np.uint64), bounds).view(np.int64) for c in (key, twin)]
            ends = [np.append(side, 0)[np.where(np.diff(bounds) > 0, bounds[1:] - 1, -1)] for side in sides]
            lists = [pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(side)) for side in sides]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), key, batch.column("size"), *lists, *map(pa.array, ends)],
                                             ["conv_id", "key", "size", "a", "b", "end_a", "end_b"])

    return hashed.mapInArrow(chained, "conv_id long, key array<long>, size array<long>, a array<long>, b array<long>, "
                                      "end_a long, end_b long")


class DoubleArray:
    """BASE and CHECK arrays, grown level by level; node 0 is the root."""

    def __init__(self, room: int):
        self.base = np.zeros(room + 16, np.int64)
        self.check = np.full(room + 16, -1, np.int64)
        self.check[0] = 0
        self.free = 1  # every slot before it is taken

    def _grow(self, last: int) -> None:
        if last >= len(self.check):
            more = max(len(self.check), last + 1 - len(self.check))
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def add(self, parent: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Slots for new children, given sorted by parent; each parent's children come in one call."""
        slots = np.zeros(len(parent), np.int64)
        first = np.flatnonzero(np.append(True, parent[1:] != parent[:-1])) if len(parent) else np.zeros(0, np.int64)
        counts = np.diff(np.append(first, len(parent)))
        for lo, n in zip(first[counts > 1].tolist(), counts[counts > 1].tolist()):
            codes = code[lo:lo + n]
            slots[lo:lo + n] = self._place(codes)
            self.check[slots[lo:lo + n]] = parent[lo]
        alone = first[counts == 1]  # an only child fits anywhere
        self._grow(self.free + len(alone) + int((self.check >= 0).sum()))
        slots[alone] = self.free + np.flatnonzero(self.check[self.free:] < 0)[:len(alone)]
        self.check[slots[alone]] = parent[alone]
        self.base[parent] = slots - code
        taken = np.flatnonzero(self.check[self.free:] < 0)
        self.free = self.free + int(taken[0]) if len(taken) else len(self.check)
        return slots

    def _place(self, codes: np.ndarray) -> np.ndarray:
        """Free slots at the distances of ``codes``: the first fit among a few, else behind all others."""
        least, span = int(codes.min()), int(np.ptp(codes))
        self._grow(self.free + span + 64)
        for slot in (self.free + np.flatnonzero(self.check[self.free:self.free + 64] < 0)[:16]).tolist():
            slots = slot + codes - least
            if (self.check[slots] < 0).all():
                return slots
        end = int(np.flatnonzero(self.check >= 0)[-1]) + 1
        self._grow(end + span)
        return end + codes - least


def trie_nodes(keys: np.ndarray, sizes: np.ndarray, bounds: np.ndarray, members: np.ndarray, least: np.ndarray) -> dict:
    """Nodes of the trie over distinct sequences, with their figures.

    Sequence i has the turns ``bounds[i]:bounds[i + 1]``, ``members[i]``
    conversations and the smallest id ``least[i]``. Returns arrays by name:
    level (1 for first turns), conv_id, parent (-1 for first turns), the figures,
    ``through``, some sequence that starts with the node, and ``last``, the one
    that ends there or -1.
    """
    known, turn = np.unique(keys, return_inverse=True)
    ids, next_id = np.zeros(len(known), np.int64), 1
    trie = DoubleArray(len(keys))
    lengths = np.diff(bounds)
    state = np.zeros(len(lengths), np.int64)
    levels, walks, owner, level = [], [], np.arange(len(lengths)), 0
    while True:
        owner = owner[lengths[owner] > level]
        if not len(owner):
            break
        said = turn[bounds[owner] + level]
        pair, which = np.unique(state[owner] * len(known) + said, return_inverse=True)
        parent, child = pair // len(known), pair % len(known)
        # Ids are given in order of appearance, so the children of a node lie side by side.
        fresh = child[ids[child] == 0]
        fresh = fresh[np.sort(np.unique(fresh, return_index=True)[1])]
        ids[fresh] = np.arange(next_id, next_id + len(fresh))
        next_id += len(fresh)
        slots = trie.add(parent, ids[child])
        state[owner] = trie.base[state[owner]] + ids[said]
        levels.append(slots)
        walks.append((owner, which))
        level += 1

    room = len(trie.check)
    n_convs, size, last = np.zeros(room, np.int64), np.zeros(room, np.int64), np.full(room, -1)
    through = np.zeros(room, np.int64)
    conv_id = np.full(room, np.iinfo(np.int64).max)
    for depth, (slots, (owner, which)) in enumerate(zip(levels, walks)):
        at = slots[which]
        np.add.at(n_convs, at, members[owner])
        np.minimum.at(conv_id, at, least[owner])
        through[at] = owner
        size[at] = sizes[bounds[owner] + depth]
        done = lengths[owner] == depth + 1
        last[at[done]] = owner[done]
    children, leaves, saved = np.zeros(room, np.int64), np.zeros(room, np.int64), (n_convs - 1) * size
    for slots in reversed(levels):
        leaves[slots] += children[slots] == 0
        above = trie.check[slots]
        np.add.at(children, above, 1)
        np.add.at(leaves, above, leaves[slots])
        np.add.at(saved, above, saved[slots])
    nodes = np.concatenate([np.zeros(0, np.int64), *levels])
    above = trie.check[nodes]
    return {"level": np.repeat(np.arange(1, len(levels) + 1), [len(s) for s in levels]), "conv_id": conv_id[nodes],
            "parent": np.where(above > 0, conv_id[above], -1), "n_convs": n_convs[nodes], "n_children": children[nodes],
            "n_leaves": leaves[nodes], "saved_tokens": saved[nodes], "last": last[nodes],
            "through": through[nodes]}


_NODE = ("conv_id long, depth long, parent_conv_id long, above_a long, above_b long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, end_a long, end_b long, end_n long, end_conv long")


def _pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in whole_groups(batches, ["shard_a", "shard_b"]):
        rows = rows.combine_chunks()
        column = lambda name: rows.column(name).to_numpy()
        flat = lambda name: np.asarray(rows.column(name).combine_chunks().flatten())
        sizes_of = np.asarray(pc.list_value_length(rows.column("key")), dtype=np.int64)
        whole = np.append(0, np.cumsum(sizes_of))
        cut = column("cut")
        bounds = np.append(0, np.cumsum(sizes_of - cut))
        # Only the turns below the upper nodes; the first of them stands for all before it.
        inside = np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds)) + np.repeat(whole[:-1] + cut, np.diff(bounds))
        keys = flat("key")[inside]
        keys[bounds[:-1]] = column("shard_a") ^ (column("shard_b") << 1)
        found = trie_nodes(keys, flat("size")[inside], bounds, column("n"), column("conv_id"))
        last, through, top = found["last"], found["through"], found["level"] == 1
        ended = last >= 0
        at_end = lambda name: pa.array(column(name)[last], mask=~ended)
        above = lambda name: pa.array(column(name)[through], mask=~top)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found["conv_id"]), pa.array(found["level"] + cut[through]), pa.array(found["parent"], mask=top), above("above_a"), above("above_b"),
             *(pa.array(found[name]) for name in FIGURES), at_end("end_a"), at_end("end_b"), at_end("n"), at_end("conv_id")],
            [part.split()[0] for part in _NODE.split(", ")])


def _add_upwards(nodes: DataFrame) -> DataFrame:
    """``nodes`` (a, b, above_a, above_b, depth, leaves, saved) with leaves and saved summed over subtrees.

    Each pass doubles how far down a sum reaches, so the number of passes grows
    with the logarithm of the depth.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    reach = 1
    while reach <= deepest:
        below = (nodes.where("above_a is not null").groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b"))
                 .agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
        further = nodes.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("above_a").alias("next_a"),
                               F.col("above_b").alias("next_b"))
        nodes = stored(nodes.join(below, ["a", "b"], "left").join(further, ["above_a", "above_b"], "left").select(
            "a", "b", F.col("next_a").alias("above_a"), F.col("next_b").alias("above_b"), "depth",
            (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")), "upper-sums")
        reach *= 2
    return nodes.select("a", "b", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"))


def _digests(paths: DataFrame, shared: DataFrame) -> DataFrame:
    """SHA-256 over the ascending conv_ids of each sequence that several conversations equal.

    Ids are sorted over all tasks and joined into pieces of bounded size, so
    however many there are, one task only reads the finished pieces in turn.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.column_stack([batch.column(c).to_numpy() for c in ("end_a", "end_b")])
            ids = batch.column("conv_id")
            cuts = np.append(0, np.flatnonzero((ends[1:] != ends[:-1]).any(axis=1)) + 1)
            for lo, hi in zip(cuts.tolist(), [*cuts[1:].tolist(), len(ids)]):
                for at in range(lo, hi, IDS_PER_PIECE):
                    part = ids.slice(at, min(IDS_PER_PIECE, hi - at))
                    if len(part):
                        yield pa.RecordBatch.from_pylist([{
                            "end_a": int(ends[lo, 0]), "end_b": int(ends[lo, 1]), "first_id": part[0].as_py(),
                            "ids": ",".join(map(str, part.to_pylist()))}])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("end_a", "end_b", "ids"))):
                if (a, b) != current:
                    if current:
                        done.append((*current, state.hexdigest()))
                    current, state = (a, b), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("end_a", "end_b", "ends"), row)) for row in done], names)
        if current:
            yield pa.RecordBatch.from_pylist([dict(zip(("end_a", "end_b", "ends"), (*current, state.hexdigest())))], names)

    names = pa.schema([("end_a", pa.int64()), ("end_b", pa.int64()), ("ends", pa.string())])
    order = ["end_a", "end_b", "conv_id"]
    members = stored(paths.select(*order).join(shared, ["end_a", "end_b"]), "shared-ends")
    listed = (members.repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(pieces, "end_a long, end_b long, first_id long, ids string"))
    return (listed.repartition("end_a", "end_b").sortWithinPartitions("end_a", "end_b", "first_id")
            .mapInArrow(hashed, "end_a long, end_b long, ends string"))


def prefix_trie(conversations: DataFrame, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """One row per distinct sequence of first turns of ``conversations`` (conv_id, turns of role and text).

    The members of a node are the conversations that start with its turns; the
    root at depth 0 has all, also those without turns. Returns

    * conv_id, the smallest member, and depth; parent_conv_id, null at the root;
    * n_convs (members), n_children, n_leaves (nodes without children in the
      subtree, itself included);
    * saved_tokens: characters that storing each turn of the subtree once saves;
    * ends_sha256 over the ids of the members that end there, ascending and
      joined by commas.

    Null turns count as none; rows without conv_id take no part; each conv_id
    stands in one row; other columns are ignored; no rows give no nodes.
    """
    paths = stored(_paths(conversations), "conversation-paths")
    sequences = stored(paths.groupBy("end_a", "end_b").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.first(F.struct("key", "size", "a", "b")).alias("path"))
        .select("end_a", "end_b", "n", "conv_id", "path.*"), "sequences")

    # Upper nodes: the root and every beginning of too many sequences for one shard.
    prefixes = sequences.select("end_a", "end_b", "n", "conv_id", "a", "b", F.posexplode("size").alias("at", "size")).select(
        "end_a", "end_b", "n", "conv_id", "size", (F.col("at") + 1).cast("long").alias("depth"),
        *(F.get(c, F.col("at")).alias(c) for c in "ab"),
        *(F.when(F.col("at") == 0, F.lit(0)).otherwise(F.get(c, F.col("at") - 1)).cast("long").alias(f"above_{c}") for c in "ab"))
    common = (prefixes.groupBy("a", "b").agg(
        F.count("*").alias("n_sequences"), F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        *(F.max(c).alias(c) for c in ("size", "depth", "above_a", "above_b")))
        .where(F.col("n_sequences") > shard_sequences).drop("n_sequences"))
    root = sequences.agg(F.sum("n").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "n_convs", "conv_id", F.lit(0).cast("long").alias("size"),
        F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("above_a"), F.lit(None).cast("long").alias("above_b"))
    upper = stored(common.union(root), "upper-nodes")

    cuts = (prefixes.join(upper.select("a", "b"), ["a", "b"], "left_semi").groupBy("end_a", "end_b")
            .agg(F.max("depth").alias("cut")))
    placed = stored(sequences.join(cuts, ["end_a", "end_b"], "left").fillna(0, ["cut"]), "placed-sequences")
    at_cut = lambda c: F.get(c, F.col("cut").cast("int"))
    before = lambda c: F.when(F.col("cut") == 0, F.lit(0)).otherwise(F.get(c, F.col("cut").cast("int") - 1)).cast("long")
    nodes = stored(
        placed.where("size(key) > cut").select(
            "end_a", "end_b", "n", "conv_id", "key", "size", "cut", at_cut("a").alias("shard_a"), at_cut("b").alias("shard_b"),
            before("a").alias("above_a"), before("b").alias("above_b"))
        .repartition("shard_a", "shard_b").sortWithinPartitions("shard_a", "shard_b").mapInArrow(_pack_shards, _NODE), "trie-nodes")

    tops = nodes.where("above_a is not null").groupBy("above_a", "above_b").agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    inner = upper.where("above_a is not null").groupBy("above_a", "above_b").agg(
        F.count("*").alias("children"), F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    below = (tops.union(inner).groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b"))
             .agg(*(F.sum(c).alias(c) for c in ("children", "leaves", "saved"))))
    own = stored(upper.join(below, ["a", "b"], "left").fillna(0, ["children", "leaves", "saved"])
                 .withColumn("leaves", F.when(F.col("children") == 0, F.lit(1)).otherwise(F.col("leaves")).cast("long"))
                 .withColumn("saved", F.col("saved") + (F.col("n_convs") - 1) * F.col("size")), "upper-figures")
    ended = placed.where("size(key) = cut").select(F.col("end_a").alias("a"), F.col("end_b").alias("b"), "end_a", "end_b",
                                                   F.col("n").alias("end_n"), F.col("conv_id").alias("end_conv"))
    sums = _add_upwards(own.select("a", "b", "above_a", "above_b", "depth", "leaves", "saved"))
    tree = (own.join(sums, ["a", "b"]).join(ended, ["a", "b"], "left")
            .select("conv_id", "depth", F.lit(None).cast("long").alias("parent_conv_id"), "above_a", "above_b", "n_convs",
                    F.col("children").alias("n_children"), "n_leaves", "saved_tokens", "end_a", "end_b", "end_n", "end_conv"))

    digests = _digests(paths, placed.where("n > 1").select("end_a", "end_b"))
    parents = upper.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv_id").alias("upper_conv_id"))
    one = F.when(F.col("end_n") == 1, F.col("end_conv").cast("string")).when(F.col("end_n").isNull(), F.lit(""))
    return (nodes.union(tree).join(parents, ["above_a", "above_b"], "left").join(digests, ["end_a", "end_b"], "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "upper_conv_id").alias("parent_conv_id"), *FIGURES,
                    F.coalesce("ends", F.sha2(one.cast("binary"), 256)).alias("ends_sha256")))
