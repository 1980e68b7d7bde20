"""Byte-level BPE encoding and decoding by recursive DuckDB queries inside Spark tasks.

A text is cut into pieces by the tokenizer's split pattern. Each task sends the
pieces it has not met yet to DuckDB as rows of (word, position, token); a
recursive query joins neighbours with the merge table and contracts every
word's leftmost pair of least rank until none is left; very long words are cut
into overlapping parts for it. Decoding looks up the bytes of each token id and
joins them in an ordered aggregation.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Pieces that a worker remembers; beyond them it starts afresh.
MAX_REMEMBERED = 800_000
PIECES_PER_QUERY = 50_000
TOKENS_PER_QUERY = 500_000
#: Longer pieces are encoded in parts that start this many bytes apart and reach so many bytes into the next one.
PART_BYTES, SHARED_BYTES = 256, 128

#: A token's place is its word in the upper 32 bits and its position in the lower ones, so one key sorts all.
ENCODE_SQL = """
WITH RECURSIVE step(place, token, done) AS (
  SELECT place, token, false FROM start
  UNION ALL
  SELECT * FROM (
    WITH live AS (
      SELECT place, token, place >> 32 AS word, lag(place) OVER w AS before,
             CASE WHEN lead(place) OVER w >> 32 = place >> 32
                  THEN (token::BIGINT << 32) | lead(token) OVER w END AS pair
      FROM step WHERE NOT done
      WINDOW w AS (ORDER BY place)),
    best AS (
      SELECT word, min((merged::BIGINT << 32) | (place & 4294967295)) AS least
      FROM live JOIN merges USING (pair) GROUP BY word),
    found AS (
      SELECT live.*, (least >> 32)::INT AS merged, (word << 32) | (least & 4294967295) AS chosen
      FROM live LEFT JOIN best USING (word))
    SELECT place, CASE WHEN place = chosen THEN merged ELSE token END, chosen IS NULL
    FROM found WHERE chosen IS NULL OR before IS DISTINCT FROM chosen)
)
SELECT string_agg(token, ' ' ORDER BY place) AS ids
FROM step WHERE done GROUP BY place >> 32 ORDER BY place >> 32
"""

DECODE_SQL = """
SELECT place >> 32 AS word, unhex(string_agg(hex, '' ORDER BY place)) AS content
FROM start JOIN vocabulary USING (token) GROUP BY word
"""


def read_ranks(path: str) -> bytes:
    """The rank file's content: a line for each token, base64 and rank."""
    with open(path, "rb") as f:
        return f.read()


class ByteBpe:
    """One worker's tables, open DuckDB connection and remembered pieces."""

    _open: dict[str, ByteBpe] = {}

    @classmethod
    def of(cls, ranks: bytes) -> ByteBpe:
        """The worker's own instance for these ranks, kept between tasks."""
        key = hashlib.sha256(ranks).hexdigest()
        if key not in cls._open:
            cls._open[key] = cls(ranks)
        return cls._open[key]

    def __init__(self, ranks: bytes):
        import duckdb
        import regex

        self.split = regex.compile(SPLIT_PATTERN).findall
        self.rank_of = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.size_of = {rank: len(token) for token, rank in self.rank_of.items()}
        merges = [(left << 32 | right, rank) for token, rank in self.rank_of.items()
                  for cut in range(1, len(token))
                  if (left := self.rank_of.get(token[:cut])) is not None
                  and (right := self.rank_of.get(token[cut:])) is not None]
        self.byte_rank = np.array([self.rank_of[bytes([b])] for b in range(256)], np.int32)
        self.duck = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self._table("merges", pair=pa.array([m[0] for m in merges], pa.int64()),
                    merged=pa.array([m[1] for m in merges], pa.int32()))
        self._table("vocabulary", token=pa.array(self.rank_of.values(), pa.int32()),
                    hex=pa.array([t.hex() for t in self.rank_of]))
        self.ids: dict[str, str] = {}

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.duck.register("given", pa.table(columns))
        self.duck.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.duck.unregister("given")

    def _query(self, sql: str, tokens: np.ndarray, sizes: np.ndarray) -> dict[str, list]:
        """Run ``sql`` over words given as one array of tokens and the size of each word."""
        word = np.repeat(np.arange(len(sizes), dtype=np.int64), sizes)
        pos = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.duck.register("start", pa.table({"place": word << 32 | pos, "token": tokens}))
        return self.duck.sql(sql).to_arrow_table().to_pydict()

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces not met before, and remember their ids."""
        new = pieces.difference(self.ids)
        if len(self.ids) + len(new) > MAX_REMEMBERED:
            self.ids.clear()
            new = pieces
        hard, long = [], []
        for piece in new:
            content = piece.encode()
            rank = self.rank_of.get(content)
            if rank is None:
                (hard if len(content) <= PART_BYTES + SHARED_BYTES else long).append((piece, content))
            else:  # a piece that is a token needs no merges
                self.ids[piece] = str(rank)
        for lo in range(0, len(hard), PIECES_PER_QUERY):
            part, contents = zip(*hard[lo:lo + PIECES_PER_QUERY])
            self.ids.update(zip(part, self._merge(contents), strict=True))
        self.ids.update((piece, self._merge_long(content)) for piece, content in long)

    def _merge(self, contents: Sequence[bytes]) -> list[str]:
        """The ids of each word, merged from its single bytes."""
        tokens = self.byte_rank[np.frombuffer(b"".join(contents), np.uint8)]
        return self._query(ENCODE_SQL, tokens, np.fromiter(map(len, contents), np.int64, len(contents)))["ids"]

    def _merge_long(self, content: bytes) -> str:
        """The ids of a long word, in time proportional to its length.

        Overlapping parts are merged on their own and joined where both have a
        token boundary. Tokens are the word's encoding if every two neighbours,
        merged from their bytes, give themselves again. Inside a part that holds,
        so it is tested for the two tokens at each joint. A word with a joint where
        no boundary passes is merged as a whole.
        """
        starts = range(0, len(content), PART_BYTES)
        ids, bounds = [], []
        per_query = TOKENS_PER_QUERY // (PART_BYTES + SHARED_BYTES)
        for lo in range(0, len(starts), per_query):
            parts = starts[lo:lo + per_query]
            for start, merged in zip(parts, self._merge([content[s:s + PART_BYTES + SHARED_BYTES] for s in parts])):
                ids.append(merged.split())
                bounds.append(np.cumsum([start, *(self.size_of[int(token)] for token in ids[-1])]))
        joints = []
        for part in range(1, len(starts)):
            # A joint needs a token on either side.
            shared = np.intersect1d(bounds[part - 1][1:], bounds[part][:-1])
            for at in shared.tolist():
                left, right = (int(np.searchsorted(bounds[side], at)) for side in (part - 1, part))
                joints.append((part, left, right, content[bounds[part - 1][left - 1]:bounds[part][right + 1]]))
        chosen = {}
        for lo in range(0, len(joints), PIECES_PER_QUERY):
            some = joints[lo:lo + PIECES_PER_QUERY]
            for (part, left, right, _), merged in zip(some, self._merge([joint[3] for joint in some])):
                if merged == f"{ids[part - 1][left - 1]} {ids[part][right]}":
                    chosen.setdefault(part, (left, right))
        if len(chosen) < len(starts) - 1:
            return self._merge([content])[0]
        first = [0, *(chosen[part][1] for part in range(1, len(starts)))]
        last = [*(chosen[part][0] for part in range(1, len(starts))), None]
        return " ".join(token for tokens, lo, hi in zip(ids, first, last) for token in tokens[lo:hi])

    def pieces(self, texts: list[str | None]) -> Iterator[list[str]]:
        """The pieces of each text, all of them learned."""
        lo = 0
        while lo < len(texts):
            split, size = [], 0
            while lo < len(texts) and size < 1 << 20:
                split.append(self.split(texts[lo] or ""))
                size += len(texts[lo] or "")
                lo += 1
            self.learn(set().union(*split))
            yield from split

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes that each array of ids stands for; long ones are joined from several queries."""
        out = [b""] * len(ids)
        ends = np.cumsum([0, *map(len, ids)])
        tokens = np.concatenate([np.zeros(0, np.int32), *ids])
        for lo in range(0, len(tokens), TOKENS_PER_QUERY):
            hi = lo + TOKENS_PER_QUERY
            found = self._query(DECODE_SQL, tokens[lo:hi], np.diff(ends.clip(lo, hi)))
            for word, content in zip(found["word"], found["content"]):
                out[word] += content
        return out


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add ``token_ids`` (array of int) to every row of ``docs``; other columns stay.

    Whole texts are encoded without special tokens; null and empty ones give
    an empty array. A column already named token_ids is replaced. The time for
    one piece without any break grows with the square of its length.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    plain = docs.drop("token_ids")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.of(ranks.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                ids = [np.array(" ".join(map(bpe.ids.__getitem__, p)).split(), np.int32)
                       for p in bpe.pieces(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.list_(pa.int32()))], [*part.schema.names, "token_ids"])

    return plain.mapInArrow(encoded, T.StructType(
        [*plain.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))]))


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, content): the bytes that each row's ``token_ids`` stand for; null ids give none."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.of(ranks.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                ids = [np.array(x or [], np.int32) for x in part.column("token_ids").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(bpe.decode(ids), pa.binary())], ["doc_id", "content"])

    return encoded.select("doc_id", "token_ids").mapInArrow(decoded, "doc_id long, content binary")


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token count and SHA-256 of the ids and of the bytes decoded from them, for each row of ``docs``."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe.of(ranks.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                listed = [" ".join(map(bpe.ids.__getitem__, p)) for p in bpe.pieces(part.column("text").to_pylist())]
                ids = [np.fromstring(x, np.int32, sep=" ") for x in listed]
                rows = [(len(i), hashlib.sha256(x.encode()).hexdigest(), hashlib.sha256(content).hexdigest())
                        for i, x, content in zip(ids, listed, bpe.decode(ids), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c) for c in zip(*rows))],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_rank_file())
