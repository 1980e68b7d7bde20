"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from conftest import data_root
from corpus_pipeline import drop_near_copies
from pyspark.sql import functions as F

from tickerflow.llm.anchors import covered_units
from tickerflow.llm.byte_bpe import (SPLIT_PATTERN, ByteBpe, decode_documents, default_rank_file, encode_documents, read_ranks,
                                     token_digests)
from tickerflow.llm.components import connected_components
from tickerflow.llm.embedding_links import _pairs_within, link_embeddings
from tickerflow.llm.jaccard_join import near_copies
from tickerflow.llm.nearest_neighbours import nearest_neighbours
from tickerflow.llm.preference_format import format_preferences
from tickerflow.llm.quality import in_fold, score_quality
from tickerflow.llm.repeated_bytes import remove_repeated_bytes, repeat_extents
from tickerflow.llm.repeated_passages import earlier_extents, remove_repeated_passages
from tickerflow.llm.source_mix import draw_mixture, mix_documents
from tickerflow.llm.text_arrays import word_hashes
from tickerflow.llm.toxicity import document_frequencies, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, slot int"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near copies, shared passages, odd texts, repeated rows and ids."""
    draw = random.Random(4)
    some = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    passage, base = some(70), some(200)
    out = [(i, " ".join(some(60) + passage + some(40)), "a", 1) for i in range(8)]
    for i in range(8, 30):
        words = list(base)
        words[draw.randrange(200)] = "changed"
        out.append((i, " ".join(words), "b", 1))
    out += [(30, None, None, None), (31, "", "b", 2), (32, " \t\n", "c", 2), (33, "One two", "c", 2), (34, "one TWO", "c", 2),
            (35, "é" * 3000, "d", 3), (36, "ab " * 900, "d", 3), (8, out[8][1], "b", 1), (None, out[9][1], "b", 1),
            (37, "x y z <|endoftext|> 漢字 \U0001f600", "d", 3)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_brute_force(docs, rows, nothing):
    sets = [(i, shingles(t)) for i, t, *_ in rows if i is not None]
    group = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {(r[0], r[2]) for r in near_copies(docs).collect() if r[0] is not None}
    assert got == set(group.items())
    assert near_copies(nothing).count() == 0


def test_different_texts_of_one_id_stay(spark):
    # Made-up rows: one id with two texts, one of them twice, and a copy under a later id.
    one, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "xy")
    table = spark.createDataFrame([(1, one), (1, other), (1, other), (2, one), (None, one)], "doc_id long, text string")
    kept = [tuple(r) for r in drop_near_copies(spark, table, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (1, other), (None, one)], key=str)


def test_repeated_bytes_equal_brute_force(docs, rows, nothing):
    texts = [(t or "").encode() for _, t, *_ in rows]
    places = {}
    for k, text in enumerate(texts):
        for p in range(len(text) - 399):
            places.setdefault(text[p:p + 400], []).append((k, p))
    covered = [np.zeros(len(t), bool) for t in texts]
    for found in places.values():
        for k, p in found if len(found) > 1 else []:
            covered[k][p:p + 400] = True
    want = sorted(hashlib.sha256(bytes(np.frombuffer(t, np.uint8)[~c])).hexdigest() for t, c in zip(texts, covered))
    assert sorted(hashlib.sha256(r["kept"]).hexdigest() for r in remove_repeated_bytes(docs).collect()) == want
    assert remove_repeated_bytes(nothing).count() == 0


def test_interval_tree_equals_pairwise_extents():
    draw = random.Random(1)
    before = ["".join(draw.choices("ab", k=6)).encode() for _ in range(60)]
    after = ["".join(draw.choices("ab", k=8)).encode() for _ in range(60)]
    got = repeat_extents(before, after, 8)
    for i in range(60):
        pairs = []
        for j in range(60):
            if i != j:
                back = next((n for n in range(6) if before[i][5 - n] != before[j][5 - n]), 6)
                ahead = next((n for n in range(8) if after[i][n] != after[j][n]), 8)
                pairs += [(back, ahead)] if back + ahead >= 8 else []
        assert (got[0][i], got[1][i]) == tuple(max((p[k] for p in pairs), default=0) for k in (0, 1))


def test_repeated_passages_equal_brute_force(docs, rows, nothing):
    listed = [(i, WORD.findall(t or "")) for i, t, *_ in rows]
    first = {}
    for i, words in listed:
        for p in range(len(words) - 49 if i is not None else 0):
            first[tuple(words[p:p + 50])] = min(i, first.get(tuple(words[p:p + 50]), i))
    want = []
    for i, words in listed:
        spans = [p for p in range(len(words) - 49 if i is not None else 0) if first[tuple(words[p:p + 50])] < i]
        gone = covered_units(np.array(spans, int), np.array(spans, int) + 50, len(words))
        want.append((i or -1, len(words), " ".join(w for w, g in zip(words, gone) if not g)))
    got = remove_repeated_passages(docs).collect()
    assert sorted((r["doc_id"] or -1, r["n_words"], r["kept"]) for r in got) == sorted(want)
    assert remove_repeated_passages(nothing).count() == 0


def test_passage_index_finds_the_earliest_owner():
    words = np.arange(1, 91, dtype=np.uint64) * np.uint64(7919)
    other = np.concatenate([words[:60], words[:30] + np.uint64(1)])
    before, after = earlier_extents([words.tobytes(), other.tobytes()], np.array([40, 40]), np.array([2, 1]))
    assert before.tolist() == [40, 0] and after.tolist() == [20, 0]


def test_mix_meets_targets(docs, nothing):
    mixed = mix_documents(docs).collect()
    by_source = {}
    for r in mixed:
        assert 0 <= r["taken"] <= 2 * r["size"]
        by_source.setdefault(r["source"], [r["target"], 0])[1] += r["taken"]
    assert len(mixed) == docs.count()
    assert all(abs(target - taken) <= 1 for target, taken in by_source.values())
    assert abs(sum(t for t, _ in by_source.values()) - 1.5 * sum(r["size"] for r in mixed)) < 1e-6
    drawn = draw_mixture(docs)
    assert drawn.columns == docs.columns
    assert sum(len(WORD.findall(r["text"])) for r in drawn.collect()) == sum(r["taken"] for r in mixed)
    assert mix_documents(nothing).count() == 0


def test_mix_interleaves_its_sources(spark):
    # Made-up documents of ten words each.
    docs = spark.createDataFrame([(i, "w " * 10, "abc"[i % 3]) for i in range(300)], "doc_id long, text string, source string")
    mixed = mix_documents(docs).collect()
    target = {r["source"]: r["target"] for r in mixed}
    finish = [r["finish"] for r in mixed if r["finish"] is not None]
    assert finish == sorted(finish)
    served = dict.fromkeys(target, 0)
    for r in draw_mixture(docs).collect():
        served[r["source"]] += len(WORD.findall(r["text"]))
        shares = [served[s] / target[s] for s in target]
        assert max(shares) - min(shares) <= 10 / min(target.values()) + 1e-9


def test_preference_pairs_share_their_prompt(spark):
    # Made-up chat turns for the test.
    turn = lambda n, role, text: (n, role, text)
    asked, good, bad = turn(0, "user", "hi"), turn(1, "assistant", "hello"), turn(1, "assistant", "no")
    pairs = [(1, [asked, good], [asked, bad]), (2, [asked], [asked]), (3, None, [asked]), (4, [asked, good], [asked])]
    kind = "array<struct<turn:long,role:string,text:string>>"
    got = {r["pair_id"]: r for r in format_preferences(
        spark.createDataFrame(pairs, f"pair_id long, chosen {kind}, rejected {kind}")).collect()}
    assert got[1]["prompt"] == "<|user|>\nhi\n" and [tuple(x) for x in got[1]["chosen"]] == [("<|assistant|>\nhello\n", 1)]
    assert got[2]["chosen"] == got[2]["rejected"] == []
    assert got[3]["n_prompt_turns"] == 0 and got[3]["rejected"][0]["mask"] == 0
    assert got[4]["n_prompt_turns"] == 1 and got[4]["rejected"] == []


def test_encoding_round_trip(docs, nothing):
    encoded = encode_documents(docs, default_rank_file())
    assert encoded.columns == [*docs.columns, "token_ids"]
    back = sorted(bytes(r["content"]) for r in decode_documents(encoded, default_rank_file()).collect())
    assert back == sorted((r["text"] or "").encode() for r in docs.collect())
    assert encode_documents(nothing, default_rank_file()).count() == 0


def test_ids_equal_the_public_tokenizer(docs):
    import tiktoken

    ranks = {base64.b64decode(t): int(r) for t, r in map(str.split, open(default_rank_file()))}
    public = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in encode_documents(docs, default_rank_file()).collect():
        assert row["token_ids"] == public.encode_ordinary(row["text"] or "")


def test_long_words_are_encoded_in_parts():
    import tiktoken

    bpe = ByteBpe(read_ranks(default_rank_file()))
    public = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.rank_of, special_tokens={})
    pick = random.Random(1).choices
    # The last one has no place to cut, as its repeats start one letter late.
    texts = ["".join(pick("abcdefghijklmnopqrstuvwxyz", k=20_000)), "a" * 1001, "-" * 2000, "".join(pick("éèü漢", k=900)),
             "".join(pick("ab", k=1500)), "l" + "o" * 900]
    for text, pieces in zip(texts, bpe.pieces(texts), strict=True):
        assert " ".join(bpe.ids[p] for p in pieces) == " ".join(map(str, public.encode_ordinary(text)))


def test_decoded_digest_shows_what_the_ids_stand_for(spark, tmp_path):
    # Made-up ranks with a fault: "ab" and "cd" share an id, so neither can be decoded.
    tokens = [*((bytes([b]), b) for b in range(256)), (b"ab", 256), (b"cd", 256)]
    path = tmp_path / "ranks"
    path.write_text("".join(f"{base64.b64encode(t).decode()} {rank}\n" for t, rank in tokens))
    texts = ["ab", "xy", "", None]
    got = {r["doc_id"]: r for r in token_digests(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(path)).collect()}
    same = [got[i]["decoded_sha256"] == hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)]
    assert same == [False, True, True, True]
    assert [got[i]["n_tokens"] for i in range(4)] == [1, 2, 0, 0]


def test_scores_on_held_out_documents(spark, sf001, nothing):
    texts = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    quality = score_quality(texts, labels).where("held_out").join(labels, "doc_id")
    assert quality.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9
    none = labels.where("false")
    assert score_quality(nothing, none).count() == score_toxicity(nothing, none).count() == 0
    assert {r["score"] for r in score_quality(texts.limit(5), none).collect()} == {0.5}


def test_toxicity_on_held_out_documents(spark):
    # The largest tables: the smaller ones hold out six toxic documents or fewer.
    root = data_root("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), labels)
    rejected = (F.col("toxicity") >= 0.5).cast("int")
    shares = dict(scored.where(in_fold(F.col("doc_id"), 5, 0)).join(labels.select("doc_id", "toxic"), "doc_id")
                  .groupBy("toxic").agg(F.avg(rejected)).collect())
    assert shares[1] > 0.85 and shares[0] < 0.02, shares


def test_word_frequencies_cover_every_document(spark):
    # Made-up texts: a sample of one in a thousand would miss the rare word.
    texts = spark.range(5000).select(F.when(F.col("id") == 4321, "Rare common").otherwise("common common").alias("text"))
    data = np.frombuffer(b"rare common unseen", np.uint8)
    found = np.sort(word_hashes(data, np.array([0, 5, 12]), np.array([4, 11, 18])))
    assert sorted(document_frequencies(texts.repartition(7), found)) == [0, 1, 5000]


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(300, 16))
    x[200:260] = x[:60] + draw.normal(size=(60, 16)) * 0.02
    x[260:280] = x[0]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    return x, spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<float>")


def test_embedding_links_equal_brute_force(vectors):
    x, table = vectors
    unit = x.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r["vec_id"]: r for r in link_embeddings(table).collect()}
    assert [got[i]["n_links"] for i in range(len(x))] == want.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 904))
    assert got[279]["component_id"] == 0 and link_embeddings(table.where("false")).count() == 0


def test_a_full_bucket_of_close_vectors_is_compared_in_blocks():
    import tracemalloc

    n = 6000
    half = (np.ones((n, 64)) / 8).astype(np.float16)
    rows = pa.RecordBatch.from_arrays(
        [pa.array(range(n)), pa.array([h.tobytes() for h in half]), pa.array([7] * n), pa.array([True] * n),
         *(pa.array([0] * n) for _ in range(3))], ["vec_id", "half", "code", "home", "part", "low", "high"])
    tracemalloc.start()
    assert sum(b.num_rows for b in _pairs_within(iter([rows]))) >= n * (n - 1) // 2
    assert tracemalloc.get_traced_memory()[1] < 400e6
    tracemalloc.stop()


def test_neighbours_recall(vectors):
    x, table = vectors
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    x = x.astype(np.float32).astype(float)
    hits = 0
    for i in range(0, 300, 20):
        scores = x @ x[i]
        scores[i] = -np.inf
        hits += len(set(got[i].values()) & set(np.argsort(-scores, kind="stable")[:20].tolist()))
        assert sorted(got[i]) == list(range(1, 21))
    assert hits >= 0.9 * 20 * 15 and nearest_neighbours(table.where("false"), table).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert {got[i] for i in range(41)} == {0} and {got[i] for i in range(100, 140)} == {100}
