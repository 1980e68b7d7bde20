"""The corpus pipeline from end to end, on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from tickerflow.llm.byte_bpe import decode_documents, default_rank_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, kept int, n_words int"


def test_pipeline_keeps_what_is_clean_and_new(spark, tmp_path):
    draw = random.Random(8)
    some = lambda n: [f"w{draw.randrange(9000)}" for _ in range(n)]
    passage = some(60)
    texts = [" ".join(some(80)) for _ in range(200)]
    texts[10] = " ".join(passage + some(60))
    texts[20] = " ".join(some(60) + passage)  # takes its passage from document 10
    texts[30] = texts[5] + " more"  # a near copy of document 5
    texts[100:140] = [" ".join(some(40) + ["nasty", "vile", "foul"]) for _ in range(40)]
    rows = [(i, t, "en", "ab"[i % 2], len(t), f"own {i}", i, -i) for i, t in enumerate(texts)]
    rows += [rows[3], (100, None, "en", "a", None, None, None, None), (101, "", "en", None, 0, None, None, None),
             (None, " ".join(some(30)), None, "b", 1, "no id", None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(100 <= i < 140)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [f.split()[0] for f in SCHEMA.split(", ")] + ["token_ids"]
    got = {r["doc_id"]: r for r in out.collect()}
    clean = set(range(200)) - {30} - set(range(100, 140))
    # The mix repeats or cuts documents at its end, but both sources give nearly all of theirs.
    assert set(got) - {None} <= clean and len(clean - set(got)) <= 2
    assert all(r["toxicity"] == f"own {i}" and r["kept"] == i and r["n_words"] == -i for i, r in got.items() if i is not None)
    assert " ".join(passage) not in (got[20]["text"] if 20 in got else "") and " ".join(passage) in got[10]["text"]
    back = {r["doc_id"]: bytes(r["content"]).decode() for r in decode_documents(out, default_rank_file()).collect()}
    assert all(len(back[i]) and r["n_chars"] == len(r["text"]) for i, r in got.items())

    empty = tmp_path / "empty"
    for name in ("documents", "labels"):
        spark.read.parquet(str(tmp_path / f"{name}.parquet")).where("false").write.parquet(str(empty / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
