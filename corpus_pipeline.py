"""From raw documents to a tokenised training mix, in five stages.

Each stage reads what the one before it wrote. Run all of them with ``run``;
``STAGES`` lists them for runners that store the steps themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.llm.byte_bpe import default_rank_file, encode_documents
from tickerflow.llm.jaccard_join import near_copies
from tickerflow.llm.repeated_passages import remove_repeated_passages
from tickerflow.llm.source_mix import draw_mixture
from tickerflow.llm.toxicity import score_toxicity
from tickerflow.session import scratch_dir


def _apart(docs: DataFrame, *added: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with the columns that an operator would replace renamed, and the names to give back."""
    own = {name: f"document_{name}" for name in added if name in docs.columns}
    return docs.withColumnsRenamed(own), {new: old for old, new in own.items()}


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    apart, own = _apart(docs, "toxicity")
    scored = score_toxicity(apart, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where("toxicity < 0.5").drop("toxicity").withColumnsRenamed(own).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies; rows without an id stay.

    Where rows share an id, each different text of a kept id stays and equal
    ones become one row; an id that copies an earlier one goes with all its rows.
    """
    first = near_copies(docs).where("doc_id = component_id").select("doc_id").distinct()
    same_row = Window.partitionBy("doc_id", "text").orderBy("text")
    named = (docs.join(first, "doc_id", "left_semi").withColumn("_nth", F.row_number().over(same_row))
             .where("_nth = 1").select(*docs.columns))
    return named.union(docs.where("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those with nothing else go."""
    apart, own = _apart(docs, "n_words", "n_removed", "kept")
    cleaned = remove_repeated_passages(apart).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return _with_text(cleaned.withColumn("text", text).drop("n_words", "n_removed", "kept")
                      .withColumnsRenamed(own).select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that each source gives its target share of words."""
    return _with_text(draw_mixture(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return encode_documents(docs, default_rank_file())


def _with_text(docs: DataFrame) -> DataFrame:
    """Bring the stored text length in line with the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents, each stored before the next one starts.

    Null and empty texts hold no words, so the mix leaves them out. Rows without
    a doc_id are compared with no other row. Repeated rows become one. Columns
    of the documents keep their values whatever their names; only ``token_ids``,
    the result, replaces one. An empty table gives an empty result.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        store = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(store)
        docs = spark.read.parquet(store)
    return STAGES[-1][1](spark, docs, sf_dir)
