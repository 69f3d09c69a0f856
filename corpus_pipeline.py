"""From raw documents to token ids: the corpus pipeline.

Each stage takes (spark, docs, root), with docs the documents that the stage
before kept and root the folder of the other tables, and returns the documents
it keeps.  The last stage adds their token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartonyard.llm import decontaminate, near_duplicates, repeats, toxicity
from cartonyard.llm.byte_bpe import ByteBpe
from cartonyard.llm.queries import tokenizer_file
from cartonyard.llm.shared import stored
from cartonyard.sources.tables import read_table as table


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity is likelier below 0.3, by a model learnt from the labelled ones.

    Null texts and those without words stay.
    """
    labels = table(spark, root, "labels").select(F.col("doc_id").alias("labelled"), "toxic")
    texts = docs.select("doc_id", "text")
    known = texts.join(labels, texts["doc_id"] == labels["labelled"]).select("doc_id", "text", "toxic")
    model = toxicity.fit_toxicity(known, "text", "toxic", "doc_id")
    wordless = ~F.coalesce("text", F.lit("")).rlike(r"[\p{L}\p{N}]")
    return docs.where(wordless | (toxicity.toxicity(docs, model, "text") < 0.3))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the least id.

    Null texts and those without words are like no other and stay.
    """
    groups = near_duplicates.near_duplicates(docs, "doc_id", "text")
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of 200 bytes or more that occur elsewhere; characters cut in part go as well.

    Documents of which nothing is left go, other than those that were empty before.
    """
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("doc")
    found = repeats.without_repeats(docs.select("doc_id", "text", others), "doc_id", "text")
    text = F.when(F.col("repeats.n_removed") > 0, repeats.as_text("repeats.kept")).otherwise(F.col("text"))
    found = found.withColumn("text", text).where("repeats.n_removed = 0 OR trim(text) <> ''")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return found.select([changed.get(name, F.col(f"doc.`{name}`")) for name in docs.columns])


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none."""
    return decontaminate.without_items(docs, table(spark, root, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their ids in a byte-level BPE vocabulary, none for null and empty texts."""
    return docs.withColumn("token_ids", ByteBpe(spark, tokenizer_file("byte_bpe_50k.tiktoken")).encode("text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The documents under ``root`` after all stages, each stage's result written and read again."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus_{name}")
    return docs
