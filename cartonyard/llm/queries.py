"""The corpus operators applied to whole tables under a folder: each function takes (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartonyard.llm import centroids, class_model, decontaminate, language_id, near_duplicates, quality, repeats, toxicity
from cartonyard.llm import main_text as pages_text
from cartonyard.llm.alignment import Alignment
from cartonyard.llm.byte_bpe import ByteBpe
from cartonyard.llm.shared import stored
from cartonyard.llm.token_counts import token_count
from cartonyard.llm.virtual_slots import SlotMap
from cartonyard.session import state_folder
from cartonyard.sources.tables import read_table as table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def hash_share(key: str, parts: int) -> Column:
    """The part from 0 that a key's CRC-32 falls in, for splitting rows into folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    bpe = ByteBpe(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = table(spark, root, "documents").select("doc_id", bpe.encode("text").alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that a fifth of the documents is held out of."""
    docs = table(spark, root, "documents").withColumn("held_out", hash_share("doc_id", 5) == 0)
    model = language_id.fit_languages(docs.where("NOT held_out"), "text", "lang", "doc_id")
    return docs.select("doc_id", "held_out", language_id.language(docs, model, "text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Base statistics of every document, and whether it is long and varied enough and near to how its language is written."""
    docs = table(spark, root, "documents")
    references = quality.language_references(docs, "text", "lang")
    found = docs.select("doc_id", quality.text_quality(docs, references, "text", "lang").alias("q"))
    failed = (F.col("q.n_words") < 50) | (100 * F.col("q.n_repeat_words") > 50 * F.col("q.n_words"))
    return found.select("doc_id", "q.n_words", "q.word_chars", "q.n_symbols", "q.n_dup_lines", "q.n_repeat_words",
                        failed.alias("base_failed"), (~failed & ~quality.diverges(F.col("q"))).alias("kept"),
                        "q.kind_distance", "q.word_distance")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, by a model that a quarter of the labelled documents is held out of."""
    docs = table(spark, root, "documents").select("doc_id", "text", (hash_share("doc_id", 4) == 2).alias("held_out"))
    labels = table(spark, root, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.where("NOT held_out").join(labels, "doc_id"), "text", "toxic", "doc_id")
    return docs.select("doc_id", "held_out", toxicity.toxicity(docs, model, "text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds four fifths or more of a benchmark item, with that item."""
    return decontaminate.contained_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return repeats.without_repeats(docs, "doc_id", "text").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "repeats.n_removed",
        "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document that shares four fifths of its word pairs with others."""
    found = near_duplicates.near_duplicates(table(spark, root, "documents"), "doc_id", "text", size=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it is too long for a context of 4096."""
    docs = table(spark, root, "documents")
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_count(
        spark, "text", tokenizer_file("piece_bpe_32k.model")).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > 4096)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, with their place in the shard."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    docs = stored(docs, "document_sizes")
    slots = SlotMap(spark, state_folder(spark, "document_slots"))
    slots.rebalance(docs, "doc_id", "size", 8)
    return slots.assign(docs, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place_in_shard").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    return pages_text.main_text(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                              F.length("main_text").cast("long").alias("n_chars"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document, by single words and by word classes, learnt without a tenth of the documents."""
    docs = table(spark, root, "documents").select("doc_id", "text", (hash_share("doc_id", 10) == 0).alias("held_out"))
    model, words = class_model.fit_class_model(docs.where("NOT held_out"), "text")
    return class_model.text_scores(docs, "text", model, words).select(
        "row.doc_id", "row.held_out", "lm.n_tokens", "lm.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "lm.base_score", "lm.score")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every whole embedding's cluster around one of 40 centroids, which move five times from where they start."""
    vectors = table(spark, root, "embeddings").where(F.size("embedding") == 64).where(F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))).select("vec_id", F.transform(
            "embedding", lambda x: F.floor(F.greatest(F.lit(-1e9), F.least(F.lit(1e9), 256 * x.cast("double"))))).alias("vector"))
    first = vectors.orderBy(F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)).limit(40)
    found, middles = centroids.cluster_vectors(vectors, "vec_id", "vector", [row.vector for row in first.collect()], 5)
    found = stored(found, "embedding_clusters")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0)))  # over one row for each centroid
    digests = spark.createDataFrame([(i, ",".join(map(str, middle))) for i, middle in enumerate(middles)], "cluster int, middle string")
    sums = sums.withColumn("inertia", total).join(digests, "cluster").withColumn("centroid_sha256", F.sha2("middle", 256)).drop("middle")
    return found.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def tokenizer_links(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how usual its links are in all documents."""
    pair = Alignment(spark, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    docs = table(spark, root, "documents").select("doc_id", pair.align("text").alias("t")).select(
        "doc_id", "t.n_a", "t.n_b", F.when(F.col("t.n_a") == 0, "").otherwise(F.sha2("t.groups", 256)).alias("groups_sha256"),
        "t.exact", "t.irregular")
    docs = stored(docs, "aligned_documents")
    n_links = (F.size("exact") + F.size("irregular")).cast("long")
    return docs.select("doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"),
                       pair.support(pair.links(docs), "exact", "irregular").alias("s"), "groups_sha256").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "s.n_best", "s.count_sum", "groups_sha256")
