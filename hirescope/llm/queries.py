"""Jobs over a folder of Parquet tables: each applies one operator of this
package to a whole table and returns a digest of its output."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import (
    byte_bpe, centroids, exact_dedup, host_graph, host_rules, language_id, line_dedup, packing, quality_model, repeated_passages, shingle_join, token_files,
)
from hirescope.llm.pieces import tokenizer_folder
from hirescope.sources.tables import Tables
from hirescope.workspace import materialize, run_folder


def _tokenizer(name: str) -> str:
    return os.path.join(tokenizer_folder(), name)


#: Sites to take in or leave out; the longest entry that fits a url decides.
SITE_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word runs."""
    return shingle_join.similar_groups(Tables(spark, root).read("documents"), size=4, threshold=85)


def without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that an earlier line nearly repeats."""
    return line_dedup.remove_repeated_lines(Tables(spark, root).read("documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; a quarter of the ids is never learned from."""
    docs = Tables(spark, root).read("documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(language_id.fold_of(F.col("doc_id"), 4) == 2, F.lit(False))
    model = language_id.fit_languages(docs.where(language_id.fold_of(F.col("doc_id"), 4) != 2))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def rated_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with a grade from their labels: 0 poor, 1 readable but toxic, 2 good."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality").isNotNull(), F.when(F.col("toxic") == 1, 1).otherwise(2))
    return docs.select("doc_id", "text").join(labels.select("doc_id", grade.alias("grade")), "doc_id")


def graded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The expected grade of every document and whether it is good enough to train on."""
    tables = Tables(spark, root)
    docs = tables.read("documents")
    model = quality_model.fit_quality(rated_texts(docs, tables.read("labels")))
    return quality_model.grade_documents(docs.select("doc_id", "text"), model, least_grade=2, least_chance=0.3).drop("text")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to take in each page, by site rules and by links between hosts."""
    return host_graph.judge_pages(Tables(spark, root).read("pages"), SITE_RULES)


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether it and its source pass."""
    judged = host_rules.judge_documents(Tables(spark, root).read("documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document as token ids to flat files and describe what the
    files hold: each document's first position, length and checksum."""
    folder = run_folder(spark, "token-files")
    parts = token_files.write_corpus(Tables(spark, root).read("documents"), folder, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_files.read_corpus(parts, folder).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents of equal text and the one of each group that stays."""
    return exact_dedup.exact_duplicates(Tables(spark, root).read("documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place every document in training sequences of at most 4,096 tokens."""
    return packing.pack_documents(Tables(spark, root).read("documents"), _tokenizer("word_bpe_49k.json"), capacity=4096, end_id=1)


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the ids and digest both."""
    encoded = byte_bpe.encode_documents(Tables(spark, root).read("documents"), _tokenizer("byte_bpe_50k.tiktoken"))
    return encoded.select(
        F.col("id").alias("doc_id"), F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages of 20 words or more that occur earlier."""
    left = repeated_passages.remove_repeated_passages(Tables(spark, root).read("documents"), size=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The nearest of eight centroids of every vector, with how tight its cluster is."""
    found, final = centroids.cluster_vectors(Tables(spark, root).read("embeddings"), clusters=8, rounds=10, size=64)
    found = materialize(found)
    named = spark.createDataFrame(
        [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(final.tolist())], "cluster int, centroid_sha256 string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(named, "cluster")
    sums = sums.crossJoin(F.broadcast(found.agg(F.sum("distance").alias("inertia"))))  # one row to one for each centroid
    return found.join(F.broadcast(sums), "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
