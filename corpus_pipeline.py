"""From a table of documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it
keeps, with the columns of the documents table; the last returns the packed
pieces. :func:`run` stores every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import language_id, line_dedup, packing, quality_model, shingle_join
from hirescope.llm.pieces import tokenizer_folder
from hirescope.llm.queries import rated_texts
from hirescope.sources.tables import Tables
from hirescope.workspace import run_folder


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents with columns named by number, so that none clashes with
    what an operator adds, and the number of each column."""
    names = [f"_{k}" for k in range(len(docs.columns))]
    return docs.toDF(*names), dict(zip(docs.columns, names))


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the model of the labelled ones rates as poor."""
    model = quality_model.fit_quality(rated_texts(docs, Tables(spark, root).read("labels")))
    numbered, names = _numbered(docs)
    graded = quality_model.grade_documents(numbered, model, least_grade=2, least_chance=0.3, text_col=names["text"])
    return graded.where("kept").select(*numbered.columns).toDF(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents without a letter or of no recognisable language."""
    model = language_id.fit_languages(docs)
    known = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= 0.4)
    numbered, names = _numbered(docs)
    return language_id.identify_languages(numbered, model, text_col=names["text"]).where(known).select(*numbered.columns).toDF(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that occur earlier in the corpus, and documents of which nothing is left."""
    numbered, names = _numbered(docs)
    left = line_dedup.remove_repeated_lines(numbered, id_col=names["doc_id"], text_col=names["text"])
    text = F.col(names["text"])
    emptied = (F.col("n_lines_removed") > 0) & ~text.rlike(r"[^\x09-\x0D ]")
    return left.where(~emptied).withColumn(names["n_chars"], F.length(text).cast("long")).select(*numbered.columns).toDF(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the smallest id of each group of near copies; repeated rows count once."""
    groups = shingle_join.similar_groups(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first"))
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["_first"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents' tokens in sequences of at most 4,096."""
    return packing.pack_documents(docs, f"{tokenizer_folder()}/word_bpe_49k.json", capacity=4096, end_id=1)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate join", keep_one_of_similar),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = Tables(spark, root).read("documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
