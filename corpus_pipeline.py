"""Turns raw documents into token ids for language-model training.

``STAGES`` are applied one after another; each gets all documents that the one
before kept, reread from Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.columns import set_apart
from carepath.llm.contamination import benchmark_overlap
from carepath.llm.jaccard import similar_documents
from carepath.llm.languages import UNKNOWN, detect_languages, train_language_model
from carepath.llm.lines import drop_repeated_lines
from carepath.llm.pieces import PieceModel, encode_pieces
from carepath.llm.storage import written


def keep_known_languages(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents that are mostly in one of the labelled languages."""
    rows = set_apart(documents, "text")
    found = detect_languages(rows, train_language_model(documents))
    found = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5))
    return found.select(*rows.columns).toDF(*documents.columns)


def cut_repeated_lines(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Lines found in ten documents or more stay in the first one only; documents left without text go."""
    rows = set_apart(documents, "doc_id", "text", "n_chars")
    kept = drop_repeated_lines(rows, min_documents=10, keep_first=True)
    kept = kept.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*rows.columns).toDF(*documents.columns)


def keep_one_of_similar(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    Rows that share a doc_id count as one document, and rows without one stay.
    """
    groups = similar_documents(documents, percent=80, shingle_words=5)
    return documents.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*documents.columns)


def drop_benchmark_copies(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents without a passage of ten words from the benchmark."""
    overlap = benchmark_overlap(documents, spark.read.parquet(f"{tables}/benchmark.parquet"), window_words=10)
    return documents.join(overlap.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(*documents.columns)


def encode_texts(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Piece ids of each text; TOKENIZER_DIR names the folder of the model file."""
    model = PieceModel.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_pieces(documents.select("doc_id", "lang", "source", "text"), model).withColumn("n_pieces", F.size("ids"))


STAGES = [
    ("languages", keep_known_languages),
    ("repeated lines", cut_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark copies", drop_benchmark_copies),
    ("piece ids", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, tables), name.replace(" ", "-"))
    return documents
