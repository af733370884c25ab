"""Jobs that apply the text operators to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.compression import score_documents
from carepath.llm.contamination import benchmark_overlap
from carepath.llm.fingerprints import compare_with_edits
from carepath.llm.html import extract_main_text, train_page_model
from carepath.llm.jaccard import similar_documents
from carepath.llm.languages import detect_languages, train_language_model
from carepath.llm.lines import drop_repeated_lines
from carepath.llm.packing import pack_documents
from carepath.llm.pieces import PieceModel, decode_pieces, encode_pieces
from carepath.llm.resampling import draw_like_target
from carepath.llm.storage import new_folder
from carepath.llm.tokens import ids_crc32, read_token_shards, write_token_shards
from carepath.llm.warc import read_archives, write_archives


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` equal parts, by the checksum of its doc_id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == fold


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What each document keeps once lines found in ten documents or more are gone."""
    kept = drop_repeated_lines(spark.read.parquet(f"{tables}/documents.parquet"), min_documents=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet"), percent=85, shingle_words=4)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that repeat ten-word passages of the benchmark."""
    found = benchmark_overlap(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"), window_words=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model = train_language_model(documents.where(~in_fold(5, 0)))
    found = detect_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", in_fold(5, 0).alias("held_out"), "lang_pred", "score", "languages")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is under a model of six sevenths of them."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    scored = score_documents(documents, documents.where(~in_fold(7, 2)))
    return scored.select("doc_id", in_fold(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def document_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Place, length and checksum of each document in shards of token ids.

    ``tokenizers`` is the folder of tokenizer files; by default TOKENIZER_DIR names it.
    """
    folder = new_folder(spark, "token-shards")
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_shards(spark.read.parquet(f"{tables}/documents.parquet"), folder, tokenizer, end_id=0)
    return read_token_shards(spark, folder).mapInArrow(ids_crc32, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they and the next document's are."""
    found = compare_with_edits(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, train_page_model()).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All web pages, written to web archives and read back."""
    folder = new_folder(spark, "archives")
    index = write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder, date="2024-01-01T00:00:00Z")
    return read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_pieces(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of every document, and the checksum of the text they decode to."""
    model = PieceModel.read(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_pieces(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), model)
    decoded = decode_pieces(encoded, model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256"))


def benchmark_like_sample(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, those that read like the benchmark being likelier."""
    return draw_like_target(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"), percent=10)


def packed_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document lies in training sequences of 2048 tokens."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer, end_id=1, size=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
