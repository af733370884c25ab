"""Removal of lines that many documents share, by built-in functions only.

Lines are compared by key: the line without white space at its ends, A-Z
lower-cased.  Keys travel as two 64-bit hashes.  Line hashes are partitioned by
range together with their document and position, so a line that stands in a
third of all documents spreads over many tasks, and each task sees a document's
occurrences of a line together.  What a document loses is returned as a bitmap
of its lines; texts are not moved until a bitmap is applied to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.llm.columns import set_apart
from carepath.llm.storage import written

SPACE = " \t\n\x0b\f\r"
#: Tasks that the occurrences of one line are spread over when it is looked up.  A
#: repeated line has ``min_documents`` rows at least, so its copies stay few.
SHARES = 8
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")


def repeated_line_bitmaps(documents: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """The lines each document loses because many documents have them.

    A key of at least ``min_chars`` code points that occurs in at least
    ``min_documents`` documents loses all its lines; with ``keep_first`` its
    first line, by doc_id and then position, stays.

    Returns one row per document that loses a line: ``doc_id``, ``text_hash``
    and ``dropped``, a map from a block of 64 lines to the bits of the lines
    that go.  Blocks that lose none are left out.  Rows that repeat a doc_id
    with another text are documents of their own; full repeats count as one.
    """
    lines = documents.select("doc_id", _text_hash(), F.posexplode(_lines(F.col("text"))).alias("position", "line"))
    key = F.translate(F.btrim("line", F.lit(SPACE)), UPPER, UPPER.lower())
    lines = lines.withColumn("key", key).where(F.length("key") >= min_chars)
    lines = written(lines.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "text_hash", "position"), "lines")
    place = ["h1", "h2", "doc_id", "text_hash"]
    in_order = lines.repartitionByRange(*place).sortWithinPartitions(*place, "position")
    by_document = in_order.groupBy(*place).agg(F.min("position").alias("position"))
    repeated = (
        by_document.groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("documents"), F.min(F.struct("doc_id", "text_hash", "position")).alias("first"))
        .where(F.col("documents") >= min_documents)
    )
    # A very common line is joined in several tasks, by document.
    repeated = repeated.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    going = lines.withColumn("share", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SHARES)).cast("int")).join(repeated, ["h1", "h2", "share"])
    if keep_first:
        going = going.where(~F.col("first").eqNullSafe(F.struct("doc_id", "text_hash", "position")))
    blocks = going.groupBy("doc_id", "text_hash", F.expr("position div 64").cast("int").alias("block")).agg(F.expr("bit_or(shiftleft(1L, position % 64))").alias("bits"))
    return blocks.groupBy("doc_id", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped"))


def drop_repeated_lines(documents: DataFrame, min_documents: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """``documents`` without the lines that many of them share.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; ``text`` holds the
    lines that stay, joined by line feeds.  NULL and empty texts are one empty
    line and become an empty text.  Columns of the two new names are replaced,
    all others pass through, whatever they are called.
    """
    bitmaps = repeated_line_bitmaps(documents, min_documents, min_chars, keep_first)
    bitmaps = bitmaps.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), "dropped")
    documents = documents.drop("n_lines", "n_dropped")
    rows = set_apart(documents, "doc_id", "text")
    own = rows.withColumn("_own_hash", _text_hash())
    joined = own.join(bitmaps, own["doc_id"].eqNullSafe(F.col("_doc_id")) & (F.col("_own_hash") == F.col("_text_hash")), "left")
    stays = lambda line, i: F.expr("0L") == F.coalesce(
        F.call_function("try_element_at", F.col("dropped"), (i / 64).cast("int")).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), i % 64)), F.lit(0).cast("long")
    )
    lines = _lines(F.col("text"))
    lost = F.aggregate(F.map_values("dropped"), F.lit(0), lambda n, bits: n + F.bit_count(bits))
    kept = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    columns = [kept.alias("text") if c == "text" else F.col(c) for c in rows.columns]
    result = joined.select(*columns, F.size(lines).cast("long"), F.coalesce(lost, F.lit(0)).cast("long"))
    return result.toDF(*documents.columns, "n_lines", "n_dropped")
