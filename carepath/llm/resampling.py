"""Draw documents that read like those of a target collection.

Words and word runs are counted in hashed buckets, once over the documents and
once over the target.  A bucket's gain is the logarithm of how much more common
it is in the target; a document's weight is the mean gain of its features, one
lookup in an array each.  Gumbel noise, fixed by the document's id, is added to
the weight, so the highest scores are a sample without replacement in which
better matches are likelier.

The lowest score that is still drawn is found without sorting all documents: a
quantile sketch names two scores around it, exact counts outside of them
confirm that or widen them, and only the scores in between are sorted.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.llm.storage import written

#: Words of a lower-cased text in UTF-8: digits, a-z and anything outside ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BORDER = re.compile(rb"[^0-9a-z\x80-\xff]")
#: Bytes of a text whose words are held at once.
PIECE_BYTES = 1 << 20
#: Features whose bucket a task keeps.
REMEMBERED = 1_000_000
#: Share of the documents by which the sketch's two scores first lie beside the wanted place.
SKETCH_ERROR = 0.002


class Buckets(dict):
    """The bucket of each feature: its CRC-32 modulo the number of buckets."""

    def __init__(self, count: int):
        self.count = count

    def __missing__(self, feature: bytes) -> int:
        bucket = zlib.crc32(feature) % self.count
        if len(self) < REMEMBERED:
            self[feature] = bucket
        return bucket


def feature_buckets(text: str | None, max_words: int, buckets: Buckets) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of a text: their number of words, and the buckets of all runs of up to ``max_words`` words that end in them."""
    data = (text or "").encode("utf-8", "replace").lower()
    at, before = 0, []
    while at < len(data):
        border = BORDER.search(data, at + PIECE_BYTES)
        end = border.start() if border else len(data)
        words = WORD.findall(data, at, end)
        features = list(words)
        for size in range(2, max_words + 1):
            run = before[max(0, len(before) - size + 1) :] + words
            features += map(b" ".join, zip(*(run[i:] for i in range(size))))
        yield len(words), np.fromiter(map(buckets.__getitem__, features), np.int64, len(features))
        before, at = (before + words)[max(0, len(before) + len(words) - max_words) :], end


def _count(max_words: int, buckets: int):
    """How often each bucket occurs in the texts of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, found in feature_buckets(text.as_py(), max_words, known):
                    counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, max_words: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts."""
    counts = texts.select("text").mapInArrow(_count(max_words, buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in counts.collect():  # one row per bucket at most
        total[bucket] = n
    return total


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more common each bucket is in the target, each count raised by one."""
    all_counts, all_target = float(counts.sum() + len(counts)), float(target.sum() + len(target))
    ratios = [(t + 1.0) * all_counts / ((s + 1.0) * all_target) for s, t in zip(counts.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _weigh(gains: np.ndarray, max_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Buckets(len(gains))
        for batch in batches:
            rows = []
            for text in batch["text"]:
                pieces = [(n, len(found), int(gains[found].sum())) for n, found in feature_buckets(text.as_py(), max_words, known)]
                words, features, gain = map(sum, zip(*pieces)) if pieces else (0, 0, 0)
                rows.append((words, features, gain // features if features else 0))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_words", "n_features", "weight"])

    return run


def gumbel_noise(key: Column) -> Column:
    """Thousandths of a Gumbel variate that is fixed by a text."""
    drawn = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / 4294967296)))


def lowest_drawn(scores: DataFrame, percent: int) -> tuple[int, int | None]:
    """How many of the rows ``percent`` are, rounded down, and the lowest ``score`` among that many highest ones."""
    error = SKETCH_ERROR
    while True:
        ends = [min(max(1 - percent / 100 + e, 0.0), 1.0) for e in (-error, error)]
        sketch = F.percentile_approx("score", ends, F.lit(math.ceil(4 / error)))
        total, found = scores.agg(F.count("score"), sketch).first()
        wanted = percent * total // 100
        if not wanted:
            return 0, None
        low, high = found if error < 0.5 else (None, None)  # the widest bracket holds all scores
        inside = F.lit(True) if low is None else F.col("score").between(low, high)
        above = 0 if high is None else scores.where(F.col("score") > high).count()
        # A score is a whole number of thousandths, so there are few different ones.
        per_score = scores.where(inside).groupBy("score").count()
        so_far = F.sum("count").over(Window.orderBy(F.desc("score"))) + above
        reached = per_score.withColumn("so_far", so_far).where(F.col("so_far") >= wanted).agg(F.max("score")).first()[0]
        if above < wanted and reached is not None:
            return wanted, reached
        error *= 8


def numbered(rows: DataFrame, *order: Column | str) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in ``order``, sorted in many tasks."""
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("rank", F.monotonically_increasing_id())
    placed = written(dealt, "ranks").withColumn("task", F.shiftright("rank", 33))
    sizes = placed.groupBy("task").count()  # one row per task
    before = sizes.select("task", (F.sum("count").over(Window.orderBy("task")) - F.col("count")).alias("before"))
    place = F.col("rank").bitwiseAND((1 << 33) - 1)
    return placed.join(before, "task").withColumn("rank", F.col("before") + place + 1).select(*rows.columns, "rank")


def draw_like_target(
    documents: DataFrame, target: DataFrame, percent: int, min_words: int = 20, max_words: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents, those that read like ``target`` being likelier.

    Both tables have a column ``text``, the documents also ``doc_id``; other
    columns are ignored.  Returns ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank`` for every row of ``documents``.  The rank counts from
    1 at the highest score, ties going to the smaller ``doc_id``, and is NULL for
    rows that aren't drawn.  Texts of fewer than ``min_words`` words are never
    drawn and don't count for the share.

    A NULL text has no words, and a text without words has weight 0.  A NULL
    ``doc_id`` counts as an empty one.  Repeated rows are drawn each on its own.
    An empty target gives rare features the higher gains; without documents
    nothing is returned.
    """
    gains = bucket_gains(bucket_counts(documents, max_words, buckets), bucket_counts(target, max_words, buckets))
    weighed = documents.select("doc_id", "text").mapInArrow(_weigh(gains, max_words), "doc_id long, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    scored = written(weighed.withColumn("score", F.col("weight") + gumbel_noise(key)), "scores")
    eligible = F.col("n_words") >= min_words
    wanted, lowest = lowest_drawn(scored.where(eligible), percent)
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    high = eligible & (F.col("score") >= lowest)
    ranked = numbered(scored.where(high).select(*columns), F.desc("score"), "doc_id")
    drawn = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return drawn.unionByName(scored.where(~high).select(*columns, F.lit(None).cast("long").alias("rank")))
