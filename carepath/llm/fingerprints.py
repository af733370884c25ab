"""Fingerprints of documents by consistent weighted sampling.

A document is a set of terms, its runs of five words, weighted by how often it
has them.  For each of 64 samples every term draws two gamma variates and a
uniform one that depend on the term alone, and the sample is the term (with its
quantised weight) of the smallest value.  Two documents have equal samples as
often as their generalised Jaccard similarity says: the sum of the smaller
weights over the sum of the larger ones.

Exponential variates, whose sums are the gamma ones, come from one table that
each term enters at three places of its own for each sample.  So there are 2^48
different draws before two terms share one, and those are still told apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.llm.storage import written
from carepath.llm.words import BY_SPACE, hash_words, mix, shingle_hashes, text_pieces

SAMPLES = 64
TERM_WORDS = 5
PLACES = 1 << 16
SAMPLE = np.dtype("<u2")


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """At each place: an exponential variate, a uniform one, and 4 minus the logarithm of a gamma variate."""
    even = (np.arange(PLACES) + 0.5) / PLACES
    draw = (mix(np.arange(1, 2 * PLACES + 1, dtype=np.uint64)) >> np.uint64(11)).reshape(2, -1) * 2.0**-53 + 2.0**-54
    return tuple(t.astype(np.float32) for t in (-np.log(even), even, 4 - np.log(-np.log(draw[0] * draw[1]))))


def fingerprints(texts: pa.Array) -> list[bytes]:
    """The samples of each text, two bytes each; a text without words has none."""
    result: list[bytes] = []
    for _, data, bounds in text_pieces(texts):
        words = hash_words(data, bounds, BY_SPACE)
        terms, weights = zip(*(np.unique(shingle_hashes(words.of(i), TERM_WORDS), return_counts=True) for i in range(len(bounds) - 1)), strict=True)
        sizes = np.array([len(t) for t in terms])
        terms, weights = np.concatenate(terms), np.concatenate(weights)
        full = np.flatnonzero(sizes)
        first = (np.cumsum(sizes) - sizes)[full]
        samples = np.zeros((SAMPLES, len(full)), SAMPLE)
        if len(full):
            name = mix(terms) & np.uint64(0xFFFFFFFF)
            step = mix(terms + np.uint64(1)) | np.uint64(1)
            at = terms.copy()
            exponential, uniform, rest = _tables()
            heavy = np.flatnonzero(weights > 1)
            log_weight, heavy_name = np.log(weights[heavy]).astype(np.float32), name[heavy]
            for k in range(SAMPLES):
                at += step
                places = at.view(np.uint16).reshape(-1, 4)
                r = exponential[places[:, 3]] + exponential[places[:, 2]]
                shift, value = uniform[places[:, 1]], rest[places[:, 0]]
                # The smallest value of the method is the largest here: it is positive, so its bits sort like a number.
                keys = (value + r * (1 - shift)).view(np.uint32).astype(np.uint64) << np.uint64(32) | name
                if len(heavy):
                    r, shift = r[heavy], shift[heavy]
                    level = np.floor(log_weight / r + shift)
                    score = (value[heavy] + r * (level - shift + 1)).view(np.uint32).astype(np.uint64)
                    keys[heavy] = score << np.uint64(32) | (heavy_name + level.astype(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
                samples[k] = np.maximum.reduceat(keys, first).astype(SAMPLE)
        found = iter(samples.T.copy())
        result += [next(found).tobytes() if n else b"" for n in sizes]
    return result


def likeness(a: bytes, b: bytes) -> float:
    """The share of equal samples; two texts without words are alike."""
    if not a or not b:
        return float(a == b)
    return float((np.frombuffer(a, SAMPLE) == np.frombuffer(b, SAMPLE)).mean())


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the beginning of another."""
    cut = len(text) // 3
    return text[: len(text) - cut] + following[:cut]


RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _rows(doc_ids: list, texts: list[str], prints: list[bytes], next_texts: list[str], next_prints: list[bytes]) -> list[pa.Array]:
    changed = [edited(a, b) for a, b in zip(texts, next_texts, strict=True)]
    changed_prints = fingerprints(pa.array(changed, pa.large_string()))
    return [
        pa.array(doc_ids, pa.int64()),
        pa.array(map(len, texts), pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
        pa.array(prints, pa.binary()),
        pa.array(changed_prints, pa.binary()),
        pa.array(map(likeness, prints, changed_prints), pa.float64()),
        pa.array(map(likeness, prints, next_prints), pa.float64()),
    ]


NAMES = [c.split()[0] for c in RESULT.split(", ")]


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each document with the one after it in the same partition.

    The partition's first document also gives its text as ``head``, and the last
    one, which has none after it here, only its text as ``tail``.
    """
    waiting: tuple | None = None

    def batch_of(columns: list[pa.Array], head: str | None, tail: str | None) -> pa.RecordBatch:
        ends = [pa.array([x] + [None] * (len(columns[0]) - 1), pa.string()) for x in (head, tail)]
        return pa.RecordBatch.from_arrays([*columns, *ends], [*NAMES, "head", "tail"])

    def alone(head: str | None, tail: str | None, doc_id: int | None) -> pa.RecordBatch:
        empty = [pa.array([doc_id], pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.string()), *[pa.nulls(1, pa.binary())] * 2, *[pa.nulls(1, pa.float64())] * 2]
        return batch_of(empty, head, tail)

    for batch in batches:
        if not batch.num_rows:
            continue
        doc_ids, texts = batch["doc_id"].to_pylist(), batch["text"].fill_null("").to_pylist()
        prints = fingerprints(batch["text"])
        if waiting is None:
            yield alone(texts[0], None, None)
        else:
            doc_ids, texts, prints = [waiting[0], *doc_ids], [waiting[1], *texts], [waiting[2], *prints]
        waiting = doc_ids[-1], texts[-1], prints[-1]
        if len(texts) > 1:
            yield batch_of(_rows(doc_ids[:-1], texts[:-1], prints[:-1], texts[1:], prints[1:]), None, None)
    if waiting:
        yield alone(None, waiting[1], waiting[0])


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, following = batch["tail"].to_pylist(), batch["following"].to_pylist()
        yield pa.RecordBatch.from_arrays(_rows(batch["doc_id"].to_pylist(), texts, fingerprints(batch["tail"]), following, fingerprints(batch["following"])), NAMES)


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of all documents, of an edited copy of each, and their likeness.

    The next document is the one with the next smaller ``doc_id``; after the
    smallest comes the largest.  The edited text has its last third replaced by
    the beginning of the next document.  NULL texts are empty.  Documents that
    share a doc_id follow each other by text, NULL ids come last.  A single
    document is its own next one.

    Returns per row ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    """
    texts = documents.select("doc_id", "text").repartitionByRange(F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id"), F.desc("text"))
    rows = texts.mapInArrow(_in_order, f"{RESULT}, head string, tail string").withColumn("shard", F.spark_partition_id())
    rows = written(rows, "fingerprints")
    # One row per partition, with one text each.
    heads = rows.where("head is not null").select("shard", "head")
    first = heads.agg(F.min_by("head", "shard").alias("first"))
    following = heads.select((F.lag("shard").over(Window.orderBy("shard"))).alias("shard"), F.col("head").alias("following")).where("shard is not null")
    tails = rows.where("tail is not null").select("shard", "doc_id", "tail").join(following, "shard", "left").join(F.broadcast(first))
    tails = tails.select("doc_id", "tail", F.coalesce("following", "first").alias("following")).mapInArrow(_across, RESULT)
    return rows.where("fingerprint is not null").select(*NAMES).union(tails)
