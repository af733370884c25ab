"""Benchmark passages in training documents, found by winnowing.

Every window of consecutive words has a fingerprint: the smallest hash among
the shorter word runs inside it.  Equal windows have equal fingerprints, and
neighbouring windows mostly share theirs, so a text has far fewer fingerprints
than words while no shared passage of a window's length goes unseen.  Documents
and benchmark items are joined on fingerprints; only around the hits are whole
windows hashed and joined again, which discards chance hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.storage import written
from carepath.llm.words import BY_SYMBOL, hash_words, shingle_hashes, text_pieces

#: Words in the runs whose smallest hash is a window's fingerprint.
RUN = 5


def fingerprints(words: np.ndarray, window: int) -> np.ndarray:
    """The fingerprint of the window that begins at each word, as far as windows fit."""
    count = len(words) - window + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    run = min(RUN, window)
    runs = shingle_hashes(words, run) + np.uint64(window)
    least = runs[:count].copy()
    for i in range(1, window - run + 1):
        np.minimum(least, runs[i : i + count], out=least)
    return least


def _inside(first: np.ndarray, window: int, count: int) -> np.ndarray:
    """Which of the first ``count`` words begin a window that ends in the same text."""
    ends = np.repeat(first[1:], np.diff(first))[:count]
    return np.arange(count) + window <= ends


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with the word hashes of their texts and where each text's words begin."""
    for at, data, bounds in text_pieces(batch["text"]):
        words = hash_words(data, bounds, BY_SYMBOL)
        yield batch.slice(at, len(bounds) - 1), words.hashes, words.first


def _fingerprint(windows: list[int]):
    """The distinct neighbouring fingerprints of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, first in _texts(batch):
                for window in windows:
                    found = fingerprints(words, window)
                    new = _inside(first, window, len(found))
                    same = found[1:] == found[:-1]
                    same[first[(first > 0) & (first < len(found))] - 1] = False  # another text's
                    new[1:] &= ~(same & new[:-1])
                    places = np.flatnonzero(new)
                    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(places, first), pa.int32()), pa.array(found[places].view(np.int64)))
                    yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["text_hash"], lists], ["doc_id", "text_hash", "fingerprints"])

    return run


def _extend(windows: list[int]):
    """Per document: its words, and the windows around its hits."""
    kind = pa.list_(pa.struct([("position", pa.int64()), ("length", pa.int32()), ("window", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, first in _texts(batch):
                around: list[list[dict]] = []
                for i, hits in enumerate(rows["hits"]):
                    own = words[first[i] : first[i + 1]]
                    around.append([])
                    for window in windows if hits.is_valid else []:
                        hit = np.flatnonzero(np.isin(fingerprints(own, window), hits.values.to_numpy().view(np.uint64)))
                        if len(hit):
                            whole = shingle_hashes(own, window).view(np.int64)
                            around[-1] += [{"position": int(p), "length": window, "window": int(whole[p])} for p in hit]
                columns = [rows["doc_id"], rows["text_hash"], pa.array(np.diff(first), pa.int64()), pa.array(around, kind)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_words", "around"])

    return run


def _item_windows(size: int):
    """Every window of each benchmark item; an item of fewer words is one window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words, first in _texts(batch):
                for i, item in enumerate(rows["item_id"]):
                    own = words[first[i] : first[i + 1]]
                    if len(own):
                        length = min(size, len(own))
                        windows, marks = shingle_hashes(own, length), fingerprints(own, length)
                        columns = [pa.array([item.as_py()] * len(windows), pa.string()), pa.array([length] * len(windows), pa.int32()), pa.array(windows.view(np.int64)), pa.array(marks.view(np.int64))]
                        yield pa.RecordBatch.from_arrays(columns, ["item_id", "length", "window", "fingerprint"])

    return run


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Where documents repeat passages of a benchmark.

    Words are runs of digits, letters a-z (A-Z lower-cased) and characters
    outside ASCII.  A passage is any ``window_words`` consecutive words of an
    item; an item of fewer words, but not none, is one passage.

    Returns per row of ``documents``: ``doc_id``, ``text_hash``, ``n_words``,
    ``spans`` (sorted start and end of each passage found, in words), ``n_hit``
    (words inside any passage) and ``items`` (sorted item_ids as strings).  A
    text that is NULL or has no words has none of them.  Rows that repeat a
    doc_id are judged by their own text; an item_id that stands on several
    rows, or is NULL, counts once or not at all, while its passages still count.
    """
    texts = documents.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    items = written(items.mapInArrow(_item_windows(window_words), "item_id string, length int, window long, fingerprint long").distinct(), "passages")
    lengths = sorted(r.length for r in items.select("length").distinct().collect())  # window_words at most
    key = ["doc_id", "text_hash"]
    marks = texts.mapInArrow(_fingerprint(lengths), "doc_id long, text_hash long, fingerprints array<long>")
    marks = marks.select(*key, F.explode("fingerprints").alias("fingerprint")).join(items.select("fingerprint").distinct(), "fingerprint", "left_semi")
    hits = written(marks.groupBy(*key).agg(F.collect_set("fingerprint").alias("hits")), "hits")
    hits = hits.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    same = texts["doc_id"].eqNullSafe(hits["_doc_id"]) & (texts["text_hash"] == hits["_text_hash"])
    around = texts.join(hits, same, "left").select(*key, "text", "hits")
    schema = "doc_id long, text_hash long, n_words long, around array<struct<position: long, length: int, window: long>>"
    around = written(around.mapInArrow(_extend(lengths), schema), "windows")
    found = around.select(*key, F.inline("around")).join(items.select("item_id", "length", "window"), ["length", "window"])
    found = found.groupBy(*key).agg(
        F.array_sort(F.collect_set(F.struct("position", (F.col("position") + F.col("length")).alias("end")))).alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
    )
    found = found.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    covered = F.expr(
        "aggregate(spans, struct(0L as n, 0L as reach), (a, s) -> struct(a.n + greatest(s.end - greatest(s.position, a.reach), 0L) as n, greatest(s.end, a.reach) as reach), a -> a.n)"
    )
    same = around["doc_id"].eqNullSafe(found["_doc_id"]) & (around["text_hash"] == found["_text_hash"])
    empty = lambda name, kind: F.coalesce(name, F.array().cast(kind)).alias(name)
    return around.join(found, same, "left").select(
        *key, "n_words", empty("spans", "array<struct<position: long, end: long>>"), F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"), empty("items", "array<string>")
    )
