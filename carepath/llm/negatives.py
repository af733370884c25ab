"""Hard negatives: rows of another label that score close to an anchor's positives.

Anchors are compared with all rows in cells.  A cell holds some anchors, which
arrive first, and a share of the rows, which stream past them; only the best of
each anchor leave it.  A first search finds the positives of each anchor, a
second one the best negatives inside the score window of each positive.  The
pairs are then shuffled by anchor and sorted by descending score and id, and one
pass over them opens a window at each positive and gives it the negatives that
follow, however many pairs an anchor has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.llm.storage import written

#: Anchors of one cell.
CELL_ANCHORS = 4096
#: Scores that a task computes at once.
SCORES = 1 << 21

ALL_SCORES = (-(1 << 63), (1 << 63) - 1)


def _matrix(batch: pa.RecordBatch, scale: int) -> np.ndarray:
    """The vectors of a batch, all of one length, as whole numbers."""
    vectors = batch["embedding"]
    return np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(float)).reshape(len(vectors), -1)


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All inner products; exact while they fit 64 bits."""
    most = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * anchors.shape[1]
    return anchors @ rows.T if most < 1 << 53 else anchors.astype(np.int64) @ rows.astype(np.int64).T


def _leaders(group: np.ndarray, score: np.ndarray, key: np.ndarray, keep: int) -> np.ndarray:
    """Places of the first ``keep`` of each group by descending score, then by key."""
    order = np.lexsort((key, -score, group))
    begins = np.flatnonzero(np.diff(group[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    return order[place < keep]


class Cell:
    """Some anchors, and the best rows seen so far in each of their score windows."""

    def __init__(self, anchors: pa.RecordBatch, same_label: bool, keep: int, scale: int):
        self.keys, self.ids, self.labels = (anchors[c].to_numpy() for c in ("row", "vec_id", "label"))
        self.vectors, self.same_label, self.keep, self.scale = _matrix(anchors, scale), same_label, keep, scale
        # Window w of all anchors: lowest and highest score; anchors with fewer windows have an empty one.
        windows = anchors["windows"].to_pylist()
        self.windows = [np.array([w[i] if i < len(w) else (1, 0) for w in windows]) for i in range(max(map(len, windows), default=0))]
        self.best = np.zeros((0, 4), np.int64)  # window and anchor, score, vec_id, row

    def see(self, rows: pa.RecordBatch) -> None:
        step = max(1, SCORES // len(self.keys))
        for at in range(0, rows.num_rows, step):
            self._see(rows.slice(at, step))

    def _see(self, rows: pa.RecordBatch) -> None:
        ids, labels, numbers = (rows[c].to_numpy() for c in ("vec_id", "label", "row"))
        scores = _scores(self.vectors, _matrix(rows, self.scale))
        fits = (self.labels[:, None] == labels) == self.same_label
        if self.same_label:
            fits &= self.ids[:, None] != ids
        new = [self.best]
        for i, window in enumerate(self.windows):
            inside = fits & (scores >= window[:, :1]) & (scores <= window[:, 1:])
            if len(ids) > self.keep:
                least = len(ids) - self.keep  # place of the lowest score to keep, in ascending order
                level = np.where(inside, scores, np.array(-np.inf if scores.dtype == float else np.iinfo(np.int64).min, scores.dtype))
                inside &= scores >= np.partition(level, least, axis=1)[:, least : least + 1]
            anchor, row = np.nonzero(inside)
            found = np.stack([i * len(self.keys) + anchor, scores[anchor, row].astype(np.int64), ids[row], numbers[row]], 1)
            new.append(found[_leaders(found[:, 0], found[:, 1], found[:, 2], self.keep)])
        best = np.concatenate(new)
        self.best = best[_leaders(best[:, 0], best[:, 1], best[:, 2], self.keep)]

    def found(self) -> pa.RecordBatch:
        """Each anchor's best rows; one that is in several windows comes once."""
        best = self.best.copy()
        best[:, 0] %= len(self.keys)
        best = np.unique(best, axis=0)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (self.keys[best[:, 0]], self.ids[best[:, 0]], best[:, 1], best[:, 2])], ["anchor", "anchor_id", "score", "vec_id"])


def _search(same_label: bool, keep: int, scale: int):
    """Search cells that arrive one after another, the anchors of each before its rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, anchors, cell = None, [], None
        for batch in batches:
            places = np.stack([batch[c].to_numpy() for c in ("components", "anchor_group", "row_group", "is_row")], 1)
            cuts = [0, *(np.flatnonzero((places[1:] != places[:-1]).any(1)) + 1).tolist(), len(places)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if start == end:
                    continue
                *place, is_row = places[start].tolist()
                if place != current:
                    if cell:
                        yield cell.found()
                    current, anchors, cell = place, [], None
                part = batch.slice(start, end - start)
                if not is_row:
                    anchors.append(part)
                elif cell or anchors:
                    cell = cell or Cell(pa.Table.from_batches(anchors).combine_chunks().to_batches()[0], same_label, keep, scale)
                    cell.see(part)
        if cell:
            yield cell.found()

    return run


def _best(rows: DataFrame, anchors: DataFrame, n_anchors: int, same_label: bool, keep: int, scale: int) -> DataFrame:
    """The best ``keep`` rows in each window of each anchor, from every cell."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchor_groups = max(1, math.ceil(n_anchors / CELL_ANCHORS))
    row_groups = math.ceil(tasks / anchor_groups)
    windows = "array<array<long>>"
    stream = anchors.select(
        F.lit(0).alias("is_row"), F.pmod(F.hash("row"), F.lit(anchor_groups)).alias("anchor_group"), F.explode(F.sequence(F.lit(0), F.lit(row_groups - 1))).alias("row_group"),
        "row", "vec_id", "label", "embedding", F.col("windows").cast(windows).alias("windows"),
    ).unionByName(rows.select(
        F.lit(1).alias("is_row"), F.explode(F.sequence(F.lit(0), F.lit(anchor_groups - 1))).alias("anchor_group"), F.pmod(F.hash("row"), F.lit(row_groups)).alias("row_group"),
        "row", "vec_id", "label", "embedding", F.lit(None).cast(windows).alias("windows"),
    )).withColumn("components", F.size("embedding"))
    cell = ["components", "anchor_group", "row_group"]
    return stream.repartition(*cell).sortWithinPartitions(*cell, "is_row").mapInArrow(_search(same_label, keep, scale), "anchor long, anchor_id long, score long, vec_id long")


def _windows(keep: int, low_percent: int, high_percent: int):
    """One pass over pairs sorted by anchor, descending score and id; positives come before negatives of their score."""
    columns = {"anchor_id": "long", "positive_id": "long", "rank": "int", "negative_id": "long", "positive_score": "long", "negative_score": "long"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, opened = None, []  # windows that still take negatives: positive, its score, negatives so far
        for batch in batches:
            out = []
            for anchor, anchor_id, score, negative, vec_id in zip(*(batch[c].to_pylist() for c in ("anchor", "anchor_id", "score", "negative", "vec_id"))):
                if anchor != current:
                    current, opened = anchor, []
                if not negative:
                    opened.append([vec_id, score, 0])
                    continue
                opened = [w for w in opened if w[2] < keep and low_percent * w[1] <= 100 * score]
                for window in opened:
                    if 100 * score <= high_percent * window[1]:
                        window[2] += 1
                        out.append((anchor_id, window[0], window[2], vec_id, window[1], score))
            types = [pa.int32() if kind == "int" else pa.int64() for kind in columns.values()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * len(types), types)], list(columns))

    return run, ", ".join(f"{name} {kind}" for name, kind in columns.items())


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90, scale: int = 256
) -> DataFrame:
    """The hardest negatives of each positive of each anchor.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of numbers) and ``label``
    (a whole number); other columns are ignored.  Each component x counts as
    ``floor(scale * x)``, so scores, the inner products with the anchor, are exact
    whole numbers; they must fit 64 bits.  An anchor's positives are its
    ``positives`` best other rows of the same label.  Each one gets the first
    ``negatives`` rows of other labels whose score lies between ``low_percent``
    and ``high_percent`` of the positive's; ties go to the smaller ``vec_id``.

    Rows take no part if their id, label or vector, or any component, is NULL or
    not finite.  Vectors are only compared with those of the same length.
    Repeated rows each count, but a row with the anchor's own id is never its
    positive.  Positives without negatives don't appear.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    rows = kept.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    chosen = kept.where(is_anchor).select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    anchors = written(chosen, "anchors")
    n_anchors = anchors.count()

    everywhere = F.array(F.array(*map(F.lit, ALL_SCORES)))
    near = _best(rows, anchors.withColumn("windows", everywhere), n_anchors, True, positives, scale)
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "vec_id"))
    matches = written(near.withColumn("place", place).where(F.col("place") <= positives).drop("place"), "positives")

    # The lowest and highest score that a negative may have, in whole numbers.
    window = F.array(F.expr(f"CAST(ceil({low_percent} * CAST(score AS DECIMAL(20)) / 100) AS LONG)"), F.expr(f"CAST(floor({high_percent} * CAST(score AS DECIMAL(20)) / 100) AS LONG)"))
    windows = matches.groupBy(F.col("anchor").alias("row")).agg(F.collect_list(window).alias("windows"))
    hard = _best(rows, anchors.join(windows, "row"), n_anchors, False, negatives, scale)

    pairs = matches.withColumn("negative", F.lit(False)).unionByName(hard.withColumn("negative", F.lit(True)))
    in_order = pairs.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "vec_id")
    return in_order.mapInArrow(*_windows(negatives, low_percent, high_percent))
