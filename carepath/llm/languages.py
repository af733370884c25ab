"""Languages of documents, as mixtures found by expectation-maximisation.

A model holds, for each language, the logarithm of the share of every byte
trigram, trigrams being hashed to a fixed number of cells.  A document is a
mixture: each of its words comes from one language.  Expectation-maximisation
estimates the shares of the languages, first with all of them, then with the
largest one, two, and so on; the set with the best likelihood after a penalty
for each language is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath.llm.words import BY_SPACE, text_pieces, word_starts

CELLS = 1 << 16
STEPS = 12
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages, and the log share of each trigram cell in each of them."""

    names: list[str]
    shares: np.ndarray  # one row per language


def _trigrams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The cell of the trigram that ends at each byte; A-Z count as a-z, white space as one blank."""
    fold = np.arange(256, dtype=np.uint32)
    fold[65:91] += 32
    fold[BY_SPACE == 0] = 32
    last = fold[data]
    before, first = np.full((2, len(last)), 32, np.uint32)
    before[1:], first[2:] = last[:-1], last[:-2]
    begins = bounds[:-1][bounds[:-1] < bounds[1:]]
    before[begins] = first[begins] = 32
    second = begins[begins + 1 < len(data)] + 1
    first[second] = 32
    return ((first << 16 | before << 8 | last) * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for at, data, bounds in text_pieces(batch["text"]):
            names = batch["lang"].slice(at, len(bounds) - 1).to_pylist()
            cells = _trigrams(data, bounds)
            for name in set(names):
                own = np.repeat([n == name for n in names], np.diff(bounds))
                counts[name] = counts.get(name, 0) + np.bincount(cells[own], minlength=CELLS)
    for name, count in counts.items():
        cells = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(cells), pa.string()), pa.array(cells), pa.array(count[cells])], ["lang", "cell", "n"])


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` whose ``text`` and ``lang`` aren't NULL.

    What comes to the driver is one number per language and cell.
    """
    counts = labelled.select("text", "lang").where("text is not null and lang is not null").mapInArrow(_count, "lang string, cell long, n long")
    counts = counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((len(names), CELLS), 0.5)
    table[np.searchsorted(names, counts["lang"]), counts["cell"]] += counts["n"]
    return LanguageModel(names, np.log(table / table.sum(1, keepdims=True)).astype(np.float32))


def _fit(likely: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the log likelihood they reach.

    ``likely`` has a row per language and a column per word, ``allowed`` a row
    per language and a column per text.
    """
    count = np.diff(np.append(first, likely.shape[1]))
    shares = allowed / allowed.sum(0)
    for _ in range(STEPS):
        joint = np.repeat(shares, count, axis=1) * likely
        joint /= joint.sum(0)
        shares = np.add.reduceat(joint, first, axis=1) / count
    return shares, np.add.reduceat(np.log((np.repeat(shares, count, axis=1) * likely).sum(0)), first)


def mixtures(data: np.ndarray, bounds: np.ndarray, model: LanguageModel, penalty: float) -> np.ndarray:
    """Shares of each language (row) in each text (column); texts without words have none."""
    languages = len(model.names)
    result = np.zeros((languages, len(bounds) - 1))
    starts = word_starts(BY_SPACE[data] != 0, bounds)
    if not len(starts) or not languages:
        return result
    cells = _trigrams(data, bounds)[starts[0] :]
    scores = np.stack([np.add.reduceat(own[cells], starts - starts[0]) for own in model.shares])
    # A floor keeps a word that one language can't explain from ruling that language out.
    likely = np.exp(np.maximum(scores - scores.max(0), -20))
    words = np.searchsorted(starts, bounds)
    texts = np.flatnonzero(np.diff(words))
    count, first = np.diff(words)[texts], words[texts]
    cost = penalty * np.log(count + 1)
    shares, most = _fit(likely, first, np.ones((languages, len(texts))))
    rank = np.argsort(np.argsort(-shares, 0, kind="stable"), 0)
    alone = np.take_along_axis(np.add.reduceat(np.log(likely), first, axis=1), shares.argmax(0)[None], 0)[0]
    result[:, texts] = rank == 0
    # No set explains a text better than all languages do; where that isn't worth a second one, one is enough.
    mixed = np.flatnonzero(most - cost > alone)
    if len(mixed):
        likely = likely[:, np.repeat(most - cost > alone, count)]
        first = np.cumsum(count[mixed]) - count[mixed]
        best, chosen = alone[mixed] - cost[mixed], result[:, texts[mixed]]
        for size in range(2, languages + 1):
            shares, likelihood = _fit(likely, first, (rank[:, mixed] < size).astype(float))
            value = likelihood - size * cost[mixed]
            chosen = np.where(value > best, shares, chosen)
            best = np.maximum(best, value)
        result[:, texts[mixed]] = chosen
    return result


def _predict(model: Broadcast, penalty: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        names = np.array([*known.names, UNKNOWN], object)
        for batch in batches:
            for at, data, bounds in text_pieces(batch["text"]):
                rows = batch.slice(at, len(bounds) - 1)
                shares = mixtures(data, bounds, known, penalty).T
                letters = np.array([any(map(str.isalpha, t.as_py() or "")) for t in rows["text"]], bool)
                shares[~letters] = 0
                top = np.where(shares.any(1), shares.argmax(1) if len(known.names) else 0, len(known.names))
                found = [{names[k]: float(s[k]) for k in np.flatnonzero(s > 0)} for s in shares]
                columns = [pa.array(names[top], pa.string()), pa.array(np.minimum(shares.max(1, initial=0), 1)), pa.array([list(f.items()) for f in found], pa.map_(pa.string(), pa.float64()))]
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in rows.schema.names), *columns], [*rows.schema.names, "lang_pred", "score", "languages"])

    return run


def detect_languages(documents: DataFrame, model: LanguageModel, penalty: float = 2.0) -> DataFrame:
    """Adds the languages of ``text`` to ``documents``.

    ``languages`` maps each language of the chosen set to its share of the
    words, ``lang_pred`` is the one with the largest share (ties: the first by
    name) and ``score`` that share.  A text that is NULL or has no letter, or
    any text under a model without languages, is ``und`` with score 0.  Columns
    of these three names are replaced; the other columns pass through.
    """
    rows = documents.drop("lang_pred", "score", "languages")
    known = documents.sparkSession.sparkContext.broadcast(model)  # languages x CELLS numbers
    schema = T.StructType([*rows.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    schema.add("languages", T.MapType(T.StringType(), T.DoubleType()))
    return rows.mapInArrow(_predict(known, penalty), schema)
