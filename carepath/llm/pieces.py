"""Encoding of texts into the pieces of a SentencePiece merge model, and back.

Blanks are written as a mark, and pieces have marks only at their beginning, so
a text falls into marked words that are encoded on their own, each distinct one
once.  The words are sorted, which makes them the depth-first order of a trie,
and a forward pass runs along it: at every prefix it keeps the best encoding's
last piece, from which the encoding is read backwards.  A word takes over the
states of the prefix that it shares with the word before.

In a merge model, a prefix's best encoding is that of a shorter prefix and one
more piece.  It is the one piece that merging leaves alone beside the piece
before it, so two pieces at a time settle the choice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from carepath.llm.tokens import UnitIds

MARK = "▁"
#: Merge models have no piece with a line feed, so it stands alone.
UNIT = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
#: The same for models without a piece that joins a Latin letter to another character: words recur without their punctuation.
LATIN_APART = re.compile(f"{MARK}*(?:[{LATIN}]+|[^{LATIN}{MARK}\n]+)|{MARK}+|\n")
JOINED = re.compile(f"[{LATIN}][^{LATIN}]|[^{LATIN}{MARK}][{LATIN}]")


@dataclass
class PieceModel:
    """Pieces of a model: ids and scores of those that merging can make, and the bytes each id stands for."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    written: list[bytes]
    longest: int
    stable: dict[tuple[str, str], bool] = field(default_factory=dict)

    @classmethod
    def read(cls, model_file: str) -> PieceModel:
        model = SentencePieceProcessor(model_file=model_file)
        ids, scores, byte_ids, written = {}, {}, [0] * 256, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                written.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                written.append(b"")
            else:
                ids[piece], scores[piece] = i, model.get_score(i)
                written.append(piece.replace(MARK, " ").encode())
        return cls(ids, scores, byte_ids, written, max(map(len, ids), default=1))

    @cached_property
    def unit(self) -> re.Pattern:
        """Finds the parts of a text that merging never joins."""
        return UNIT if any(map(JOINED.search, self.ids)) else LATIN_APART

    @cached_property
    def units(self) -> UnitIds:
        """The ids of parts met so far, which all tasks of a Python worker share."""
        return UnitIds(self.encode)

    @cached_property
    def finder(self) -> Automaton:
        """Finds all pieces in a word."""
        found = Automaton()
        for piece in self.ids:
            found.add_word(piece, piece)
        found.make_automaton()
        return found

    def merged(self, text: str) -> list[str]:
        """The pieces that merging makes of a short text, the best pair first."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def follows(self, before: str, piece: str) -> bool:
        """Whether merging leaves ``piece`` alone after ``before``, which may be empty."""
        known = self.stable.get((before, piece))
        if known is None:
            if len(self.stable) > 4_000_000:
                self.stable.clear()
            known = self.stable[before, piece] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return known

    def encode(self, words: list[str]) -> Iterator[list[int]]:
        """The ids of sorted marked words."""
        last: list[str] = [""]  # piece at the end of each prefix of the current word
        current, stable, longest, ids = "", self.stable.get, self.longest, self.ids
        for word in words:
            if word.startswith(MARK * 2):  # runs of blanks have pieces of equal score, which only merging in order settles
                yield [i for piece in self.merged(word) for i in self._ids(piece)]
                continue
            shared = len(commonprefix((current, word)))
            del last[shared + 1 :]
            filled = shared + 1  # prefixes that have a state, the empty one included
            for end, piece in self.finder.iter(word, max(0, filled - longest)):
                end += 1
                if end < filled:
                    continue
                while filled < end:  # a character that no piece has
                    last.append(word[filled - 1])
                    filled += 1
                before = last[end - len(piece)]
                alone = stable((before, piece))
                if self.follows(before, piece) if alone is None else alone:
                    last.append(piece)
                    filled += 1
            last.extend(word[filled - 1 :])
            current, end, found = word, len(word), []
            while end:
                piece = last[end]
                end -= len(piece)
                if piece in ids:
                    found.append(ids[piece])
                else:
                    found.extend(reversed(self._ids(piece)))
            found.reverse()
            yield found

    def _ids(self, piece: str) -> list[int]:
        """A character without a piece is written as its bytes."""
        found = self.ids.get(piece)
        return [found] if found is not None else [self.byte_ids[b] for b in piece.encode()]

    def decode(self, ids: np.ndarray) -> str:
        """The text that some ids stand for, without the blank that encoding put before it."""
        return b"".join(map(self.written.__getitem__, ids.tolist())).decode(errors="replace")[1:]


def encode_pieces(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Adds ``ids``, the piece ids of each ``text``, to ``documents``.

    A NULL or empty text has no ids.  A column ``ids`` is replaced; the other
    columns, without ``text``, pass through.
    """
    rows = documents.drop("ids")
    others = [c for c in rows.columns if c != "text"]
    known = documents.sparkSession.sparkContext.broadcast(model)  # as large as the model file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, unit = known.value.units, known.value.unit
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                own = batch.slice(at, 500)
                words = [unit.findall(MARK + t.replace(" ", MARK)) if t else [] for t in own["text"].to_pylist()]
                units.learn(chain.from_iterable(words))
                found = [units.of(w) for w in words]
                ends = np.cumsum([0, *(len(f) // 4 for f in found)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([*(own[c] for c in others), lists], [*others, "ids"])

    return rows.mapInArrow(run, rows.select(*others, F.array().cast("array<int>").alias("ids")).schema)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Adds ``text``, what the ``ids`` of each row stand for.

    Texts come back as they were, but for the blank mark U+2581, which reads as
    a blank.  NULL or no ids are an empty text.  A column ``text`` is replaced.
    """
    rows = encoded.drop("text")
    known = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                own = batch.slice(at, 500)
                texts = [known.value.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in own["ids"]]
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(texts, pa.string())], [*own.schema.names, "text"])

    return rows.mapInArrow(run, rows.withColumn("text", F.lit("")).schema)
