"""Pack documents into training sequences of one length, related texts together.

All texts are encoded once.  BM25 weights of their token ids, with statistics of
all documents, name the heaviest tokens of each; documents are put in the order
of those tokens, which brings related ones into one shard.  A shard is packed by
an inverted index of its documents: the document that opens a sequence is the
query, and its best neighbours that are still unused follow until the sequence is
full.  The last one is cut there, and what is left of it opens the next sequence.
Only the end of a task's last sequence is short; it is cut into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carepath.llm.storage import written
from carepath.llm.tokens import TextIds

#: Usual BM25 parameters: saturation of repeated tokens, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Token ids of one inverted index; a longer document has one of its own.
SHARD = 1 << 20
#: Heaviest tokens of a document that its search uses, and those that order the documents.
QUERY_TOKENS, ORDER_TOKENS = 32, 3


def _encode(tokenizer_file: str, end_id: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = TextIds(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids = [np.frombuffer(text + end, "<u4").astype(kind) for text in units.of_texts(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(map(len, ids), pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())], ["doc_id", "n", "ids"])

    return run


def _documents_with_token(kind: str, tokens: int):
    """Number of a task's documents that have each token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(tokens, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                counts[np.unique(np.frombuffer(ids.as_buffer(), kind))] += 1
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["token", "n"])

    return run


class Weights:
    """BM25 weights of tokens in documents, from counts over all documents."""

    def __init__(self, documents: int, mean_length: float, with_token: np.ndarray):
        self.rarity = np.log1p((documents - with_token + 0.5) / (with_token + 0.5))
        self.mean_length = mean_length

    def of(self, tokens: np.ndarray, counts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Weights of tokens that occur ``counts`` times in documents of ``lengths`` tokens."""
        relative = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths / self.mean_length
        return self.rarity[tokens] * counts * (SATURATION + 1) / (counts + SATURATION * relative)


def _heaviest(kind: str, weights: Weights):
    """The heaviest tokens of each document, -1 where it has fewer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            orders = np.full((batch.num_rows, ORDER_TOKENS), -1)
            for row, ids in enumerate(batch["ids"]):
                tokens, counts = np.unique(np.frombuffer(ids.as_buffer(), kind), return_counts=True)
                top = np.argsort(-weights.of(tokens, counts, int(counts.sum())), kind="stable")[:ORDER_TOKENS]
                orders[row, : len(top)] = tokens[top]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, orders.T)], [*batch.schema.names, *(f"token_{i}" for i in range(ORDER_TOKENS))])

    return run


class Index:
    """An inverted index of some documents that returns those that aren't used yet."""

    def __init__(self, texts: list[np.ndarray], weights: Weights):
        self.n = len(texts)
        lengths = np.array([len(t) for t in texts])
        pairs, counts = np.unique(np.concatenate(texts).astype(np.int64) * self.n + np.repeat(np.arange(self.n), lengths), return_counts=True)
        tokens, self.documents = np.divmod(pairs, self.n)
        self.weights = weights.of(tokens, counts, lengths[self.documents])
        starts = np.flatnonzero(np.diff(tokens, prepend=-1))
        self.ends = dict(zip(tokens[starts].tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(tokens)])))
        self.by_document = np.argsort(self.documents, kind="stable")
        self.first = np.searchsorted(self.documents[self.by_document], np.arange(self.n + 1))
        self.tokens = tokens
        self.unused = np.ones(self.n, bool)

    def neighbours(self, document: int) -> Iterator[int]:
        """Documents by their BM25 score for the heaviest tokens of ``document``, the best first."""
        own = self.by_document[self.first[document] : self.first[document + 1]]
        query = own[np.argsort(-self.weights[own], kind="stable")[:QUERY_TOKENS]]
        places = [slice(*self.ends[t]) for t in self.tokens[query].tolist()]
        scores = np.bincount(np.concatenate([self.documents[p] for p in places]), np.concatenate([self.weights[p] for p in places]), self.n)
        found = np.flatnonzero(self.unused & (scores > 0))
        return iter(found[np.argsort(-scores[found], kind="stable")].tolist())

    def in_packing_order(self, lengths: list[int], filled: int, size: int) -> Iterator[int]:
        """Every document once; ``filled`` tokens of the first sequence of ``size`` are taken."""
        waiting, related = iter(range(self.n)), iter(())
        for _ in range(self.n):
            document = next((d for d in related if self.unused[d]), None)
            opens = document is None
            if opens:
                document = next(d for d in waiting if self.unused[d])
            self.unused[document] = False
            yield document
            filled += lengths[document]
            if opens or filled > size:
                related = self.neighbours(document)
            elif filled == size:
                related = iter(())
            filled %= size


PIECE = {"doc_id": "long", "start": "long", "length": "long", "ids": "binary", "doc_tokens": "long", "sequence_id": "long", "offset": "long"}


class Sequences:
    """Cuts documents that follow each other into sequences of one size."""

    def __init__(self, task: int, size: int):
        self.size, self.filled, self.next_id = size, 0, task << 33
        self.open: list[tuple] = []  # pieces of the sequence that isn't full yet

    def add(self, doc_id: int | None, ids: np.ndarray, start: int = 0, total: int | None = None) -> Iterator[tuple]:
        """Pieces of the sequences that become full."""
        total = len(ids) if total is None else total
        while len(ids):
            part, ids = ids[: self.size - self.filled], ids[self.size - self.filled :]
            self.open.append((doc_id, start, len(part), part.astype("<u4").tobytes(), total, self.next_id, self.filled))
            start, self.filled = start + len(part), self.filled + len(part)
            if self.filled == self.size:
                yield from self.open
                self.open, self.filled, self.next_id = [], 0, self.next_id + 1

    def finish(self) -> Iterator[tuple]:
        """The pieces left, in sequences of powers of two."""
        left, rest = self.open, self.filled
        self.open, self.filled = [], 0
        while rest:
            self.size = 1 << (rest.bit_length() - 1)
            rest -= self.size
            taken = 0
            while taken < self.size:
                doc_id, start, length, ids, total, _, _ = left.pop(0)
                fits = min(length, self.size - taken)
                yield doc_id, start, fits, ids[: 4 * fits], total, self.next_id, taken
                taken += fits
                if fits < length:
                    left.insert(0, (doc_id, start + fits, length - fits, ids[4 * fits :], total, 0, 0))
            self.next_id += 1


def _pack(kind: str, weights: Weights, size: int):
    def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
        types = [pa.binary() if t == "binary" else pa.int64() for t in PIECE.values()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces) if pieces else [[]] * len(types), types)], list(PIECE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, held, doc_ids, texts = None, 0, [], []

        def packed() -> Iterator[tuple]:
            for at in Index(texts, weights).in_packing_order([len(t) for t in texts], sequences.filled, size):
                yield from sequences.add(doc_ids[at], texts[at])

        for batch in batches:
            for task, doc_id, value in zip(batch["task"].to_pylist(), batch["doc_id"].to_pylist(), batch["ids"], strict=True):
                sequences = sequences or Sequences(task, size)
                ids = np.frombuffer(value.as_py(), kind)
                if texts and held + len(ids) > SHARD:
                    yield batch_of(list(packed()))
                    held, doc_ids, texts = 0, [], []
                held += len(ids)
                doc_ids.append(doc_id)
                texts.append(ids)
        if texts:
            yield batch_of(list(packed()))
            yield batch_of(list(sequences.finish()))

    return run


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, size: int = 2048) -> DataFrame:
    """Pack the token ids of all documents into sequences of ``size`` tokens.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Each
    text ends with ``end_id``; a NULL or empty one has nothing else.  Returns the
    pieces of the documents: ``start`` is a piece's place in its document,
    ``length`` its number of tokens, ``ids`` these tokens as little-endian 32-bit
    integers, ``doc_tokens`` the length of the whole document, and ``offset`` its
    place in the sequence ``sequence_id``.  Each token of each row, repeated rows
    and rows with a NULL ``doc_id`` included, lies in exactly one piece.  All
    sequences have ``size`` tokens, but for a few whose length is a power of two.

    The tokenizer must be of the byte-level kind, and its file must be readable
    under this path by all executors.
    """
    tokens = max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1)
    kind = "<u2" if tokens <= 1 << 16 else "<u4"
    encoded = written(documents.select("doc_id", "text").mapInArrow(_encode(tokenizer_file, end_id, kind), "doc_id long, n long, ids binary"), "token-ids")
    rows, length = encoded.agg(F.count(F.lit(1)), F.avg("n")).first()
    with_token = np.zeros(tokens, np.int64)
    for token, n in encoded.select("ids").mapInArrow(_documents_with_token(kind, tokens), "token long, n long").groupBy("token").agg(F.sum("n")).collect():
        with_token[token] = n  # one row per token of the vocabulary at most
    weights = Weights(rows, length or 1.0, with_token)

    order = [f"token_{i}" for i in range(ORDER_TOKENS)]
    keyed = encoded.mapInArrow(_heaviest(kind, weights), "doc_id long, n long, ids binary, " + ", ".join(f"{c} long" for c in order))
    related = keyed.repartitionByRange(*order, "doc_id").sortWithinPartitions(*order, "doc_id", "ids")
    return related.select(F.spark_partition_id().alias("task"), "doc_id", "ids").mapInArrow(_pack(kind, weights, size), ", ".join(f"{k} {v}" for k, v in PIECE.items()))
