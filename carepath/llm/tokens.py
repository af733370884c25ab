"""Token ids of documents in compressed shards that can be read from any place.

Documents are encoded with a tokenizer file, put in the order of their doc_id
and cut into shards of whole documents.  A shard is compressed by a grammar:
pairs of neighbouring symbols that occur often are replaced by a new symbol,
over and over.  It holds the remaining symbols, the two parts of each new symbol
and how many ids each stands for, so the ids of one document are found by the
lengths and expanded without the rest.  Shards are rows of a Parquet table.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: White space (by the Unicode property) with what follows it.  Tokenizers of
#: the byte-level kind never join text across such a border.
SPACE = " \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNIT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: The end of a unit and a next one that has the same ids as it has alone.
APART = re.compile(f"[^{SPACE}][{SPACE}]+[^{SPACE}]")
#: Ids in a shard; a longer document is a shard of its own.
SHARD = 1 << 20
#: Occurrences that make a pair worth a new symbol.
FREQUENT = 64
#: Units whose ids a task keeps.
REMEMBERED = 1_000_000
#: Texts whose new units are encoded at once, and units that are encoded as one text.
LEARNED, TOGETHER = 200, 10_000


class UnitIds(dict):
    """Ids of text units as bytes, each unit encoded once."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]]):
        self.encode = encode

    def learn(self, units: Iterable[str]) -> None:
        """Encode those of ``units`` that aren't known yet."""
        if len(self) > REMEMBERED:
            self.clear()
        new = sorted(u for u in set(units) if u not in self)
        self.update(zip(new, (np.array(ids, "<u4").tobytes() for ids in self.encode(new)), strict=True))

    def of(self, units: list[str]) -> bytes:
        """The ids of consecutive units, as little-endian 32-bit integers."""
        try:
            return b"".join(map(self.__getitem__, units))
        except KeyError:
            self.learn(units)
            return b"".join(map(self.__getitem__, units))


class TextIds(UnitIds):
    """Ids of texts by a tokenizer of the byte-level kind, given by its file.

    New units are encoded together and told apart by the bytes that each id stands
    for, since the tokenizer takes much longer over as many short texts.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.sizes[number] = len(token)  # one character a byte

    def learn(self, units: Iterable[str]) -> None:
        if len(self) > REMEMBERED:
            self.clear()
        new = sorted(u for u in set(units) if u not in self)
        begins = [i for i, unit in enumerate(new) if i % TOGETHER == 0 or not APART.match(new[i - 1][-1] + unit)]
        for begin, end in zip(begins, [*begins[1:], len(new)]):
            together = new[begin:end]
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(together)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.cumsum([len(unit.encode()) for unit in together])
            cuts = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends, "right")).tolist()
            data = ids.tobytes()
            self.update((unit, data[a:b]) for unit, a, b in zip(together, [0, *cuts], cuts))

    def of_texts(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of whole texts; NULL has none."""
        for some in (texts[at : at + LEARNED] for at in range(0, len(texts), LEARNED)):
            units = [UNIT.findall(text or "") for text in some.to_pylist()]
            self.learn(chain.from_iterable(units))
            yield from map(self.of, units)


def compress(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The grammar of some ids: the symbols left, where each document's begin
    among them, and the two parts of each new symbol and its length in ids.

    New symbols count up from the largest id plus one.  No symbol spans two
    documents.  Pairs that overlap are taken from the left.
    """
    least = int(ids.max()) + 1
    symbols = ids.astype(np.int64)
    first = np.zeros(len(ids) + 1, bool)
    first[starts] = True
    first = first[:-1]
    lengths = [np.ones(least, np.int64)]
    rules = [np.zeros((0, 2), np.int64)]
    top, newest = least, 0
    while True:
        # Every frequent pair is replaced wherever it occurs, so only pairs with one of the newest symbols can be frequent.
        new = symbols >= newest
        near = np.flatnonzero((new[:-1] | new[1:]) & ~first[1:])
        pairs = symbols[near] << 32 | symbols[near + 1]
        found, count = np.unique(pairs, return_counts=True)
        found = found[count >= FREQUENT]
        if not len(found):
            break
        at = np.minimum(np.searchsorted(found, pairs), len(found) - 1)
        same = found[at] == pairs
        places, at = near[same], at[same]
        runs = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        taken = (np.arange(len(places)) - np.repeat(runs, np.diff(np.append(runs, len(places))))) % 2 == 0
        places, at = places[taken], at[taken]
        known = np.concatenate(lengths)
        parts = np.stack([found >> 32, found & 0xFFFFFFFF], 1)
        symbols[places] = top + at
        stays = np.ones(len(symbols), bool)
        stays[places + 1] = False
        symbols, first = symbols[stays], first[stays]
        rules.append(parts)
        lengths.append(known[parts].sum(1))
        top, newest = top + len(found), top
    return symbols, np.flatnonzero(first), np.concatenate(rules), np.concatenate(lengths)[least:]


def expand(symbols: np.ndarray, rules: np.ndarray, least: int) -> np.ndarray:
    """The ids that ``symbols`` stand for; symbols from ``least`` on are new ones."""
    while (new := symbols >= least).any():
        out = np.repeat(symbols, 1 + new)
        places = np.flatnonzero(new) + np.arange(new.sum())
        parts = rules[symbols[new] - least]
        out[places], out[places + 1] = parts[:, 0], parts[:, 1]
        symbols = out
    return symbols


COLUMNS = {
    "shard": "int",  # in the order of doc_id
    "part": "int",  # of the shard
    "doc_ids": "array<long>",
    "n_tokens": "array<long>",
    "begins": "array<long>",  # of each document among the symbols
    "symbols": "binary",
    "least": "long",  # new symbol
    "rules": "binary",
    "lengths": "binary",
}


def _encode(tokenizer_file: str, end_id: int):
    """Shards of consecutive documents."""

    def pack(number: int, part: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
        sizes = np.array([len(t) // 4 for t in texts])
        ids = np.frombuffer(b"".join(texts), "<u4")
        symbols, begins, rules, lengths = compress(ids, np.cumsum(sizes) - sizes)
        row = [number, part, doc_ids, sizes, begins, symbols.astype("<u4").tobytes(), int(ids.max()) + 1, rules.astype("<u4").tobytes(), lengths.astype("<u4").tobytes()]
        kinds = [pa.int32(), pa.int32(), *[pa.list_(pa.int64())] * 3, pa.binary(), pa.int64(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], list(COLUMNS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = TextIds(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        number, part, held, doc_ids, texts = -1, 0, 0, [], []
        for batch in batches:
            for row, doc_id, ids in zip(batch["shard"].to_pylist(), batch["doc_id"].to_pylist(), units.of_texts(batch["text"]), strict=True):
                ids += end
                if texts and (row != number or held + len(ids) > 4 * SHARD):
                    yield pack(number, part, doc_ids, texts)
                    part, held, doc_ids, texts = part + 1, 0, [], []
                number = row
                doc_ids.append(doc_id)
                texts.append(ids)
                held += len(ids)
        if texts:
            yield pack(number, part, doc_ids, texts)

    return run


def write_token_shards(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of every text of ``documents`` to the new ``folder``.

    Documents are in the order of ``doc_id`` (NULL first), those that share one
    in the order of their texts.  Each document ends with ``end_id``; a NULL or
    empty text has nothing else.  No documents give an empty table.  The
    tokenizer must be of the byte-level kind, and its file must be readable
    under this path by all executors.
    """
    in_order = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_order.select(F.spark_partition_id().alias("shard"), "doc_id", "text").mapInArrow(_encode(tokenizer_file, end_id), ", ".join(f"{k} {v}" for k, v in COLUMNS.items())).write.parquet(folder)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            of = {name: batch[name][row] for name in batch.schema.names}
            read = lambda name: np.frombuffer(of[name].as_buffer(), "<u4").astype(np.int64)
            ids = expand(read("symbols"), read("rules").reshape(-1, 2), of["least"].as_py()).astype("<u4")
            sizes = of["n_tokens"].values.to_numpy()
            ends = np.cumsum(sizes)
            columns = [of["doc_ids"].values, pa.array(of["before"].as_py() + ends - sizes), pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.view(np.int32)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of shards: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    shards = spark.read.parquet(folder)
    count = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = shards.select("shard", "part", count.alias("n"))
    # One row per shard, of which there are as many as tasks wrote them.
    whole = parts.groupBy("shard").agg(F.sum("n").alias("n")).select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shards_before"))
    within = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    before = parts.withColumn("own", within).join(whole, "shard").select("shard", "part", (F.col("shards_before") + F.col("own")).alias("before"))
    return shards.join(before, ["shard", "part"]).mapInArrow(_decode, "doc_id long, start long, ids array<int>")


def ids_crc32(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document of :func:`read_token_shards`: its start, its number of ids, and their checksum as little-endian 32-bit integers."""
    for batch in batches:
        ids, offsets = batch["ids"].values.to_numpy().astype("<u4"), batch["ids"].offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], pa.array(np.diff(offsets), pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
