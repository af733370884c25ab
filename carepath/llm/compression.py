"""Language-model scores by context-tree weighting.

Texts are sequences of symbols: the most frequent bytes of the corpus have one
each, all other bytes share the last one and are told apart by their
frequency.  A symbol is six binary decisions.  Each decision keeps
Krichevsky-Trofimov estimates for the last 0 to 5 symbols, and the tree of
contexts mixes them by how well each depth explains the whole corpus.  Every
context of the corpus has a node.  The scores are logarithms to base 10;
``bits_per_byte`` is the code length.

The tree grows with the corpus, so it is a table dealt by the last three symbols
of the contexts: what lies below such a node fits any task, and only what lies
above, 64 x 64 nodes at most, is sent to all.  Documents are scored in groups; a
group asks the table once for each gram (a symbol and the five before it) it has.

A word-count score with add-one smoothing is computed beside it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.storage import written
from carepath.llm.words import BY_SPACE, hash_words, mix, text_pieces

BITS = 6
SYMBOLS = 1 << BITS
#: Symbols in the longest contexts.
DEPTH = 5
#: Symbols in the contexts that the tree is dealt by.
CUT = 3
#: Grams whose part of the tree is weighed at once, if they don't share a context of CUT symbols.
WEIGHED = 20_000
#: Bytes of text in a group of documents that are scored together.
GROUP_BYTES = 1 << 25
#: No UTF-8 text has this byte; it stands before and after each text.
END = 255
#: Words are sent to every task when they make up this share of the corpus or more; so there are 1 / COMMON at most.
COMMON = 1 / 200_000
#: Words or grams that a task counts before it hands the counts on.
HELD = 2_000_000


def _fold() -> np.ndarray:
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    return fold


def _with_ends(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes with end marks around each text, and the places that count: all bytes and one mark after each text."""
    count, length = len(bounds) - 1, np.diff(bounds)
    first = bounds[:-1] + (DEPTH + 1) * np.arange(count) + DEPTH
    out = np.full(len(data) + (DEPTH + 1) * count, END, np.uint8)
    out[np.arange(len(data)) + np.repeat(first - bounds[:-1], length)] = _fold()[data]
    return out, np.arange(len(data) + count) + np.repeat(DEPTH * np.arange(1, count + 1), length + 1)


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(256, np.int64)
    for batch in batches:
        for _, data, bounds in text_pieces(batch["text"]):
            total += np.bincount(_fold()[data], minlength=256)
            total[END] += len(bounds) - 1
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], ["key", "n"])


def _counted(held: list[np.ndarray]) -> pa.RecordBatch:
    keys, n = np.unique(np.concatenate(held), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])


def _grams(symbol: np.ndarray, marked: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Each symbol with the DEPTH symbols before it, the oldest in the highest bits."""
    symbols = symbol[marked].astype(np.int64)
    grams = np.zeros(len(places), np.int64)
    for back in range(DEPTH, -1, -1):
        grams = grams << BITS | symbols[places - back]
    return grams


def _count_grams(symbol: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, data, bounds in text_pieces(batch["text"]):
                held.append(_grams(symbol, *_with_ends(data, bounds)))
                if sum(map(len, held)) > HELD:
                    yield _counted(held)
                    held = []
        if held:
            yield _counted(held)

    return run


def _distinct_grams(symbol: np.ndarray):
    """The grams that a group of documents has."""

    def run(texts: pa.Table) -> pa.Table:
        found = [np.unique(_grams(symbol, *_with_ends(data, bounds))) for batch in texts.to_batches() for _, data, bounds in text_pieces(batch["text"])]
        keys = np.unique(np.concatenate(found))
        return pa.table({"key": keys, "group": pa.array(np.full(len(keys), texts["group"][0].as_py()), pa.int64())})

    return run


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []
    for batch in batches:
        for _, data, bounds in text_pieces(batch["text"]):
            held.append(hash_words(data, bounds, BY_SPACE).hashes)
            if sum(map(len, held)) > HELD:
                yield _counted(held)
                held = []
    if held:
        yield _counted(held)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series."""
    shift = np.zeros_like(x)
    for _ in range(6):
        small = x < 6
        shift = shift - np.where(small, np.log(x), 0)
        x = np.where(small, x + 1, x)
    return shift + (x - 0.5) * np.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3)


def _estimates(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts of next symbols in the last axis: for each of the decisions
    that lead to a symbol, the estimate of a one and the log probability of the
    whole sequence of decisions."""
    zeros, ones = [], []
    for level in range(BITS):
        parts = symbols.reshape(*symbols.shape[:-1], 1 << level, 2, SYMBOLS >> (level + 1)).sum(-1)
        zeros.append(parts[..., 0])
        ones.append(parts[..., 1])
    zero, one = np.concatenate(zeros, -1), np.concatenate(ones, -1)
    whole = np.zeros(zero.shape)
    seen = zero + one > 0
    a, b = zero[seen], one[seen]
    whole[seen] = _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - _log_gamma(a + b + 1) - np.log(np.pi)
    return (one + 0.5) / (zero + one + 1), whole


def _symbol_logs(ones: np.ndarray) -> np.ndarray:
    """Log10 of each symbol's probability from those of its decisions."""
    total = np.zeros((*ones.shape[:-1], 1))
    at = 0
    for level in range(BITS):
        one = ones[..., at : at + (1 << level)]
        total = (total[..., None] + np.log10(np.stack([1 - one, one], -1))).reshape(*ones.shape[:-1], 2 << level)
        at += 1 << level
    return total


def _parents(levels: list[tuple[np.ndarray, np.ndarray]], i: int, depth: int) -> np.ndarray:
    """Where the next shorter context of each one in level ``i``, of ``depth`` symbols, stands in the level before."""
    return np.searchsorted(levels[i - 1][0], levels[i][0] & ((1 << BITS * (depth - 1)) - 1))


def count_levels(grams: np.ndarray, n: np.ndarray, shortest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each context length from ``shortest`` to DEPTH, the sorted contexts and their counts of next symbols."""
    levels = []
    for depth in range(shortest, DEPTH + 1):
        contexts, row = np.unique(grams >> BITS & ((1 << BITS * depth) - 1), return_inverse=True)
        counts = np.bincount(row * SYMBOLS + (grams & (SYMBOLS - 1)), n, len(contexts) * SYMBOLS)
        levels.append((contexts, counts.reshape(-1, SYMBOLS)))
    return levels


def weigh_levels(levels: list[tuple[np.ndarray, np.ndarray]], shortest: int, below: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """The weight of stopping at each node, by level, and the log probability of
    what follows the nodes of the first level, both for each decision.

    A node's sequence probability is half its own estimate and half the product
    of its children's; the half that its own estimate explains is the weight of
    stopping there.  ``below`` has the logarithm of that product for the last
    level, whose nodes have no children if it is missing.
    """
    half, stops = np.log(0.5), []
    for i in range(len(levels) - 1, -1, -1):
        _, whole = _estimates(levels[i][1])
        both = whole if below is None else np.logaddexp(half + whole, half + below)
        stops.insert(0, np.ones(whole.shape) if below is None else np.exp(half + whole - both))
        if i:
            below = np.zeros((len(levels[i - 1][0]), SYMBOLS - 1))
            np.add.at(below, _parents(levels, i, shortest + i), both)
    return stops, both


def mix_levels(levels: list[tuple[np.ndarray, np.ndarray]], stops: list[np.ndarray], shortest: int, known: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the nodes of the last level: the estimates mixed so far, and the weight left for longer contexts.

    ``known`` and ``left`` are the same for what lies above each node of the first level.
    """
    for i, (_, counts) in enumerate(levels):
        if i:
            parents = _parents(levels, i, shortest + i)
            known, left = known[parents], left[parents]
        known = known + left * stops[i] * _estimates(counts)[0]
        left = left * (1 - stops[i])
    return known, left


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that come in the order of ``part``, in tables that hold all rows of their parts."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, WEIGHED):
            held.append(batch.slice(at, WEIGHED))
            if sum(b.num_rows for b in held) > WEIGHED:
                part = held[-1]["part"].to_numpy()
                ready = int(np.searchsorted(part, part[-1]))
                if ready or held[-2]["part"][-1].as_py() != part[-1]:
                    yield pa.Table.from_batches([*held[:-1], held[-1].slice(0, ready)])
                    held = [held[-1].slice(ready)]
    if held:
        yield pa.Table.from_batches(held)


def _weigh_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per context of CUT symbols: its counts of next symbols, and the log probability of what follows it."""
    for table in _subtrees(batches):
        levels = count_levels(table["key"].to_numpy(), table["n"].to_numpy(), CUT)
        _, both = weigh_levels(levels, CUT)
        columns = [levels[0][0], *(pa.FixedSizeListArray.from_arrays(x.ravel(), x.shape[1]).cast(pa.list_(pa.float64())) for x in (levels[0][1], both))]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0]), *columns[1:]], ["context", "counts", "below"])


def _gram_logs(model: Broadcast):
    """The log10 probability of each gram's last symbol after the others, for the groups that have the gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = model.value
        for table in _subtrees(batches):
            grams = table["key"].to_numpy()
            levels = count_levels(grams, table["n"].to_numpy(), CUT)
            above = levels[0][0] & ((1 << BITS * (CUT - 1)) - 1)
            ones, _ = mix_levels(levels, weigh_levels(levels, CUT)[0], CUT, top.known[above], top.left[above])
            logs = _symbol_logs(ones)[np.searchsorted(levels[-1][0], grams >> BITS), grams & (SYMBOLS - 1)]
            yield from table.select(["key", "groups"]).append_column("log", pa.array(logs)).combine_chunks().to_batches()

    return run


@dataclass
class CorpusModel:
    """What every task needs of a corpus; ``grams`` has the rest."""

    symbol: np.ndarray  # of each byte
    byte_logs: np.ndarray  # log10 share of each byte among those of its symbol
    known: np.ndarray  # by context of CUT - 1 symbols, the estimates mixed so far
    left: np.ndarray  # and the weight left for longer contexts
    common: np.ndarray  # sorted hashes of frequent words
    common_counts: np.ndarray
    texts: int
    tokens: int
    distinct: int


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("key").agg(F.sum("n").alias("n"))


def _columns(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.toArrow()
    return table["key"].to_numpy(), table["n"].to_numpy()


def _by_part(grams: DataFrame) -> DataFrame:
    """Grams dealt by their contexts of CUT symbols, in ``part``."""
    part = F.shiftright("key", BITS).bitwiseAND(F.lit((1 << BITS * CUT) - 1))
    return grams.withColumn("part", part).repartition("part")


def _top(grams: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """``known`` and ``left`` of the :class:`CorpusModel`."""
    found = _by_part(grams).sortWithinPartitions("part").mapInArrow(_weigh_parts, "context long, counts array<double>, below array<double>").toArrow()  # 64 ** CUT rows at most
    contexts = found["context"].to_numpy()
    counts, parts = (found[c].combine_chunks().flatten().to_numpy().reshape(len(contexts), width) for c, width in (("counts", SYMBOLS), ("below", SYMBOLS - 1)))
    levels = []
    for depth in range(CUT):  # all contexts, seen or not
        own = np.zeros((1 << BITS * depth, SYMBOLS))
        np.add.at(own, contexts & (len(own) - 1), counts)
        levels.append((np.arange(len(own)), own))
    below = np.zeros((len(levels[-1][0]), SYMBOLS - 1))
    np.add.at(below, contexts & (len(below) - 1), parts)
    return mix_levels(levels, weigh_levels(levels, 0, below)[0], 0, np.zeros((1, SYMBOLS - 1)), np.ones((1, SYMBOLS - 1)))


def train_corpus_model(texts: DataFrame, word_counts: DataFrame) -> tuple[CorpusModel, DataFrame]:
    """Learn from all of ``texts``; ``word_counts`` are those of :func:`count_words`.

    The table has every gram of the texts, ``key``, and how often it stands there, ``n``.
    """
    keys, n = _columns(_summed(texts.mapInArrow(_count_bytes, "key long, n long")))  # 256 rows
    byte = np.zeros(256)
    byte[keys] = n
    symbol = np.full(256, SYMBOLS - 1, np.uint8)
    frequent = [END, *(b for b in np.argsort(-byte, kind="stable") if b != END)][: SYMBOLS - 1]
    symbol[frequent] = np.arange(SYMBOLS - 1)
    rare = symbol == SYMBOLS - 1
    byte_logs = np.where(rare, np.log10((byte + 0.5) / (byte[rare] + 0.5).sum()), 0)
    grams = written(_summed(texts.mapInArrow(_count_grams(symbol), "key long, n long")), "grams")
    total = word_counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("distinct")).first()
    common, counts = _columns(word_counts.where(F.col("n") >= max(2, COMMON * total["n"])))
    common = common.view(np.uint64)
    order, ends = np.argsort(common), int(byte[END])
    return CorpusModel(symbol, byte_logs, *_top(grams), common[order], counts[order], ends, total["n"] + ends, total["distinct"] + (ends > 0)), grams


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word, given by its hash ``key``, stands in ``texts``."""
    return _summed(texts.select("text").mapInArrow(_count_words, "key long, n long"))


def _lookup(words: np.ndarray, model: CorpusModel) -> np.ndarray:
    """How often each word was seen, for common words; -1 for the others."""
    if not len(model.common):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(model.common, words), len(model.common) - 1)
    return np.where(model.common[at] == words, model.common_counts[at], -1)


def _finder(keys: np.ndarray, values: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Finds the values of grams that are all among ``keys``, in a hash table that is half full at most."""
    bits = (2 * len(keys)).bit_length() + 1
    slots = np.full(1 << bits, -1, np.int32)
    # A key lies in the slot of its hash or the next one that was free.
    start = lambda grams: (mix(grams.view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)
    left, step, first = np.arange(len(keys)), 0, start(keys)
    while len(left):
        at = first[left] + step & len(slots) - 1
        free = slots[at] < 0
        slots[at[free]] = left[free]
        left, step = left[slots[at] != left], step + 1

    def find(grams: np.ndarray) -> np.ndarray:
        first, step = start(grams), 0
        found = slots[first]
        wrong = np.flatnonzero(keys[found] != grams)
        while len(wrong):
            step += 1
            found[wrong] = slots[first[wrong] + step & len(slots) - 1]
            wrong = wrong[keys[found[wrong]] != grams[wrong]]
        return values[found]

    return find


SCORED = "doc_id long, text_hash long, n_tokens long, n_bytes long, score double, log_sum double, n_known long"


def _score(model: Broadcast):
    """Per document of a group: its tokens, code length, and the sums over its common words and its end."""

    def run(texts: pa.Table, grams: pa.Table) -> pa.Table:
        known, scored = model.value, []
        find = _finder(grams["key"].to_numpy(), grams["log"].to_numpy())
        for batch in texts.to_batches():
            for at, data, bounds in text_pieces(batch["text"]):
                rows = batch.slice(at, len(bounds) - 1)
                marked, places = _with_ends(data, bounds)
                logs = find(_grams(known.symbol, marked, places)) + known.byte_logs[marked[places]]
                words = hash_words(data, bounds, BY_SPACE)
                seen = np.append(_lookup(words.hashes, known), 0)
                sums = [np.cumsum(np.concatenate([[0], x])) for x in (np.log10(np.maximum(seen, 0) + 1), seen > 0)]
                log_sum, n_seen = (s[words.first[1:]] - s[words.first[:-1]] for s in sums)
                columns = [
                    np.diff(words.first) + 1,
                    np.diff(bounds),
                    np.add.reduceat(logs, bounds[:-1] + np.arange(len(rows))),
                    log_sum + np.log10(known.texts + 1),
                    n_seen + (known.texts > 0),
                ]
                scored.append(pa.RecordBatch.from_arrays([rows["doc_id"], rows["text_hash"], *map(pa.array, columns)], ["doc_id", "text_hash", "n_tokens", "n_bytes", "score", "log_sum", "n_known"]))
        return pa.Table.from_batches(scored)

    return run


def _rare_words(model: Broadcast):
    """Each document's words that aren't common, with how often it has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in batches:
            for at, data, bounds in text_pieces(batch["text"]):
                rows = batch.slice(at, len(bounds) - 1)
                words = hash_words(data, bounds, BY_SPACE)
                rare = _lookup(words.hashes, known) < 0
                owner = np.repeat(np.arange(len(rows)), np.diff(words.first))[rare]
                take = pa.array(owner)
                yield pa.RecordBatch.from_arrays([pa.array(words.hashes[rare].view(np.int64)), rows["doc_id"].take(take), rows["text_hash"].take(take)], ["key", "doc_id", "text_hash"])

    return run


def score_documents(documents: DataFrame, training: DataFrame) -> DataFrame:
    """How well a corpus predicts each document.

    Both tables have ``text``, ``documents`` also ``doc_id``.  A-Z count as a-z.
    Tokens are runs without white space and one end per text; a text that is
    NULL is empty.

    Returns per row of ``documents``: ``doc_id``, ``n_tokens``, ``n_known``
    (tokens that the corpus has), ``train_tokens``, ``base_score`` (log10
    probability by token counts, one added to each and to the number of distinct
    ones), ``score`` (log10 probability of the text and its end by the context
    tree) and ``bits_per_byte``.  An empty corpus leaves all texts equally
    likely byte by byte.  Rows that repeat a doc_id are judged by their own text.
    """
    counts = count_words(training)
    model, grams = train_corpus_model(training.select("text"), counts)
    known = documents.sparkSession.sparkContext.broadcast(model)
    texts = documents.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    grouped = texts.withColumn("group", F.pmod(F.hash("doc_id", "text_hash"), F.lit(size // GROUP_BYTES + 1)).cast("long")).groupBy("group")
    asked = grouped.applyInArrow(_distinct_grams(model.symbol), "key long, group long")
    # Grams that only the documents have count 0, which changes no other gram's probability.
    asked = _by_part(grams.withColumn("group", F.lit(None).cast("long")).unionByName(asked.withColumn("n", F.lit(0).cast("long"))))
    asked = asked.groupBy("part", "key").agg(F.sum("n").alias("n"), F.collect_list("group").alias("groups")).sortWithinPartitions("part")
    logs = asked.mapInArrow(_gram_logs(known), "key long, groups array<long>, log double").select("key", "log", F.explode("groups").alias("group"))
    scored = grouped.cogroup(logs.groupBy("group")).applyInArrow(_score(known), SCORED)
    rare = texts.mapInArrow(_rare_words(known), "key long, doc_id long, text_hash long")
    # Common words are left out here, so no key is a hot one.
    rare = rare.join(counts, "key").groupBy("doc_id", "text_hash")
    rare = rare.agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_sum"), F.count(F.lit(1)).alias("n_rare")).withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    space = float(np.log10(model.tokens + model.distinct + 1))
    return scored.join(rare, same, "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("log_sum") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n_tokens") * space).alias("base_score"),
        "score",
        (-F.col("score") / float(np.log10(2)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )
