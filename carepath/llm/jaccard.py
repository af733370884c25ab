"""Exact similarity join of documents on their word shingles.

Two documents are linked when the Jaccard similarity of their sets of distinct
word shingles is at least a threshold.  Sets that similar differ in few
elements.  The shingle domain is therefore cut by hash into more parts than two
linked sets of a size band can differ in, and for each pair out of three
neighbouring sub-parts a set has one signature, the hash of what it holds
there.  Two linked sets then agree in at least one signature of their common
band.

Sets that share a signature are all put in the block of its first member, which
keeps a family of near copies in one block however many signatures it shares.
Large blocks are cut into chunks and the chunks compared two by two, so no task
holds more than two chunks.  Blocks are compared twice.  First by sketches of a
few bits per shingle, which prove most sets of common passages too far apart;
then what is left exactly, by whole texts.  A block returns only links that join
parts not yet joined, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.storage import written
from carepath.llm.words import BASE, BY_SPACE, hash_words, mix, shingle_hashes, text_pieces
from carepath.operators.components import connected_components

#: Sets that are compared in one task at most are two chunks of about this size.
CHUNK = 1000
#: Signatures that a task gathers before it hands them on.
HELD = 2_000_000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; NULL and blank texts have none."""
    for _, data, bounds in text_pieces(texts):
        words = hash_words(data, bounds, BY_SPACE)
        for i in range(len(bounds) - 1):
            yield np.unique(shingle_hashes(words.of(i), size))


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key that equal sets share; 0 for the empty set."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0]) if len(shingles) else 0


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether each part of the shingle domain holds an odd number of the set's shingles.

    Two sets differ in one shingle at least for each bit that their sketches
    differ in.  A set has two to four times as many bits as shingles, 64 at least.
    """
    bits = max(64, 2 << (len(shingles) - 1).bit_length()) if len(shingles) else 64
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def may_link(sketches: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the index of the first set that leads to it by links that the sketches allow."""
    label = np.arange(len(sizes))
    widths = np.array([len(s) for s in sketches])
    pairs = [np.zeros((0, 2), np.int64)]
    for width in np.unique(widths):
        # The larger of two linked sets may have a wider sketch, which is folded.
        near = np.flatnonzero((widths >= width) & (percent * widths < 200 * width))
        folded = np.stack([np.bitwise_xor.reduce(sketches[i].reshape(-1, width)) for i in near])
        for at in np.flatnonzero(widths[near] == width):
            apart = np.bitwise_count(folded ^ folded[at]).sum(1, dtype=np.int64)
            able = near[(100 + percent) * apart <= (100 - percent) * (sizes[near] + sizes[near[at]])]
            pairs.append(np.stack([np.full(len(able), near[at]), able], 1))
    a, b = np.concatenate(pairs).T
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def signatures(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of non-empty sets, and the index of the set that each is of.

    Sizes are cut into bands so that linked sets lie in one band or in two
    neighbouring ones; a set signs for its own band and for the next.
    """
    found, whose = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    threshold = percent / 100
    sizes = np.array([len(s) for s in sets])
    own = np.floor(np.log(sizes) / -math.log(threshold) + 1e-9)
    for band in (own, own + 1):
        largest = np.floor(threshold ** -(band + 1) + 1e-6)
        differ = np.floor((1 - threshold) / (1 + threshold) * 2 * largest + 1e-6).astype(np.int64)
        able = np.flatnonzero(differ)  # the rest are linked with equal sets only
        if not len(able):
            continue
        # A part with one difference at most has two equal thirds.  So many
        # parts leave two such parts at least, however the differences fall.
        parts = (differ[able] + 2) // 2 + 1
        first = np.concatenate([[0], np.cumsum(parts)])
        elements = np.concatenate([sets[i] for i in able])
        owner = np.repeat(np.arange(len(able)), sizes[able])
        third = ((elements >> np.uint64(32)) * (3 * parts)[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64) + 3 * first[owner]
        order = np.argsort(third, kind="stable")
        begins = np.flatnonzero(np.diff(third[order], prepend=-1))
        content = np.zeros(3 * first[-1], np.uint64)
        content[third[order][begins]] = np.add.reduceat(mix(elements[order]), begins)
        content = content.reshape(-1, 3)
        of = np.repeat(np.arange(len(able)), parts)
        # Two empty thirds would sign alike in many sets.  A set with one such
        # part has another that links it; a set with more signs for them too.
        hollow = (content == 0).sum(1) > 1
        kept = np.bincount(of[hollow], minlength=len(able))[of] > 1
        place = (np.arange(len(of)) - first[of]).astype(np.uint64) * BASE + band[able][of].astype(np.uint64)
        for left, right in ((0, 1), (0, 2), (1, 2)):
            signed = kept | (content[:, left] != 0) | (content[:, right] != 0)
            both = mix(content[:, left] + place) + content[:, right] * BASE + np.uint64(3 * left + right)
            found.append(mix(both[signed]))
            whose.append(able[of[signed]])
    return np.concatenate(found), np.concatenate(whose)


def _describe(size: int):
    """Per document: the size of its set, the set's key, and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            facts = [(len(s), set_key(s), sketch(s).tobytes()) for s in shingle_sets(batch["text"], size)]
            columns = [pa.array([f[i] for f in facts], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_shingles", "node", "sketch"])

    return run


def _sign(size: int, percent: int, buckets: int):
    """Signatures of all sets, packed by the bucket they fall in.

    A row holds the low 32 bits of each signature, in the order of the sets,
    and each set's key with the number of its signatures in the row.
    """

    def pack(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        found, whose = signatures(list(sets.values()), percent)
        keys = np.array(list(sets), np.int64)
        bucket = ((found >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
        order = np.lexsort((whose, bucket))
        found, whose, bucket = found[order].astype(np.uint32), whose[order], bucket[order]
        runs = np.flatnonzero((np.diff(whose, prepend=-1) != 0) | (np.diff(bucket, prepend=-1) != 0))
        counts = np.diff(np.append(runs, len(found))).astype(np.uint32)
        rows = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = np.append(rows, len(found))[1:]
        columns = [
            bucket[rows],
            [found[a:b].tobytes() for a, b in zip(rows, ends, strict=True)],
            *([x[a:b].tobytes() for a, b in zip(np.searchsorted(runs, rows), np.searchsorted(runs, ends), strict=True)] for x in (keys[whose[runs]], counts)),
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.binary()] * 3), strict=True)], ["bucket", "found", "nodes", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = {}, 0
        for batch in batches:
            for s in shingle_sets(batch["text"], size):
                if len(s):
                    sets[set_key(s)] = s
                    held += len(s)
                if held > HELD:
                    yield pack(sets)
                    sets, held = {}, 0
        if sets:
            yield pack(sets)

    return run


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each run of equal keys, from batches that are sorted by them."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if waiting and any(waiting[-1][k][-1].as_py() != batch[k][0].as_py() for k in keys):
            yield pa.Table.from_batches(waiting)
            waiting = []
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if a:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set that shares a signature, with the smallest set key among those that share it."""
    for table in grouped(batches, ["bucket"]):
        read = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), kind) for x in table[name]])
        found, nodes = read("found", np.uint32), np.repeat(read("nodes", np.int64), read("counts", np.uint32))
        order = np.argsort(found, kind="stable")
        found, nodes = found[order], nodes[order]
        begins = np.flatnonzero(np.diff(found.astype(np.int64), prepend=-1))
        leaders = np.repeat(np.minimum.reduceat(nodes, begins), np.diff(np.append(begins, len(nodes))))
        apart = leaders != nodes
        pairs = np.unique(np.stack([leaders[apart], nodes[apart]], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["leader", "node"])


def _sift(percent: int):
    """The sets of each block that may have a link in it.

    A block of one chunk falls into parts that no link can join; each is named
    after its first set, so that parts found in several blocks are one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, ["leader", "low", "high"]):
            nodes, first = np.unique(table["node"].to_numpy(), return_index=True)
            sketches = [np.frombuffer(table["sketch"][int(i)].as_buffer(), np.uint64) for i in first]
            label = may_link(sketches, table["n_shingles"].to_numpy()[first], percent)
            kept = np.bincount(label, minlength=len(label))[label] > 1
            leaders = nodes[label] if table["chunks"][0].as_py() == 1 else np.full(len(nodes), table["leader"][0].as_py())
            yield pa.RecordBatch.from_arrays([pa.array(leaders[kept]), pa.array(nodes[kept])], ["leader", "node"])

    return run


def links_among(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of the first set that links lead to from it."""
    sizes = np.array([len(s) for s in sets])
    everything = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(everything, kind="stable")
    everything, owner = everything[order], owner[order]
    column = np.cumsum(np.diff(everything, prepend=everything[:1]) != 0)
    shared = np.bincount(column)[column] > 1
    column, owner = column[shared], owner[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(column, column[at] + 2048))
        held = np.zeros((len(sets), 2048), np.float32)
        held[owner[at:end], column[at:end] - column[at]] = 1
        common += held @ held.T
        at = end
    linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        new = np.where(linked, label, len(sets)).min(1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(size: int, percent: int):
    """Links that join the sets of each block, one fewer than sets at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, ["leader", "low", "high"]):
            sets = {set_key(s): s for chunk in table["text"].chunks for s in shingle_sets(chunk, size)}
            nodes, label = np.array(list(sets)), links_among(list(sets.values()), percent)
            joined = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[joined]), pa.array(nodes[label[joined]])], ["a", "b"])

    return run


def _units(shared: DataFrame) -> DataFrame:
    """The members of each block, once per pair of chunks that they are compared in."""
    shared = shared.where("leader <> node")
    blocks = shared.groupBy("leader").agg(F.ceil((F.count(F.lit(1)) + 1) / CHUNK).cast("int").alias("chunks"))
    members = shared.join(blocks, "leader").union(blocks.select("leader", F.col("leader").alias("node"), "chunks"))
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    units = members.withColumn("own", chunk).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    return units.select("leader", "node", "chunks", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def similar_documents(documents: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Groups of documents that chains of similar pairs connect.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Words
    are runs without white space, A-Z lower-cased.  A text of fewer words than
    a shingle is one shingle.  Two documents are linked when ``100 * common >=
    percent * union`` holds for their shingle sets.  A text that is NULL, empty
    or blank has no shingles and no link.

    Returns per row of the input: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id that links lead to.  Rows that repeat
    a doc_id are judged by their own text.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    described = written(texts.mapInArrow(_describe(shingle_words), "doc_id long, n_shingles long, node long, sketch binary"), "shingle-sets")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = (
        texts.select("text")
        .mapInArrow(_sign(shingle_words, percent, buckets), "bucket int, found binary, nodes binary, counts binary")
        .repartition(buckets, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_gather, "leader long, node long")
        .distinct()
    )
    shared = written(shared, "candidates")
    unit = ["leader", "low", "high"]
    sets = described.where("n_shingles > 0").select("node", "n_shingles", "sketch").dropDuplicates(["node"])
    near = _units(shared).join(sets, "node").repartition(*unit).sortWithinPartitions(*unit)
    near = near.select(*unit, "chunks", "node", "n_shingles", "sketch").mapInArrow(_sift(percent), "leader long, node long")
    near = written(near.distinct(), "near-sets")
    first = described.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    links = (
        _units(near)
        .join(first, "node")
        .join(texts, "doc_id")
        .select(*unit, "text")
        .repartition(*unit)
        .sortWithinPartitions(*unit)
        .mapInArrow(_compare(shingle_words, percent), "a long, b long")
    )
    joined = connected_components(links)
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))
    labelled = described.join(joined, "node", "left").select("doc_id", "n_shingles", own.alias("label"))
    smallest = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "label", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
