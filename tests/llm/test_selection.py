"""Hard negatives, resampling and packing against plain versions, on small tables made up for the tests."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carepath.llm import negatives, packing, resampling
from carepath.llm.negatives import mine_hard_negatives
from carepath.llm.packing import pack_documents
from carepath.llm.resampling import draw_like_target

VECTORS = "vec_id long, embedding array<float>, label int, score string, row string"
TEXTS = "doc_id long, text string, rank string, weight string, n string"


def vectors():
    """Made-up vectors: some common ones, NULLs, values that aren't finite, two lengths and repeated ids."""
    draw = random.Random(3)
    common = [draw.gauss(0, 1) for _ in range(6)]
    rows = [(i, common if i % 5 == 0 else [draw.gauss(0, 1) for _ in range(6)], draw.randrange(4)) for i in range(400)]
    rows += [(400, None, 1), (401, [1.0] * 5 + [None], 1), (402, [float("nan")] * 6, 1), (403, [float("inf")] * 6, 2), (404, [0.0] * 6, None), (None, [1.0] * 6, 1)]
    rows += [(500 + i, [draw.random(), 1.0], i % 2) for i in range(20)] + [(510, [], 0), (511, [], 1), (20, [3.0] * 6, 2)]
    return rows


def plain_negatives(rows, is_anchor, positives, keep, low, high):
    usable = [(i, [math.floor(256 * x) for x in v], k) for i, v, k in rows if None not in (i, v, k) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(map(int.__mul__, vector, v)), i, k) for i, v, k in usable if len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            fits = [s for s in scored if s[2] != label and low * -score <= 100 * -s[0] <= high * -score][:keep]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize(("cell_anchors", "scores"), [(4096, 1 << 21), (7, 50)])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, cell_anchors, scores):
    monkeypatch.setattr(negatives, "CELL_ANCHORS", cell_anchors)
    monkeypatch.setattr(negatives, "SCORES", scores)
    # Components as the table stores them, in single precision.
    table = spark.createDataFrame([(*r, "x", "y") for r in vectors()], VECTORS)
    stored = [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()]
    found = mine_hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == plain_negatives(stored, lambda i: i % 10 == 0, 5, 10, 30, 90)


def test_hard_negatives_with_scores_beyond_doubles(spark):
    rows = [(i, [2.0**20 + i * 0.01, 1.0], i % 2) for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = mine_hard_negatives(table, F.col("vec_id") < 3, scale=1 << 10, low_percent=0, high_percent=100)
    floored = [(i, [math.floor(1024 * x) / 256 for x in v], k) for i, v, k in rows]
    assert sorted(map(tuple, found.collect())) == plain_negatives(floored, lambda i: i < 3, 5, 10, 0, 100)


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") >= 0).count() == 0


def texts():
    """Made-up texts: repeats, NULL, empty, signs only, letters outside ASCII and one long text."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcDEé9", k=draw.randint(1, 4))) for _ in range(300)]
    rows = [(i, draw.choice([" ", ", ", "\n"]).join(draw.choices(words, k=draw.randint(0, 90)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "-- !"), (303, "İ K Å " * 9), (304, " ".join(draw.choices(words, k=30_000)))]
    return rows + [rows[7], rows[7], (None, rows[8][1]), (None, None)]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def plain_draw(documents, target, percent, max_words, buckets):
    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))
        runs = (words[i : i + n] for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
        return len(words), [zlib.crc32(" ".join(r).encode()) % buckets for r in runs]

    found = [(i, *features(t)) for i, t in documents]
    counts, wanted = Counter(b for *_, f in found for b in f), Counter(b for t in target for b in features(t)[1])
    total, all_wanted = counts.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (total + buckets) / ((counts[b] + 1) * (all_wanted + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, words, own in found:
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        drawn = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((words, doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))))
    first = sorted((r for r in rows if r[0] >= 20), key=lambda r: (-r[4], -1 if r[1] is None else r[1]))
    ranks = list(enumerate(first[: percent * len(first) // 100], 1))
    left = Counter(r[1:] for r in rows) - Counter(r[1:] for _, r in ranks)
    return Counter((*r[1:], n) for n, r in ranks) + Counter({(*r, None): n for r, n in left.items()})


@pytest.mark.parametrize(("percent", "max_words", "piece"), [(10, 1, 1 << 20), (60, 3, 100), (100, 2, 1), (0, 1, 1 << 20)])
def test_draw_equals_a_full_sort(spark, monkeypatch, percent, max_words, piece):
    monkeypatch.setattr(resampling, "PIECE_BYTES", piece)
    target = ["abc DE é9 " * 20, None, "", "9 9 9"]
    documents = spark.createDataFrame([(*r, "x", "y", "z") for r in texts()], TEXTS).repartition(4)
    found = draw_like_target(documents, spark.createDataFrame([(t,) for t in target], "text string"), percent, max_words=max_words, buckets=500)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, found.collect())) == plain_draw(texts(), target, percent, max_words, 500)


def test_a_wrong_sketch_is_widened(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SKETCH_ERROR", 1e-6)
    scores = spark.range(5000).select((F.col("id") % 1000).alias("score"))
    for percent in (1, 37, 99, 100):
        wanted, lowest = resampling.lowest_drawn(scores, percent)
        assert (wanted, lowest) == (50 * percent, sorted((i % 1000 for i in range(5000)), reverse=True)[wanted - 1])


def test_no_documents_to_draw(spark):
    empty = spark.createDataFrame([], TEXTS)
    assert draw_like_target(empty, empty, 10).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("shard", [1 << 20, 3000])
def test_packing_places_every_token_once(spark, monkeypatch, tokenizer, shard):
    monkeypatch.setattr(packing, "SHARD", shard)
    documents = spark.createDataFrame([(*r, "x", "y", "z") for r in texts()], TEXTS).repartition(3)
    pieces = pack_documents(documents, tokenizer, end_id=1, size=512).collect()
    encode = Tokenizer.from_file(tokenizer).encode
    plain = [(i, tuple(encode(t or "", add_special_tokens=False).ids) + (1,)) for i, t in texts()]

    # Repeated rows have equal pieces, so the tokens are compared by their places.
    read = Counter()
    for p in pieces:
        ids = memoryview(p["ids"]).cast("I").tolist()
        assert len(ids) == p["length"] > 0
        read.update((p["doc_id"], p["doc_tokens"], p["start"] + k, token) for k, token in enumerate(ids))
    assert read == Counter((i, len(ids), k, token) for i, ids in plain for k, token in enumerate(ids))

    for _, own in itertools.groupby(sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])), lambda p: p["sequence_id"]):
        end = 0
        for p in own:
            assert p["offset"] == end
            end += p["length"]
        assert end <= 512 and end & (end - 1) == 0


def test_related_documents_share_sequences(spark, tokenizer):
    draw = random.Random(6)
    topics = [["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(40)] for _ in range(8)]
    rows = [(i, " ".join(draw.choices(topics[i % 8], k=60))) for i in range(400)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), tokenizer, end_id=1, size=1024).collect()
    order = [p["doc_id"] for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])) if p["start"] == 0]
    # By chance one neighbour in eight would be of the same topic.
    assert sum(a % 8 == b % 8 for a, b in itertools.pairwise(order)) > 0.9 * len(order)


def test_no_documents_to_pack(spark, tokenizer):
    assert pack_documents(spark.createDataFrame([], TEXTS), tokenizer, end_id=1).count() == 0
