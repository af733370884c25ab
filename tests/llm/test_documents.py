"""Text operators against plain versions, on small tables made up for the tests."""

import collections
import functools
import hashlib
import itertools
import math
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carepath.llm.compression import score_documents
from carepath.llm.contamination import benchmark_overlap
from carepath.llm.fingerprints import compare_with_edits, edited, fingerprints, likeness
from carepath.llm.jaccard import similar_documents
from carepath.llm.languages import detect_languages, train_language_model
from carepath.llm.lines import drop_repeated_lines
from carepath.operators.components import connected_components

SCHEMA = "doc_id long, text string, node string, key string, shard string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def make_texts():
    """Made-up texts: near copies, repeats, odd white space, NULL, empty and one very long text."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(400)]
    texts = [None, "", "  \t\n", "one", "One", "É é", "\n\n", "1 2 3 4 5"]
    for size in (6, 7, 12, 13, 30, 60, 200):
        base = draw.choices(words, k=size)
        for change in range(6):
            new = list(base)
            for _ in range(change):
                new[draw.randrange(size)] = draw.choice(words)
            texts.append(draw.choice([" ", "  ", "\n"]).join(new))
        texts.append(" ".join(base[:-1]))
    texts += ["the same line\n" + " ".join(draw.choices(words, k=9)) for _ in range(12)]
    texts.append(" ".join(draw.choices(words, k=30_000)))
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def rows():
    return make_texts()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA).repartition(5)


def components(links, nodes):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize(("percent", "size"), [(85, 4), (80, 5), (50, 2)])
def test_similar_documents_are_those_of_all_pairs(documents, rows, percent, size):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^ \t-\r]+", lower(text))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    label = components(links, sets)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents, percent, size).collect()}
    assert found == {i: (len(sets[i]), label[i]) for i in sets}


def test_components_of_chains_rings_and_repeats(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (100, 101), (7, 7), (500, 500)]
    links += [(draw.randint(200, 300), draw.randint(200, 300)) for _ in range(70)]
    label = components(links, {n for link in links for n in link})
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == {n: label[n] for n in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_lines_go(documents, rows, keep_first):
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    seen = collections.Counter(k for _, t in rows for k in {key(line) for line in (t or "").split("\n")})
    first, want = set(), {}
    for i, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            gone = key(line) and seen[key(line)] >= 10
            if not gone or keep_first and key(line) not in first:
                kept.append(line)
            first.add(key(line))
        want[i] = "\n".join(kept), len((text or "").split("\n")), len((text or "").split("\n")) - len(kept)
    found = drop_repeated_lines(documents, keep_first=keep_first)
    assert found.columns == [*documents.columns, "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()} == want
    assert want[rows[-2][0]][2] == 1  # the line that twelve texts begin with


def test_benchmark_overlap_finds_every_window(spark, documents, rows):
    long = rows[-1][1].split()
    items = [(1, " ".join(long[50:75])), (2, " ".join(long[60:70]).upper()), (3, "one"), (4, None), (5, "!?"), (10, " ".join(long[:9])), (1, "1 2 3"), (None, "É é")]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = [(i, tuple(words(t)[k : k + min(10, len(words(t)))])) for i, t in items for k in range(len(words(t)) - min(10, len(words(t))) + 1) if words(t)]
    want = {}
    for doc_id, text in rows:
        own, hit, names = words(text), set(), set()
        for i, window in windows:
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= {str(i)} - {"None"}
        want[doc_id] = len(own), len(hit), sorted(names)
    found = benchmark_overlap(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == want


def test_scores_count_tokens_and_beat_uniform_bytes(documents, rows):
    training = [t for i, t in rows if i % 2]
    tokens = lambda text: [*re.findall(r"[^ \t-\r]+", lower(text)), None]
    counts = collections.Counter(w for t in training for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in score_documents(documents, documents.where("doc_id % 2 = 1")).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        own = tokens(text)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        assert found[i].score < 0
    assert found[rows[-2][0]].bits_per_byte < 6


def test_scores_without_a_corpus(documents, rows):
    found = score_documents(documents, documents.where("false")).collect()
    assert len(found) == len(rows) and all(r.n_known == 0 and r.train_tokens == 0 and r.score < 0 for r in found)


def test_one_word_passages_in_consecutive_documents(spark):
    documents = spark.createDataFrame([(1, "one"), (2, "one"), (3, ""), (4, "one one"), (5, "two one")], "doc_id long, text string").coalesce(1)
    found = benchmark_overlap(documents, spark.createDataFrame([(7, "one")], "item_id long, text string")).collect()
    assert {r.doc_id: r.n_hit for r in found} == {1: 1, 2: 1, 3: 0, 4: 2, 5: 1}


def plain_score(corpus, text):
    """Log10 probability of a text by a context tree with all contexts of ``corpus``, which has texts and how often each stands there."""
    ordered = collections.Counter()
    for t, times in corpus.items():
        ordered.update({c: n * times for c, n in collections.Counter(t).items()})
    symbol = {"": 0} | {c: i + 1 for i, c in enumerate(sorted(ordered, key=lambda c: (-ordered[c], c)))}
    grams = lambda t: [tuple(s[i : i + 6]) for s in [[0] * 5 + [symbol[c] for c in t] + [0]] for i in range(len(t) + 1)]
    seen = collections.defaultdict(lambda: [0, 0])  # by context and the decisions before
    longer = collections.defaultdict(set)
    for t, times in corpus.items():
        for *before, last in grams(t):
            for depth in range(6):
                context = tuple(before[5 - depth :])
                longer[context[1:]].update({context} if depth else ())
                for level in range(6):
                    seen[context, level, last >> (6 - level)][last >> (5 - level) & 1] += times

    @functools.cache
    def weigh(context, *path):
        a, b = seen[(context, *path)]
        own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
        if len(context) == 5:
            return own, 1
        rest = sum(weigh(c, *path)[0] for c in longer[context])
        both = max(own, rest) + math.log1p(math.exp(-abs(own - rest))) - math.log(2)
        return both, math.exp(own - math.log(2) - both)

    total = 0
    for *before, last in grams(text):
        for level in range(6):
            chance, left = 0, 1
            for depth in range(6):
                key = tuple(before[5 - depth :]), level, last >> (6 - level)
                counts, stop = seen[key], weigh(*key)[1]
                chance += left * stop * (counts[last >> (5 - level) & 1] + 0.5) / (sum(counts) + 1)
                left *= 1 - stop
            total += math.log10(chance)
    return total


def test_scores_use_contexts_that_a_large_corpus_has_once(spark):
    corpus = {"the cat sat on the mat and the dog ran to the door ": 60_000, "quick zebra": 1, "jump over": 2}
    asked = ["quick zebra", "jump over", "the cat", "zebra jump quiz", ""]
    training = spark.createDataFrame(list(corpus.items()), "text string, times int").select("text", F.explode(F.sequence(F.lit(1), "times")))
    found = score_documents(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), training).collect()
    assert {r.doc_id: r.score for r in found} == pytest.approx({i: plain_score(corpus, t) for i, t in enumerate(asked)}, rel=1e-6)


def test_edited_copies_follow_in_order(documents, rows):
    found = {r.doc_id: r for r in compare_with_edits(documents).collect()}
    for k, (i, text) in enumerate(rows):
        changed = edited(text or "", rows[k - 1][1] or "")
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text or ""), hashlib.sha256(changed.encode()).hexdigest())
    assert found[3].fingerprint == found[4].fingerprint and found[4].near_next == 1
    assert found[rows[-1][0]].near_edited == pytest.approx(0.5, abs=0.25)


@pytest.mark.parametrize(("terms", "times"), [(300, 1), (300, 3), (30_000, 2), (100_000, 3)])
def test_likeness_is_the_weighted_similarity(terms, times):
    # Half of the first text's passages return in the second one, each several times.
    passages = lambda name, n: [" ".join(f"{name}{i}-{k}" for k in range(5)) for i in range(n)]
    one = passages("both", terms) + passages("one", terms // 2)
    two = passages("both", terms) * times + passages("two", terms // 2)
    weights = [collections.Counter(zip(*(words[k:] for k in range(5)), strict=False)) for words in (" ".join(t).split() for t in (one, two))]
    alike = sum((weights[0] & weights[1]).values()) / sum((weights[0] | weights[1]).values())
    found = fingerprints(pa.array([" ".join(one), " ".join(two)]))
    assert likeness(*found) == pytest.approx(alike, abs=0.2)


def test_lines_go_from_tables_with_columns_of_any_name(spark):
    rows = spark.createDataFrame([(i, f"same\n{i}") for i in range(10)], "doc_id long, text string")
    names = ["dropped", "_doc_id", "_own_hash", "_text_hash", "text_hash", "n_lines"]
    found = drop_repeated_lines(rows.withColumns({n: F.lit(n) for n in names}))
    assert found.columns == ["doc_id", "text", *names[:-1], "n_lines", "n_dropped"]
    assert {tuple(r) for r in found.collect()} == {(i, str(i), *names[:-1], 2, 1) for i in range(10)}


def test_languages_of_held_out_and_mixed_texts(spark):
    draw = random.Random(3)
    sounds = {"aa": ["ba", "lo", "mi"], "bb": ["rk", "sht", "grr"]}
    text = lambda name, n: " ".join("".join(draw.choices(sounds[name], k=3)) for _ in range(n))
    labelled = spark.createDataFrame([(text(n, 30), n) for n in ("aa", "bb") for _ in range(20)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = train_language_model(labelled)
    asked = [(1, text("aa", 5)), (2, text("bb", 5)), (3, text("aa", 40) + " " + text("bb", 20)), (4, None), (5, ""), (6, "12 -- 3")]
    found = {r.doc_id: r for r in detect_languages(spark.createDataFrame(asked, "doc_id long, text string").withColumn("score", F.lit("old")), model).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert found[3].languages == pytest.approx({"aa": 2 / 3, "bb": 1 / 3}, abs=0.05) and found[4].score == 0
    empty = train_language_model(labelled.where("false"))
    assert detect_languages(spark.createDataFrame(asked, "doc_id long, text string"), empty).where("lang_pred = 'und'").count() == 6


@pytest.mark.parametrize("job", [similar_documents, drop_repeated_lines, compare_with_edits, lambda d: score_documents(d, d), lambda d: benchmark_overlap(d, d.withColumnRenamed("doc_id", "item_id"))])
def test_empty_tables_and_missing_or_repeated_ids(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    repeated = [(None, "a b c"), (None, None), (1, "a b c"), (1, "a b c"), (1, "d e f")]
    assert job(spark.createDataFrame(repeated, "doc_id long, text string")).count() == 5
