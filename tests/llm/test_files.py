"""Round trips of token shards, web archives and pieces, and main texts of made-up pages."""

import base64
import hashlib
import os
import time

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carepath.llm.html import Page, extract_main_text, train_page_model
from carepath.llm.pieces import PieceModel, decode_pieces, encode_pieces
from carepath.llm.storage import new_folder
from carepath.llm.tokens import compress, expand, read_token_shards, write_token_shards
from carepath.llm.warc import read_archives, write_archives

TEXTS = ["Plain words, twice. Plain words, twice.", None, "", "  two  blanks \n\n\t x  ", "é 漢字 🙂 '", "<|endoftext|> </s>", "ab " * 3000, "it's\x1c'll\x85 !!  "]


def test_token_shards_hold_what_the_tokenizer_gives(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    folder = new_folder(spark, "test-shards")
    write_token_shards(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3), folder, file, end_id=0)
    found, start = {r.doc_id: r for r in read_token_shards(spark, folder).collect()}, 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[i].start, found[i].ids) == (start, ids)
        start += len(ids)


def test_grammar_expands_to_the_same_ids_and_keeps_documents_apart():
    draw = np.random.default_rng(1)
    ids = np.concatenate([draw.integers(0, 9, 5000), np.zeros(3000, int), np.tile([1, 2, 3], 900)])
    starts = np.array([0, 1, 17, 5000, 8001])
    symbols, begins, rules, lengths = compress(ids, starts)
    least = int(ids.max()) + 1
    assert len(symbols) < len(ids) / 2 and len(rules) == len(lengths)
    for a, b, c, d in zip(begins, [*begins[1:], len(symbols)], starts, [*starts[1:], len(ids)], strict=True):
        assert (expand(symbols[a:b], rules, least) == ids[c:d]).all()
        assert sum(lengths[s - least] if s >= least else 1 for s in symbols[a:b]) == d - c


def test_grammar_leaves_no_frequent_pair():
    ids = np.tile(np.arange(1024, dtype=np.uint32), 200)
    symbols, _, rules, _ = compress(ids, np.array([0]))
    assert np.unique(np.stack([symbols[:-1], symbols[1:]]), axis=1, return_counts=True)[1].max() < 64
    assert (expand(symbols, rules, 1024) == ids).all()


def test_grammar_of_few_symbols_leaves_no_frequent_pair_in_any_document():
    ids, starts = np.random.default_rng(1).integers(0, 3, 20_000).astype("<u4"), np.arange(0, 20_000, 5_000)
    symbols, begins, rules, _ = compress(ids, starts)
    within = np.setdiff1d(np.arange(1, len(symbols)), begins)
    assert np.unique(np.stack([symbols[within - 1], symbols[within]]), axis=1, return_counts=True)[1].max() < 64
    assert (expand(symbols, rules, 3) == ids).all()


def test_archives_store_equal_pages_once(spark):
    pages = [(1, "http://a.example/x y\r\n", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "u", None), (4, "u", ""), (5, "u", "é\r\n\r\nWARC/1.1\r\n"), (None, "u", "<p>same</p>"), (6, "u", "long " * 9000)]
    folder = new_folder(spark, "test-archives")
    index = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), folder, "2024-01-01T00:00:00Z")
    found = {r.page_id: r for r in read_archives(index, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("revisit", 2), 6: ("response", None)
    }
    for i, _, html in pages:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert found[i].payload == (None if found[i].refers_to else html or "")
    assert read_archives(index.where("page_id = 5"), folder).count() == 1
    assert read_archives(index.where("false"), folder).count() == 0


def test_pieces_are_those_of_the_library_and_decode(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = PieceModel.read(file), SentencePieceProcessor(model_file=file)
    encoded = encode_pieces(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"), model)
    found = {r.doc_id: r for r in decode_pieces(encoded, model).collect()}
    for i, text in enumerate(TEXTS):
        assert (found[i].ids, found[i].text) == (library.encode(text or ""), text or "")


def test_words_are_encoded_once_whatever_follows_them():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = PieceModel.read(file), SentencePieceProcessor(model_file=file)
    text = "Gämentega, gämentega. (gämentega)*** x²., 12kg é\u0301a Ωmega-3ª _a_b_ naïve\u200bword"
    parts = model.unit.findall("▁" + text.replace(" ", "▁"))
    assert parts.count("▁gämentega") == 1 and parts.count("gämentega") == 1 and "▁Gämentega" in parts
    model.units.learn(parts)
    assert np.frombuffer(model.units.of(parts), "<i4").tolist() == library.encode(text)


def test_main_text_leaves_page_furniture_out(spark):
    # Made-up pages: an article between a menu, an advert, comments and a footer.
    article = "<h1>A  title &amp; more</h1><p>First part of the story,\n with a <b>bold</b> word and <a href=x>a link</a>.<p>Second part, which is somewhat longer than the first one was."
    page = f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav><div class=ad>Buy this now</div><script>var a='<p>no</p>'</script><article>{article}</article><div class='comments'><p>Nice one!</p></div><footer>&copy; me</footer>"
    pages = [(1, page, "k"), (2, None, None), (3, "", "k"), (4, "<p", "k"), (5, page * 40, "k")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, html string, score string"), train_page_model(600)).collect()}
    assert found[1] == "A title & more\n\nFirst part of the story, with a bold word and a link.\n\nSecond part, which is somewhat longer than the first one was."
    assert found[2] == found[3] == "" and len(found) == 5


def test_blocks_of_a_head_without_end_tag_and_formulas():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='application/x-tex'>x=2</annotation></semantics></math>"
    for end in ("</head><body>", "<body>", ""):
        page = Page(f"<html><head><meta charset=utf-8><title>T</title><style>p{{}}</style>{end}<p>So {formula} holds.<p>End")
        assert [text for _, text in page.blocks] == ["So x=2 holds.", "End"]


@pytest.mark.parametrize(("html", "texts"), [
    ('<article class=a"><p title=it\'s>One</p><p class="b">Two</p>', ["One", "Two"]),
    ('<p title="a > b" alt = \'<p>\'>One<p " >Two', ["One", "Two"]),
    ('<p class="never closed>One</p><p>Two</p>', ["One", "Two"]),
    ("<p>One<svg><path d=x><text>label</text><p>Two</p>", ["One", "Two"]),
    ("<p>One <button>Send<p>Two</p><button>Go <div>now</div></button><p>Three", ["One", "Two", "Three"]),
    ("<p>a < b <3 c</p><!-- never closed <p>gone</p>", ["a < b <3 c"]),
])
def test_blocks_of_malformed_pages(html, texts):
    assert [text for _, text in Page(html).blocks] == texts


@pytest.mark.parametrize("part", ["<a ", "<a b=", "<!", "<p>x", "<svg>", "<svg><p>x<button>", '<p a="', "<a b='\">", "<!-- ", "</p "])
def test_unclosed_markup_takes_time_in_proportion(part):
    def seconds(size):
        start = time.process_time()
        Page(part * (size // len(part)))
        return time.process_time() - start

    assert seconds(1 << 20) < 20 * seconds(1 << 17) + 1


@pytest.mark.parametrize("columns", ["doc_id long, text string"])
def test_empty_tables(spark, columns):
    folder, empty = new_folder(spark, "test-shards"), spark.createDataFrame([], columns)
    write_token_shards(empty, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)
    assert read_token_shards(spark, folder).count() == 0
