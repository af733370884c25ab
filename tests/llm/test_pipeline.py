"""Every stage of the corpus pipeline on documents made up for the tests, with extra columns named like its own."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

EXTRA = {"score": 9.5, "dropped": 7.0, "n_dropped": 6.0, "_doc_id": 5.0, "n_hit": 4.0, "component_id": 3.0, "lang_pred": 2.0}
SOUNDS = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["rk", "sht", "grr", "zz"]}


def sentence(draw, lang, words=40):
    return " ".join("".join(draw.choices(SOUNDS[lang], k=4)) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    found = {i: sentence(draw, "aa" if i % 2 else "bb") for i in range(30)}
    found |= {i: "the same line here\n" + found[i] for i in range(12)}
    found[30] = found[20] + " one more"
    return found | {31: None, 32: "12 34", 33: "the same line here"}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, "aa" if i % 2 else "bb", "s", t, len(t or "")) for i, t in texts.items()]
    table = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, n_chars long")
    return table.withColumns({name: F.lit(value) for name, value in EXTRA.items()})


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("q", " ".join(texts[15].split()[5:25]))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize(("stage", "gone"), [
    (pipeline.keep_known_languages, {31, 32}),
    (pipeline.cut_repeated_lines, {33}),
    (pipeline.keep_one_of_similar, {30}),
    (pipeline.drop_benchmark_copies, {15}),
])
def test_stages_drop_what_they_should_and_keep_all_columns(spark, documents, texts, tables, stage, gone):
    result = stage(spark, documents, tables)
    assert result.columns == documents.columns
    found = {r.doc_id: r for r in result.collect()}
    assert set(found) == set(texts) - gone
    assert all(r[name] == value for r in found.values() for name, value in EXTRA.items())
    if stage is pipeline.cut_repeated_lines:
        assert found[0].text == texts[0] and found[1].text == texts[1].split("\n")[1]
        assert all(r.n_chars == len(r.text or "") for r in found.values())
    else:
        assert all(r.text == texts[i] for i, r in found.items())


def test_all_stages_together(spark, documents, texts, tables):
    documents.write.parquet(f"{tables}/documents.parquet")
    found = pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in found} == set(texts) - {15, 30, 31, 32, 33}
    assert all(r.n_pieces == len(r.ids) > 0 for r in found)
