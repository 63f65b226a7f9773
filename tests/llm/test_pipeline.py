"""Stages of the corpus pipeline on small made-up rows."""

import random

import pytest

import corpus_pipeline
from tickloom.session import run_dir

HELD_OUT = 5  # an id that learning leaves out


@pytest.mark.parametrize("lang", [None, "aa"])
def test_documents_stay_without_a_usable_language_label(spark, lang):
    # The one label stands in the part held out from learning, so nothing is learnt in either case.
    texts = {1: "clean text", 2: "другой текст", 3: None, 4: "12 !?", HELD_OUT: "one more", 6: ""}
    docs = spark.createDataFrame([(i, t, lang if i == HELD_OUT else None) for i, t in texts.items()], "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_unwanted_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, HELD_OUT]


def test_one_row_of_each_group_of_near_copies_stays(spark):
    text = lambda word: " ".join(f"{word}{k}" for k in range(50))
    rows = [(None, text("a")), (7, text("b")), (7, text("b")), (7, text("c")), (None, text("d")), (9, text("d")), (8, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text[0], r.doc_id) for r in kept.collect()) == [("a", None), ("b", 7), ("c", 7), ("d", 8)]


CLASHING = "doc_id long, text string, lang string, row long, Row_ long, found string, toxic int, hash string"


def corpus(spark, folder):
    """Made-up documents: a toxic word, two languages, a language that is not wanted, near copies, odd texts."""
    rng = random.Random(6)
    words = {lang: ["".join(rng.choices(letters, k=6)) for _ in range(300)] for lang, letters in (("en", "abcdefgh"), ("fr", "ijklmnop"), ("xx", "qrstuvwxyz"))}
    rows = [(k, " ".join(rng.choices(words[lang], k=40) + ["grumblo"] * (2 * (k % 5 == 0))), lang) for k in range(300) for lang in [("en", "fr", "xx")[k % 3]]]
    rows += [(1000, rows[1][1] + " ", "fr"), (1001, None, "en"), (1002, "", None), (1003, "12 !?", "en"), (1004, " ".join(words["en"] * 40), "en")]
    docs = spark.createDataFrame([(*r, 5, 6, "x", 0, "y") for r in rows], CLASHING)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(r[0], int("grumblo" in (r[1] or ""))) for r in rows], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return docs, rows


def test_the_whole_pipeline_and_its_first_stage(spark):
    folder = run_dir(spark, "corpus-test")
    docs, rows = corpus(spark, folder)
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows if "grumblo" not in (r[1] or "")}
    packed = corpus_pipeline.run(spark, folder).collect()
    expected = {r[0] for r in rows if r[2] in ("en", "fr") and "grumblo" not in (r[1] or "")} - {1000, 1001, 1002, 1003}
    assert {r.doc_id for r in packed} == expected
    assert sum(r.length for r in packed if r.doc_id == 1004) > 12_000


def test_stages_take_empty_tables(spark):
    folder = run_dir(spark, "empty-test")
    docs, _ = corpus(spark, folder)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
