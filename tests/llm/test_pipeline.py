"""What the pipeline's stages keep and drop. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _source string, _taken long, row string, key long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, "a", len(text or ""), "s", 1, "r", 2) for i, text, lang in rows], SCHEMA)


def _kept(df):
    assert df.columns == [field.split()[0] for field in SCHEMA.split(", ")]
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=repr)


def _prose(seed: int, words: int = 60) -> str:
    return " ".join(f"w{n}" for n in random.Random(seed).sample(range(10 ** 6), words))


def test_an_unlabelled_corpus_keeps_all_that_has_letters(spark):
    docs = _docs(spark, [(1, "some words", None), (2, "été", None), (3, "12 !?", None), (4, None, None), (5, "", None)])
    assert _kept(pipeline.identify_language(spark, docs, "")) == [(1, "some words"), (2, "été")]


def test_documents_without_a_prevailing_language_go(spark):
    rows = [(i, "the cat and the dog sat on the mat", "en") for i in range(20)] + [(i, "der hund und die katze sitzen", "de") for i in range(20, 40)]
    docs = _docs(spark, [*rows, (40, "12 34", "en"), (41, None, None), (42, "the cat", None)])
    assert sorted(i for i, _ in _kept(pipeline.identify_language(spark, docs, ""))) == [*range(40), 42]


def test_one_document_of_each_group_of_copies_stays(spark):
    first, other, third = _prose(1), _prose(2), _prose(3)
    rows = [(1, first), (2, first + " more"), (3, first), (7, other), (7, other), (7, other), (7, third), (8, third + " end"),
            (None, _prose(4)), (None, _prose(5)), (None, _prose(5)), (9, None), (9, None), (10, ""), (11, "")]
    # Id 1 also names a clean text that shares nothing with the copies.
    rows += [(1, _prose(6)), (2, _prose(7))]
    kept = _kept(pipeline.drop_near_copies(spark, _docs(spark, [(i, text, "en") for i, text in rows]), ""))
    assert kept == sorted([(1, first), (7, other), (7, third), (None, _prose(4)), (None, _prose(5)), (9, None), (10, ""), (11, ""),
                           (1, _prose(6)), (2, _prose(7))], key=repr)


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_stages_keep_an_empty_table_empty(spark, small, stage):
    assert _kept(stage(spark, _docs(spark, [(1, "x", "en")]).limit(0), small)) == []
