"""Stages of the corpus pipeline."""

import random

import corpus_pipeline
from tests.llm.test_language_id import SYLLABLES, text


def test_unlabelled_documents_in_unknown_languages_are_dropped(spark):
    rnd = random.Random(4)
    rows = [(i, text(rnd, lang), lang if i % 4 else None) for i, lang in enumerate([*SYLLABLES] * 40)]
    # Made-up text in a script that no labelled document has.
    rows.append((1000, "漢字仮名" * 50, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'x' AS source", "length(text) AS n_chars")
    got = {r.doc_id: r.lang for r in corpus_pipeline.known_languages(spark, docs, "").collect()}
    assert got == {i: [*SYLLABLES][i % 3] for i in range(120)}


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'x' AS source", "length(text) AS n_chars")


def kept(stage, docs):
    return sorted((r.doc_id, r.text) for r in stage(docs.sparkSession, docs, "").collect())


def test_documents_too_short_to_judge_stay(spark):
    rnd = random.Random(4)
    rows = [(i, text(rnd, lang), lang) for i, lang in enumerate([*SYLLABLES] * 20)]
    short = [(100, "OK", "en"), (101, "", "en"), (102, None, "en"), (103, "", None)]
    got = {r.doc_id: r.lang for r in corpus_pipeline.known_languages(spark, documents(spark, rows + short), "").collect()}
    assert {i: got.get(i, "gone") for i in range(100, 104)} == {100: "en", 101: "en", 102: "en", 103: None}


def test_one_of_equal_texts_stays(spark):
    docs = documents(spark, [(1, "Same text", "en"), (2, "same TEXT", "en"), (2, "same TEXT", "en"), (3, "other", "en"), (4, None, "en"), (5, "", "en")])
    assert kept(corpus_pipeline.without_copies, docs) == [(2, "same TEXT"), (3, "other"), (5, "")]


def test_one_of_near_copies_stays(spark):
    words = [f"w{i}" for i in range(200)]
    near = words[:100] + ["changed"] + words[101:]
    far = words[:150] + [f"v{i}" for i in range(50)]
    rows = [(i, " ".join(t), "en") for i, t in enumerate([words, near, far], 1)] + [(4, None, "en"), (5, "", "en")]
    assert [i for i, _ in kept(corpus_pipeline.without_near_copies, documents(spark, rows))] == [1, 3, 4, 5]


def test_personal_data_is_replaced_and_the_rest_kept(spark):
    # Made-up address and number.
    rows = [(1, "write to ann@example.org or call +49 30 1234567 today", "en"), (2, "nothing here", "en"), (3, None, "en")]
    got = dict(kept(corpus_pipeline.without_personal_data, documents(spark, rows)))
    assert "example.org" not in got[1] and "1234567" not in got[1] and got[1].startswith("write to ") and got[1].endswith(" today")
    assert got[2] == "nothing here" and got[3] == ""


def test_every_token_is_packed_once(spark):
    docs = documents(spark, [(i, "some words to pack " * i, "en") for i in range(50)])
    pieces = corpus_pipeline.packed(spark, docs, "").collect()
    for i in range(50):
        own = sorted((p.start, p.length, p.doc_tokens) for p in pieces if p.doc_id == i)
        assert [s for s, _, _ in own] == [sum(n for _, n, _ in own[:k]) for k in range(len(own))]
        assert sum(n for _, n, _ in own) == own[0][2]
