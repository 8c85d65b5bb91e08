"""Operators read all of a text and return small values as they are; rows are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from weatherlake.llm import html, language, spots

DOCS = "doc_id long, text string"


@pytest.mark.parametrize("page, text", [
    ("<pre><span>x</span>\n<span>y</span>\nz\n\n<b>w</b></pre>", "x\ny\nz\n\nw"),
    ("<p>a</p><pre>\n  b\n</pre>c", "a\n\n  b\n\nc"),
    ("<div>" * 160 + "<div hidden><p>secret</p>secret</div>shown", "shown"),
    ("<div>" * 200 + "deep<p hidden>secret" + "</div>" * 200, "deep"),
    ("<dialog>closed</dialog><dialog open>open</dialog>", "open")])
def test_line_breaks_and_hidden_parts(page, text):
    assert html.visible_text(page) == text


def test_languages_that_begin_alike_are_told_apart(spark):
    """Sentences of unspaced scripts with one beginning and different letters behind it."""
    rng = random.Random(2)
    letters = {"one": "あいうえおかきくけこ", "two": "的一是不了人我在有他"}
    rows = [(k, "今日天気予報新聞発表地方" + "".join(rng.choices(letters[lang], k=40)), lang)
            for k in range(400) for lang in [("one", "two")[k % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_languages(docs, F.col("doc_id") >= 300).where("held_out").collect()
    wanted = {k: lang for k, _, lang in rows}
    assert sum(r.lang_pred == wanted[r.doc_id] for r in found) >= 95


def test_small_likenesses_are_returned(spark):
    row = spark.range(1).select(spots.likeness(F.sequence(F.lit(1), F.lit(100)), F.sequence(F.lit(97), F.lit(196))))
    assert row.first()[0] == 4 / 196


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_similar_fingerprints_match_all_pairs(spark, least):
    rng = random.Random(4)
    words = [a + b for a in "ba de fi go ku ma ne po".split() for b in "lam men nit tor".split()]
    texts = [None, "", "the same"]
    for k in range(120):
        text = texts[-1].split() if k % 6 else [w for _ in range(rng.choice([5, 30, 60])) for w in ("the", rng.choice(words))]
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts.append(" ".join(text[:len(text) - rng.randrange(3)]))
    rows = [(k, t) for k, t in enumerate(texts)] + [(500 + k, texts[k]) for k in range(0, 120, 5)] + [(None, texts[9])]
    docs = spark.createDataFrame(rows, DOCS)
    own = {}
    for doc_id, spot in sorted(docs.where("doc_id is not null").select("doc_id", spots.spots(F.col("text"))).collect()):
        own.setdefault(frozenset(spot), doc_id)
    wanted = {frozenset((i, j)): len(a & b) / len(a | b) for a, i in own.items() for b, j in own.items()
              if i < j and len(a & b) >= least * len(a | b)}
    found = spots.similar_fingerprints(docs, least).collect()
    assert len(found) == len(wanted) > 20
    assert {frozenset((r.a, r.b)): r.likeness for r in found} == wanted
