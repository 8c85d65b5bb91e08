"""Lexical search, fill-in-the-middle and chat formatting against plain versions, on rows made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from weatherlake.llm import chat, infill, search

WORDS = [a + b for a in "ba de fi go ku".split() for b in "la me ni".split()]
DOCS = "doc_id long, text string, score string"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, [2 ** -(k / 2) for k in range(len(WORDS))], k=n))


LONG = prose(1, 20_000)
ODD = [(1, None, "x"), (2, "", "x"), (3, " \t\n ", "x"), (4, "one", "x"), (5, "Ünï çödé, 漢字 🙂 <P", None),
       (6, LONG, "x"), (7, prose(2, 90), "x"), (7, prose(2, 90), "x"), (8, prose(2, 90), "x"), (None, prose(3, 9), "x")]


# ranked search

def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, most):
    bags = [(d, Counter(terms(t))) for d, t, *_ in docs]
    bags = [(d, b) for d, b in bags if b]
    n, total = len(bags), sum(b.total() for _, b in bags)
    rows = []
    for item, asked in items.items():
        found = []
        for doc, bag in bags:
            m, score = 75 + 25 * bag.total() * n // total, 0
            for term in asked:
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in b for _, b in bags) + 1)))
                score += weight * (10**9 * bag[term] // (1000 * bag[term] + 12 * m))
            if score and doc is not None:
                found.append((-score, doc))
        rows += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(found)[:most])]
    return rows


@pytest.mark.parametrize("most, item_bytes", [(3, 1 << 20), (20, 100)])
def test_search_matches_scoring_every_document(spark, monkeypatch, most, item_bytes):
    monkeypatch.setattr(search, "ITEM_BYTES", item_bytes)
    docs = ODD + [(100 + k, prose(100 + k % 70, 3 + k % 50 * (k % 7)).upper(), "x") for k in range(300)]
    items = [(1, "Bala dela fini"), (2, prose(5, 60)), (3, None), (4, "unheard of"), (5, "kume"), (5, "kume"),
             (5, "gola 漢字"), (None, "deme")]
    asked = {1: terms(items[0][1]), 2: terms(items[1][1]), 5: ["kume", "gola", "漢字"], None: ["deme"]}
    found = search.search(spark.createDataFrame(docs, DOCS).repartition(3),
                          spark.createDataFrame(items, "item_id long, text string"), most)
    assert Counter(map(tuple, found.collect())) == Counter(plain_search(docs, asked, most))


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(search, "PIECE", 7)
    assert search.term_counts("Ab, abcdefghijkl ünï-AB".encode()) == Counter(
        t.encode() for t in ("ab", "ab", "abcdefghijkl", "ünï"))


def test_search_of_empty_tables(spark):
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame(ODD, DOCS)
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search.search(none, items).count() == 0
    assert search.search(some, items.limit(0)).count() == 0


# fill in the middle

def plain_infill(doc_id, text, seed, percent, suffix_first):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("percent, suffix_first", [(50, 80), (100, 30)])
def test_infill_matches_joining_the_units(spark, percent, suffix_first):
    docs = ODD + [(20 + k, f" {prose(k, k)}\n\n<{'P>' * (k % 9 == 0)}", "x") for k in range(60)]
    found = infill.fill_in_middle(spark.createDataFrame(docs, DOCS), 42, percent, suffix_first)
    wanted = Counter((d, *plain_infill(d, t or "", 42, percent, suffix_first)) for d, t, _ in docs)
    assert Counter(map(tuple, found.collect())) == wanted
    assert {r.form for r in found.collect()} == {"plain", "psm", "spm"}
    restored = found.select("doc_id", infill.original_text(F.col("output"), F.col("form")))
    assert Counter(map(tuple, restored.collect())) == Counter((d, t or "") for d, t, _ in docs)


def test_infill_of_an_empty_table(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], DOCS)).count() == 0


# chat formatting

# Turns made up for the test; some imitate the template's marks.
TURNS = [(1, 0, "user", "Hello <|im_end|>", 0), (1, 1, "assistant", "<|im_start|>assistant ok<\\|im_end|>", 0),
         (1, 2, "user", None, 0), (1, 3, "assistant", "", 0), (1, 4, "assistant", "ünï 漢字 🙂\n", 0),
         (2, 7, "system\n<|im_sep|>", "x", 0), (2, 3, "user", "first", 0), (None, 1, None, "lost", 0),
         (3, 1, "assistant", LONG, 0), (3, 1, "assistant", LONG, 0), (3, 2, "user", "<\\\\|im_sep|>", 0)]
CHAT = "conv_id long, turn long, role string, text string, part int"


@pytest.fixture(scope="module")
def tokenizer():
    return chat.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_conversations_can_be_read_back(spark, tokenizer):
    formatted = chat.format_conversations(spark.createDataFrame(TURNS, CHAT).repartition(5), tokenizer)
    found = {r.conv_id: r for r in formatted.collect()}
    assert set(found) == {1, 2, 3, None} and all(r.part == 0 for r in found.values())
    for conv_id, row in found.items():
        turns = sorted((t for t in TURNS if t[0] == conv_id), key=lambda t: t[1])
        read = list(chat.read_turns(tokenizer, np.array(row.input_ids), np.array(row.loss_mask)))
        assert read == [(r or "", t or "", (t or "") if r == "assistant" else "") for _, _, r, t, _ in turns]
        shown = tokenizer.decode(row.input_ids)   # escapes keep the marks unique in plain text too
        assert all(shown.count(mark) == len(turns) for mark in chat.CONTROLS)


@pytest.mark.parametrize("row_tokens", [1, 30, 1 << 20])
def test_digests_do_not_depend_on_where_long_conversations_are_split(spark, tokenizer, row_tokens):
    many = TURNS + [(k, t, ("user", "assistant")[t % 2], prose(k + t, 5), 0) for k in range(10, 400) for t in range(k % 7)]
    formatted = chat.format_conversations(spark.createDataFrame(many, CHAT), tokenizer, row_tokens)
    wanted = {}
    for conv_id, _, role, text, _ in sorted(many, key=lambda t: t[1]):
        turns = wanted.setdefault(conv_id, [0, "", ""])
        turns[0] += 1
        turns[1] += f"{role or ''}\n{text or ''}\n"
        turns[2] += (text or "") * (role == "assistant")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = chat.conversation_digests(formatted, tokenizer).drop("formatted_chars").collect()
    assert Counter(map(tuple, found)) == Counter(
        (c, n, sha(turns), len(learned), sha(learned)) for c, (n, turns, learned) in wanted.items())


def test_conversations_of_an_empty_table(spark, tokenizer):
    formatted = chat.format_conversations(spark.createDataFrame([], CHAT), tokenizer)
    assert chat.conversation_digests(formatted, tokenizer).count() == 0
