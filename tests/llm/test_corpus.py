"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from weatherlake.llm import decontaminate, html, language, markov, minhash, packing, private, quality, spots, token_files
from weatherlake.llm.tables import fold, read_table

WORDS = [a + b for a in "ba de fi go ku ma ne po ri su ta ve".split() for b in "la me ni to ru sha".split()]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, rows, columns="doc_id long, text string, source string, score string"):
    """Documents with two more columns, one of which clashes with names that the operators use."""
    return spark.createDataFrame([(*r, "web", "x")[:4] if len(r) == 2 else r for r in rows], columns)


BASE = prose(1, 300)
LONG = prose(9, 30_000)
ODD = [(1, BASE), (2, BASE), (3, BASE.replace(" ", "  ", 5).upper()), (4, " ".join(BASE.split()[:-10])),
       (5, None), (6, ""), (7, " \t\n "), (8, "one two"), (9, "ONE two"), (10, LONG), (11, LONG + " more"),
       (None, prose(3, 40)), (12, prose(3, 40)), (13, "ünï çödé 漢字 🙂"), (14, BASE), (14, BASE), (15, prose(5, 300))]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(rows, percent):
    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return sets, group


@pytest.mark.parametrize("percent", [80, 95])
def test_near_duplicates_match_all_pairs(spark, percent):
    rng, rows = random.Random(7), list(ODD)
    for k in range(60):   # chains of edits, so that groups hold texts that are not alike themselves
        words = rows[-1][1].split() if k % 6 else prose(100 + k, 120).split()
        words[rng.randrange(len(words))] = "edited"
        rows.append((100 + k, " ".join(words)))
    sets, group = brute_groups(rows, percent)
    wanted = []
    for (doc, _), s, g in zip(rows, sets, group):
        ids = [d for (d, _), h in zip(rows, group) if h == g and d is not None]
        component = min(ids, default=None)
        wanted.append((doc, len(s), component, doc == component))
    found = [tuple(r) for r in minhash.near_duplicates(table(spark, rows), percent).collect()]
    assert Counter(found) == Counter(wanted)


def test_one_document_of_each_group_stays(spark):
    kept = minhash.without_near_duplicates(table(spark, ODD))
    assert kept.columns == ["doc_id", "text", "source", "score"]
    ids = [r.doc_id for r in kept.collect()]
    assert Counter(ids) == Counter([1, 5, 6, 7, 8, 10, None, 13, 15])
    assert minhash.without_near_duplicates(table(spark, [])).count() == 0


def test_a_large_group_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(minhash, "CELL_SHINGLES", 500)
    words = prose(2, 150).split()
    rows = [(k, " ".join(words[:k] + ["changed"] + words[k + 1:])) for k in range(60)]
    assert {r.component_id for r in minhash.near_duplicates(table(spark, rows)).collect()} == {0}


def test_many_short_near_copies_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(minhash, "CELL_CLASSES", 20, raising=False)
    link = minhash._link

    def bounded(percent):
        def compare(cell):
            assert len(cell) < 100, "too many texts in one task"
            return link(percent)(cell)
        return compare
    monkeypatch.setattr(minhash, "_link", bounded)
    words = prose(2, 60).split()
    rows = [(60 * j + k, " ".join(words[:k] + [f"changed{j}"] + words[k + 1:])) for j in range(5) for k in range(60)]
    assert {r.component_id for r in minhash.near_duplicates(table(spark, rows)).collect()} == {0}


def test_linked_pairs_of_many_short_sets_need_little_memory():
    rng = np.random.default_rng(5)
    sets = [np.unique(np.append(np.arange(19), rng.integers(100, 10**6))).astype(np.uint64) for _ in range(2_500)]
    sets += [np.arange(10**7 + 20 * k, 10**7 + 20 * k + 20).astype(np.uint64) for k in range(2_500)]
    tracemalloc.start()
    a, b = minhash.linked_pairs(sets, 90)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(a) == 2_500 * 2_499 // 2 and b.max() < 2_500   # 19 of 21 shared
    assert peak < 400e6


def test_every_coordinate_of_a_sketch_is_filled_and_estimates_similarity():
    a = np.random.default_rng(1).integers(0, 1 << 62, 3000).astype(np.uint64)
    rows = minhash.sketch([a[:1], a[:2000], a[500:2500]], 1024)
    assert (rows < np.uint64((1 << 64) - 1)).all()
    assert abs((rows[1] == rows[2]).mean() - 1500 / 2500) < 0.06


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_passages_match_brute_force(spark):
    items = [("a", prose(21, 30)), ("b", "Short item, here!"), ("c", None), ("d", "?!"), ("e", prose(22, 10)),
             ("a2", prose(21, 30)), (None, prose(23, 12)), ("f", "la la la la la la la la la la la la")]
    part = prose(21, 30).split()
    docs = [(1, "x " + ", ".join(part[5:15]) + " y"), (2, " ".join(part[5:14])), (3, "a short ITEM here."), (4, None),
            (5, ""), (6, prose(22, 10) + " " + prose(22, 10)), (7, prose(23, 12)), (8, "la " * 40), (9, LONG),
            (9, prose(22, 10)), (None, prose(22, 10)), (10, " ".join(part)), (10, " ".join(part))]
    wanted = []
    for doc, text in docs:
        words, hit, names = words_of(text), set(), set()
        for item, passage in items:
            w = words_of(passage)
            n = min(10, len(w))
            for at in {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else ():
                for i in range(len(words) - n + 1):
                    if tuple(words[i:i + n]) == at:
                        hit.update(range(i, i + n))
                        names.add(item)
        wanted.append((doc, len(words), tuple(sorted(x for x in names if x)), tuple(sorted(hit))))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontaminate.find_benchmark_passages(table(spark, docs), benchmark).collect()
    assert Counter((r.doc_id, r.n_words, tuple(r["items"]), tuple(r.covered)) for r in found) == Counter(wanted)
    clean = decontaminate.without_benchmark_passages(table(spark, docs), benchmark)
    assert Counter(r.doc_id for r in clean.collect()) == Counter(d for d, _, _, hit in wanted if not hit)
    assert decontaminate.without_benchmark_passages(table(spark, docs), benchmark.limit(0)).count() == len(docs)


def test_packing_holds_every_token_once(spark):
    sizes = [random.Random(k).choice([0, 1, 7, 300, 512, 513, 2000, 8192, 8193, 40_000]) for k in range(400)]
    docs = spark.createDataFrame(list(enumerate(sizes)) + [(None, 5), (7, None)], "doc_id long, n int")
    sequences = packing.pack_documents(docs, F.col("n")).collect()
    assert len({s.sequence_id for s in sequences}) == len(sequences)
    held = Counter()
    for s in sequences:
        assert s.n_tokens == sum(p.end - p.start for p in s.pieces) <= s.length
        assert s.length == min(x for x in packing.LENGTHS if x >= s.n_tokens)
        for p in s.pieces:
            held.update({(p.doc_id, k) for k in range(p.start, p.end)} if p.end <= 600 else [(p.doc_id, p.start, p.end)])
    assert max(held.values()) == 1
    assert sum(s.n_tokens for s in sequences) == sum(sizes) + 5
    assert sum(s.length for s in sequences) < 1.1 * sum(sizes)
    assert packing.pack_documents(docs.limit(0), F.col("n")).count() == 0


def test_best_fit_takes_the_least_room_that_holds_a_piece():
    assert packing.pack([6, 5, 4, 3], [8, 10]) == [(10, [0, 2]), (8, [1, 3])]
    assert packing.pack([3], [4, 100]) == [(4, [0])]


def test_page_text_keeps_blocks_lists_and_tables():
    page = """<!doctype html><title>no</title><style>p{}</style><h1>Head</h1><p>One<p>two <b>bold</b>, x&amp;y
      <p hidden>no<div style="display: none">no<p>no</div><ul><li>a<li>b<ol start=3><li>c</ol></ul>
      <table><tr><th>Name<th>Size<tr><td>Fig<td>3<tr><td rowspan=2>Pear<td>12<tr><td>5</table><pre>  x
 y</pre>1<br>2<script>"</p>"</script><!-- no -->"""
    assert html.visible_text(page) == (
        "Head\n\nOne\n\ntwo bold, x&y\n\n- a\n- b\n  3. c\n\nName  Size\nFig   3\nPear  12\n      5\n\n  x\n y\n\n1\n2")


def test_page_text_keeps_formulas_and_chart_labels():
    page = """<p>So <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2 source</annotation>
      </semantics></math> holds.<p><svg><title/><defs/><desc>no</desc><defs><text>no</text></defs><path d="M0 0"/>
      <text>North</text><text>South</text></svg><p>After <desc>all</desc>"""
    assert html.visible_text(page) == "So x=2 holds.\n\nNorth South\n\nAfter all"


def test_page_text_of_odd_pages(spark):
    deep = "<div>" * 5000 + "core" + "</div>" * 5000
    pages = [(1, None), (2, ""), (3, "a < b"), (4, deep), (5, "<p title='never closed"), (6, '<a "' * 20_000),
             (7, "<p>" + LONG), (7, "<td>cell</td></table></p>"), (8, "<table><td colspan=999999999>x</table>")]
    found = html.extract_text(spark.createDataFrame(pages, "page_id int, html string").withColumn("text", F.lit(1)))
    assert found.columns == ["page_id", "text"]
    assert Counter((r.page_id, r.text) for r in found.collect()) == Counter([
        (1, ""), (2, ""), (3, "a < b"), (4, "core"), (5, ""), (6, ""), (7, LONG), (7, "cell"), (8, "x")])


@pytest.mark.parametrize("block", [3, 64, 1 << 20])
def test_token_counts_across_blocks(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(token_files, "CHAPTER", 4)
    files = {"a b.bin": [[1] * 100, [], [2], [3] * 7], "empty.bin": [], "open.bin": [[5] * 9, [4] * 11], "one.bin": [[]]}
    wanted = []
    for name, documents in files.items():
        tokens = []
        for k, document in enumerate(documents):
            wanted.append((name, k, len(tokens), len(document)))
            tokens += [*document, 9]
        if name == "open.bin":
            tokens.pop()   # the file ends within a document
        (tmp_path / name).write_bytes(np.array(tokens, "<u2").tobytes())
    listed = spark.read.format("binaryFile").load(str(tmp_path))
    found = token_files.count_tokens(listed.unionByName(listed), separator=9, block=block).collect()
    assert sorted((r.path.split("/")[-1].replace("%20", " "), r.document, r.start, r.n_tokens)
                  for r in found) == sorted(wanted)


def test_edited_fingerprints(spark):
    rows = [r for r in ODD if r[0] is not None][:12]
    found = {r.doc_id: r for r in spots.half_edited(table(spark, rows)).collect()}
    texts = {d: t or "" for d, t in rows}
    ids = sorted(texts)
    for k, doc in enumerate(ids):
        own, after = texts[doc], texts[ids[(k + 1) % len(ids)]]
        half = len(own) // 2
        assert found[doc].edited == own[:len(own) - half] + after[:half]
        assert found[doc].n_chars == len(own)
    assert found[1].own == found[2].own != found[10].own
    assert spots.half_edited(table(spark, [])).count() == 0


def test_fingerprints_cover_texts_without_common_words(spark):
    start, end = prose(31, 40), prose(32, 40)   # no word of these is a common one
    texts = [start, start + " " + end, start + " " + prose(33, 40), "the " + start + " of " + end,
             "the " + start + " of " + prose(33, 40), "bala dela fila gola", "bala dela fila kula", "bala", "", "the cat of"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: set(r.s) for r in rows.select("doc_id", spots.spots(F.col("text")).alias("s")).collect()}
    assert len({frozenset(found[k]) for k in range(7)}) == 7
    assert all(found.values())
    assert len(found[1]) > 70 and 0.25 < len(found[1] & found[2]) / len(found[1] | found[2]) < 0.45
    assert len(found[3] - found[4]) > 20


def test_language_model_is_a_probability_over_all_texts(spark):
    rows = [(k, prose(k, 3 + k % 9)) for k in range(300)] + [(1000, None), (1001, ""), (1002, "unseen"), (1003, LONG)]
    found = {r.doc_id: r for r in markov.score_texts(table(spark, rows), fold("doc_id", 10) == 0).collect()}
    tokens = {d: [*re.findall(r"\S+", t or ""), None] for d, t in rows}
    counts = Counter(x for d, ts in tokens.items() if not found[d].held_out for x in ts)
    n, v = sum(counts.values()), len(counts)
    for doc, ts in tokens.items():
        r = found[doc]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ts), sum(x in counts for x in ts), n)
        assert r.base_score == pytest.approx(sum(np.log10((counts[x] + .1) / (n + .1 * (v + 1))) for x in ts))
        assert r.score < 0


def test_forward_recursion_sums_over_all_state_paths():
    rng, states = np.random.default_rng(2), 2
    norm = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    model = markov.Model(np.arange(2, dtype=np.uint64), np.ones(2), 1, 4, 3, norm(rng.random(states), 0),
                         norm(rng.random((states, states)), 1), norm(rng.random((4, states)), 0))
    tokens = [0, 2, 1, 3]
    total = sum(model.start[p[0]] * model.emit[tokens[0], p[0]] * np.prod(
        [model.move[a, b] * model.emit[t, b] for a, b, t in zip(p, p[1:], tokens[1:])]) for p in np.ndindex(*[states] * 4))
    found = markov.recursions(model, np.array(tokens * 2), np.array([0, 4, 8]))
    assert np.allclose(np.exp(found), total, rtol=1e-4)


# made up for the test: no real person's data
CONTACTS = "Call +1 (911) 555-1477 or a.b@mail.example.com from 10.20.30.40; card 4111 1111 1111 1111, not 999.1.1.1"


def test_personal_data_patterns():
    found = [(k, CONTACTS[a:b]) for k, a, b in private.pattern_spans(CONTACTS)]
    assert found == [("phone", "+1 (911) 555-1477"), ("email", "a.b@mail.example.com"), ("ip", "10.20.30.40"),
                     ("card", "4111 1111 1111 1111")]
    assert private.pattern_spans("a" * 200_000 + "@") == []
    zeros = "0" * 5_000   # made up: longer than a number that Python reads from text
    assert private.pattern_spans(f"{zeros}1.2.3.4 {zeros}256.2.3.4") == [("ip", 0, 5_007)]


def test_personal_data_side_by_side(spark):
    # made up for the test: no real person's data
    cards, phone, ip = ("4111111111111111", "5500005555555559", "4012 8888 8888 1881"), "+1 (911) 555-1477", "190.137.223.204"
    rows = [(k, f"{prose(k, 20)} {CONTACTS}") for k in range(30)]
    rows += [(100, f"ab {cards[0]} {cards[1]} cd"), (101, f"ab {phone} {ip} cd"), (102, f"{cards[2]} {cards[2]}"),
             (103, f"{phone} {cards[0]}"), (104, f"{ip} {cards[0]}"), (105, "4111111111111112 5500005555555558"),
             (106, " ".join(map(str, range(1900, 2020))))]
    texts = dict(rows)
    for docs in (rows, rows[30:]):   # with and without examples to learn from
        found = {r.doc_id: sorted((s.start, s.kind, texts[r.doc_id][s.start:s.end]) for s in r.found + r.added)
                 for r in private.personal_data(table(spark, docs)).collect()}
        items = {d: [s[1:] for s in spans] for d, spans in found.items()}
        assert items[100] == [("card", cards[0]), ("card", cards[1])]
        assert items[101] == [("phone", phone), ("ip", ip)]
        assert items[102] == [("card", cards[2])] * 2
        assert items[103] == [("phone", phone), ("card", cards[0])]
        assert items[104] == [("ip", ip), ("card", cards[0])]
        assert items[105] == items[106] == []


def test_messages_on_a_tree_give_exact_probabilities():
    rng, n = np.random.default_rng(3), private.LABELS
    model = private.Field(rng.normal(size=(private.FEATURES, n)), rng.normal(size=(n, n)), rng.normal(size=(n, n)))
    graph = private.Graph(np.zeros((3, 3), int), rng.integers(0, private.FEATURES, (3, 4)), np.array([[0, 1]]),
                          np.array([[1, 2]]), np.zeros(3, int))
    own = model.weights[graph.features].sum(axis=1)
    joint = np.exp(own[0][:, None, None] + own[1][None, :, None] + own[2] + model.chain[:, :, None] + model.skip[None])
    joint /= joint.sum()
    one, _ = private.marginals(model, graph)
    assert np.allclose(one, [joint.sum((1, 2)), joint.sum((0, 2)), joint.sum((0, 1))], atol=0.03)


def test_links_find_loosely_written_repeats():
    # made-up phone and card numbers
    rng = np.random.default_rng(5)
    phones = [f"+1 {a} 555 {b}" if a % 2 else f"+1{a}555{b}" for a, b in zip(rng.integers(200, 999, 60), rng.integers(1000, 9999, 60))]
    model = private.learn([f"Order {k} of 2024-12-0{k % 9 + 1}: call {p} or write to n{k}@example.org, room {k * 37}" for k, p in enumerate(phones)])
    alone = private.Field(model.weights, 0 * model.chain, 0 * model.skip)

    def added(field, text):
        return [(k, text[a:b]) for k, a, b in private.added_spans(field, [text], [private.pattern_spans(text)])[0]]

    far = " and room 12" * 300
    for text in ("+12125557788 or 12125557788", "+1 212 555 7788" + far + " or 12125557788, not 13475559911"):
        assert added(model, text) == [("phone", "12125557788")]
        assert added(alone, text) == []
    assert added(model, "13475559911, 13475559911 " * 50) == []
    assert added(model, "2024-12-01 10:15 done 7\n" * 500) == []


def test_places_covered_by_spans():
    rng = np.random.default_rng(1)
    spans = [("card", int(a), int(a + n)) for a, n in zip(rng.integers(0, 300, 25), rng.integers(1, 9, 25))]
    covered = private.Covered(spans)
    for start in range(310):
        for end in (start + 1, start + 6):
            assert covered.meets(start, end) == any(a < end and b > start for _, a, b in spans)


def test_texts_without_personal_data(spark):
    rows = [(k, f"{prose(k, 20)} {CONTACTS}") for k in range(30)] + [(50, None), (51, ""), (52, prose(1, 9))]
    found = {r.doc_id: r for r in private.without_personal_data(table(spark, rows)).collect()}
    assert "Call <phone> or <email> from <ip>; card <card>" in found[3].text
    assert (found[50].text, found[51].text, found[52].text, found[3].score) == (None, "", prose(1, 9), "x")


def test_quality_on_held_out_documents(spark, data_dir):
    scores = quality.quality_scores(spark, str(data_dir / "sf0.01"))
    labels = read_table(spark, str(data_dir / "sf0.01"), "labels").where("quality is not null")
    right = scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.9
    odd = quality.good_documents(table(spark, ODD), spark.createDataFrame([], "doc_id long, quality int"))
    assert odd.count() == len(ODD)   # without labels nothing is rejected


def test_languages_on_held_out_documents(spark, data_dir):
    docs = read_table(spark, str(data_dir / "sf0.01"), "documents")
    found = language.document_languages(spark, str(data_dir / "sf0.01")).where("held_out and lang_pred != 'und'")
    right = found.join(docs.where("lang is not null"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.9
    blank = spark.createDataFrame([(1, None, "en"), (2, "12 ?", "en"), (3, "words", None)], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language.identify_languages(blank.where("doc_id < 3"), F.lit(False)).collect()} == {"und"}


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_DOCUMENTS", 20)
    rows = [(prose(k, 30), "frequent") for k in range(2_000)] + [(prose(9_000 + k, 30), f"rare{k}") for k in range(5)]
    rows += [(prose(9_100, 30), "copies")] * 100 + [(None, "empty"), ("words", None)]
    languages, _ = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert languages == ["copies", "frequent", *(f"rare{k}" for k in range(5))]


def test_backpropagation_matches_numerical_gradients():
    w = {k: v.astype(np.float64) for k, v in language.initial(3).items()}
    letters, wanted = np.array([[32, 97, 98, 32], [32, 99, 97, 32]]), np.eye(3)[[0, 2]][None]
    loss = lambda: -(language.label_positions(w, letters) * wanted.transpose(1, 0, 2)).sum() / letters.size
    grads = language.gradients(w, letters, wanted)
    for name, place in (("right_in", (97, 2)), ("left_gates", (3, 5)), ("right_new", (1, 4)), ("out", (2, 1))):
        ends = []
        for step in (1e-3, -2e-3):
            w[name][place] += step
            ends.append(loss())
        w[name][place] += 1e-3
        assert grads[name][place] == pytest.approx((ends[0] - ends[1]) / 2e-3, rel=0.02, abs=1e-5)
