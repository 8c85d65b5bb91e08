"""What tells words apart that the language model's tasks do not hold, and copies in large groups; rows are made up."""

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from weatherlake.llm import markov, minhash

DOCS = "doc_id long, text string"


def turns(seed: int, n: int) -> str:
    """Runs of words of one kind, as texts that turn from one topic to another have."""
    rng = random.Random(seed)
    return " ".join(f"{'nv'[k // 20 % 2]}{min(29, int(rng.expovariate(0.1)))}" for k in range(2 * n))


@pytest.fixture
def few_words_held(monkeypatch):
    monkeypatch.setattr(markov, "VOCABULARY", 6)


def test_training_learns_where_rare_words_stand(spark, few_words_held):
    rare = [f"{kind}{k}" for k in range(12, 20) for kind in "nv"]
    rows = [(k, turns(k, 60)) for k in range(300)] + [(900, " ".join(sorted(rare))), (901, " ".join(rare))]
    found = {r.doc_id: r for r in markov.score_texts(
        spark.createDataFrame(rows, DOCS), F.col("doc_id") >= 900).where("held_out").collect()}
    assert found[900].base_score == pytest.approx(found[901].base_score)
    assert found[900].n_known == found[901].n_known == 17
    assert found[900].score > found[901].score + 2
    assert found[900].score > found[900].base_score + 2


def test_probabilities_of_all_words_add_up(spark, few_words_held):
    texts = [turns(k, 40) for k in range(50)]
    words = sorted({w for t in texts for w in t.split()})
    rows = list(enumerate(texts)) + [(900 + k, w) for k, w in enumerate([*words, "unseen"])]
    docs = spark.createDataFrame(rows, DOCS)
    model, _ = markov.train(docs.where("doc_id < 900"))
    end = model.emit[model.end]
    one_word = (model.start * (1 - end)) @ model.move @ end
    found = markov.score_texts(docs, F.col("doc_id") >= 900).where("held_out").collect()
    assert sum(10 ** r.score for r in found) == pytest.approx(one_word, rel=1e-3)


def test_long_texts_take_part_in_the_start_values(spark):
    texts = spark.createDataFrame([(turns(1, 20_000),), ("",), ("short",)], "text string")
    passages = [r.text for r in texts.mapInArrow(markov._passages(1.0), "text string").collect()]
    assert "".join(passages) == turns(1, 20_000) + "short"
    assert max(map(len, passages)) == markov.PASSAGE


def test_start_values_are_learned_from_every_passage_once(spark, monkeypatch):
    asked, real = [], markov._passages
    monkeypatch.setattr(markov, "_passages", lambda *part: asked.append(part) or real(*part))
    texts = spark.createDataFrame([(turns(k, 3_000),) for k in range(120)], "text string")   # over 700,000 words
    markov.train(texts)
    used = [r.text for part in asked for r in texts.mapInArrow(real(*part), "text string").collect()]
    assert sorted(used) == sorted(r.text for r in texts.mapInArrow(real(1.0), "text string").collect())


def test_memory_of_the_recursions_does_not_follow_the_number_of_texts():
    rng = np.random.default_rng(4)
    model = markov.Model(np.arange(50, dtype=np.uint64), np.ones(50), 1, 51, 51, np.full(8, 1 / 8),
                         rng.dirichlet(np.ones(8), 8), rng.dirichlet(np.ones(52), 8).T)
    first = np.concatenate(([0], np.cumsum(rng.integers(1, 600, 5_000))))
    classes = rng.integers(0, 52, first[-1])
    tracemalloc.start()
    found = markov.recursions(model, classes, first, expect=True)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 * len(classes)   # forward values and emissions of all tokens would take 64 bytes each
    parts = [markov.recursions(model, classes[first[a]:first[a + 500]], first[a:a + 501] - first[a], expect=True)
             for a in range(0, 5_000, 500)]
    assert np.allclose(found[0], np.concatenate([p[0] for p in parts]), rtol=1e-5)
    for k in (1, 2, 3):
        assert np.allclose(found[k], sum(p[k] for p in parts), rtol=1e-3)


def test_start_values_take_one_process_a_task(spark, monkeypatch):
    plans, arrow = [], DataFrame.toArrow
    monkeypatch.setattr(DataFrame, "toArrow", lambda df: plans.append(
        df._jdf.queryExecution().optimizedPlan().toString()) or arrow(df))
    markov.train(spark.createDataFrame([(turns(k, 20),) for k in range(20)], "text string"))
    assert [p.count("MapInArrow") for p in plans[1:1 + markov.START_PARTS]] == [1] * markov.START_PARTS


def test_no_rows_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], DOCS)
    found = markov.score_texts(docs, F.lit(True)).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in found] == [(3, 0, 0), (1, 0, 0)]
    assert all(np.isfinite([r.score, r.base_score]).all() for r in found)
    assert markov.score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_repeated_rows_are_compared_once(spark, monkeypatch):
    link = minhash._link

    def strict(percent):
        compare = link(percent)

        def run(cell):
            assert len(set(cell.column("class").to_pylist())) == cell.num_rows
            return compare(cell)
        return run
    monkeypatch.setattr(minhash, "_link", strict)
    text = turns(3, 100)
    docs = spark.createDataFrame([(1, text)] * 900 + [(2, text + " more"), (3, turns(4, 100))], DOCS)
    found = minhash.near_duplicates(docs).groupBy("doc_id", "component_id").count().orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(1, 1, 900), (2, 1, 1), (3, 3, 1)]
