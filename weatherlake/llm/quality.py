"""Text quality by a sparse ensemble of rules.

Small trees are grown on statistics of labelled texts; every path from a root to
a node is a rule, such as "over 8 % symbols and under 40 % distinct words".  A
logistic regression with an L1 penalty weighs the rules and drops most of them.
What is left is compiled to one column expression, so that scoring a corpus
needs no model files and no Python.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.llm.tables import fold, let, read_table

TRAINING_ROWS = 20_000   # about as many labelled rows are used, whatever the corpus holds
TREES, DEPTH = 60, 3
CUTS = 24                # thresholds tried for each statistic
PENALTY = 0.002
GOOD = 0.3               # least score of a text that counts as good


STATISTICS = ("length", "word_length", "distinct_words", "symbols", "capitals", "digits", "stops", "lines")


def statistics(text: Column) -> Column:
    """Numbers that describe a text, as one struct; a null or empty text has no characters and one empty word."""
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("double")

    def described(words: Column) -> Column:
        length, n_words = F.length(text).cast("double"), F.size(words).cast("double")
        chars = F.greatest(length, F.lit(1.0))
        values = (length, length / n_words, F.size(F.array_distinct(words)) / n_words,
                  count(r"[^\p{L}\p{N}\s.,;:'\"?()-]") / chars, count(r"\p{Lu}") / chars, count("[0-9]") / chars,
                  count("[.?]") / n_words, count(r"\n") / n_words)
        return F.struct(*[v.alias(name) for v, name in zip(values, STATISTICS)])
    return let(F.split(text, r"\s+"), described)


Rule = tuple[tuple[int, bool, float], ...]   # (statistic, above, threshold), all of which must hold


def _grow(x: np.ndarray, target: np.ndarray, cuts: list[np.ndarray], rows: np.ndarray, path: Rule,
          rules: list[Rule], fitted: np.ndarray) -> None:
    """Split greedily by squared error and note the path to every node."""
    if path:
        rules.append(path)
    fitted[rows] = target[rows].mean()
    if len(path) == DEPTH or len(rows) < 20:
        return
    best, y = (1e-9, 0, 0.0), target[rows] - target[rows].mean()
    for k, values in enumerate(cuts):
        above = x[rows, k][:, None] > values
        n = above.sum(axis=0)
        ok = (n >= 5) & (n <= len(rows) - 5)
        gain = np.where(ok, (y @ above) ** 2 * (1 / np.maximum(n, 1) + 1 / np.maximum(len(rows) - n, 1)), 0)
        if len(values) and gain.max() > best[0]:
            best = (gain.max(), k, values[gain.argmax()])
    if best[0] > 1e-9:
        side = x[rows, best[1]] > best[2]
        for above in (True, False):
            _grow(x, target, cuts, rows[side == above], (*path, (best[1], above, float(best[2]))), rules, fitted)


def extract_rules(x: np.ndarray, y: np.ndarray) -> list[Rule]:
    """The distinct paths of a series of small trees, each grown on what the earlier ones left."""
    rng, rules, score = np.random.default_rng(5), [], np.zeros(len(y))
    cuts = [np.unique(np.quantile(column, np.linspace(0.01, 0.99, CUTS))) for column in x.T]
    for _ in range(TREES):
        residual, fitted = y - 1 / (1 + np.exp(-score)), np.zeros(len(y))
        rows = np.flatnonzero(rng.random(len(y)) < 0.6)
        if len(rows):
            found: list[Rule] = []
            _grow(x, residual, cuts, rows, (), found, fitted)
            rules += found
            score += fitted
    return list(dict.fromkeys(rules))


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.all([(x[:, k] > cut) == above for k, above, cut in rule], axis=0)


def lasso_logistic(z: np.ndarray, y: np.ndarray, penalty: float = PENALTY, steps: int = 600):
    """Intercept and L1-penalised weights, by accelerated proximal gradient steps."""
    share = np.clip(y.mean(), 0.01, 0.99)
    bias, w = float(np.log(share / (1 - share))), np.zeros(z.shape[1])
    v, c, momentum = w.copy(), bias, 1.0
    rate = 4 / (1 + (np.linalg.norm(z, 2) ** 2 / len(z) if z.size else 0))
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(z @ v + c))) - y
        new = v - rate * (z.T @ error) / len(y)
        new = np.sign(new) * np.maximum(np.abs(new) - rate * penalty, 0)
        new_bias, after = c - rate * error.mean(), (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        v, c = new + (momentum - 1) / after * (new - w), new_bias + (momentum - 1) / after * (new_bias - bias)
        w, bias, momentum = new, new_bias, after
    return bias, w


def fit(labelled: DataFrame) -> tuple[float, list[tuple[Rule, float]]]:
    """Intercept and weighted rules from the columns ``text`` and ``quality`` (0 or 1).

    With over ``TRAINING_ROWS`` rows a part of them is used, chosen by a hash of
    the text.  Rows without a label are skipped; without any, the intercept is 0.
    """
    labelled = labelled.where("quality in (0, 1)")
    share = TRAINING_ROWS / max(1, labelled.count())
    table = labelled.where(F.crc32(F.coalesce("text", F.lit(""))) % 1_000_000 < share * 1_000_000).select(
        F.col("quality").cast("double").alias("quality"), statistics(F.col("text")).alias("of")).select("quality", "of.*").toArrow()
    if not len(table):
        return 0.0, []
    data = np.stack([c.to_numpy() for c in table.columns], axis=1)
    y, x = data[:, 0], data[:, 1:]
    rules = extract_rules(x, y)
    if not rules:
        return lasso_logistic(np.zeros((len(y), 0)), y)[0], []
    bias, weights = lasso_logistic(np.stack([holds(r, x) for r in rules], axis=1).astype(float), y)
    return bias, [(r, float(w)) for r, w in zip(rules, weights) if w]


def compiled(bias: float, rules: list[tuple[Rule, float]], text: Column) -> Column:
    """The probability that a text is of good quality, as one expression.

    The rules are a function of a row of statistics, which so are computed once.
    """
    def probability(row: Column) -> Column:
        def test(k: int, above: bool, cut: float) -> Column:
            return row[STATISTICS[k]] > cut if above else row[STATISTICS[k]] <= cut
        total = F.lit(float(bias))
        for rule, weight in rules:
            total += F.when(reduce(Column.__and__, [test(*part) for part in rule]), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    return let(statistics(text), probability)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with their quality labels."""
    return docs.select("doc_id", "text").join(labels.select("doc_id", "quality"), "doc_id")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of good quality, with all their columns; learns from those that have a label.

    Null counts as an empty text, and equal texts are judged alike.
    """
    return docs.where(compiled(*fit(labelled_texts(docs, labels)), F.col("text")) >= GOOD)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labels of four fifths of them.

    Returns ``doc_id``, ``held_out`` (not learned from), ``score`` (0 to 1) and ``predicted`` (1: good).
    """
    docs, held_out = read_table(spark, sf_dir, "documents"), fold("doc_id", 5) == 0
    model = fit(labelled_texts(docs, read_table(spark, sf_dir, "labels")).where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), compiled(*model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
