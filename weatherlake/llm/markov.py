"""Scoring of texts by a hidden Markov language model trained on the corpus.

Tokens are the words of a text and one end mark.  Every word of the corpus has
emission probabilities of its own in each latent state.  Those of the most
frequent words are part of the model that each task holds.  All other words are
one class there; what tells them apart, their frequencies and the states that
they occur in, is a Spark table that grows with the corpus and is joined to the
words of each text.  The score is a proper log probability of the whole text.

Training is Baum-Welch: every task runs the scaled forward and backward
recursions over its documents and sends expected counts, which Spark sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.llm.tables import fold, keep, read_table, shuffles_removed
from weatherlake.llm.words import slices, word_ids

VOCABULARY = 1 << 15     # words whose emissions every task holds
STATES = 8               # at most 8, as a word's levels take four bits for each
PASSES = 2               # Baum-Welch passes over all training documents
START_PARTS = 12         # parts of all passages that the start values are learned from, one after the other
FADE = 0.5               # what remains of the earlier parts' expected counts with each further part
PASSAGE = 4_000          # characters of a passage
TOGETHER = 1 << 18       # tokens of the sequences that advance together; a longer sequence runs alone
PRIOR = 4.0              # occurrences that a word's states must outweigh


@dataclass
class Model:
    words: np.ndarray       # ids of the frequent words, ascending
    counts: np.ndarray      # their counts
    end_count: int
    total: int              # all training tokens
    distinct: int
    start: np.ndarray       # (states)
    move: np.ndarray        # (states, states)
    emit: np.ndarray        # (words + rare + end, states)

    @property
    def rare(self) -> int:
        return len(self.words)

    @property
    def end(self) -> int:
        return len(self.words) + 1

    def classes(self, ids: np.ndarray) -> np.ndarray:
        """The emission class of each word."""
        if not len(self.words):
            return np.full(len(ids), self.rare)
        at = np.minimum(np.searchsorted(self.words, ids), len(self.words) - 1)
        return np.where(self.words[at] == ids, at, self.rare)

    def separate(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like ``classes``, but each other word has a class behind the end mark's; also returns these words."""
        classes = self.classes(ids)
        rare = classes == self.rare
        others, at = np.unique(ids[rare], return_inverse=True)
        classes[rare] = self.end + 1 + at
        return classes, others

    def shares(self) -> np.ndarray:
        """The part of the training tokens that each class makes up, never zero."""
        rare = max(0, self.total - int(self.counts.sum()) - self.end_count)
        c = np.concatenate((self.counts, [rare, self.end_count])) + 0.1
        return c / c.sum()


def with_ends(classes: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Append the end mark to each text."""
    return np.insert(classes, first[1:], end), first + np.arange(len(first))


def recursions(model: Model, classes: np.ndarray, first: np.ndarray, expect: bool = False,
               emit: np.ndarray | None = None):
    """Natural log likelihood of each sequence; with ``expect`` also the expected counts.

    ``emit`` can replace the model's emissions, a row for each class.

    Sequences of like length run together, the longest first, as many as
    ``TOGETHER`` allows: few steps, and little memory at a time.
    """
    emit = (model.emit if emit is None else emit).astype(np.float32)
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    ends = np.concatenate(([0], np.cumsum(size[order])))
    likelihood, sums, at = np.zeros(len(size)), [], 0
    while at < len(size):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + TOGETHER, side="right")) - 1)
        some = order[at:to]
        likelihood[some], *more = _advance(model, classes, first[some], size[some], expect, emit)
        for total, part in zip(sums, more):
            total += part
        sums = sums or more
        at = to
    return (likelihood, *sums) if expect else likelihood


def _advance(model: Model, classes: np.ndarray, first: np.ndarray, size: np.ndarray, expect: bool,
             emit: np.ndarray) -> tuple:
    """The likelihoods of sequences sorted from long to short; with ``expect`` also their expected counts.

    All advance together, so that each step works on the rows of those that still run.
    """
    running = np.searchsorted(-size, -np.arange(int(size.max(initial=0))), side="left")
    at = np.concatenate(([0], np.cumsum(running)))
    step = np.repeat(np.arange(len(running)), running)
    owner = np.arange(len(step)) - at[step]
    classes = classes[first[owner] + step]

    seen = emit[classes]
    move, scale = model.move.astype(np.float32), np.empty(len(classes), np.float32)
    alpha, ones, states = np.empty_like(seen), np.ones(seen.shape[1], np.float32), len(model.start)
    before = None
    for t, n in enumerate(running):
        span = slice(at[t], at[t + 1])
        now = alpha[span]
        if t:
            np.matmul(before[:n], move, out=now)
        else:
            now[:] = model.start
        now *= seen[span]
        c = scale[span]
        np.matmul(now, ones, out=c)
        now /= c[:, None]
        before = now
    likelihood = np.bincount(owner, np.log(scale, dtype=np.float64), len(size))
    if not expect:
        return (likelihood,)

    # from here on ``seen`` holds what follows from each token on, as seen from the one before
    seen /= scale[:, None]
    back = np.ascontiguousarray(move.T)
    for t in range(len(running) - 2, -1, -1):
        seen[at[t]:at[t] + running[t + 1]] *= seen[at[t + 1]:at[t + 2]] @ back
    later = slice(running[0] if len(running) else 0, None)
    earlier = at[step[later] - 1] + owner[later]
    moves = alpha[earlier].T @ seen[later]
    alpha[earlier] *= seen[later] @ back
    emits = np.empty((len(emit), states))
    for k in range(states):
        emits[:, k] = np.bincount(classes, alpha[:, k], len(emit))
    start = alpha[:running[0]].sum(axis=0) if len(running) else np.zeros(states)
    return likelihood, start, moves * model.move, emits


def updated(model: Model, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> None:
    """Set the probabilities from expected counts, smoothed toward the corpus frequencies."""
    model.start = (start + 0.1) / (start + 0.1).sum()
    model.move = (moves + 0.1) / (moves + 0.1).sum(axis=1, keepdims=True)
    emits = emits + 0.02 * emits.sum(axis=0) * model.shares()[:, None] + 1e-3 * model.shares()[:, None]
    model.emit = emits / emits.sum(axis=0)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            words, counts = np.unique(word_ids(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.astype(np.int64)), pa.array(counts)], names=["word", "count"])


def _expected(model: Model, apart: bool, part=None):
    def rows(words, items, values) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.int64()), pa.array(items, pa.int64())]
            + [pa.array(values[:, k].astype(np.float32)) for k in range(STATES)],
            names=["word", "item"] + [f"s{k}" for k in range(STATES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The expected counts of one task: a row per class, then start and moves.

        With ``apart`` each other word has a row too.  All that a part of the
        texts has of such a word counts for its likeliest state.  ``part`` picks
        the texts to count; it runs here, as a step of its own would be one more
        process with texts in memory.
        """
        total = np.zeros((model.end + 2 + STATES, STATES))
        for whole in part(batches) if part else batches:
            for batch in slices(whole, "text"):
                ids, first = word_ids(batch.column("text"))
                classes, others = model.separate(ids) if apart else (model.classes(ids), ids[:0])
                emit = np.concatenate((model.emit, np.tile(model.emit[model.rare], (len(others), 1))))
                _, start, moves, emits = recursions(
                    model, *with_ends(classes, first, model.end), expect=True, emit=emit)
                emits, own = emits[:model.end + 1], emits[model.end + 1:]
                emits[model.rare] += own.sum(axis=0)
                total += np.concatenate((emits, start[None], moves))
                likeliest = np.eye(STATES)[own.argmax(axis=1)] * np.rint(own.sum(axis=1))[:, None]
                if apart:
                    yield rows(others.view(np.int64), np.full(len(others), -1), likeliest)
        used = np.flatnonzero(total.any(axis=1))
        yield rows(np.zeros(len(used)), used, total[used])
    return run


def _passages(share: float, start: float = 0.0):
    low, high = start * 2 ** 32, (start + share) * 2 ** 32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The passages of the texts whose hash lies in a share of all hashes."""
        for batch in batches:
            found = [text[i:i + PASSAGE] for text in batch.column("text").to_pylist()
                     for i in range(0, len(text), PASSAGE)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for x in found if low <= crc32(x.encode()) < high], pa.string())], names=["text"])
    return run


_BITS = 4 * np.arange(STATES)   # where each state's level lies in a packed number


@dataclass
class Others:
    """The words that have no class of their own in the model."""
    table: DataFrame        # word, n (its count), states (a level of 1 to 15 for each state, packed)
    unseen: int             # ``states`` of a word that training lacks
    sums: np.ndarray        # by state: the sum of (n + 0.1) * level over all words and an unseen one
    total: float            # the sum of n + 0.1 over the same


def _others(counts: DataFrame) -> Others:
    """From each other word's counts by state, the columns s0, s1, ..."""
    names = [f"s{k}" for k in range(STATES)]
    sums = counts.agg(*[F.coalesce(F.sum(s), F.lit(0.0)) for s in names]).first()
    prior = (np.array(sums) + 1) / (sum(sums) + STATES)
    level = lambda share: F.floor(share * 14 + 1)
    n = reduce(lambda a, b: a + b, map(F.col, names))
    table = counts.select("word", n.cast("bigint").alias("n"), *[
        level((F.col(s) + PRIOR * float(p)) / (n + PRIOR)).alias(s) for s, p in zip(names, prior)])
    found = table.agg(F.coalesce(F.sum(F.col("n") + 0.1), F.lit(0.0)), *[
        F.coalesce(F.sum((F.col("n") + 0.1) * F.col(s)), F.lit(0.0)) for s in names]).first()
    unseen = np.floor(prior * 14 + 1).astype(np.int64)
    packed = reduce(lambda a, b: a.bitwiseOR(b), [F.shiftleft(s, 4 * k) for k, s in enumerate(names)])
    return Others(table.select("word", "n", packed.alias("states")), int((unseen << _BITS).sum()),
                  np.array(found[1:]) + 0.1 * unseen, found[0] + 0.1)


def train(texts: DataFrame) -> tuple[Model, Others]:
    """Fit the model to the column ``text``.

    Start values come from all texts, cut into passages: each of ``START_PARTS``
    parts of them improves what the parts before it gave, so every passage counts
    once.  Then ``PASSES`` passes over all whole texts set the probabilities.
    """
    texts = texts.select(F.coalesce("text", F.lit("")).alias("text"))
    counts = keep(texts.mapInArrow(_word_counts, "word bigint, count bigint")
                  .groupBy("word").agg(F.sum("count").alias("count")))
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    documents = texts.count()
    top = counts.orderBy(F.desc("count"), "word").limit(VOCABULARY).toArrow()
    words = top.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)

    rng = np.random.default_rng(11)
    model = Model(words[order], top.column("count").to_numpy()[order], documents, total + documents,
                  distinct + (documents > 0), np.full(STATES, 1 / STATES),
                  np.full((STATES, STATES), 0.05 / STATES) + 0.95 * np.eye(STATES), np.empty(0))
    emit = model.shares()[:, None] * rng.lognormal(0, 0.7, (model.end + 1, STATES))
    model.emit = emit / emit.sum(axis=0)

    columns = [f"s{k}" for k in range(STATES)]

    def expected_counts(texts: DataFrame, apart: bool, part=None) -> DataFrame:
        return (texts.mapInArrow(_expected(model, apart, part), f"word bigint, item bigint, {' float, '.join(columns)} float")
                .groupBy("word", "item").agg(*[F.sum(s).alias(s) for s in columns]))

    def by_class(expected: DataFrame) -> np.ndarray:
        found, total = expected.where("item >= 0").toArrow(), np.zeros((model.end + 2 + STATES, STATES))
        total[found.column("item").to_numpy()] = np.stack([found.column(s).to_numpy() for s in columns], axis=1)
        return total

    def learn(total: np.ndarray) -> None:
        updated(model, total[model.end + 1], total[model.end + 2:], total[:model.end + 1])

    # every task sends a row for each class, so a part is read by no more tasks than run at once
    few = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    total = 0.0
    for part in range(START_PARTS):
        passages = _passages(1 / START_PARTS, part / START_PARTS)
        # a short text is one passage, so its own hash tells whether Python needs to see it
        crc, low = F.crc32("text"), part / START_PARTS * 2 ** 32
        some = few.where((F.length("text") > PASSAGE) | (crc >= low) & (crc < low + 2 ** 32 / START_PARTS + 1))
        total = FADE * total + by_class(expected_counts(some, False, passages))
        learn(total)
    for turn in range(PASSES):
        expected = keep(expected_counts(texts, turn == PASSES - 1))
        learn(by_class(expected))
    return model, _others(expected.where("item < 0"))


def _read(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The classes of each text's tokens, sums over the end mark and the frequent words, and its other words."""
        row = TaskContext.get().partitionId() << 40
        weight = np.log10(np.concatenate((model.counts, [1.0, model.end_count])) + 0.1)
        weight[model.rare] = 0
        for whole in batches:
            for batch in slices(whole, "text"):
                n = len(batch)
                ids, first = word_ids(batch.column("text"))
                classes = model.classes(ids)
                rare = classes == model.rare
                rare_first = np.concatenate(([0], np.cumsum(rare)))[first]
                tokens, bounds = with_ends(classes, first, model.end)
                owner = np.repeat(np.arange(n), np.diff(bounds))
                known = np.diff(first) - np.diff(rare_first) + (model.end_count > 0)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + n)), batch.column("doc_id"), batch.column("held_out"),
                    pa.array(np.diff(bounds)), pa.array(known), pa.array(np.bincount(owner, weight[tokens], n)),
                    pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((2 * bounds).astype(np.int32)),
                                                           pa.py_buffer(tokens.astype(np.uint16))]),
                    pa.ListArray.from_arrays(pa.array(rare_first, pa.int32()),
                                             pa.array(ids[rare].astype(np.int64)))],
                    names=["row", "doc_id", "held_out", "n_tokens", "known", "base", "tokens", "others"])
                row += n
    return run


def _chain(model: Model, others: Others):
    ratio = others.total / others.sums

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each text's likelihood, except for the frequencies of its other words within their class."""
        for whole in batches:
            for batch in slices(whole, "tokens", 4 << 20):
                tokens = [np.frombuffer(x, np.uint16) for x in batch.column("tokens").to_pylist()]
                bounds = np.concatenate(([0], np.cumsum([len(x) for x in tokens])))
                tokens = np.concatenate(tokens).astype(np.int64)
                rare = np.flatnonzero(tokens == model.rare)
                found = batch.column("states").flatten()
                size = batch.column("states").value_lengths().fill_null(0).to_numpy()
                place, states = np.divmod(found.to_numpy(), 1 << 32)
                place += np.repeat(np.searchsorted(rare, bounds[:-1]), size)
                states, at = np.unique(states, return_inverse=True)
                tokens[rare[place]] = model.end + 1 + at
                own = model.emit[model.rare] * ratio * (states[:, None] >> _BITS & 15)
                chain = recursions(model, tokens, bounds, emit=np.concatenate((model.emit, own))) / np.log(10)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c) for c in _SCORED] + [pa.array(chain)], names=[*_SCORED, "chain"])
    return run


_SCORED = ["doc_id", "held_out", "n_tokens", "known", "base", "more_known", "n_others", "weight"]


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text, under the model and under plain word frequencies.

    Trained on the rows where ``held_out`` is false.  Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``, one row per row of ``docs``.

    A null or empty text is the end mark alone.  Repeated rows are scored each,
    and count as often in training.  Other columns are ignored.  Without
    training rows no token is known and both scores still are finite.
    """
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    with shuffles_removed(docs.sparkSession):
        model, others = train(docs.where(~F.col("held_out")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = keep(docs.mapInArrow(_read(model), f"row bigint, doc_id {kind}, held_out boolean, n_tokens bigint, "
                "known bigint, base double, tokens binary, others array<bigint>"))
    states = F.shiftleft(F.col("pos").cast("bigint"), 32) + F.coalesce("states", F.lit(others.unseen))
    found = (rows.select("row", F.posexplode("others").alias("pos", "word")).join(others.table, "word", "left")
             .groupBy("row").agg(F.count("n").alias("more_known"), F.count("*").alias("n_others"),
                                 F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("weight"),
                                 F.collect_list(states).alias("states")))
    scored = (rows.drop("others").join(found, "row", "left").fillna(0, ["more_known", "n_others", "weight"])
              .mapInArrow(_chain(model, others), f"doc_id {kind}, held_out boolean, n_tokens bigint, known bigint, "
                          "base double, more_known bigint, n_others bigint, weight double, chain double"))
    total = float(np.log10(model.total + 0.1 * (model.distinct + 1)))
    return scored.select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.col("more_known")).alias("n_known"),
        F.lit(model.total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.col("weight") - F.col("n_tokens") * total).alias("base_score"),
        (F.col("chain") + F.col("weight") - F.col("n_others") * float(np.log10(others.total))).alias("score"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by a model that has learned from nine tenths of them."""
    return score_texts(read_table(spark, sf_dir, "documents"), fold("doc_id", 10) == 0)
