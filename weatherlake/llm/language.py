"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads each word, with a mark before and after it, from both ends and
gives a language distribution at every byte.  A document's distribution pools
the logarithms over all its positions.  As the state starts afresh at each word,
equal words give equal results: a task runs the network once for each distinct
word and counts it as often as it occurs.

Training is backpropagation through time in numpy, on words of a sample of
labelled documents.  Each language has its own sample, so rare ones are learned too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.llm.tables import fold, keep, read_table
from weatherlake.llm.words import slices, word_spans

TRAINING_DOCUMENTS = 2_500   # about as many different texts of each language are used, or all it has
TRAINING_WORDS = 6_000       # frequent words learned for each language
LONGEST = 24                 # bytes read at once; longer words are read in parts
HIDDEN = 12
EPOCHS, BATCH, RATE = 8, 128, 0.01
EDGE = 32                    # the mark around words, a space
REMEMBERED = 1_000_000       # words whose results a task keeps before it starts anew

Weights = dict[str, np.ndarray]


def initial(languages: int) -> Weights:
    rng = np.random.default_rng(3)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    made = {"out": draw(2 * HIDDEN, languages), "out_bias": np.zeros(languages, np.float32)}
    for side in ("right", "left"):
        made |= {f"{side}_in": draw(256, 3 * HIDDEN), f"{side}_gates": draw(HIDDEN, 2 * HIDDEN),
                 f"{side}_new": draw(HIDDEN, HIDDEN)}
    return made


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def run_side(w: Weights, side: str, steps: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each byte (steps, words, hidden) and what the backward pass needs."""
    h, states, trace = np.zeros((steps.shape[1], HIDDEN), np.float32), [], []
    for byte in steps:
        x = w[f"{side}_in"][byte]
        gates = _sigmoid(x[:, :2 * HIDDEN] + h @ w[f"{side}_gates"])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN:] + (reset * h) @ w[f"{side}_new"])
        trace.append((byte, h, update, reset, new))
        h = h + update * (new - h)
        states.append(h)
    return np.stack(states), trace


def label_positions(w: Weights, words: np.ndarray) -> np.ndarray:
    """Log probabilities (words, positions, languages) for words of equal length, as bytes."""
    right, _ = run_side(w, "right", words.T)
    left, _ = run_side(w, "left", words.T[::-1])
    logits = np.concatenate((right, left[::-1]), axis=2) @ w["out"] + w["out_bias"]
    top = logits.max(axis=2, keepdims=True)
    return (logits - top - np.log(np.exp(logits - top).sum(axis=2, keepdims=True))).transpose(1, 0, 2)


def gradients(w: Weights, words: np.ndarray, wanted: np.ndarray) -> Weights:
    """Backpropagation through time of the mean cross entropy over all positions."""
    (right, right_trace), (left, left_trace) = (run_side(w, "right", words.T), run_side(w, "left", words.T[::-1]))
    both = np.concatenate((right, left[::-1]), axis=2)
    logits = both @ w["out"] + w["out_bias"]
    shares = np.exp(logits - logits.max(axis=2, keepdims=True))
    error = (shares / shares.sum(axis=2, keepdims=True) - wanted) / np.float32(words.size)
    grads = {k: np.zeros_like(v) for k, v in w.items()}
    grads["out"] = np.einsum("tnh,tnc->hc", both, error)
    grads["out_bias"] = error.sum(axis=(0, 1))
    back = error @ w["out"].T
    for side, trace, toward in (("right", right_trace, back[:, :, :HIDDEN]),
                                ("left", left_trace, back[::-1, :, HIDDEN:])):
        carry = np.zeros_like(toward[0])
        for (byte, h, update, reset, new), extra in zip(reversed(trace), toward[::-1]):
            carry = carry + extra
            d_new = carry * update * (1 - new ** 2)
            d_kept = d_new @ w[f"{side}_new"].T
            d_gates = np.concatenate((carry * (new - h) * update * (1 - update),
                                      d_kept * h * reset * (1 - reset)), axis=1)
            grads[f"{side}_new"] += (reset * h).T @ d_new
            grads[f"{side}_gates"] += h.T @ d_gates
            np.add.at(grads[f"{side}_in"], byte, np.concatenate((d_gates, d_new), axis=1))
            carry = carry * (1 - update) + d_kept * reset + d_gates @ w[f"{side}_gates"].T
    return grads


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(indices, byte matrix) for the words of each length, with the marks around them."""
    size = np.array([len(x) for x in words])
    for n in np.unique(size):
        rows = np.flatnonzero(size == n)
        letters = np.frombuffer(b"".join(words[i] for i in rows), np.uint8).reshape(len(rows), n)
        yield rows, np.pad(letters, ((0, 0), (1, 1)), constant_values=EDGE)


def train(words: list[bytes], counts: np.ndarray) -> Weights:
    """Fit the network to words and their counts by language (words, languages), with Adam."""
    shares = (counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    w, rng, step = initial(counts.shape[1]), np.random.default_rng(4), 0
    slow, fast = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    groups = list(by_length(words))
    for epoch in range(EPOCHS):
        batches = [(letters[part], rows[part]) for rows, letters in groups
                   for part in np.array_split(rng.permutation(len(rows)), -(-len(rows) // BATCH))]
        for k in rng.permutation(len(batches)):
            letters, rows = batches[k]
            step += 1
            for name, g in gradients(w, letters, shares[rows][None]).items():
                slow[name] = 0.9 * slow[name] + 0.1 * g
                fast[name] = 0.99 * fast[name] + 0.01 * g * g
                rate = RATE * (1 - epoch / EPOCHS) * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                w[name] = w[name] - np.float32(rate) * slow[name] / (np.sqrt(fast[name]) + 1e-8)
    return w


def _parts(word: bytes) -> list[bytes]:
    return [word[i:i + LONGEST] for i in range(0, len(word), LONGEST)]


def _words_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, languages = batch.column("text"), batch.column("lang").to_pylist()
        for part, starts, ends, ids, owner in word_spans(texts):
            names, code = np.unique(np.array([languages[i] for i in owner], dtype=object).astype(str),
                                    return_inverse=True)
            _, at, n = np.unique(ids + code.astype(np.uint64), return_index=True, return_counts=True)
            raw = part.tobytes()
            # unspaced scripts have whole sentences as words: every part of them counts, as in scoring
            found = [(names[code[i]], piece, k) for i, k in zip(at, n.tolist()) for piece in _parts(raw[starts[i]:ends[i]])]
            yield pa.RecordBatch.from_arrays([
                pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.binary()),
                pa.array([f[2] for f in found], pa.int64())], names=["lang", "word", "n"])


def fit(docs: DataFrame) -> tuple[list[str], Weights]:
    """Learn from the columns ``text`` and ``lang``; rows without either are skipped."""
    docs = docs.select("text", "lang").where("text is not null and lang is not null")
    # copies are chosen together, so different texts are counted: a language of many copies is never left out
    shares = docs.groupBy("lang").agg((TRAINING_DOCUMENTS / F.approx_count_distinct(F.crc32("text"))).alias("share"))
    counts = keep(docs.join(F.broadcast(shares), "lang").where(F.crc32("text") < F.col("share") * 2 ** 32)
                  .select("text", "lang").mapInArrow(_words_by_language, "lang string, word binary, n bigint")
                  .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    languages = sorted(r[0] for r in counts.select("lang").distinct().collect())
    table: dict[bytes, np.ndarray] = {}
    for k, name in enumerate(languages):
        for r in counts.where(F.col("lang") == name).orderBy(F.desc("n"), "word").limit(TRAINING_WORDS).collect():
            table.setdefault(bytes(r["word"]), np.zeros(len(languages)))[k] = r["n"]
    if not languages:
        return [], {}
    return languages, train(list(table), np.array(list(table.values())))


def _identify(languages: list[str], w: Weights):
    def word_scores(words: list[bytes]) -> np.ndarray:
        """Summed log probabilities over the positions of each word (words, languages)."""
        parts = [_parts(x) for x in words]
        owner = np.repeat(np.arange(len(words)), [len(p) for p in parts])
        flat = [p for several in parts for p in several]
        scores, total = np.zeros((len(flat), len(languages))), np.zeros((len(words), len(languages)))
        for rows, letters in by_length(flat):
            for at in range(0, len(rows), 4096):
                scores[rows[at:at + 4096]] = label_positions(w, letters[at:at + 4096]).sum(axis=1)
        np.add.at(total, owner, scores)
        return total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_scores = np.empty(0, np.uint64), np.empty((0, len(languages)))
        for whole in batches:
            for batch in slices(whole, "text"):
                if len(known) > REMEMBERED:
                    known, known_scores = known[:0], known_scores[:0]
                seen: dict[int, bytes] = {}
                owners, ids, sizes = [], [], []
                for part, starts, ends, word, owner in word_spans(batch.column("text")):
                    distinct, at = np.unique(word, return_index=True)
                    new = ~np.isin(distinct, known, assume_unique=True)
                    distinct, at, raw = distinct[new], at[new], part.tobytes()
                    for h, i in zip(distinct.tolist(), at.tolist()):
                        if h not in seen:
                            seen[h] = raw[starts[i]:ends[i]]
                    owners.append(owner), ids.append(word), sizes.append(ends - starts)
                total = np.zeros((len(batch), len(languages)))
                positions = np.ones(len(batch))
                if ids:
                    owner = np.concatenate(owners)
                    known = np.concatenate((known, np.fromiter(seen, np.uint64, len(seen))))
                    known_scores = np.concatenate((known_scores, word_scores(list(seen.values()))))
                    order = np.argsort(known)
                    known, known_scores = known[order], known_scores[order]
                    scores = known_scores[np.searchsorted(known, np.concatenate(ids))]
                    for k in range(len(languages)):
                        total[:, k] = np.bincount(owner, scores[:, k], len(batch))
                    positions += np.bincount(owner, np.concatenate(sizes), len(batch))
                # positions of one word are not independent: they count as a root of their number
                total /= np.sqrt(positions)[:, None]
                shares = np.exp(total - total.max(axis=1, keepdims=True))
                shares /= shares.sum(axis=1, keepdims=True)
                best = shares.argmax(axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), batch.column("held_out"), batch.column("has_letter"),
                    pa.array([languages[k] for k in best]), pa.array(shares.max(axis=1))],
                    names=["doc_id", "held_out", "has_letter", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """The language of every text: ``doc_id``, ``held_out``, ``lang_pred``, ``score`` (0 to 1).

    Learns from ``text`` and ``lang`` of the rows where ``held_out`` is false.  A
    null text, or one without any letter, is ``und`` with score 0, and so is
    every text if there is nothing to learn from.  Equal texts have equal
    results; other columns are ignored.
    """
    languages, w = fit(docs.where(~held_out))
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", "text", held_out.alias("held_out"), letter.alias("has_letter"))
    if not languages:
        return rows.select("doc_id", "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(_identify(languages, w), f"doc_id {kind}, held_out boolean, "
                            "has_letter boolean, lang_pred string, score double")
    return found.select("doc_id", "held_out",
                        F.when(F.col("has_letter"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of all documents, learned from two thirds of them."""
    return identify_languages(read_table(spark, sf_dir, "documents"), fold("doc_id", 3) == 1)
