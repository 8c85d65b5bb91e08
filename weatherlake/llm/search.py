"""Ranked lexical search of a corpus for the texts of a set of items.

Each document is a row of an index: its number of terms and how often each term
that is asked for occurs in it.  Documents with the same length normaliser form
a stratum.  Within one, a term's score depends on its frequency only, so it is
computed once for all documents that share the frequency, and the highest
frequency bounds what the stratum can add to an item's score.  Strata are
visited from the highest bound down until no other can reach the best documents
found so far.  Every task keeps its best documents of each item, and these are
merged.

Scores are whole numbers, so they don't depend on the order of additions.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherlake.llm.tables import keep, read_table
from weatherlake.llm.words import slices

TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
PIECE = 1 << 20            # bytes of a text that are split into terms at once
ITEM_BYTES = 16 << 20      # texts of items that are looked up in one pass over the corpus


def term_counts(text: bytes) -> Counter:
    """How often each term occurs; bytes lower-case A-Z only."""
    counts, at = Counter(), 0
    while at < len(text):
        end = min(at + PIECE, len(text))
        rest = TERM.match(text, end)
        end = rest.end() if rest else end
        counts.update(TERM.findall(text[at:end].lower()))
        at = end
    return counts


def index_documents(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` terms, and ``terms`` with their ``counts`` for the terms that have a number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                size, terms, counts = [], [], []
                for text in batch.column("text").cast(pa.large_binary()):
                    found = term_counts(text.as_py() or b"")
                    asked = [t for t in found if t in numbers]
                    size.append(found.total())
                    terms.append([numbers[t] for t in asked])
                    counts.append([found[t] for t in asked])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                     pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "counts"])

    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(run, "doc_id bigint, n bigint, terms array<int>, counts array<bigint>").where("n > 0"))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start to before its end."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


class Strata:
    """The postings of some documents by term, stratum and frequency."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tf: np.ndarray):
        doc = np.repeat(np.arange(len(ids)), sizes)
        levels, stratum = np.unique(m, return_inverse=True)
        order = np.lexsort((tf, stratum[doc], terms))
        self.ids, self.doc, self.n_strata = ids, doc[order], len(levels)
        terms, stratum, tf = terms[order], stratum[doc][order], tf[order]
        new_group = np.append(True, (np.diff(terms) != 0) | (np.diff(stratum) != 0))[:len(terms)]
        new_run = new_group | np.append(True, np.diff(tf) != 0)[:len(terms)]
        runs, self.starts = np.flatnonzero(new_run), np.flatnonzero(new_group)
        impact = 10**9 * tf[runs] // (1000 * tf[runs] + 12 * levels[stratum[runs]])
        self.impact = np.repeat(impact, np.diff(np.append(runs, len(terms))))
        self.ends = np.append(self.starts[1:], len(terms))[:len(self.starts)]
        self.term, self.stratum = terms[self.starts], stratum[self.starts]
        self.top = self.impact[self.ends - 1]

    def best(self, terms: np.ndarray, weights: np.ndarray, most: int,
             found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The best (scores, ids) for an item among these documents and those ``found`` before."""
        low, high = np.searchsorted(self.term, terms), np.searchsorted(self.term, terms, side="right")
        groups, weight = _ranges(low, high), np.repeat(weights, high - low)
        bound = np.zeros(self.n_strata, np.int64)
        np.add.at(bound, self.stratum[groups], weight * self.top[groups])
        order, at, step = np.argsort(-bound, kind="stable"), 0, 1
        while at < len(order):
            least = max(1, found[0][-1]) if len(found[0]) == most else 1
            visit = np.zeros(self.n_strata, bool)
            visit[order[at:at + step]] = bound[order[at:at + step]] >= least
            if not visit.any():
                break
            chosen = visit[self.stratum[groups]]
            starts, ends = self.starts[groups[chosen]], self.ends[groups[chosen]]
            places, score = _ranges(starts, ends), np.zeros(len(self.ids), np.int64)
            np.add.at(score, self.doc[places], np.repeat(weight[chosen], ends - starts) * self.impact[places])
            hits = np.flatnonzero(score >= least)
            scores, ids = np.append(found[0], score[hits]), np.append(found[1], self.ids[hits])
            first = np.lexsort((ids, -scores))[:most]
            found, at, step = (scores[first], ids[first]), at + step, 4 * step
        return found


def _best_documents(queries: list[tuple[np.ndarray, np.ndarray]], most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        found = [(none, none)] * len(queries)
        for batch in batches:
            terms, counts = batch.column("terms"), batch.column("counts")
            strata = Strata(batch.column("doc_id").to_numpy(), batch.column("m").to_numpy(),
                            terms.value_lengths().to_numpy(), terms.flatten().to_numpy(), counts.flatten().to_numpy())
            found = [strata.best(*query, most, best) for query, best in zip(queries, found)]
        for item, (scores, ids) in enumerate(found):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), item, np.int32)), pa.array(ids), pa.array(scores)],
                names=["item", "doc_id", "score"])
    return run


def _search_block(docs: DataFrame, items: DataFrame, most: int) -> DataFrame:
    spark, asked = docs.sparkSession, {}
    for row in items.collect():
        asked.setdefault(row["item_id"], Counter()).update(term_counts((row["text"] or "").encode()))
    numbers = {term: k for k, term in enumerate(sorted(set().union(*asked.values())))}
    index = keep(index_documents(docs, numbers))
    n, total = index.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding.get(k, 0) + 1))) for t, k in numbers.items()}
    queries = []
    for counts in asked.values():
        terms = sorted(counts, key=numbers.get)
        queries.append((np.array([numbers[t] for t in terms], np.int32),
                        np.array([counts[t] * weights[t] for t in terms], np.int64)))
    best = (index.where("doc_id is not null and size(terms) > 0")
            .withColumn("m", F.expr(f"75 + (25 * n * {n}L) div {total}L")).sortWithinPartitions("m")
            .mapInArrow(_best_documents(queries, most), "item int, doc_id bigint, score bigint"))
    place = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame(list(enumerate(asked)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return (best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= most)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    All documents are ranked.  Only scores above 0 are returned, and equal ones
    go by ``doc_id``.  Texts that share an ``item_id`` are one item; repeated rows
    of items count once, those of documents each.  Null texts and texts without
    terms match nothing.  Documents without an id count in the statistics but
    can't be returned.  Other columns are ignored.

    The items are split into blocks of about ``ITEM_BYTES`` of text, each of
    which takes one pass over the documents.
    """
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // ITEM_BYTES
    return reduce(DataFrame.unionByName, (
        _search_block(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), most)
        for b in range(blocks)))


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
