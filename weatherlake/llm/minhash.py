"""Near-duplicate documents by fast similarity sketching, banding and exact comparison.

A document is the set of its distinct five-word shingles.  The steps:

1. Documents with equal sets form one class, found by a 128-bit digest of the
   set; from here on a class counts once, however many copies it has.
2. Each class gets a sketch: in rounds, every shingle is thrown into a hashed
   bin, and a bin keeps the first round's least value.  Later rounds visit the
   bins in turn, so that each bin is filled even for a single shingle.
3. Rows of the sketch form bands; classes that agree in a band share a bucket.
   A bucket is joined to the group of its least class, so the rows grow with
   the members, not with their pairs.
4. Groups are compared exactly on the full sets.  A large group is dealt into
   chunks and each task compares two chunks, so any size of group is spread.
   Links leave a task as a spanning forest.
5. Linked classes are merged into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.llm.components import connected_components
from weatherlake.llm.tables import broadcast_if_small, keep, read_table, row_keys, split_off
from weatherlake.llm.words import mix, slices, word_ids

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 5      # a pair of similarity 0.85 misses all bands once in 10**8 pairs
CELL_SHINGLES = 250_000       # shingles of one chunk of a large group
CELL_CLASSES = 2_000          # and its classes, which short texts reach first
BLOCK = 1_024                 # classes compared with all others at once
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0x27D4EB2F165667C5, 0xD6E8FEB86659FD93], dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; fewer than five words make one shingle."""
    ids, first = word_ids(texts)
    n = max(0, len(ids) - SHINGLE_WORDS + 1)
    spans = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        spans += ids[k:k + n] * _ODD[k]
    spans = mix(spans)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE_WORDS:
            sets.append(np.unique(spans[a:b - SHINGLE_WORDS + 1]))
        else:
            few = (ids[a:b] * _ODD[:b - a]).sum(dtype=np.uint64, keepdims=True) if b > a else ids[:0]
            sets.append(mix(few + np.uint64(b - a)))
    return sets


def sketch(sets: list[np.ndarray], size: int) -> np.ndarray:
    """A row of ``size`` coordinates for each non-empty set; two sets agree in a coordinate
    with a probability equal to their similarity."""
    n = len(sets)
    items = np.concatenate(sets) if n else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    empty = np.uint64((1 << 64) - 1)
    bins = np.full((n, size), empty)
    flat = bins.reshape(-1)
    for turn in range(2 * size):
        h = mix(items + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        if turn < size:
            place = ((h & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        else:
            place = turn - size
        np.minimum.at(flat, owner * size + place, np.uint64(turn << 32) | (h >> np.uint64(32)))
        open_ = (bins == empty).any(axis=1)
        if not open_.any():
            break
        still = open_[owner]
        items, owner = items[still], owner[still]
    return bins


def _class_of(shingles: np.ndarray) -> bytes:
    """A 128-bit digest of a set, the same for equal sets only."""
    sums = np.array([shingles.sum(dtype=np.uint64), mix(shingles ^ _ODD[1]).sum(dtype=np.uint64)])
    return mix(sums + np.uint64(len(shingles))).tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, class, n_shingles, buckets)."""
    for whole in batches:
        for batch in slices(whole, "text"):
            sets = shingle_sets(batch.column("text"))
            sizes = np.array([len(s) for s in sets])
            full = [s for s in sets if len(s)]
            marks = [_class_of(s) for s in sets]
            rows = sketch(full, BANDS * BAND_ROWS).reshape(len(full), BANDS, BAND_ROWS)
            keys = mix((rows * _ODD[:BAND_ROWS]).sum(axis=2, dtype=np.uint64)
                       + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)
            ends = np.concatenate(([0], np.cumsum(sizes > 0))) * BANDS
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(marks, pa.binary()), pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.reshape(-1)))],
                names=["doc_id", "class", "n_shingles", "buckets"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text) to (class, shingles)."""
    for whole in batches:
        for batch in slices(whole, "text"):
            sets = shingle_sets(batch.column("text"))
            ends = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
            yield pa.RecordBatch.from_arrays([
                pa.array([_class_of(s) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                         pa.array(np.concatenate(sets).astype(np.int64)))],
                names=["class", "shingles"])


def linked_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the pairs whose intersection is at least ``percent`` % of their union."""
    n = len(sets)
    size = np.array([len(s) for s in sets], dtype=np.int64)
    if n == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        linked = 100 * common >= percent * (size.sum() - common)
        return np.zeros(int(linked), np.int64), np.ones(int(linked), np.int64)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    row, place = np.repeat(np.arange(n), size)[shared], (np.cumsum(seen > 1) - 1)[column[shared]]
    first, second = [], []
    for start in range(0, n, BLOCK):   # these rows with themselves and all later ones
        at = np.searchsorted(row, start)
        rows, places = row[at:] - start, place[at:]
        own = np.zeros(int((seen > 1).sum()), bool)
        own[places[:np.searchsorted(rows, BLOCK)]] = True
        rows, places = rows[own[places]], (np.cumsum(own) - 1)[places[own[places]]]
        order = np.argsort(places, kind="stable")
        rows, places = rows[order], places[order]
        common = np.zeros((min(BLOCK, n - start), n - start), np.float32)
        for left in range(0, int(own.sum()), 2048):
            lo, hi = np.searchsorted(places, [left, left + 2048])
            part = np.zeros((n - start, min(2048, int(own.sum()) - left)), np.float32)
            part[rows[lo:hi], places[lo:hi] - left] = 1
            common += part[:BLOCK] @ part.T
        common = np.rint(common).astype(np.int64)
        union = size[start:start + BLOCK, None] + size[None, start:] - common
        a, b = np.nonzero(np.triu(100 * common >= percent * union, 1))
        first.append(a + start)
        second.append(b + start)
    return np.concatenate(first), np.concatenate(second)


def _link(percent: int):
    def compare(cell: pa.Table) -> pa.Table:
        """One task's share of a group to links (a, b) that span its components."""
        names = cell.column("class").to_pylist()
        sets = [s.values.to_numpy().view(np.uint64) for s in cell.column("shingles")]
        root = np.arange(len(names))
        a, b = linked_pairs(sets, percent)
        while True:  # every node takes the least root among its neighbours until none changes
            before = root.copy()
            np.minimum.at(root, a, root[b])
            np.minimum.at(root, b, root[a])
            root = root[root]
            if (root == before).all():
                break
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": pa.array([names[i] for i in moved], pa.binary()),
                         "b": pa.array([names[root[i]] for i in moved], pa.binary())})
    return compare


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents: ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` per row.

    Two documents are linked if their shingle sets share at least ``percent`` %
    of their union; a component holds all documents that links connect, and is
    named by its least ``doc_id``, the one that is kept.

    A null, empty or blank text has no shingles and is linked with nothing.
    Rows that repeat a document are its copies.  A row without ``doc_id`` is
    grouped like any other and kept only where its whole group has no id.  Other
    columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = keep(docs.mapInArrow(
        _describe, f"doc_id {kind}, class binary, n_shingles bigint, buckets array<bigint>"))

    filled = rows.where("n_shingles > 0")
    classes = filled.groupBy("class").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))

    # one row per class and bucket; repeats from copies fall away before the shuffle
    members = filled.select("class", "n_shingles", F.explode("buckets").alias("bucket")).distinct()
    hubs = members.groupBy("bucket").agg(F.min("class").alias("hub"), F.max("class").alias("last"))
    groups = keep(members.join(hubs.where("hub < last").drop("last"), "bucket")
                  .select("hub", "class", "n_shingles").distinct())

    # the full sets of the classes that have company, from one document of each
    sources = keep(classes.join(groups.select("class").distinct(), "class")
                   .select(F.col("first_id").alias("id")).distinct())
    sets = (docs.join(broadcast_if_small(sources), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
            .select("text").mapInArrow(_full_sets, "class binary, shingles array<bigint>")
            # rows may repeat id and text; the join below needs the same shuffle
            .groupBy("class").agg(F.first("shingles").alias("shingles")))

    parts = groups.groupBy("hub").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / CELL_SHINGLES, F.count("*") / CELL_CLASSES)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    cells = (groups.join(parts, "hub").withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("hub", "class", F.least("part", "other").alias("i"),
                     F.greatest("part", "other").alias("j")))
    links = (cells.join(sets, "class").groupBy("hub", "i", "j")
             .applyInArrow(_link(percent), "a binary, b binary"))

    roots = connected_components(links).withColumnRenamed("node", "class")
    named = (classes.join(roots, "class", "left")
             .where("copies > 1 or root is not null")
             .withColumn("root", F.coalesce("root", "class")))
    names = named.groupBy("root").agg(F.min("first_id").alias("component"))
    moved = named.join(names, "root").select("class", "component")
    component = F.coalesce("component", "doc_id")
    return (rows.join(moved, "class", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group, with all its columns: the one with the least ``doc_id``.

    Of rows that repeat id and text one stays.  Texts without words are in no
    group and all stay, unless the whole row's id and text repeat.
    """
    found = keep(near_duplicates(row_keys(docs), percent).groupBy("doc_id").agg(
        F.max("kept").alias("kept"), (F.count("*") > 1).alias("repeated")))
    rest, _ = split_off(docs, found.where("repeated or not kept"))
    _, repeated = split_off(docs, found.where("repeated and kept"))
    return rest.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, at a similarity of 0.85."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), percent=85)
