"""Packing documents into training sequences of several permitted lengths.

Each piece, largest first, goes to the open sequence with the least room that
still holds it.  Where none does, a new sequence is opened: for every permitted
length the pieces still to come are fitted in trial, and the length with the
least cost for each token wins.  In the end every sequence shrinks to the
smallest permitted length that holds its contents.

A task packs its rows in blocks of bounded size, so memory does not grow with the
table and no rows are shuffled.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.llm.tables import read_table

LENGTHS = (512, 1024, 2048, 4096, 8192)
BLOCK = 50_000        # pieces packed together
ATTENTION = 65_536    # length at which attention costs as much as all else


def cost(length: int) -> float:
    """Work of training on one sequence; attention grows with the square of the length."""
    return length * (1 + length / ATTENTION)


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> list[tuple[int, list[int]]]:
    """(length, indices of the pieces) for each sequence; no piece may exceed the largest length.

    Sets of sizes are integers with a bit for each size, so that the nearest
    size is found by bit arithmetic.
    """
    lengths = sorted(lengths)
    holding = lambda n: next(x for x in lengths if x >= n)
    left = Counter(sizes)
    present = sum(1 << s for s in left)
    open_by_room: dict[int, list[int]] = defaultdict(list)
    rooms, packed, filled = 0, [], []

    def cost_per_token(length: int, first: int) -> float:
        used, ahead = first, present
        while ahead := ahead & ((2 << (length - used)) - 1):
            size = ahead.bit_length() - 1
            used += size * min(left[size], (length - used) // size)
            ahead ^= 1 << size
        return cost(holding(used)) / used

    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[i]
        left[size] -= 1
        if not left[size]:
            present ^= 1 << size
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            k = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room = min((x for x in lengths if x >= size), key=lambda x: cost_per_token(x, size))
            k = len(packed)
            packed.append([])
            filled.append(0)
        packed[k].append(i)
        filled[k] += size
        if room > size:
            open_by_room[room - size].append(k)
            rooms |= 1 << (room - size)
    return [(holding(n), pieces) for n, pieces in zip(filled, packed)]


def _pack_rows(lengths: Sequence[int], id_type: pa.DataType):
    longest = max(lengths)

    def emit(first: int, ids: pa.Array, owner: np.ndarray, start: np.ndarray, size: np.ndarray):
        packed = pack(size.tolist(), lengths)
        order = np.array([i for _, pieces in packed for i in pieces], np.int64)
        ends = np.cumsum([0] + [len(pieces) for _, pieces in packed])
        pieces = pa.StructArray.from_arrays(
            [ids.take(pa.array(owner[order])), pa.array(start[order]), pa.array((start + size)[order])],
            names=["doc_id", "start", "end"])
        return pa.RecordBatch.from_arrays([
            pa.array(np.arange(first, first + len(packed))), pa.array([n for n, _ in packed], pa.int64()),
            pa.array(np.add.reduceat(size[order], ends[:-1])),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)],
            names=["sequence_id", "length", "n_tokens", "pieces"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id, ids, sizes, waiting = TaskContext.get().partitionId() << 40, [], [], 0

        def flush():
            tokens = np.concatenate(sizes)
            whole = pa.chunked_array(ids, id_type).combine_chunks()
            parts = -(-tokens // longest)   # a longer document is cut into full sequences and a rest
            owner = np.repeat(np.arange(len(tokens)), parts)
            start = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * longest
            for at in range(0, len(owner), BLOCK):
                part = slice(at, at + BLOCK)
                yield whole, owner[part], start[part], np.minimum(tokens[owner[part]] - start[part], longest)

        def emitted():
            nonlocal next_id
            for block in flush():
                batch = emit(next_id, *block)
                next_id += len(batch)
                yield batch

        for batch in batches:
            tokens = batch.column("n_tokens").to_numpy(zero_copy_only=False).astype(np.int64)
            some = tokens > 0
            ids.append(batch.column("doc_id").filter(pa.array(some)))
            sizes.append(tokens[some])
            waiting += int(some.sum())
            if waiting >= BLOCK:
                yield from emitted()
                ids, sizes, waiting = [], [], 0
        if waiting:
            yield from emitted()
    return run


def pack_documents(docs: DataFrame, n_tokens: Column, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Training sequences that hold every token of every document once.

    ``n_tokens`` gives the tokens of each row; rows with null or no tokens take
    no room.  Returns ``sequence_id``, ``length`` (a permitted one), ``n_tokens``
    (the rest is padding) and ``pieces``, each with ``doc_id`` and the range of its
    tokens, ``start`` to ``end`` (exclusive).

    Only a document longer than the largest length is cut.  Repeated rows and
    null ids are packed like any other, other columns are ignored, and an empty
    table gives no sequences.
    """
    from pyspark.sql.pandas.types import to_arrow_type
    kind = docs.schema["doc_id"].dataType
    rows = docs.select("doc_id", F.coalesce(n_tokens.cast("bigint"), F.lit(0)).alias("n_tokens"))
    return rows.mapInArrow(
        _pack_rows(tuple(lengths), to_arrow_type(kind)),
        "sequence_id bigint, length bigint, n_tokens bigint, "
        f"pieces array<struct<doc_id:{kind.simpleString()},start:bigint,end:bigint>>")


def words_and_end(text: str = "text") -> Column:
    """Tokens of a text: its words, parted by white space, and one end mark; null has the end mark alone."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 512 to 8,192 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), words_and_end())
