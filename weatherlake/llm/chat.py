"""Conversations as token sequences for training a chat model.

Roles and texts are encoded separately and joined by reserved ids, so no text
can open or close a turn.  Control strings that occur in a text are escaped as
well: a reader who decodes the ids to text can still tell them from the marks.
The loss mask, which covers the text of the assistant's turns, follows from
running sums over the segments' lengths.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlake.llm.words import slices

# How the public rank files split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")   # before the role, before the text, behind it
LEARNED_ROLE = "assistant"
ROW_TOKENS = 1 << 20     # a conversation of more tokens goes on in further rows

_ESCAPE = re.compile(r"<(\\*\|im_(?:start|sep|end)\|>)")
_UNESCAPE = re.compile(r"<\\(\\*\|im_(?:start|sep|end)\|>)")


def escape(text: str) -> str:
    """Put a backslash into each control string, and one more into each that has some already."""
    return _ESCAPE.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"<\1", text)


def read_tokenizer(ranks_file: str) -> tiktoken.Encoding:
    """A tokenizer from a rank file; the control strings take the first free ids."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    first = max(ranks.values()) + 1
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={c: first + k for k, c in enumerate(CONTROLS)})


def _reserved(tokenizer: tiktoken.Encoding) -> list[int]:
    return [tokenizer.encode_single_token(c) for c in CONTROLS]


def _encode(tokenizer: tiktoken.Encoding):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                ids = lambda name: pa.array([tokenizer.encode_ordinary(escape(t or ""))
                                             for t in batch.column(name).to_pylist()], pa.list_(pa.int32()))
                learned = pa.array([r == LEARNED_ROLE for r in batch.column("role").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id"), batch.column("turn"), ids("role"), ids("text"), learned],
                    names=["conv_id", "turn", "role", "text", "learned"])
    return run


def splice(reserved: list[int], role: pa.ListArray, text: pa.ListArray,
           learned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids of all turns, their loss mask, where each turn ends)."""
    sizes = np.ones((len(role), 5), np.int64)
    sizes[:, 1], sizes[:, 3] = role.value_lengths().to_numpy(), text.value_lengths().to_numpy()
    ends = np.cumsum(sizes).reshape(-1, 5)
    starts = ends - sizes
    ids = np.empty(ends[-1, -1], np.int32)
    for segment, mark in zip((0, 2, 4), reserved):
        ids[starts[:, segment]] = mark
    for segment, part in ((1, role), (3, text)):
        size = sizes[:, segment]
        ids[np.repeat(ends[:, segment] - np.cumsum(size), size) + np.arange(size.sum())] = part.flatten().to_numpy()
    edges = np.zeros(len(ids), np.int8)
    edges[starts[learned, 3]] += 1       # an empty text starts and ends at the mark behind it
    edges[ends[learned, 3]] -= 1
    return ids, np.cumsum(edges, dtype=np.int8) > 0, ends[:, -1]


def _assemble(reserved: list[int], row_tokens: int):
    names = ["conv_id", "part", "input_ids", "loss_mask"]

    def rows(turns: pa.RecordBatch, firsts: list[int]) -> pa.RecordBatch:
        """One row for each run of turns that starts at one of ``firsts``."""
        ids, mask, ends = splice(reserved, turns.column("role"), turns.column("text"),
                                 turns.column("learned").to_numpy(zero_copy_only=False))
        offsets = pa.array(np.append(0, ends)[[*firsts, len(turns)]], pa.int32())
        return pa.RecordBatch.from_arrays(
            [turns.column("conv_id").take(pa.array(firsts)), turns.column("part").take(pa.array(firsts)),
             pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.ListArray.from_arrays(offsets, pa.array(mask))],
            names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, before, waiting = object(), 0, None
        for whole in batches:
            parts = []
            lengths = zip(whole.column("role").value_lengths().to_pylist(),
                          whole.column("text").value_lengths().to_pylist())
            for conv_id, (role, text) in zip(whole.column("conv_id").to_pylist(), lengths):
                if conv_id != conversation:
                    conversation, before = conv_id, 0
                parts.append(before // row_tokens)
                before += role + text + len(CONTROLS)
            turns = whole.append_column("part", pa.array(parts, pa.int32()))
            if waiting is not None:
                turns = pa.concat_batches([waiting, turns])
            keys = list(zip(turns.column("conv_id").to_pylist(), turns.column("part").to_pylist()))
            firsts = [k for k, key in enumerate(keys) if k == 0 or key != keys[k - 1]]
            if len(firsts) > 1:
                yield rows(turns.slice(0, firsts[-1]), firsts[:-1])
            waiting = turns.slice(firsts[-1]) if firsts else waiting   # it may go on in the next batch
        if waiting is not None and len(waiting):
            yield rows(waiting, [0])
    return run


def format_conversations(conversations: DataFrame, tokenizer: tiktoken.Encoding,
                         row_tokens: int = ROW_TOKENS) -> DataFrame:
    """``conv_id``, ``part``, ``input_ids`` and ``loss_mask`` of each conversation.

    Turns follow the column ``turn``, null first; equal ones are ordered by role
    and text, and repeated rows are repeated turns.  Null roles and texts count as
    empty, and turns without a ``conv_id`` are one conversation.  Other columns are
    ignored.

    Texts are encoded where they are read, before turns are brought together.  A
    conversation is one row, ``part`` 0.  One of more than ``row_tokens`` tokens goes
    on in further rows, each starting with a turn, so memory stays bounded; the
    rows of a conversation lie in one partition in order.
    """
    kinds = {c: conversations.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    ids = "array<int>"
    turns = conversations.select("conv_id", "turn", "role", "text").mapInArrow(
        _encode(tokenizer), f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role {ids}, text {ids}, learned boolean")
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_assemble(_reserved(tokenizer), row_tokens),
                        f"conv_id {kinds['conv_id']}, part int, input_ids {ids}, loss_mask array<boolean>"))


def read_turns(tokenizer: tiktoken.Encoding, ids: np.ndarray, mask: np.ndarray) -> Iterator[tuple[str, str, str]]:
    """(role, text, text under the mask) of each turn of a formatted row."""
    start, middle, end = (np.flatnonzero(ids == mark) for mark in _reserved(tokenizer))
    read = lambda part: unescape(tokenizer.decode(part.tolist()))
    for a, b, c in zip(start, middle, end):
        text = ids[b + 1:c]
        yield read(ids[a + 1:b]), read(text), read(text[mask[b + 1:c]])


def conversation_digests(formatted: DataFrame, tokenizer: tiktoken.Encoding) -> DataFrame:
    """What can be read back from formatted conversations, to check them against their source.

    ``n_turns``; ``turns_sha256`` of role, line feed, text, line feed for each turn;
    ``loss_chars`` and ``loss_sha256`` of the text under the mask; and
    ``formatted_chars``, the length with marks and escapes.  Takes the rows as
    ``format_conversations`` returns them.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current = [], None
        for batch in batches:
            for conv_id, part, ids, mask in zip(*(batch.column(k) for k in range(4))):
                if part.as_py() == 0:
                    if current:
                        done.append(current)
                    current = [conv_id.as_py(), 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                for role, text, learned in read_turns(tokenizer, ids, mask):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                    current[3] += len(learned)
                    current[4].update(learned.encode())
                current[5] += len(tokenizer.decode(ids.tolist()))
            yield finished(done, batch.schema)
            done = []
        if current:
            yield finished([current], batch.schema)

    def finished(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
        rows = [[v.hexdigest() if hasattr(v, "hexdigest") else v for v in row] for row in rows]
        kinds = [schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                          names=names)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "part", "input_ids", "loss_mask").mapInArrow(
        run, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
             "formatted_chars bigint")
