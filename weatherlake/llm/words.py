"""Words of a batch of texts as 64-bit ids, computed on whole Arrow buffers.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Its id is a polynomial hash, so equal words have equal ids in every task and
no vocabulary has to be shared between tasks.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE = 1 << 18  # bytes hashed at once; a piece ends between words
_FACTOR = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODE = np.random.default_rng(20).integers(1, 1 << 64, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the factor and of its inverse, modulo 2**64."""
    def run(base: int) -> np.ndarray:
        steps = np.full(n, base & _MASK, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)
    return run(_FACTOR), run(pow(_FACTOR, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts (null: empty) and where each starts, with the end last."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(texts: pa.Array):
    """Yield (lower-cased bytes, starts, ends, id of each word, text of each word) piece by piece.

    Starts and ends count from the piece's first byte.  Pieces follow the order
    of the texts; one of more than ``PIECE`` bytes is cut between words.
    """
    data, offsets = text_buffer(texts)
    at = 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data) and not _SPACE[data[end]]:  # to the end of the word
            gap = np.flatnonzero(_SPACE[data[end:end + 4096]])
            end = end + int(gap[0]) if len(gap) else min(end + 4096, len(data))
        part = _LOWER[data[at:end]]
        inside = ~_SPACE[part]
        first = np.zeros(len(part), dtype=bool)
        first[0] = True
        bounds = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        first[bounds] = True
        start = inside & (first | np.concatenate(([True], ~inside[:-1])))
        stop = inside & np.concatenate((~inside[1:] | first[1:], [True]))
        starts, ends = np.flatnonzero(start), np.flatnonzero(stop) + 1
        power, inverse = _powers(1 << (max(len(part), PIECE) - 1).bit_length())
        total = np.concatenate((np.zeros(1, np.uint64),
                                np.cumsum(_BYTE_CODE[part] * power[:len(part)], dtype=np.uint64)))
        ids = mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
        owner = np.searchsorted(offsets, starts + at, side="right") - 1
        yield part, starts, ends, ids, owner
        at = end


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(id of every word, first word of each text with the total last)."""
    ids, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, _, _, part, owner in word_spans(texts):
        ids.append(part)
        owners.append(owner)
    owner = np.concatenate(owners)
    return np.concatenate(ids), np.searchsorted(owner, np.arange(len(texts) + 1))


def slices(batch: pa.RecordBatch, column: str, most: int = 8 << 20):
    """Cut a batch into runs of rows with about ``most`` bytes of text, so that arrays stay small."""
    size = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(size.buffers()[1], dtype=np.int64)[size.offset:size.offset + len(size) + 1]
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
