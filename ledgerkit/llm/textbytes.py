"""Texts of an Arrow column as bytes: words, shingles and their hashes, many texts at once.

All functions work on one buffer that holds the texts end to end, with the
offsets where each begins, so that numpy handles a few megabytes of text per
call instead of one word per call.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_SPACES = (0x20, *range(0x09, 0x0E))
#: Bytes of words parted by ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[list(_SPACES)] = False
#: Bytes of words made of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x80:] = True
ALPHANUMERIC[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True


class Words(NamedTuple):
    """Hash of each word, and for each text the index of its first word (one more entry ends the last)."""

    hashes: np.ndarray
    first: np.ndarray


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text each; a longer text has a range of its own size."""
    if len(column) == 0:
        return
    part = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    part //= max_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(column)]
    yield from zip(edges[:-1], edges[1:], strict=True)


def as_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's texts end to end, and where each begins; null counts as empty."""
    if pa.types.is_string(column.type):
        column = column.cast(pa.large_string())
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    begins = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[begins[0] : begins[-1]], begins - begins[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range ``data[start:end]``; the ranges ascend and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        # Blocks of ranges keep the working arrays to a few megabytes.
        upto = max(done + 1, int(np.searchsorted(ends, starts[done] + SLICE_BYTES, "right")))
        low, high = int(starts[done]), int(ends[upto - 1])
        powers = np.full(high - low, _BASE, np.uint64)
        powers[:1] = 1
        np.cumprod(powers, out=powers)
        totals = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * powers, out=totals[1:])
        inverse = np.full(high - low, _BASE_INVERSE, np.uint64)
        inverse[:1] = 1
        np.cumprod(inverse, out=inverse)
        at, to = starts[done:upto] - low, ends[done:upto] - low
        out[done:upto] = mix((totals[to] - totals[at]) * inverse[at] + (to - at).astype(np.uint64))
        done = upto
    return out


def hash_words(data: np.ndarray, begins: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Hashes of the texts' words with A-Z lower-cased; ``word_bytes`` tells which bytes words are made of."""
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[begins] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    return Words(span_hashes(data, starts, ends), np.searchsorted(starts, begins))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, texts' borders ignored: one per word that has enough after it."""
    count = max(0, len(words) - size + 1)
    out = np.full(count, np.uint64(size), np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + words[i : i + count]
    return mix(out)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, ``count`` values each, end to end."""
    total = int(counts.sum())
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(counts) else starts, counts)
    return np.arange(total) + shift
