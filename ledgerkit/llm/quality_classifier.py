"""Score the quality of whole texts with a small convolutional network over their bytes.

Learned filters look at every stretch of a few bytes.  Their largest responses
in overlapping chunks, which cover the whole text, are averaged over the chunks
and combined into one probability.  The network sees bytes only, so it needs no
tokenizer and works in any language.  It is small enough to train with numpy on
the driver in seconds and to score a few megabytes of text per second and core.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.textbytes import as_bytes, ranges, slices

#: Labelled documents the network is fitted on at most.
SAMPLE = 2000

_WIDTH, _STRIDE, _FILTERS = 8, 4, 24
#: Steps between chunks; a chunk is twice as long.
_HALF = 64
_ROUNDS, _BATCH, _RATE = 6, 32, 0.04


class ByteNetwork:
    """Filters as tables: what each byte adds to each filter at each of its places."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.table = rng.normal(0, 0.1, (_WIDTH, 256, _FILTERS)).astype(np.float32)
        self.weight = rng.normal(0, 0.3, _FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def respond(self, data: np.ndarray, begins: np.ndarray):
        """Largest response per chunk and filter, the bytes behind it, and how many chunks each text has.

        Texts are laid out with zero bytes between them, so that all have a
        response, the empty ones too.
        """
        sizes = np.diff(begins)
        steps = np.maximum(1, -(-sizes // _STRIDE))
        room = steps + _WIDTH // _STRIDE - 1
        start = np.cumsum(room) - room
        laid = np.zeros(int(room.sum()) * _STRIDE, np.uint8)
        laid[ranges(start * _STRIDE, sizes)] = data
        at = ranges(start, steps) * _STRIDE
        response = self.table[0][laid[at]]
        for i in range(1, _WIDTH):
            response += self.table[i][laid[at + i]]
        halves = -(-steps // _HALF)
        text = np.repeat(np.arange(len(sizes)), halves)
        rank = np.arange(len(text)) - np.repeat(np.cumsum(halves) - halves, halves)
        edges = (np.cumsum(steps) - steps)[text] + rank * _HALF
        largest = np.maximum.reduceat(response, edges, axis=0)
        # Two neighbouring halves make a chunk; a text of one half is a chunk by itself.
        chunk = np.flatnonzero((rank < halves[text] - 1) | (halves[text] == 1))
        other = np.where(halves[text[chunk]] == 1, chunk, chunk + 1)
        pooled = np.maximum(largest[chunk], largest[other])
        return pooled, text[chunk], (response, laid, at, edges, chunk, other, largest)

    def score(self, data: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """A probability for each text."""
        pooled, text, _ = self.respond(data, begins)
        return self._combine(np.maximum(pooled, 0), text, len(begins) - 1)[0]

    def _combine(self, active: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chunks = np.bincount(text, minlength=n)
        mean = np.add.reduceat(active, np.searchsorted(text, np.arange(n)), axis=0) / chunks[:, None]
        return 1 / (1 + np.exp(-np.clip(mean @ self.weight + self.bias, -30, 30))), mean, chunks

    def fit(self, texts: list[bytes], labels: np.ndarray, seed: int = 5) -> ByteNetwork:
        """Descend the logistic loss; both labels weigh the same, whatever their numbers."""
        rng = np.random.default_rng(seed)
        share = np.clip(labels.mean(), 0.01, 0.99)
        importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        parameters = (self.table, self.weight, self.bias)
        squares = [np.full_like(p, 1e-3) for p in parameters]
        for _ in range(_ROUNDS):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), _BATCH):
                rows = order[at : at + _BATCH]
                part = [texts[i] for i in rows]
                begins = np.cumsum([0, *map(len, part)])
                pooled, text, (response, laid, places, edges, chunk, other, largest) = self.respond(
                    np.frombuffer(b"".join(part), np.uint8), begins
                )
                score, mean, chunks = self._combine(np.maximum(pooled, 0), text, len(part))
                error = ((score - labels[rows]) * importance[rows] / len(rows)).astype(np.float32)
                down = (error / chunks)[text][:, None] * self.weight * (pooled > 0)
                # Only the place of the largest response has a share in it.
                half = np.where(largest[chunk] >= largest[other], chunk[:, None], other[:, None])
                owner = np.repeat(np.arange(len(edges)), np.diff(np.append(edges, len(response))))
                step, of = np.nonzero(response == largest[owner])
                peak = np.zeros_like(largest, np.int64)
                peak[owner[step], of] = step
                column = np.broadcast_to(np.arange(_FILTERS), half.shape)
                best = peak[half, column]
                slope = np.zeros_like(self.table)
                for i in range(_WIDTH):
                    np.add.at(slope[i], (laid[places[best] + i], column), down)
                for p, square, g in zip(parameters, squares, (slope, error @ mean, error.sum(keepdims=True)), strict=True):
                    square += g * g
                    p -= _RATE * g / np.sqrt(square)
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ByteNetwork:
    """A network fitted on at most ``sample`` labelled documents, whole texts, picked by a hash of their id.

    ``labels`` has doc_id and quality, 1 for good and 0 for bad; rows with
    another value or without an id or document are left out.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").collect()
    rows.sort(key=lambda x: (x[0], x[1] or "", x[2]))
    if not rows:
        return ByteNetwork()
    return ByteNetwork().fit([(x[1] or "").encode() for x in rows], np.array([x[2] for x in rows], np.float64))


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """doc_id and score, from 0 to 1, for each row of ``docs``; null and empty texts are scored like an empty text."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1), 1 << 20):
                part = batch.slice(start, stop - start)
                scores = network.score(*as_bytes(part.column(1))).astype(np.float64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")
