"""Byte-level BPE: texts to token ids and back, by a vocabulary of ranks.

Each distinct piece of a text is merged once.  A segment tree over the byte
positions of a piece keeps, in every node, the smallest rank of a neighbouring
pair below it and the leftmost place where it occurs.  A merge reads the root,
joins the pair and updates the leaves it touches and their ancestors, so a
piece of n bytes takes n log n steps even when it is a whole text.  Numpy runs
the same step for thousands of pieces of like length at once.  In long pieces
one step joins all pairs of the smallest rank, which the tree leads to, up to the
first that brings up a pair of a smaller rank still.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerkit.llm.textbytes import as_bytes, ranges, slices, span_hashes

#: What ``split_pieces`` follows: contractions, words, numbers, signs and white space are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces a worker remembers before it starts afresh.
REMEMBERED = 1 << 19

_NONE = np.iinfo(np.int64).max
_STATE = 1 << 20
#: Bytes from which on a piece's pairs of one rank are joined together.
_LONG = 256


class Vocabulary:
    """Token bytes by rank, as in a .tiktoken file: one base64 token and its rank per line."""

    def __init__(self, content: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines() if content else [])}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)])
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[x] for x in self.pairs.tolist()], np.int64)
        tokens = sorted(self.ranks, key=self.ranks.get)
        self.tokens = np.frombuffer(b"".join(tokens), np.uint8)
        size = max(self.ranks.values()) + 1
        self.lengths = np.zeros(size, np.int64)
        self.lengths[[self.ranks[x] for x in tokens]] = [len(x) for x in tokens]
        self.begins = np.cumsum(self.lengths) - self.lengths

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's union; a very large number where the vocabulary has none or a side is missing."""
        wanted = left << 32 | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((right >= 0) & (self.pairs[at] == wanted), self.merged[at], _NONE)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces end to end, and how many each has."""
        found, by_width = [], {}
        whole = np.array([self.ranks.get(x, -1) for x in pieces], np.int64)
        known = np.flatnonzero(whole >= 0)
        found.append((known, whole[known], np.ones(len(known), np.int64)))
        for i in np.flatnonzero(whole < 0).tolist():
            by_width.setdefault(1 << (len(pieces[i]) - 1).bit_length(), []).append(i)
        for width, members in by_width.items():
            step = max(1, _STATE // width)
            for at in range(0, len(members), step):
                part = members[at : at + step]
                found.append((np.array(part), *self._merge_alike([pieces[i] for i in part], width)))
        counts = np.zeros(len(pieces), np.int64)
        for which, _, n in found:
            counts[which] = n
        begins = np.cumsum(counts) - counts
        ids = np.empty(counts.sum(), np.int64)
        for which, values, n in found:
            ids[ranges(begins[which], n)] = values
        return ids, counts

    def _merge_alike(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces of at most ``width`` bytes, a power of two."""
        rows = len(pieces)
        sizes = np.array([len(x) for x in pieces])
        token = np.full((rows, width + 1), -1, np.int64)
        token[:, :-1][np.arange(width) < sizes[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (rows, 1))  # the next live position
        before = np.tile(np.arange(-1, width), (rows, 1))
        place = np.arange(width)
        tree = np.full((rows, 2 * width), _NONE, np.int64)
        first = self.rank_of(token[:, :-1].ravel(), token[:, 1:].ravel()).reshape(rows, width)
        first[token[:, :-1] < 0] = _NONE
        tree[:, width:] = np.where(first == _NONE, _NONE, first * width + place)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        row = np.flatnonzero(tree[:, 1] != _NONE)
        while len(row):
            rank, at = np.divmod(tree[row, 1], width)
            of = row
            if width >= _LONG:
                of, at, rank = self._places_of_rank(tree, token, before, after, row)
            gone = after[of, at]
            beyond = after[of, gone]
            token[of, at] = rank
            token[of, gone] = -1
            after[of, at] = beyond
            before[of, np.minimum(beyond, width)] = at
            right = self.rank_of(rank, token[of, np.minimum(beyond, width)])
            tree[of, width + at] = np.where(right == _NONE, _NONE, right * width + at)
            inner = gone < width
            tree[of[inner], width + gone[inner]] = _NONE
            left = before[of, at]
            has = left >= 0
            pair = self.rank_of(token[of[has], left[has]], rank[has])
            tree[of[has], width + left[has]] = np.where(pair == _NONE, _NONE, pair * width + left[has])
            for leaves, at_row in ((at, of), (gone[inner], of[inner]), (left[has], of[has])):
                node = (width + leaves) >> 1
                while len(node) and node[0]:
                    tree[at_row, node] = np.minimum(tree[at_row, 2 * node], tree[at_row, 2 * node + 1])
                    node = node >> 1
            row = row[tree[row, 1] != _NONE]
        live = token[:, :-1] >= 0
        return token[:, :-1][live], live.sum(1)

    def _places_of_rank(self, tree, token, before, after, row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, place and rank of the pairs to join now, by row and place."""
        width = tree.shape[1] // 2
        of, rank, node = row, tree[row, 1] // width, np.ones(len(row), np.int64)
        while node[0] < width:
            of, rank, node = np.repeat(of, 2), np.repeat(rank, 2), np.stack([2 * node, 2 * node + 1], 1).ravel()
            below = tree[of, node] // width == rank
            of, rank, node = of[below], rank[below], node[below]
        at = node - width
        # Of pairs that share a token with the one before, every second is joined, from the left.
        number = np.arange(len(at))
        chained = np.zeros(len(at), bool)
        chained[1:] = (of[1:] == of[:-1]) & (after[of[:-1], at[:-1]] == at[1:])
        apart = (number - np.maximum.accumulate(np.where(chained, 0, number))) % 2 == 0
        of, at, rank = of[apart], at[apart], rank[apart]
        # What each joined pair meets on both sides at its turn: joined pairs before it, single tokens after it.
        gone, left = after[of, at], before[of, at]
        beside = token[of, left]
        joined = np.zeros(len(at), bool)
        joined[1:] = (of[1:] == of[:-1]) & (gone[:-1] == left[1:])
        beside[joined] = rank[joined]
        smaller = (self.rank_of(rank, token[of, np.minimum(after[of, gone], width)]) < rank) | (
            (left >= 0) & (self.rank_of(beside, rank) < rank)
        )
        earlier = np.cumsum(smaller) - smaller
        now = earlier == earlier[np.searchsorted(of, of)]
        return of[now], at[now], rank[now]


@lru_cache(maxsize=2)
def _vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """For each code point: letter, number, white space or another sign, as the split pattern tells them apart."""
    every = "".join(map(chr, range(0x110000)))
    kinds = np.full(0x110000, _SIGN, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for found in regex.finditer(pattern, every):
            kinds[found.start() : found.end()] = kind
    return kinds


_LETTER, _NUMBER, _SPACE, _SIGN = range(4)


def split_pieces(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where the pieces of the split pattern begin, for texts that lie end to end in ``data``, as UTF-8."""
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    widths = 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
    offsets = np.concatenate([[0], np.cumsum(widths)])
    edge = np.zeros(len(codes) + 4, bool)  # room to look three characters ahead
    edge[np.searchsorted(offsets, begins)] = True
    edge[len(codes) :] = True
    kinds = np.concatenate([_character_kinds()[codes], np.full(4, _SIGN, np.uint8)])
    start = edge.copy()
    start[1:] |= kinds[1:] != kinds[:-1]
    # White space before another character of the text gives up its last one: a blank joins what follows.
    last = np.flatnonzero((kinds[:-4] == _SPACE) & (kinds[1:-3] != _SPACE) & ~edge[1:-3])
    start[last] = True
    start[last[codes[last] == 0x20] + 1] = False
    # Contractions.
    mark = np.flatnonzero((codes == ord("'")) & start[: len(codes)] & ~edge[1:-3])
    ahead = np.concatenate([codes, np.zeros(4, np.uint32)])
    one, two = ahead[mark + 1], np.where(edge[mark + 2], 0, ahead[mark + 2])
    length = np.where(np.isin(one, [*map(ord, "stmd")]), 2, 0)
    for a, b in ("re", "ve", "ll"):
        length[(one == ord(a)) & (two == ord(b))] = 3
    mark, length = mark[length > 0], length[length > 0]
    start[mark + 1] = False
    start[mark + length] = True
    return offsets[np.flatnonzero(start[: len(codes)])]


class _Encoder:
    """Encodes columns of text and remembers the pieces it has merged."""

    def __init__(self, content: bytes):
        self.vocabulary = _vocabulary(content)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of pieces, ascending
        self.begins = self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def __call__(self, column: pa.Array) -> pa.Array:
        if len(self.known) > REMEMBERED:
            self.forget()
        data, begins = as_bytes(column)
        starts = split_pieces(data, begins)
        ends = np.append(starts[1:], len(data))
        hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.known, assume_unique=True)
        if new.any():
            whole = data.tobytes()
            pieces = [whole[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]
            ids, counts = self.vocabulary.merge(pieces)
            known = np.concatenate([self.known, hashes[new]])
            order = np.argsort(known)
            self.known = known[order]
            self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(counts) - counts])[order]
            self.counts = np.concatenate([self.counts, counts])[order]
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        piece = np.searchsorted(self.known, hashes)[which]
        counts = self.counts[piece]
        ids = self.ids[ranges(self.begins[piece], counts)]
        ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, begins)]
        return _binary(ids.astype("<u4").view(np.uint8), ends * 4)


@lru_cache(maxsize=1)
def _encoder(content: bytes) -> _Encoder:
    """One encoder per worker process, so that its tasks share what it remembers."""
    return _Encoder(content)


def _binary(data: np.ndarray, begins: np.ndarray) -> pa.Array:
    """Binary values that lie end to end in ``data``."""
    buffers = [None, pa.py_buffer(begins.astype(np.int32).tobytes()), pa.py_buffer(np.ascontiguousarray(data).tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(begins) - 1, buffers)


def _decoder(content: bytes) -> Callable[[pa.Array], pa.Array]:
    vocabulary = _vocabulary(content)

    def decode(column: pa.Array) -> pa.Array:
        data, begins = as_bytes(column)
        ids = np.frombuffer(data.tobytes(), "<u4").astype(np.int64)
        lengths = vocabulary.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return _binary(vocabulary.tokens[ranges(vocabulary.begins[ids], lengths)], ends[begins // 4])

    return decode


def _add_column(df: DataFrame, source: str, target: str, make: Callable[[], Callable[[pa.Array], pa.Array]]) -> DataFrame:
    """``df`` with a binary column ``target`` computed from ``source``; an older column of that name is replaced."""
    rest = df.drop(target) if target != source else df
    at = rest.columns.index(source)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema) + f", `{target}` binary"

    def run(batches):
        work = make()
        for batch in batches:
            for start, stop in slices(batch.column(at)):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*part.columns, work(part.column(at))], names=[*part.schema.names, target])

    return rest.mapInArrow(run, schema)


def read_ranks(vocabulary: str | None = None) -> bytes:
    """The content of a .tiktoken file, by default byte_bpe_50k.tiktoken of the folder TOKENIZER_DIR names.

    The driver reads the file, about a megabyte, and sends it along with the tasks.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encode_texts(
    docs: DataFrame, vocabulary: str | None = None, text: str = "text", target: str = "token_ids"
) -> DataFrame:
    """``docs`` with the token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    A null or empty text has no tokens: an empty value.  Texts that look like
    special tokens are encoded as ordinary text.
    """
    content = read_ranks(vocabulary)
    return _add_column(docs, text, target, lambda: _encoder(content))


def decode_tokens(
    encoded: DataFrame, vocabulary: str | None = None, ids: str = "token_ids", target: str = "decoded"
) -> DataFrame:
    """``encoded`` with the UTF-8 bytes that the packed token ids stand for; null ids give an empty value."""
    content = read_ranks(vocabulary)
    return _add_column(encoded, ids, target, lambda: _decoder(content))
