"""Find stretches of words that repeat with a period, in whole texts, and collapse them.

A run is a stretch in which words one period apart are identical, which lasts
three periods at least and cannot be extended.  Comparing every word with every
later one would take the square of a text's length.  Instead, for each power of
two, positions are picked by the hashes of the words that follow, so that equal
surroundings have equal picks (a string synchronising set).  A run has the same
picks in each of its periods: two picks with equal context, one period apart,
propose the period, and hashes of prefixes tell how far it holds.  Stretches of
much smaller periods have no picks, since all of their positions look alike;
those are the runs that smaller powers, or for periods below eight plain
comparison, have found before.

Numpy handles a few megabytes of texts at once, laid end to end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerkit.llm.arrow_columns import add_columns
from ledgerkit.llm.textbytes import NOT_SPACE, as_bytes, mix, ranges, span_hashes

#: Periods below this are found by comparing the texts with themselves, shifted.
_DIRECT = 8
_NEVER = np.uint64(2**64 - 1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Prefixes:
    """Tells whether two stretches of the same length are equal, by sums of words times powers modulo two primes."""

    def __init__(self, words: np.ndarray):
        self.tables = []
        for prime, base in ((2**31 - 1, 1_103_515_245), (2**31 - 19, 1_664_524_999)):
            powers = np.ones(len(words) + 1, np.int64)
            done = 1
            while done < len(powers):
                more = min(done, len(powers) - done)
                powers[done : done + more] = powers[:more] * (powers[done - 1] * base % prime) % prime
                done += more
            sums = np.zeros(len(words) + 1, np.int64)
            np.cumsum(words * powers[:-1] % prime, out=sums[1:])
            self.tables.append((prime, powers, sums % prime))

    def equal(self, first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
        """For ``first`` < ``second``; stretches that leave the text are unequal to all."""
        inside = (first >= 0) & (second + size < len(self.tables[0][1]))
        a, b, size = (np.where(inside, x, 0) for x in (first, second, size))
        for prime, powers, sums in self.tables:
            one, two = sums[a + size] - sums[a], sums[b + size] - sums[b]
            inside &= (one % prime * powers[b - a] - two) % prime == 0
        return inside

    def extend(self, at: np.ndarray, period: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the period stops to hold on both sides of ``at``: the first word of the run, and the one after its last."""
        left, right = np.zeros_like(at), np.zeros_like(at)
        for bit in reversed(range(longest.bit_length())):
            step = 1 << bit
            right += step * self.equal(at + right, at + period + right, np.full_like(at, step))
            left += step * self.equal(at - left - step, at + period - left - step, np.full_like(at, step))
        return at - left, at + period + right


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


def _picks(hashes: np.ndarray, size: int) -> np.ndarray:
    """Positions whose hash, or that of the position ``size`` later, is the smallest of all between the two."""
    smallest, width = hashes, 1
    while width < size:
        smallest = np.minimum(smallest, _shifted(smallest, width))
        width *= 2
    later = _shifted(hashes, size)
    smallest = np.minimum(smallest, later)
    return np.flatnonzero((smallest != _NEVER) & ((smallest == hashes) | (smallest == later)))


def _covered(begins: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` positions lie in one of the ranges."""
    change = np.bincount(begins, minlength=count + 1) - np.bincount(ends, minlength=count + 1)
    return np.cumsum(change[:count]) > 0


def _proposals(context: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Picks with a later one of the same context ``size`` to twice ``size`` words on, and that distance.

    Picks of one context are more than a sixth of ``size`` apart, or they would
    lie in a stretch of a small period: a dozen later ones are in reach at most.
    """
    order = np.argsort(context, kind="stable")
    context, at = context[order], at[order]
    found, lag = [], 1
    while lag < len(at):
        apart = at[lag:] - at[:-lag]
        near = (context[lag:] == context[:-lag]) & (apart < 2 * size)
        if not near.any():
            break
        near &= apart >= size
        found.append((at[:-lag][near], apart[near]))
        lag += 1
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run in ``words``, ordered by start and end.

    ``words`` are numbers that tell words apart.  Texts lie end to end, each
    followed by a number of its own, which no run can cross; ``longest`` is the
    length of the longest one.
    """
    starts, stops, periods = [], [], []

    def keep(start, stop, period):
        starts.append(start)
        stops.append(stop)
        periods.append(period)

    for period in range(1, min(_DIRECT, len(words))):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.flatnonzero(np.diff(same))
        start, stop = edges[::2], edges[1::2]
        long = stop - start >= 2 * period
        keep(start[long], stop[long] + period, np.full(long.sum(), period))

    prefixes = _Prefixes(words) if longest >= 3 * _DIRECT else None
    hashes, size = mix(words.astype(np.uint64) + _FACTOR), 1
    while longest >= 6 * size:
        # ``hashes`` are of ``size`` words here, ``context`` of twice as many.
        context = mix(hashes * _FACTOR + _shifted(hashes, size))
        if 2 * size >= _DIRECT:
            start, stop, period = map(np.concatenate, (starts, stops, periods))
            alike = (3 * period <= size) & (stop - start >= size)
            uniform = _covered(start[alike], stop[alike] - size + 1, len(words))
            picks = _picks(np.where(uniform, _NEVER, hashes), size)
            at, period = _proposals(context[picks], picks, 2 * size)
            start, stop = prefixes.extend(at, period, longest)
            long = stop - start >= 3 * period
            run = np.unique(np.stack([start[long], stop[long], period[long]]), axis=1)
            keep(*run)
        hashes, size = context, 2 * size

    start, stop, period = map(np.concatenate, (starts, stops, periods)) if starts else np.zeros((3, 0), np.int64)
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    # A multiple of the smallest period gives the same stretch again.
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    return start[first], stop[first], period[first]


def _runs_and_rest(column: pa.Array, min_words: int) -> list[pa.Array]:
    """The runs of each text of a column, and its words without the repeats."""
    data, begins = as_bytes(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = NOT_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[begins] = True
    word = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    word_end = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    first = np.searchsorted(word, begins)
    counts = np.diff(first)

    # Only texts that are long enough take part; a number of its own ends each.
    chosen = np.flatnonzero(counts >= max(3, min_words))
    size = counts[chosen]
    place = np.cumsum(size + 1) - size - 1
    source = ranges(first[chosen], size)
    kinds, numbers = np.unique(span_hashes(data, word[source], word_end[source]), return_inverse=True)
    laid = np.empty(int((size + 1).sum()), np.int64)
    laid[ranges(place, size)] = numbers + 1
    laid[place + size] = len(kinds) + 1 + np.arange(len(chosen))
    start, stop, period = find_runs(laid, int(size.max(initial=0)))
    long = stop - start >= min_words
    start, stop, period = start[long], stop[long], period[long]

    text = np.searchsorted(place, start, "right") - 1
    shift = (first[chosen] - place)[text]
    repeated = _covered(start + period + shift, stop + shift, len(word))
    begin = start - place[text]
    order = np.lexsort((period, begin, text))
    offsets = np.searchsorted(chosen[text], np.arange(len(counts) + 1)).astype(np.int32)
    fields = {"start": begin, "length": stop - start, "period": period}
    runs = pa.StructArray.from_arrays([pa.array(v[order].astype(np.int64)) for v in fields.values()], names=list(fields))

    kept = np.flatnonzero(~repeated)
    owner = np.searchsorted(first, kept, "right") - 1
    last = np.append(owner[1:] != owner[:-1], True)[: len(kept)]
    lengths = word_end[kept] - word[kept] + ~last
    joined = np.append(data, np.uint8(0))[ranges(word[kept], lengths)]
    ends = np.cumsum(lengths)
    joined[ends[~last] - 1] = ord(" ")
    at = np.concatenate([[0], ends])[np.searchsorted(owner, np.arange(len(counts) + 1))]
    buffers = [None, pa.py_buffer(at.astype(np.int32).tobytes()), pa.py_buffer(joined.tobytes())]
    return [pa.ListArray.from_arrays(pa.array(offsets), runs), pa.Array.from_buffers(pa.string(), len(counts), buffers)]


def mark_runs(docs: DataFrame, min_words: int = 24) -> DataFrame:
    """``docs`` with the periodic runs of each whole text, and the text without their repeats.

    ``runs`` holds start (number of the first word, from 0), length and smallest
    period, in words, of every run of ``min_words`` words and three periods at
    least, by start and period.  ``collapsed`` has the words that no run
    contains after its first period, joined by one blank.

    Words are parted by ASCII white space and compare as written.  Null and
    empty texts have no runs and an empty ``collapsed``.  Each row is judged by
    itself, so repeated rows and ids do not matter; other columns stay, older
    ones named ``runs`` or ``collapsed`` are replaced.  A text of any length is
    searched as a whole, in memory proportional to its length.
    """
    added = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return add_columns(docs, "text", added, lambda column: _runs_and_rest(column, min_words))
