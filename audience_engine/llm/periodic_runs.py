"""Periodic runs: stretches of words that repeat with a fixed period.

The words of many texts form one sequence, in which words of different texts
differ.  It is cut into blocks of 8, 16, 32, ... words.  A number-theoretic
transform gives the sum of squared differences between a block and every
place of the window that follows it; the sum is zero where the block occurs
again.  The distance to such a place may be a period, and the run is as long
as words at this distance stay equal to both sides.

A run of period q and at least three periods holds a whole block of the
largest size up to q (of 8 words for shorter periods) together with the
block's next occurrence, so no run is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from audience_engine.llm.words import mix, text_bytes, text_pieces, word_hashes

SMALLEST = 8
# A prime 15 * 2**27 + 1: products fit in 64 bits, and roots of unity exist for windows of up to 2**27 words.
PRIME, GENERATOR = np.uint64(2013265921), 31
# Values transformed together, few enough for the processor's cache.
CHUNK = 1 << 14
RUNS = "runs array<struct<start: long, length: long, period: long>>"


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo the prime."""
    out = np.ones(count, np.uint64)
    done = 1
    while done < count:
        more = min(done, count - done)
        out[done:done + more] = out[:more] * np.uint64(pow(base, done, int(PRIME))) % PRIME
        done += more
    return out


def roots(size: int, inverse: bool = False) -> list[np.ndarray]:
    """Powers of the root of unity for each step of a transform, from the widest step to the narrowest."""
    root = pow(GENERATOR, (int(PRIME) - 1) // size, int(PRIME))
    each = powers(pow(root, -1, int(PRIME)) if inverse else root, max(size // 2, 1))
    return [each[::size // 2 // half] for half in (size >> k for k in range(1, size.bit_length()))]


def transform(rows: np.ndarray, twiddles: list[np.ndarray]) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order."""
    for twiddle in twiddles:
        pairs = rows.reshape(len(rows), -1, 2, len(twiddle))
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        total, rest = low + high, (low + (PRIME - high)) * twiddle % PRIME
        pairs[:, :, 0] = np.minimum(total, total - PRIME)
        pairs[:, :, 1] = rest
    return rows


def restore(rows: np.ndarray, twiddles: list[np.ndarray]) -> np.ndarray:
    """Undo ``transform``; every value comes multiplied by the rows' length."""
    for twiddle in reversed(twiddles):
        pairs = rows.reshape(len(rows), -1, 2, len(twiddle))
        low, high = pairs[:, :, 0].copy(), pairs[:, :, 1] * twiddle % PRIME
        total, rest = low + high, low + (PRIME - high)
        pairs[:, :, 0] = np.minimum(total, total - PRIME)
        pairs[:, :, 1] = np.minimum(rest, rest - PRIME)
    return rows


def next_times(words: np.ndarray) -> np.ndarray:
    """For each word, after how many words it and its successor come again together."""
    pairs = mix(words[:-1]) + words[1:]
    order = np.argsort(pairs)
    # Equal pairs needn't be in order yet: sort the few that repeat by place.
    again = np.flatnonzero(np.diff(pairs[order].view(np.int64)) == 0)
    repeated = np.union1d(order[again], order[again + 1])
    repeated = repeated[np.argsort(pairs[repeated], kind="stable")]
    out = np.full(len(words), len(words))
    same = pairs[repeated[1:]] == pairs[repeated[:-1]]
    out[repeated[:-1][same]] = np.diff(repeated)[same]
    return out


def occurrences(values: np.ndarray, returns: np.ndarray, size: int, ahead: int) -> tuple[np.ndarray, np.ndarray]:
    """(block, distance) where a block equals the words ``ahead`` to ``ahead + 1`` block lengths later.

    Blocks whose first two words don't return in time are left out before the transform.
    """
    asked = np.flatnonzero(returns[:max(len(values) // size - ahead, 0) * size:size] < (ahead + 1) * size)
    padded = np.zeros((len(values) // size + 2) * size, np.uint64)
    padded[:len(values)] = values
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(padded * padded % PRIME)])
    # Twice the product of two values, divided by what ``restore`` multiplies.
    scaled = padded * np.uint64(2 * pow(2 * size, -1, int(PRIME)) % int(PRIME)) % PRIME
    blocks, squares = padded.reshape(-1, size), (sums[size:] - sums[:-size])[:-1]
    squares = squares[:len(squares) // size * size].reshape(-1, size)
    forward, backward = roots(2 * size), roots(2 * size, inverse=True)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    step = max(CHUNK // (2 * size), 1)
    for some in (asked[start:start + step] for start in range(0, len(asked), step)):
        window = np.concatenate([blocks[some + ahead], blocks[some + ahead + 1]], axis=1)
        turned = np.zeros_like(window)
        turned[:, 0], turned[:, size + 1:] = scaled[some * size], scaled.reshape(-1, size)[some, :0:-1]
        both = restore(transform(turned, forward) * transform(window, forward) % PRIME, backward)[:, :size]
        block, shift = np.nonzero((squares[some, :1] + squares[some + ahead]) % PRIME == both)
        found.append((some[block], shift + ahead * size))
    block, distance = (np.concatenate(x) for x in zip(*found))
    return block[distance > 0], distance[distance > 0]


class Stretches:
    """How far the words from two places on stay equal, by hashes of whole stretches."""

    def __init__(self, words: np.ndarray):
        self.count, self.sums = len(words), []
        for k, base in enumerate((48271, 69621)):
            power = powers(base, len(words) + 1)
            terms = (words >> np.uint64(31 * k)) % PRIME * power[:-1] % PRIME
            self.sums.append((power, np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % PRIME])))

    def equal(self, first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
        same = np.ones(len(first), bool)
        for power, sums in self.sums:
            one, other = (sums[at + length] + PRIME - sums[at] for at in (first, second))
            same &= one % PRIME * power[second - first] % PRIME == other % PRIME
        return same

    def after(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The number of equal words from ``first`` and from the later place ``second`` on."""
        length = np.zeros(len(first), np.int64)
        for step in (1 << k for k in reversed(range(self.count.bit_length()))):
            longer = np.flatnonzero(second + length + step <= self.count)
            longer = longer[self.equal(first[longer] + length[longer], second[longer] + length[longer], step)]
            length[longer] += step
        return length

    def before(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The number of equal words that end just before ``first`` and before ``second``."""
        length = np.zeros(len(first), np.int64)
        for step in (1 << k for k in reversed(range(self.count.bit_length()))):
            longer = np.flatnonzero(first - length - step >= 0)
            longer = longer[self.equal(first[longer] - length[longer] - step, second[longer] - length[longer] - step, step)]
            length[longer] += step
        return length


def sequence_runs(words: np.ndarray, sizes: np.ndarray, min_words: int, min_periods: int) -> tuple[np.ndarray, ...]:
    """(start, length, period) of every run, by start and period, in texts of ``sizes`` words that follow each other."""
    starts = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(sizes)), sizes)
    own = mix(words + mix(text.astype(np.uint64)))
    returns = next_times(own)
    found, size = [np.zeros((3, 0), np.int64)], SMALLEST
    while True:
        long_enough = sizes >= max(min_words, min_periods * (1 if size == SMALLEST else size))
        if not long_enough.any():
            break
        at = np.flatnonzero(long_enough[text])
        part = own[at]
        for ahead in (0, 1) if size == SMALLEST else (1,):
            block, distance = occurrences(part % PRIME, returns[at], size, ahead)
            # Neighbouring blocks with equal distances lie in one run: the first one stands for it.
            order = np.lexsort((block, distance))
            block, distance = block[order], distance[order]
            new = np.ones(len(block), bool)
            new[1:] = (np.diff(block) != 1) | (np.diff(distance) != 0)
            first, distance = block[new] * size, distance[new]
            if len(first):
                same = Stretches(part)
                before = same.before(first, first + distance)
                length = before + same.after(first, first + distance) + distance
                keep = length >= np.maximum(min_words, min_periods * distance)
                found.append(np.stack([at[(first - before)[keep]], length[keep], distance[keep]]))
        size *= 2
    start, length, period = np.concatenate(found, axis=1)
    # The multiples of a run's period fit the same stretch.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    order = np.flatnonzero(new)[np.lexsort((period[new], start[new]))]
    return start[order], length[order], period[order]


def find_runs(documents: DataFrame, min_words: int = 24, min_periods: int = 3) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for each row: the periodic runs, and the text without their repetitions.

    Words are separated by ASCII white space and numbered from 0.  A run is a
    stretch of at least ``min_words`` words and ``min_periods`` (2 or more)
    times its smallest period that neither neighbour continues.  ``collapsed``
    holds the words that no run repeats, joined by one space.  Null and blank
    texts have no runs and collapse to an empty text; rows repeat as they
    come, and other columns are left out.
    """
    if min_periods < 3 or min_words < 3 * SMALLEST:
        raise ValueError(f"runs need three periods and {3 * SMALLEST} words at least")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches):
            data, places = text_bytes(batch.column("text"))
            words, first = word_hashes(data, places)
            start, length, period = sequence_runs(words, np.diff(first), min_words, min_periods)
            ends = np.searchsorted(start, first)
            added = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
            kept = np.cumsum(added) == 0
            whole, texts = data.tobytes(), []
            for k in range(batch.num_rows):
                said = whole[places[k]:places[k + 1]].split()
                texts.append(b" ".join(compress(said, kept[first[k]:first[k + 1]]) if ends[k] < ends[k + 1] else said))
            start -= np.repeat(first[:-1], np.diff(ends))
            runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {doc_id}, n_words long, {RUNS}, collapsed string")
