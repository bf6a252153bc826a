"""Finds stretches of text that repeat themselves, such as a phrase said over and over.

A run is a stretch of words with smallest period q, at least `SHORTEST` and 2q words long, that no
neighbouring word extends. All runs of a text are found, whatever their period:

- Periods too short for minimizers are found by comparing the text with itself at each lag.
- For longer ones, every scale k covers the periods from 2k up to 4k. In each window of k sequences of k
  words, the one of least hash is a minimizer. Inside a run, windows one period apart hold the same
  words, so their minimizers are equal and one period apart. Each such pair of equal minimizers seeds a
  candidate, which is extended to both sides as far as the words agree.

Where a sequence overlaps its own next occurrence, only the first of that chain is paired with all
others: the start of any longer run coincides with the start of a chain, at least one period on. This
keeps the number of pairs in proportion to the words.

Sequences of 1, 2, 4, ... words are numbered exactly, from the numbers of their halves, so equal numbers
mean equal words, and an extension takes one step per scale. A text leaves the search at the scale from
which nothing in it repeats.

Words are separated by ASCII white space. Null and blank texts have no words and no runs. Other columns
are kept; a column that already has the added name is replaced.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 12
WORDS_PER_STEP = 100_000
_FIRST_SCALE = 4

RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _number(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and a number from 0 for each of these."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = counts > 1
    return repeated[inverse], (np.cumsum(repeated) - 1)[inverse]


def _double(shorter: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the sequences of 2 * `size` words that start at `at`, from those of half the length.

    Sequences that occur once get numbers from `len(shorter)` on, which no other has.
    """
    count = len(shorter)
    longer = np.arange(count, 2 * count)
    at = at[at + size < count]
    at = at[(shorter[at] < count) & (shorter[at + size] < count)]
    repeated, numbers = _number(shorter[at] * count + shorter[at + size])
    longer[at[repeated]] = numbers[repeated]
    return longer


def _scan_lag(words: np.ndarray, at: np.ndarray, lag: int) -> np.ndarray:
    """Pairs of places `lag` apart, one for every long enough stretch of words that agree."""
    at = at[at + lag < len(words)]
    same = at[words[at] == words[at + lag]]
    firsts = np.flatnonzero(np.diff(same, prepend=-2) != 1)
    lengths = np.diff(firsts, append=len(same))
    firsts = same[firsts[lengths >= max(lag, SHORTEST - lag)]]
    return np.stack([firsts, firsts + lag])


def _minimizers(numbers: np.ndarray, window: int) -> np.ndarray:
    """Places of the least hash in every window, the leftmost of equal ones."""
    hashes = (numbers.astype(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF)
    least = hashes << np.uint64(32) | np.arange(len(numbers), dtype=np.uint64)
    width = 1
    while width < window and len(least) > width:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.unique(least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _seed_pairs(numbers: np.ndarray, at: np.ndarray, scale: int) -> np.ndarray:
    """Pairs of equal minimizers between 2 and 4 times `scale` apart."""
    count = len(numbers)
    repeated = at[numbers[at] < count]
    order = np.argsort(numbers[repeated], kind="stable")
    repeated = repeated[order]
    chained = (np.diff(numbers[repeated], prepend=-1) == 0) & (
        np.diff(repeated, prepend=0) <= scale // 2)
    heads = np.zeros(count, bool)
    heads[repeated[~chained]] = True
    chosen = at[_minimizers(numbers[at], scale)]
    chosen = chosen[numbers[chosen] < count]
    # Places are sorted by number, then place, so partners at a range of distances are neighbours.
    keys = np.sort(numbers[chosen] * (4 * count) + chosen + count)
    places = keys % (4 * count) - count
    found = []
    head_keys, head_places = keys[heads[places]], places[heads[places]]
    for nearest, farthest in ((2 * scale, 4 * scale), (1 - 4 * scale, 1 - 2 * scale)):
        low = np.searchsorted(keys, head_keys + max(nearest, -count))
        high = np.searchsorted(keys, head_keys + min(farthest, count))
        sizes = high - low
        partner = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        head = np.repeat(head_places, sizes)
        found.append(np.sort([head, places[partner]], axis=0))
    return np.concatenate(found, axis=1)


def _agreeing(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray,
              backwards: bool) -> np.ndarray:
    """How many words agree from `left` and `right` on, or before them."""
    count = len(levels[0])
    total = np.zeros(len(left), np.int64)
    for level in reversed(range(len(levels))):
        size = 1 << level
        shift = -total - size if backwards else total
        inside = (left + shift >= 0) & (right + shift < count)
        a, b = np.where(inside, left + shift, 0), np.where(inside, right + shift, 0)
        total += size * (inside & (levels[level][a] == levels[level][b]))
    return total


def find_runs(words: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """All runs in texts given as word numbers, with the number of its text for every word.

    Returns rows of (start, length, period), by start, then period.
    """
    count = len(words)
    at = np.arange(count)
    level = np.arange(count, 2 * count)
    repeated, numbers = _number(documents * (words.max(initial=0) + 1) + words)
    level[repeated] = numbers[repeated]
    levels, pairs = [level], [np.empty((2, 0), np.int64)]
    while True:
        size = 1 << len(levels) - 1
        longer = _double(levels[-1], at, size)
        alive = np.unique(documents[at[longer[at] < count]])
        if not len(alive):
            break
        at = at[np.isin(documents[at], alive)]
        # A run of period q holds a sequence of q words, or of 6 for the shortest, twice.
        if 2 * size == _FIRST_SCALE:
            pairs += [_scan_lag(levels[0], at, lag) for lag in range(1, 2 * _FIRST_SCALE)]
        elif size >= _FIRST_SCALE:
            pairs.append(_seed_pairs(levels[-1], at, size))
        levels.append(longer)
    left, right = np.unique(np.concatenate(pairs, axis=1), axis=1)
    period = right - left
    start = left - _agreeing(levels, left, right, backwards=True)
    length = right + _agreeing(levels, left, right, backwards=False) - start
    runs = np.stack([start, length, period], axis=1)[length >= np.maximum(SHORTEST, 2 * period)]
    # A multiple of the period leads to the same stretch.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _examine(texts: list[str]) -> list[dict]:
    split = [text.encode().split() for text in texts]
    ends = np.cumsum([len(words) for words in split], dtype=np.int64)
    every = [word for words in split for word in words]
    numbers = pa.array(every, pa.binary()).dictionary_encode().indices.to_numpy()
    documents = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    runs = find_runs(numbers.astype(np.int64), documents)
    # +1 where the repetition in a run begins, -1 behind its end.
    change = np.zeros(len(every) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    owners = documents[runs[:, 0]]
    found = []
    for i, words in enumerate(split):
        start = int(ends[i]) - len(words)
        own = runs[np.searchsorted(owners, i):np.searchsorted(owners, i, "right")]
        if len(own):
            words = compress(words, kept[start:ends[i]].tolist())
        found.append({
            "runs": [{"start": s - start, "length": n, "period": p} for s, n, p in own.tolist()],
            "collapsed": b" ".join(words).decode()})
    return found


def add_runs(df: DataFrame, text: str = "text", name: str = "repetition") -> DataFrame:
    """Add a struct of all `runs` in every whole text and of the text `collapsed`: its words joined by
    one space, without those that only repeat the first period of a run."""

    @F.arrow_udf(RESULT)
    def examine(texts: pa.Array) -> pa.Array:
        found, waiting, size = [], [], 0
        for each in texts:
            waiting.append(each.as_py() or "")
            size += len(waiting[-1]) // 6
            if size >= WORDS_PER_STEP:
                found += _examine(waiting)
                waiting, size = [], 0
        run = pa.struct([(part, pa.int64()) for part in ("start", "length", "period")])
        return pa.array(found + _examine(waiting),
                        pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())]))

    # As a non-deterministic function it runs once, however many later columns use its result.
    return df.withColumn(name, examine.asNondeterministic()(F.col(text)))
