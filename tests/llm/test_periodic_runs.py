"""Run detection against a search over every period; all texts are made up."""

import hashlib
import random

import numpy as np
from corpus_rows import ODD_TEXTS, frame

from shelfwise.llm import periodic_runs, queries


def every_run(words):
    """(start, length, period) of all runs: the words are compared with themselves at every lag."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i + period - start
                if i > start and length >= max(12, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive(draw, size):
    """Nested repetition over few words, with a few changes."""
    words = [0]
    while len(words) < size:
        words += words[-draw.randint(1, len(words)):] * draw.randint(1, 6)
        words += [draw.randrange(3)] * draw.randint(0, 2)
    for _ in range(draw.randint(0, 3)):
        words[draw.randrange(size)] = draw.randrange(4)
    return words[:size]


def test_all_runs_are_found():
    draw = random.Random(4)
    for _ in range(150):
        texts = [repetitive(draw, draw.randint(1, 250)) for _ in range(draw.randint(1, 4))]
        # A period broken by a change of phase, where many periods fit just twice.
        texts.append(([0, 1, 2] * 30)[draw.randrange(3):] + ([0, 1, 2] * 30)[draw.randrange(3):])
        starts = np.cumsum([0, *map(len, texts)])
        found = periodic_runs.find_runs(np.concatenate(texts),
                                        np.repeat(np.arange(len(texts)), list(map(len, texts))))
        assert found.tolist() == [[start + s, n, p] for start, words in zip(starts, texts)
                                  for s, n, p in every_run(words)]


def test_long_periods_and_long_runs():
    once = [f"w{i}" for i in range(3_000)]
    texts = [" ".join(once * 2), "a " * 40_000, " ".join(once)]
    runs = [[tuple(r.values()) for r in each["runs"]] for each in periodic_runs._examine(texts)]
    assert runs == [[(0, 6_000, 3_000)], [(0, 40_000, 1)], []]


def test_repetition_is_collapsed(spark):
    once = " ".join(f"w{i}" for i in range(8))
    rows = spark.createDataFrame([(f"x\t{once}  {once}\n{once} y",)], "text string")
    found = periodic_runs.add_runs(rows).first().repetition
    assert [tuple(r) for r in found.runs] == [(1, 24, 8)]
    assert found.collapsed == f"x {once} y"


def test_odd_rows_and_their_digests(spark):
    found = queries.repeated_passages(frame(spark)).collect()
    assert len(found) == len(ODD_TEXTS)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for key, text in ODD_TEXTS:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = every_run(words)
        repeated = {i for s, n, p in runs for i in range(s + p, s + n)}
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        expected.append((key, len(runs), *longest,
                         1000 * longest[1] // longest[2] if runs else None,
                         digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)),
                         digest(" ".join(w for i, w in enumerate(words) if i not in repeated))))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert queries.repeated_passages(frame(spark, [])).count() == 0
