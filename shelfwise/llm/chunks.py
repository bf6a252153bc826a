"""Cutting a text where a byte-level tokenizer always cuts it, so that parts can be cached.

Such tokenizers attach one leading space to the word after it. A cut in front of every space that a
non-space follows therefore never changes the tokens, and the chunks between cuts repeat so often
that a dictionary answers for nearly all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa

# The characters of Unicode's White_Space property.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_LOOSE_SPACE = re.compile(f" (?:[{SPACES}]|\\Z)")
_CUT = re.compile(f" (?=[^{SPACES}])")

CACHE_ENTRIES = 200_000
LONGEST_CACHED = 64
TEXTS_AT_ONCE = 256


def each_text(texts: pa.Array) -> Iterator[str]:
    """The texts of a batch one by one, a null as an empty text. Only a few at a time are copied out
    of the batch, so that a batch of long texts does not need twice its memory."""
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        for text in texts.slice(start, TEXTS_AT_ONCE).to_pylist():
            yield text or ""


def split_before_words(text: str) -> list[str]:
    """The chunks of `text`, each without the one space that leads it (the first has none)."""
    return _CUT.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")


class ChunkCache(dict):
    """A dictionary that computes missing values and remembers those in use.

    It holds at most `entries` values of its own and as many of the generation before. When it is
    full, its values become that generation, from which only those asked for again return.
    """

    def __init__(self, compute, entries: int = CACHE_ENTRIES):
        super().__init__()
        self._entries = entries
        self._compute = compute
        self._older: dict = {}

    def __missing__(self, chunk: str):
        value = self._older.get(chunk)
        if value is None:
            value = self._compute(chunk)
            if len(chunk) > LONGEST_CACHED:
                return value
        if len(self) >= self._entries:
            self._older = dict(self)
            self.clear()
        self[chunk] = value
        return value


@lru_cache(maxsize=1)
def kept(make, *arguments):
    """`make(*arguments)`, made once while it is in use. A worker process keeps only the last such
    object, so the caches of operators that run one after another do not add up."""
    return make(*arguments)
