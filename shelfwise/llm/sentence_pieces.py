"""Encoding and decoding with merge-type SentencePiece vocabularies.

A text is one string of symbols in which `▁` stands for a space, with one `▁` put in front. All
adjacent pairs that form a vocabulary piece wait on an agenda, ordered by the piece's score, then by
position. The best pair is merged and its new neighbours join the agenda, until it is empty: a word of
n characters takes O(n log n) steps. What is left and not in the vocabulary becomes byte pieces.

No piece holds a `▁` after another character, and none mixes letters with signs, so a text is cut at
these places and every part is merged once and remembered. The parts that a batch of rows brings for
the first time are also given to the sentencepiece library, in one call per Arrow batch; a
difference is an error.

Null texts encode to no ids, and null ids decode to an empty text. Columns other than the one added
are kept as they are; a column that already has the added name is replaced.
"""

from __future__ import annotations

import codecs
from array import array
from heapq import heapify, heappop, heappush
from itertools import chain, groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.chunks import ChunkCache, kept

SPACE = "▁"

# Two symbols, or a rank and a symbol, share one number. Characters without a piece count from `LOW`
# downwards; there are fewer than two million.
BITS = 22
LOW = (1 << BITS) - 1

_LETTERS = r"[\p{L}\p{M}]"
_SIGNS = rf"[^\p{{L}}\p{{M}}{SPACE}\n]"
_PART = regex.compile(f"{SPACE}*{_LETTERS}+|{SPACE}*{_SIGNS}+|{SPACE}+|\n")
_SPACES = regex.compile(f"  |^ |{SPACE}")

# How bytes that are not UTF-8 decode: to one replacement character each.
EACH_BYTE = "replace-each-byte"
codecs.register_error(EACH_BYTE, lambda error: ("\ufffd" * (error.end - error.start), error.end))


def merge_by_score(symbols: list[int], merges: dict[int, int]) -> list[int]:
    """Merge neighbours until none is in `merges`: {left << BITS | right: rank << BITS | merged},
    where the lowest rank goes first and, among equal ranks, the leftmost pair."""
    count = len(symbols)
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    # waiting[i] is the merge of the pair that starts at i now. Agenda entries hold rank and position
    # in one number; an entry is out of date when its position waits for another rank.
    waiting: list[int | None] = [None] * count
    agenda = []
    pair = merges.get
    for i, (left, right) in enumerate(pairwise(symbols)):
        if (found := pair(left << BITS | right)) is not None:
            waiting[i] = found
            agenda.append((found >> BITS) * count + i)
    heapify(agenda)
    while agenda:
        rank, left = divmod(heappop(agenda), count)
        found = waiting[left]
        if found is None or found >> BITS != rank:
            continue
        right = after[left]
        symbols[left] = merged = found & LOW
        symbols[right], waiting[right], waiting[left] = -1, None, None
        after[left] = following = after[right]
        if following < count:
            before[following] = left
            if (found := pair(merged << BITS | symbols[following])) is not None:
                waiting[left] = found
                heappush(agenda, (found >> BITS) * count + left)
        if (previous := before[left]) >= 0:
            waiting[previous] = found = pair(symbols[previous] << BITS | merged)
            if found is not None:
                heappush(agenda, (found >> BITS) * count + previous)
    return [s for s in symbols if s >= 0]


class SymbolTable(dict):
    """Numbers of pieces by their text; a character that is no piece gets a number of its own."""

    def __missing__(self, character: str) -> int:
        self[character] = number = LOW - ord(character)
        return number


class SentencePieceCodec:
    """Encoder and decoder for a merge-type SentencePiece model file."""

    def __init__(self, path: str):
        self._library = library = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(library.get_piece_size())
        self._byte_ids = {int(library.id_to_piece(i)[1:-1], 16): i
                          for i in ids if library.is_byte(i)}
        plain = [i for i in ids if not (library.is_byte(i) or library.is_control(i)
                                        or library.is_unknown(i) or library.is_unused(i))]
        ranks = {score: r for r, score in enumerate(sorted(
            {library.get_score(i) for i in plain}, reverse=True))}
        self._pieces = {library.id_to_piece(i): i for i in plain}
        self._symbols = SymbolTable(self._pieces)
        self._merges = {
            self._symbols[piece[:cut]] << BITS | self._symbols[piece[cut:]]:
                ranks[library.get_score(i)] << BITS | i
            for piece, i in self._pieces.items() for cut in range(1, len(piece))
            if all(len(half) == 1 or half in self._pieces for half in (piece[:cut], piece[cut:]))}
        if len(self._byte_ids) < 256 or "\n" in "".join(self._pieces) or library.normalize(" ﬁ  a") != "▁▁ﬁ▁▁a" or not all(
                map(_PART.fullmatch, self._pieces)):
            raise ValueError(f"{path} is not a plain merge-type model with byte pieces")
        self._bytes = [b""] * len(ids)
        for piece, i in self._pieces.items():
            self._bytes[i] = piece.replace(SPACE, " ").encode()
        for value, i in self._byte_ids.items():
            self._bytes[i] = bytes([value])
        self._bytes[library.unk_id()] = " ⁇ ".encode()
        self._controls = frozenset(i for i in ids if library.is_control(i))
        self._count = len(ids)
        self._line_feed = array("i", [self._byte_ids[0x0A]]).tobytes()
        self._new: dict[str, bytes] = {}
        self._parts = ChunkCache(self._encode_part, 250_000)
        self._words = ChunkCache(self._encode_word, 100_000)

    def encode(self, text: str) -> bytes:
        """Ids of the whole text, as 32-bit integers in the machine's byte order."""
        if not text:
            return b""
        if _SPACES.search(text):
            # A run of spaces stays in one part with the word behind it.
            text = regex.sub("(?<=^| ) ", SPACE, text.replace(SPACE, " "))
        # No piece holds a line feed, so the text is cut there too.
        return b"".join(map(self._words.__getitem__, text.replace("\n", " \n").split(" ")))

    def decode(self, ids: list[int]) -> str:
        """The text of `ids`; each byte that is not UTF-8 becomes a replacement character."""
        first = next((i for i in ids if i not in self._controls), None)
        lead = first is not None and self._library.id_to_piece(first).startswith(SPACE)
        if self._controls.isdisjoint(ids):
            text = b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", EACH_BYTE)
        else:
            # A control piece has no text, but ends a sequence of byte pieces.
            runs = groupby(ids, self._controls.__contains__)
            text = "".join(b"".join(map(self._bytes.__getitem__, run)).decode("utf-8", EACH_BYTE)
                           for control, run in runs if not control)
        return text[1:] if lead else text

    def check_new_parts(self) -> None:
        """Compare all parts encoded since the last call with the library's ids."""
        new, self._new = self._new, {}
        # The library puts a space before every text. A part without one is given behind a character
        # that it can't merge with.
        leads = ["" if part[0] == SPACE else "." if regex.match(_LETTERS, part) else "a"
                 for part in new]
        texts = [lead + part if lead else part[1:] for lead, part in zip(leads, new)]
        skipped = {lead: len(self._library.encode(lead)) for lead in set(leads) if lead}
        for part, lead, ids in zip(new, leads, self._library.encode(texts, num_threads=1)):
            expected = ids if part != SPACE else [self._pieces[SPACE]]
            if array("i", expected[skipped.get(lead, 0):]).tobytes() != new[part]:
                raise ValueError(f"ids of {part!r} differ from those of the sentencepiece library")

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word and the space before it, or of a line feed and the word right behind it."""
        if word[:1] == "\n":
            return self._line_feed + b"".join(
                map(self._parts.__getitem__, _PART.findall(word, 1)))
        core = word.rstrip(".,;:!?")
        if core.isalpha():
            start = self._parts[SPACE + core]
            return start if core == word else start + self._parts[word[len(core):]]
        return b"".join(map(self._parts.__getitem__, _PART.findall(SPACE + word)))

    def _encode_part(self, part: str) -> bytes:
        symbols = list(map(self._symbols.__getitem__, part))
        ids = array("i", merge_by_score(symbols, self._merges))
        if max(ids) >= self._count:
            ids = array("i", chain.from_iterable(
                (i,) if i < self._count else self._character_bytes(chr(LOW - i)) for i in ids))
        self._new[part] = encoded = ids.tobytes()
        return encoded

    def _character_bytes(self, character: str) -> list[int]:
        return [self._byte_ids[b] for b in character.encode()]


def codec(path: str) -> SentencePieceCodec:
    return kept(SentencePieceCodec, path)


def encode_texts(df: DataFrame, model_path: str, text: str = "text", ids: str = "piece_ids",
                 decoded: str | None = None) -> DataFrame:
    """Add the ids of every whole text, without begin or end ids, and, with `decoded`, the text that
    they decode to, as `decode_ids` gives it."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = codec(model_path)
        encoded, ends, shown = bytearray(), array("i", [0]), []
        for each in texts:
            found = encoder.encode(each.as_py() or "")
            encoded += found
            ends.append(len(encoded) // 4)
            shown.append(encoder.decode(array("i", found).tolist()) if decoded else None)
        encoder.check_new_parts()
        values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(encoded)])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values),
             pa.array(shown, pa.string())], ["ids", "decoded"])

    # As a non-deterministic function it runs once, however many later columns use its result.
    found = df.withColumn(ids, encode.asNondeterministic()(F.col(text)))
    shown = {decoded: F.col(ids)["decoded"]} if decoded else {}
    return found.withColumns({ids: F.col(ids)["ids"]} | shown)


def decode_ids(df: DataFrame, model_path: str, ids: str = "piece_ids",
               text: str = "decoded_text") -> DataFrame:
    """Add the text that every row's ids stand for."""

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        decode_one = codec(model_path).decode
        ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(values), 0)).to_pylist()
        numbers = values.flatten().to_numpy(zero_copy_only=False).tolist()
        return pa.array([decode_one(numbers[start:end]) for start, end in zip([0, *ends], ends)],
                        pa.string())

    return df.withColumn(text, decode(F.col(ids)))
