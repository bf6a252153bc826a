"""Byte-pair encoding and decoding of whole texts, with merges chosen by a segment tree.

The adjacent pairs of a piece are the leaves of a minimum tree over (merge rank, position), so the
root always names the leftmost pair of lowest rank. A merge changes at most three pairs, each a
point update in logarithmic time; encoding ends when no pair can merge. A piece of n bytes thus
takes O(n log n) steps, however long it is.

Null texts encode to no ids, and null ids decode to an empty text. Ids are held as little-endian
unsigned 32-bit integers in one binary value per row. Columns other than the one added are kept as
they are; a column that already has the added name is replaced.
"""

from __future__ import annotations

import json
import struct
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.chunks import ChunkCache, kept, split_before_words

# The published split of byte-level tokenizers: contractions, words, numbers, signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_NO_MERGE = sys.maxsize


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters for themselves, the others in order from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


def merge_pairs(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge `symbols` until no adjacent pair is in `merges`: {pair: (rank, merged symbol)}."""
    count = len(symbols)
    if count < 2:
        return symbols
    symbols = symbols.copy()
    leaves = 1 << (count - 2).bit_length()
    low_bits = leaves.bit_length()
    tree = [_NO_MERGE] * (2 * leaves)
    for i in range(count - 1):
        if (found := merges.get((symbols[i], symbols[i + 1]))) is not None:
            tree[leaves + i] = found[0] << low_bits | i
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    after = list(range(1, count + 1))
    before = list(range(-1, count - 1))
    position = (1 << low_bits) - 1
    while (least := tree[1]) != _NO_MERGE:
        left = least & position
        right = after[left]
        symbols[left] = merges[symbols[left], symbols[right]][1]
        after[left] = following = after[right]
        found = None
        if following < count:
            before[following] = left
            found = merges.get((symbols[left], symbols[following]))
        changed = [(left, _NO_MERGE if found is None else found[0] << low_bits | left)]
        if right < count - 1:
            changed.append((right, _NO_MERGE))
        if (previous := before[left]) >= 0:
            found = merges.get((symbols[previous], symbols[left]))
            changed.append((previous,
                            _NO_MERGE if found is None else found[0] << low_bits | previous))
        for leaf, value in changed:
            node = leaves + leaf
            if tree[node] == value:
                continue
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                node >>= 1
                if other < value:
                    value = other
                if tree[node] == value:
                    break
                tree[node] = value
    merged, at = [], 0
    while at < count:
        merged.append(symbols[at])
        at = after[at]
    return merged


class BytePairCodec:
    """Encoder and decoder for the vocabulary and merges of a byte-level tokenizer file (JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        splitter = stored["pre_tokenizer"]
        if stored["normalizer"] or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocabulary = stored["model"]["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
        self._merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
                        for rank, (a, b) in enumerate(pairs)}
        characters = byte_characters()
        self._byte_ids = [vocabulary[c] for c in characters]
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        byte_of = {c: b for b, c in enumerate(characters)}
        self._bytes = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        self._bytes |= {i: token.encode() for token, i in special.items()}
        self._special = {token: struct.pack("<I", i) for token, i in special.items()}
        self._special_split = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")"
        ) if special else None
        self._split = regex.compile(SPLIT)
        self._pieces = ChunkCache(self._encode_piece)
        self._first = ChunkCache(self._encode_chunk)
        self._spaced = ChunkCache(lambda chunk: self._encode_chunk(" " + chunk))

    def encode(self, text: str) -> bytes:
        """Ids of the whole text; strings of special tokens become those tokens."""
        if self._special_split is None or not self._special_split.search(text):
            return self._encode_plain(text)
        return b"".join(self._special.get(part) or self._encode_plain(part)
                        for part in self._special_split.split(text))

    def decode(self, ids: bytes) -> str:
        """The text of `ids`; bytes that are not UTF-8 become replacement characters."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self._bytes.__getitem__, numbers)).decode("utf-8", "replace")

    def _encode_plain(self, text: str) -> bytes:
        chunks = split_before_words(text)
        first = self._first[chunks[0]]
        return first + b"".join(map(self._spaced.__getitem__, chunks[1:]))

    def _encode_chunk(self, chunk: str) -> bytes:
        shape = chunk if chunk.isascii() else _without_unassigned(chunk)
        return b"".join(self._pieces[chunk[m.start():m.end()]]
                        for m in self._split.finditer(shape))

    def _encode_piece(self, piece: str) -> bytes:
        symbols = merge_pairs([self._byte_ids[b] for b in piece.encode()], self._merges)
        return struct.pack(f"<{len(symbols)}I", *symbols)


def _without_unassigned(text: str) -> str:
    """Characters newer than this Unicode version stand as signs, whatever class they got since."""
    return "".join("§" if unicodedata.category(c) == "Cn" else c for c in text)


def codec(path: str) -> BytePairCodec:
    return kept(BytePairCodec, path)


def encode_texts(df: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "token_ids",
                 decoded: str | None = None) -> DataFrame:
    """Add the token ids of every whole text and, with `decoded`, the text that they decode to, as
    `decode_ids` gives it."""

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def encode(texts: pa.Array) -> pa.Array:
        both = codec(tokenizer_path)
        found = [both.encode(each.as_py() or "") for each in texts]
        shown = [both.decode(each) if decoded else None for each in found]
        return pa.StructArray.from_arrays(
            [pa.array(found, pa.binary()), pa.array(shown, pa.string())], ["ids", "decoded"])

    # As a non-deterministic function it runs once, however many later columns use its result.
    found = df.withColumn(ids, encode.asNondeterministic()(F.col(text)))
    shown = {decoded: F.col(ids)["decoded"]} if decoded else {}
    return found.withColumns({ids: F.col(ids)["ids"]} | shown)


def decode_ids(df: DataFrame, tokenizer_path: str, ids: str = "token_ids",
               text: str = "decoded_text") -> DataFrame:
    """Add the text that every row's token ids stand for."""

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        decode_one = codec(tokenizer_path).decode
        return pa.array([decode_one(v or b"") for v in values.to_pylist()], pa.string())

    return df.withColumn(text, decode(F.col(ids)))
