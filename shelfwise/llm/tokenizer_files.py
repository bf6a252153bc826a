"""Token ids and counts from tokenizer files, computed by the library that each file is for.

`.json` files are read by tokenizers and `.model` files by sentencepiece. Texts are encoded whole,
without begin, end or other added tokens, truncation or padding; special strings inside a text are
read as the library reads them by default. Two common kinds of `.json` tokenizers never join text
across certain spaces, so their texts are cut there and repeated chunks come from a cache; the ids
are those of the whole text. All other tokenizers get the whole text at once.
"""

from __future__ import annotations

import json
import re
import string
import struct
from unicodedata import normalize

from shelfwise.llm.bpe import byte_characters
from shelfwise.llm.chunks import CACHE_ENTRIES, ChunkCache, kept, split_before_words

# Control characters that str.split() takes for white space and tokenizers do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")

# All signs but the apostrophe, which joins what follows it.
_SIGNS = string.punctuation.replace("'", "")

# A split that keeps letters together, and letters that lower-casing and normalising leave letters.
_LETTERS_TOGETHER = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_SHOWN_BYTES = dict(enumerate(byte_characters()))

WORDS_KEPT = 100_000


class TokenizerFile:
    """Encodes texts to little-endian unsigned 32-bit ids with the tokenizer stored at `path`."""

    def __init__(self, path: str):
        self._special: list[str] = []
        self._cut = "nowhere"
        self._merge_word = None
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._ids = lambda text: model.encode(text, num_threads=1)
        else:
            import tokenizers

            model = tokenizers.Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self._ids = lambda text: model.encode(text, add_special_tokens=False).ids
            with open(path, encoding="utf-8") as file:
                stored = json.load(file)
            self._special = [t["content"] for t in stored["added_tokens"]]
            self._cut = _cut_rule(stored)
            if _keeps_words(stored):
                self._merge_word = model.model.tokenize
        # Words that are cheap to merge need not all be remembered.
        entries = WORDS_KEPT if self._merge_word else CACHE_ENTRIES
        self._first = ChunkCache(self._encode_chunk, entries)
        self._spaced = ChunkCache(lambda chunk: self._encode_chunk(" " + chunk))
        self._parts = ChunkCache(self._encode_word if self._merge_word else self._encode_whole, entries)

    def encode(self, text: str) -> bytes:
        if self._cut == "nowhere" or any(token in text for token in self._special):
            return self._encode_whole(text)
        if self._cut == "before words":
            chunks = split_before_words(text)
            return self._first[chunks[0]] + b"".join(map(self._spaced.__getitem__, chunks[1:]))
        if _SEPARATORS.search(text):
            return self._encode_whole(text)
        return b"".join(map(self._first.__getitem__, text.split()))

    def _encode_chunk(self, chunk: str) -> bytes:
        """Signs after a letter or digit are tokens of their own, so both parts are looked up.
        Letters that normalise to one with a combining mark don't count, as signs join the mark."""
        if self._merge_word and chunk.isascii():
            chunk = chunk.lower()
        word = chunk.rstrip(_SIGNS)
        if word != chunk and normalize("NFC", word[-1:]).lower()[-1:].isalnum():
            return self._parts[word] + self._parts[chunk[len(word):]]
        return self._parts[chunk]

    def _encode_word(self, word: str) -> bytes:
        """A word of plain letters goes straight to the merges, in the form that they are stored for."""
        if not _PLAIN_WORD.fullmatch(word):
            return self._encode_whole(word)
        shown = word.lower()
        if not shown.isascii():
            shown = shown.encode().decode("latin-1").translate(_SHOWN_BYTES)
        ids = [token.id for token in self._merge_word(shown)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_whole(self, text: str) -> bytes:
        ids = self._ids(text)
        return struct.pack(f"<{len(ids)}I", *ids)


def _cut_rule(stored: dict) -> str:
    """Where the stored tokenizer always separates text: before words, at white space, or unknown."""
    splitter, normalizer = stored["pre_tokenizer"] or {}, stored["normalizer"]
    if splitter.get("type") == "ByteLevel":
        plain = splitter["use_regex"] and not splitter["add_prefix_space"] and not normalizer
        return "before words" if plain else "nowhere"
    steps = splitter.get("pretokenizers") or [{}]
    drops_spaces = (steps[0].get("type") == "Split" and steps[0]["invert"]
                    and steps[0]["behavior"] == "Removed"
                    and "\\s" not in steps[0]["pattern"].get("Regex", "\\s").replace("[^\\s", ""))
    known = {"NFC", "Replace", "Lowercase"}
    normal = {n["type"] for n in (normalizer or {}).get("normalizers", [])} <= known
    return "at white space" if drops_spaces and normal else "nowhere"


def _keeps_words(stored: dict) -> bool:
    """Whether the stored tokenizer lower-cases a word of plain letters and merges it as one."""
    normalizers = (stored["normalizer"] or {}).get("normalizers", [])
    steps = (stored["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (_cut_rule(stored) == "at white space"
            and [n["type"] for n in normalizers] == ["NFC", "Replace", "Lowercase"]
            and normalizers[1]["pattern"] == {"Regex": r"\s+"}
            and [s["type"] for s in steps] == ["Split", "ByteLevel"]
            and steps[0]["pattern"] == {"Regex": _LETTERS_TOGETHER}
            and not steps[1]["use_regex"] and not steps[1]["add_prefix_space"])


def tokenizer_file(path: str) -> TokenizerFile:
    return kept(TokenizerFile, path)
