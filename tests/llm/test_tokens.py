"""Encoding, counting and packing against the tokenizers library; all texts are made up."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from corpus_rows import ODD_TEXTS, frame
from tokenizers import Tokenizer

from shelfwise.llm import bpe, packing, token_counts
from shelfwise.llm.tokenizer_files import TokenizerFile

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, LOWER = (os.path.join(FOLDER, n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
PARTS = ["a", "the", " ", "  ", "\n", "'s", "'", "!", ",", "9", "É", "क़", "İ", "<|endoftext|>",
         "\x1c", "\u3000", "\u0558", "漢字", "🎉", "\t", "ing", "\u0301", "***"]


def texts(count=3_000):
    draw = random.Random(5)
    return ["", "ab" * 2_000, *("".join(draw.choices(PARTS, k=draw.randint(1, 12)))
                                for _ in range(count))]


def library_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def numbers(ids):
    return np.frombuffer(ids, "<u4").tolist()


def test_merges_take_the_leftmost_lowest_rank():
    merges = {(1, 1): (1, 2), (2, 1): (0, 3), (2, 2): (2, 4)}
    assert bpe.merge_pairs([1, 1, 1, 1, 1], merges) == [3, 2]
    assert bpe.merge_pairs([], merges) == [] and bpe.merge_pairs([7], merges) == [7]


@pytest.mark.parametrize("make, path", [(bpe.BytePairCodec, BYTES), (TokenizerFile, BYTES),
                                        (TokenizerFile, LOWER)])
def test_ids_equal_the_librarys(make, path):
    encoder, library = make(path), Tokenizer.from_file(path)
    for text in texts():
        assert numbers(encoder.encode(text)) == library.encode(text, add_special_tokens=False).ids


def test_plain_words_need_no_normalising():
    text = "Große ÉTÉS, an Unusual-ish wordling! ÀÖØÞ ß ÿ Ünïcödé"
    expected = library_ids(LOWER, text)
    file = TokenizerFile(LOWER)
    whole, encode = [], file._ids
    file._ids = lambda part: whole.append(part) or encode(part)
    assert numbers(file.encode(text)) == expected
    assert sorted(whole) == ["!", ",", "unusual-ish"]


def test_round_trip_of_odd_rows(spark):
    encoded = bpe.encode_texts(frame(spark), BYTES)
    rows = bpe.decode_ids(encoded, BYTES).collect()
    assert sorted((r.decoded_text for r in rows)) == sorted(t or "" for _, t in ODD_TEXTS)
    assert all(numbers(r.token_ids) == library_ids(BYTES, r.text) for r in rows)
    assert bpe.encode_texts(frame(spark, []), BYTES).count() == 0


def test_counts_come_from_the_cache_once_stored(spark, tmp_path):
    cache = str(tmp_path / "counts")
    rows = token_counts.count_tokens(frame(spark), BYTES, cache).collect()
    expected = sorted((i or 0, len((t or "").encode()), len(library_ids(BYTES, t)))
                      for i, t in ODD_TEXTS)
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in rows) == expected
    stored = spark.read.schema(token_counts.CACHE_SCHEMA).parquet(cache)
    assert stored.count() == len({t or "" for _, t in ODD_TEXTS})
    again = token_counts.count_tokens(frame(spark, [(1, "one two"), (9, "new")]), BYTES, cache)
    assert again.count() == 2
    stored = spark.read.schema(token_counts.CACHE_SCHEMA).parquet(cache)
    assert stored.count() == len({t or "" for _, t in ODD_TEXTS}) + 1


def test_first_fit_decreasing_equals_a_plain_search():
    draw = np.random.default_rng(3)
    for count in (0, 1, 2, 57):
        sizes = draw.integers(1, 21, count)
        sequence, offset = packing.first_fit_decreasing(sizes, 20)
        room = []
        for piece in np.argsort(-sizes, kind="stable"):
            fits = next((i for i, r in enumerate(room) if r >= sizes[piece]), len(room))
            if fits == len(room):
                room.append(20)
            assert (sequence[piece], offset[piece]) == (fits, 20 - room[fits])
            room[fits] -= sizes[piece]


def test_every_token_is_packed_once(spark):
    pieces = packing.cut_documents(frame(spark), LOWER, 1, 64)
    rows = packing.pack_pieces(pieces, 64, group_size=7).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.start, zlib.crc32(r.ids)))
        assert len(r.ids) == 4 * r.length
    for placed in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(placed))]
        assert [offset for offset, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 64
    for key, text in ODD_TEXTS:
        ids = np.array([*library_ids(LOWER, text), 1], "<u4")
        cut = [(i, zlib.crc32(ids[i:i + 64].tobytes())) for i in range(0, len(ids), 64)]
        assert set(cut) <= set(documents[key])
    assert packing.pack_pieces(pieces.limit(0), 64).count() == 0


def test_pieces_of_a_common_key_go_to_many_groups(spark):
    pieces = spark.createDataFrame([(None, 0, 5)] * 400, "doc_id long, start long, length long")
    rows = packing.pack_pieces(pieces, 64, group_size=20).collect()
    groups = [r.sequence_id >> 32 for r in rows]
    assert len(rows) == 400 and max(map(groups.count, groups)) < 60
