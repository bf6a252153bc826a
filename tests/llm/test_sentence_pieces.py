"""Encoding and decoding against the sentencepiece library; all texts are made up."""

import hashlib
import os
import random
from array import array

import pytest
import sentencepiece
from corpus_rows import ODD_TEXTS, frame

from shelfwise.llm import queries, sentence_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["a", "the", " ", "  ", "   ", "\n", "'s", "!", ",", "9", "É", "क़", "İ", "▁", "<s>", "\x1c",
         "　", "漢字", "🎉", "\t", "ing", "́", "***", "\x00", "한국", "�", "<0x41>"]


@pytest.fixture(scope="module")
def both():
    return (sentence_pieces.SentencePieceCodec(MODEL),
            sentencepiece.SentencePieceProcessor(model_file=MODEL))


def test_best_score_merges_first_then_the_leftmost():
    shift = sentence_pieces.BITS
    merges = {1 << shift | 1: 1 << shift | 2, 2 << shift | 1: 0 << shift | 3,
              2 << shift | 2: 2 << shift | 4}
    assert sentence_pieces.merge_by_score([1, 1, 1, 1, 1], merges) == [3, 2]
    assert sentence_pieces.merge_by_score([7], merges) == [7]


def test_ids_equal_the_librarys(both):
    codec, library = both
    draw = random.Random(5)
    texts = ["", " ", "ab" * 2_000, *("".join(draw.choices(PARTS, k=draw.randint(1, 12)))
                                      for _ in range(5_000))]
    for text in texts:
        assert array("i", codec.encode(text)).tolist() == library.encode(text), repr(text)
    codec.check_new_parts()


def test_any_ids_decode_as_in_the_library(both):
    codec, library = both
    draw = random.Random(6)
    for _ in range(5_000):
        ids = [draw.choice([draw.randrange(262), draw.randrange(32_000)])
               for _ in range(draw.randint(0, 6))]
        assert codec.decode(ids) == library.decode(ids), ids


def test_a_difference_from_the_library_is_an_error():
    codec = sentence_pieces.SentencePieceCodec(MODEL)
    codec._merges.clear()
    codec.encode("the end")
    with pytest.raises(ValueError, match="differ"):
        codec.check_new_parts()


def test_round_trip_of_odd_rows(spark, both):
    encoded = sentence_pieces.encode_texts(frame(spark), MODEL)
    rows = sentence_pieces.decode_ids(encoded, MODEL).collect()
    assert sorted(r.decoded_text for r in rows) == sorted(t or "" for _, t in ODD_TEXTS)
    assert all(r.piece_ids == both[1].encode(r.text or "") for r in rows)
    assert sentence_pieces.encode_texts(frame(spark, []), MODEL).count() == 0
    nothing = spark.createDataFrame([(None,)], "piece_ids array<int>")
    assert sentence_pieces.decode_ids(nothing, MODEL).first().decoded_text == ""


def test_digests_of_the_round_trip(spark, both, tmp_path):
    frame(spark).write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted((r.n_tokens, r.ids_sha256, r.decoded_sha256)
                   for r in queries.piece_round_trip(spark, str(tmp_path)).collect())
    ids = [(both[1].encode(t or ""), t or "") for _, t in ODD_TEXTS]
    assert found == sorted((len(i), hashlib.sha256(",".join(map(str, i)).encode()).hexdigest(),
                            hashlib.sha256(t.encode()).hexdigest()) for i, t in ids)
