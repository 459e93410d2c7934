"""Token files and piece encoding against the libraries, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from changemart.llm.piece_encoding import PieceEncoder, encoded
from changemart.llm.token_files import Encoder, pack, read_token_files, unpack, write_token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")
BYTE_FILE, PIECE_FILE = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def noise(letters: str, count: int, length: int = 50) -> list[str]:
    chance = random.Random(8)
    return ["".join(chance.choices(letters, k=length)) for _ in range(count)]


def test_blocks_round_trip_and_can_be_read_alone():
    chance = np.random.default_rng(2)
    for ids in (chance.integers(0, 60_000, 5000), np.zeros(1), chance.integers(0, 9, 2048), [2**32 - 1, *range(1500)], []):
        ids = np.array(ids, "<u4")
        assert (unpack(pack(ids)) == ids).all()
    ids = np.array(chance.zipf(1.3, 5000) % 2**31, "<u4")
    assert (unpack(pack(ids), 2, 4) == ids[2048:4096]).all()


def test_byte_encoder_equals_the_library():
    encoder = Encoder(BYTE_FILE)
    texts = [*noise("  \n\tab'1.é漢\xa0　st", 400), "a  <|endoftext|> b", "", "it's  WE'LL\r\n\r\n x"]
    want = [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder(texts)] == want


def test_byte_encoder_equals_the_library_where_text_is_cut():
    encoder = Encoder(BYTE_FILE)
    letters = (" \n \x85\xa0\u2003ébЖр”…às.5", " '\"sdmtlrevSTé5,-_\x1c\x1f\x0b\x00", "ab \u0301\u200bⅧ²٣'ß\r\n😀")
    texts = [x for some in letters for length in (3, 8, 50) for x in noise(some, 1000, length)]
    want = [x.ids for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder(texts)] == want


def test_a_word_is_learned_once_whatever_sign_follows():
    encoder = Encoder(BYTE_FILE)
    list(encoder(["A word, a word. One word!", "(this word: word's)"]))
    assert sum("word" in piece for piece in encoder.known) == 1


def test_a_repeated_piece_is_looked_up_once_for_many_texts():
    class Counted(dict):
        asked = 0

        def get(self, *key):
            self.asked += 1
            return super().get(*key)

        def __getitem__(self, key):
            self.asked += 1
            return super().__getitem__(key)

    encoder, texts = Encoder(BYTE_FILE), ["the same words", "", "the same words again"] * 100
    expected = [np.array(encoder.tokenizer.encode(x, add_special_tokens=False).ids, "<u4").tobytes() for x in texts]
    encoder.known = Counted()
    assert list(encoder(texts)) == expected
    assert encoder.known.asked <= 2 * len({"the", " same", " words", " again"})


def test_token_files_hold_all_documents_in_order(odd_docs, no_docs):
    files = write_token_files(odd_docs, BYTE_FILE)
    got = sorted((r.start, r.doc_id, bytes(r.ids)) for r in read_token_files(files).collect())
    tokenizer, start = Encoder(BYTE_FILE).tokenizer, 0
    texts = sorted(((r.doc_id, r.text or "") for r in odd_docs.collect()))
    for (at, doc_id, ids), (want_id, text) in zip(got, texts, strict=True):
        want = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (at, doc_id, ids) == (start, want_id, want.tobytes())
        start += len(want)
    assert read_token_files(write_token_files(no_docs, BYTE_FILE)).count() == 0


def test_prefix_table_equals_the_library():
    encoder = PieceEncoder(PIECE_FILE)
    texts = [*noise("  \n\tabcdeest'1.é漢s<▁", 600), *("a" * i for i in range(40)), *(" " * i + "x" for i in range(40)), "<s> <0x0A>"]
    assert [encoder.encode(x).tolist() for x in texts] == encoder.model.encode(texts)


def test_odd_documents_encode_and_decode(odd_docs, no_docs):
    model = PieceEncoder(PIECE_FILE).model
    texts = sorted((r.doc_id, r.text or "") for r in odd_docs.collect())
    got = sorted((r.doc_id, r.decoded, r.ids) for r in encoded(odd_docs, PIECE_FILE).collect())
    assert got == sorted((i, model.decode(model.encode(text)) if text else "", model.encode(text)) for i, text in texts)
    assert encoded(no_docs, PIECE_FILE).count() == 0
