"""Byte-level encoding against the library's own encoding of whole texts."""

from __future__ import annotations

import pytest

from changemart.llm import rank_encoding
from changemart.llm.queries import tokenizer_path


@pytest.fixture(scope="module")
def encoder():
    return rank_encoding.RankEncoder(tokenizer_path("byte_bpe_multi_50k.tiktoken"))


# Texts made up for the test: gaps and word ends at all kinds of places around the cuts.
LONG_TEXTS = [
    "word " * 300,
    "it's a  test,\n\n 'll 12ab  " * 60,
    "a" + " " * 200 + "b" + "\n" * 150 + " c",
    " " * 120,
    " " * 99 + "\tx" + "　" * 130 + "!?",
    "unbroken" * 100,
    "語られた言葉、" * 80 + " \x1c\x1d " + "x" * 130,
]


@pytest.mark.parametrize("text", LONG_TEXTS)
def test_long_texts_are_cut_where_it_changes_nothing(encoder, monkeypatch, text):
    monkeypatch.setattr(rank_encoding, "PART", 50)
    monkeypatch.setattr(rank_encoding, "GAP", rank_encoding.re.compile(f"[{rank_encoding.SPACE}]{{50,}}"))
    assert encoder.encode(text) == encoder.split.encode_ordinary(text)


def test_white_space_too_long_for_the_pattern_engine(encoder):
    ids = encoder.encode("a" + " " * 1_500_000 + "b")
    assert encoder.decode(ids) == b"a" + b" " * 1_500_000 + b"b"
    assert ids[-1] == encoder.split.encode_ordinary(" b")[-1]


def test_odd_documents(spark, encoder, odd_docs, no_docs):
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    found = rank_encoding.encoded(odd_docs, path).collect()
    want = [(r.doc_id, encoder.split.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in odd_docs.collect()]
    assert sorted((r.doc_id, r.ids, bytes(r.decoded)) for r in found) == sorted(want)
    assert rank_encoding.encoded(no_docs, path).count() == 0


def test_special_token_strings_are_ordinary_text(encoder):
    text = "end <|endoftext|> here"
    assert encoder.decode(encoder.encode(text)) == text.encode()
    assert max(encoder.encode(text)) < 50_256
