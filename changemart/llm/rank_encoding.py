"""Byte-level subword encoding by a file of ranks, with the tiktoken library.

The library splits a text by a pattern and merges the bytes of every match by
rank. Its pattern engine gives up on very long white space, and a whole long text
at once costs memory, so long texts are cut first, at places where a match
ends in any case: white space that follows a word always begins a new match, and the
pattern never looks behind itself. Encoding the parts gives the ids of the whole.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemart.llm.steps import released_when_idle
from changemart.llm.token_files import SPACE

#: How the vocabularies' texts are split: English endings, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are encoded at once.
PART = 50_000
WORD_END = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")
#: White space that the pattern engine is spared.
GAP = re.compile(f"[{SPACE}]{{{PART},}}")


class RankEncoder:
    """Encodes and decodes with the ranks of a file: base64 of the bytes and their rank on every line."""

    def __init__(self, rank_file: str, pattern: str = PATTERN):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.split = tiktoken.Encoding("split", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.unsplit = tiktoken.Encoding("unsplit", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def _words(self, text: str, start: int, end: int) -> Iterator[list[int]]:
        while end - start > PART and (cut := WORD_END.search(text, start + PART, end)):
            yield self.split.encode_ordinary(text[start : cut.start()])
            start = cut.start()
        yield self.split.encode_ordinary(text[start:end])

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; strings of special tokens are ordinary text."""
        if len(text) <= PART:
            return self.split.encode_ordinary(text)
        ids, start = [], 0
        for gap in GAP.finditer(text):
            for part in self._words(text, start, gap.start()):
                ids += part
            # One match takes the gap, but for its last character if a word follows.
            start = gap.end() - (gap.end() < len(text))
            ids += self.unsplit.encode_ordinary(text[gap.start() : start])
        for part in self._words(text, start, len(text)):
            ids += part
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for; cut sequences may end within a character."""
        return self.split.decode_bytes(ids)


@lru_cache(1)
def encoder_of(rank_file: str, pattern: str) -> RankEncoder:
    """The worker's encoder, which later tasks go on using."""
    return RankEncoder(rank_file, pattern)


def encoded(
    docs: DataFrame, rank_file: str, pattern: str = PATTERN, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id, ``ids`` (array of int) and ``decoded`` (the bytes that the ids decode to) of every row.

    A NULL or empty text has no ids and decodes to no bytes. Repeated rows each
    get their row; other columns are ignored. The rank file must be readable
    on every executor. ``pattern`` must, like the default, begin a new match
    where white space follows a word, and take a gap of white space as one match.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with released_when_idle(encoder_of):
            encoder = encoder_of(rank_file, pattern)
            for batch in batches:
                ids, decoded = [np.zeros(0, np.int32)], []
                for text in batch.column(1):
                    found = encoder.encode(text.as_py() or "")
                    ids.append(np.array(found, np.int32))
                    decoded.append(encoder.decode(found))
                offsets = np.cumsum(list(map(len, ids)), dtype=np.int32)
                lists = pa.ListArray.from_arrays(offsets, np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(decoded, pa.binary())], [id_col, "ids", "decoded"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(of, f"{id_col} {kind}, ids array<int>, decoded binary")
