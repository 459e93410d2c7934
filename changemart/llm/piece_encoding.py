"""Merge-type subword encoding over a table of prefixes.

Merging pairs of pieces by score gives every text one encoding, and what it
gives for a prefix ends in one certain piece. So one pass over a text is
enough: at each place, an automaton lists the pieces that end there, and the one
is kept that could follow the last piece of the prefix before it, that is, the
pair of them encodes to itself. The encoding is then read off backwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from changemart.llm.steps import released_when_idle

#: Stands for a space inside pieces.
SPACE = "▁"
#: Pieces hold this character at their beginning only, so text can be cut before it.
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Chunks, and pairs of pieces, that a worker remembers at a time. Longer chunks, as in text without spaces, are not.
REMEMBERED = 600_000
LONGEST = 40
#: Texts that are encoded before their ids are handed on.
TOGETHER = 1000


class PieceEncoder:
    """Encodes with the pieces and scores of a model file of the merge type with byte fallback."""

    def __init__(self, model_file: str):
        self.model = SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.get_piece_size())
        special = (self.model.is_control, self.model.is_unknown, self.model.is_byte, self.model.is_unused)
        self.pieces = {i: self.model.id_to_piece(i) for i in ids if not any(is_(i) for is_ in special)}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces.values()):
            raise ValueError("this model joins words")
        self.scores = {piece: self.model.get_score(i) for i, piece in self.pieces.items()}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.ends = ahocorasick.Automaton()
        for i, piece in self.pieces.items():
            self.ends.add_word(piece, (i, len(piece)))
        self.ends.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The encoding by its definition: join the pair with the best score, the leftmost of equals, until none is left."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in scores if s is not None), default=None)
            if best is None:
                return parts
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def follows(self, piece: int, after: int) -> bool:
        """Whether the encoding of ``after`` and ``piece`` written together is the two of them."""
        pair = after << 32 | piece
        found = self.pairs.get(pair)
        if found is None:
            if len(self.pairs) > REMEMBERED:
                self.pairs.clear()
            two = [self.pieces[after], self.pieces[piece]]
            found = self.pairs[pair] = self.merged("".join(two)) == two
        return found

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of a text without inner spaces. Characters without a piece become their UTF-8 bytes."""
        last: list[tuple[int, int] | None] = [None] * len(chunk)
        for end, found in self.ends.iter(chunk):
            if last[end] is None:
                start = end - found[1]
                if start < 0 or last[start] is None or self.follows(found[0], last[start][0]):
                    last[end] = found
        ids, end = [], len(chunk) - 1
        while end >= 0:
            if last[end] is None:
                ids.extend(self.bytes[b] for b in reversed(chunk[end].encode()))
                end -= 1
            else:
                ids.append(last[end][0])
                end -= last[end][1]
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, without begin and end ids."""
        if not text:
            return np.zeros(0, np.int32)
        chunks = CHUNK.findall(SPACE + text.replace(" ", SPACE))
        new = set(chunks).difference(self.known)
        for chunk in new:
            self.known[chunk] = np.array(self.encode_chunk(chunk), np.int32).tobytes()
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), np.int32)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for chunk in new:
            if len(chunk) > LONGEST:
                self.known.pop(chunk, None)
        return ids


@lru_cache(1)
def encoder_of(model_file: str) -> PieceEncoder:
    """The worker's encoder, which later tasks go on using."""
    return PieceEncoder(model_file)


def encoded(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``ids`` (array of int) and ``decoded`` (the text that the ids decode to) of every row.

    A NULL or empty text has no ids and decodes to an empty text. Repeated rows
    each get their row. The model file must be readable on every executor.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with released_when_idle(encoder_of):
            encoder = encoder_of(model_file)
            for batch in (whole.slice(i, TOGETHER) for whole in batches for i in range(0, len(whole), TOGETHER)):
                ids = [encoder.encode(text or "") for text in batch.column(1).to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *ids]))
                decoded = pa.array([encoder.model.decode(x.tolist()) if len(x) else "" for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0), lists, decoded], [id_col, "ids", "decoded"])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(of, f"{id_col} {kind}, ids array<int>, decoded string")
