"""Token ids on disk: patched frame-of-reference blocks.

A segment holds whole documents, one after another. Its ids are cut into
blocks of 1,024. Of each block the smallest id is stored once and subtracted;
the rest is packed at the width that nine tenths of the ids fit into, and the ids
that do not fit are kept in a list of exceptions. An index of block starts lets
a reader decode any block by itself. All integers are little-endian:

    segment    "PFR1", ids (uint64), index of blocks + 1 offsets (uint32), blocks
    block      smallest (uint32), exceptions (uint16), width (uint8),
               packed ids, places of exceptions (uint16), their values (uint32)
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemart.llm.steps import released_when_idle, written

MAGIC = b"PFR1"
BLOCK = 1024
FIT = 0.9
HEAD = np.dtype([("smallest", "<u4"), ("exceptions", "<u2"), ("width", "u1")])
#: Ids after which a segment is closed.
SEGMENT = 1 << 18
#: Pieces of text whose ids a worker remembers at a time.
REMEMBERED = 1_000_000
#: Words that are encoded as one text.
TOGETHER = 100
#: Characters of text whose pieces are looked up together.
LOOKED_UP = 1 << 22

#: White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WHITE = frozenset(re.findall(f"[{SPACE}]", "".join(map(chr, range(0x3001)))))
#: The white space outside ASCII, the UTF-8 bytes of each as one number.
WIDE = np.array([int.from_bytes(x.encode()) for x in WHITE if not x.isascii()])

# The tokenizer never joins white space to other text before it, nor a letter to a digit or sign behind it.
# So text may be cut between two bytes if ENDS of the first and STARTS of the second share a bit:
# bit 1 for white space after anything else, bit 2 for an ASCII letter before any other ASCII character.
ASCII = list(map(chr, range(128)))
ENDS = bytes(0 if x in WHITE else 3 if x.isalpha() else 1 for x in ASCII) + b"\1" * 128
STARTS = bytes(3 if x in WHITE else 0 if x.isalpha() else 2 for x in ASCII) + bytes(128)


def cuts(text: bytes) -> np.ndarray:
    """Places where UTF-8 text can be cut without changing its ids."""
    ends, starts = (np.frombuffer(text.translate(table), np.uint8) for table in (ENDS, STARTS))
    places = np.flatnonzero(ends[:-1] & starts[1:]) + 1
    # After a character outside ASCII, white space may be going on in place of beginning.
    codes = np.frombuffer(text, np.uint8)
    wide = np.flatnonzero(codes[places - 1] > 127)
    third, second, last = (codes[places[wide] - i].astype(np.int64) for i in (3, 2, 1))
    pair = second << 8 | last
    return np.delete(places, wide[np.isin(pair, WIDE) | np.isin(third << 16 | pair, WIDE)])


class Encoder:
    """Encodes texts with a tokenizer file, each distinct piece only once."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has its own core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.known: dict[str, bytes] = {}
        # A byte-level token has one character for each byte of text.
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces. Words with their space are encoded many at a time and told apart by their bytes."""
        words = [x for x in pieces if x[0] in WHITE and x[-1] not in WHITE]
        rest = list(set(pieces).difference(words))
        self.known.update(zip(rest, self._encode(rest)))
        groups = [words[i : i + TOGETHER] for i in range(0, len(words), TOGETHER)]
        for some, found in zip(groups, self._encode(list(map("".join, groups)))):
            ends = np.cumsum(self.sizes[np.frombuffer(found, "<u4")])
            places = np.searchsorted(ends, np.cumsum([len(x.encode()) for x in some])) * 4 + 4
            start = 0
            for word, end in zip(some, places.tolist()):
                self.known[word] = found[start:end]
                start = end

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        for _, group in groupby(zip(texts, accumulate(map(len, texts))), lambda x: x[1] // LOOKED_UP):
            some = [text for text, _ in group]
            special = [self.special.search(text) is not None for text in some]  # these are cut out before the text is split
            for text, whole, ids in zip(some, special, self._look_up(["" if whole else text for text, whole in zip(some, special)])):
                yield self._encode([text])[0] if whole else ids

    def _look_up(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of texts without special tokens. A piece that they repeat is looked up once."""
        encoded = [x.encode() for x in texts]
        borders, data = np.cumsum([0, *map(len, encoded)]), b"".join(encoded)
        inside = np.zeros(len(data) + 1, bool)
        inside[cuts(data)] = inside[borders] = True
        bounds = np.flatnonzero(inside)
        # Arrow takes the pieces from where they stand and numbers them, so that only distinct ones become Python strings.
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers).dictionary_encode()
        places, distinct = pieces.indices.to_numpy(), pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self.known.get, distinct))
        if None in known:
            if len(self.known) > REMEMBERED:
                self.known.clear()
                known = [None] * len(distinct)
            self._learn([x for x, ids in zip(distinct, known) if ids is None])
            known = [self.known[x] if ids is None else ids for x, ids in zip(distinct, known)]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts, lengths = (np.cumsum(sizes) - sizes)[places], sizes[places]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        ids = np.frombuffer(b"".join(known), "<u4")[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return (ids[a:b].tobytes() for a, b in pairwise(ends[np.searchsorted(bounds, borders)].tolist()))


@lru_cache(1)
def encoder_of(tokenizer_file: str) -> Encoder:
    """The worker's encoder, which later tasks go on using."""
    return Encoder(tokenizer_file)


def pack(ids: np.ndarray) -> bytes:
    """One segment from unsigned 32-bit ids."""
    ids = ids.astype(np.int64)
    blocks = []
    for i in range(0, len(ids), BLOCK):
        block = ids[i : i + BLOCK]
        smallest = int(block.min())
        rest = block - smallest
        width = int(np.partition(rest, k := int(FIT * (len(rest) - 1)))[k]).bit_length()
        over = np.flatnonzero(rest >> width)
        bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
        head = np.array((smallest, len(over), width), HEAD)
        blocks.append(
            head.tobytes()
            + np.packbits(bits, bitorder="little").tobytes()
            + over.astype("<u2").tobytes()
            + rest[over].astype("<u4").tobytes()
        )
    starts = np.array(list(accumulate(map(len, blocks), initial=0)), "<u4")
    return MAGIC + np.uint64(len(ids)).tobytes() + starts.tobytes() + b"".join(blocks)


def unpack(segment: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (exclusive; default: all) of a segment."""
    if segment[:4] != MAGIC:
        raise ValueError("not a segment of token ids")
    count = int(np.frombuffer(segment, "<u8", 1, 4)[0])
    blocks = -(-count // BLOCK)
    starts = np.frombuffer(segment, "<u4", blocks + 1, 12)
    body = 12 + 4 * (blocks + 1)
    out = []
    for i in range(first, blocks if last is None else last):
        at = body + int(starts[i])
        smallest, exceptions, width = np.frombuffer(segment, HEAD, 1, at)[0].item()
        length = min(BLOCK, count - i * BLOCK)
        at += HEAD.itemsize
        packed = -(-length * width // 8)
        bits = np.zeros((length, 32), np.uint8)
        bits[:, :width] = np.unpackbits(
            np.frombuffer(segment, np.uint8, packed, at), count=length * width, bitorder="little"
        ).reshape(length, width)
        rest = np.packbits(bits, bitorder="little").view("<u4")
        places = np.frombuffer(segment, "<u2", exceptions, at + packed)
        rest[places] = np.frombuffer(segment, "<u4", exceptions, at + packed + 2 * exceptions)
        out.append(rest + np.uint32(smallest))
    return np.concatenate(out).astype("<u4") if out else np.zeros(0, "<u4")


def write_token_files(
    docs: DataFrame, tokenizer_file: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all texts and write them as segments in ascending id order; returns the written table.

    Columns: ``part`` and ``segment`` (their order), ``before`` (ids in earlier
    segments of the part), ``doc_ids``, ``lengths`` (ids
    per document, the end id included), ``ids`` and ``data`` (the segment). The
    segments lie in a Parquet table, so any store that Spark writes to will do.

    A NULL or empty text has only its end id. Repeated rows are written as often
    as they occur; rows without an id come first. A table without rows has no segments.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, texts, size, before = [], [], 0, 0

        def segment() -> pa.RecordBatch:
            data = pack(np.frombuffer(b"".join(texts), "<u4"))
            row = ([part], [number], [before], [doc_ids], [[len(x) // 4 for x in texts]], [size], [data])
            return pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(row, schema)], schema=schema)

        schema = None
        with released_when_idle(encoder_of):
            encoder = encoder_of(tokenizer_file)
            for batch in batches:
                schema = schema or pa.schema([
                    ("part", pa.int32()), ("segment", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(batch.schema.field(0).type)),
                    ("lengths", pa.list_(pa.int64())), ("ids", pa.int64()), ("data", pa.binary()),
                ])
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder([x or "" for x in batch.column(1).to_pylist()])):
                    doc_ids.append(doc_id)
                    texts.append(ids + end)
                    size += len(texts[-1]) // 4
                    if size >= SEGMENT:
                        yield segment()
                        doc_ids, texts, size, number, before = [], [], 0, number + 1, before + size
        if texts:
            yield segment()

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    fields = f"part int, segment int, before bigint, doc_ids array<{kind}>, lengths array<bigint>, ids bigint, data binary"
    return written(ordered.mapInArrow(encode, fields), "token_files")


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents of written segments: the id, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, the end id included.
    """
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    # One number per part, and there are no more parts than shuffle partitions.
    parts = sorted(files.groupBy("part").agg(F.sum("ids")).collect())
    before_part = dict(zip((part for part, _ in parts), accumulate((ids for _, ids in parts), initial=0)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, before, doc_ids, lengths, data in zip(*batch.columns):
                ids, ends = unpack(data.as_py()).tobytes(), np.cumsum(lengths.values.to_numpy())
                starts = np.concatenate(([0], ends[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids.values,
                        pa.array(starts + before.as_py() + before_part[part.as_py()], pa.int64()),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    [id_col, "start", "ids"],
                )

    segments = files.select("part", "before", "doc_ids", "lengths", "data")
    return segments.mapInArrow(decode, f"{id_col} {kind}, start bigint, ids binary")
