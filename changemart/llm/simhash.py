"""Near-duplicate documents by SimHash.

A text's fingerprint has 64 bits, each the majority vote of its shingles' hashes.
Fingerprints that differ in few bits are linked, and linked documents form a
component.

Pairs are found by joining a binary trie of the fingerprints with itself: pairs
of nodes are followed downwards together, counting the bits in which their paths
differ, and dropped as soon as the count exceeds the limit. To spread the work,
the 64 bits are cut into blocks. With at most d differing bits, two fingerprints
agree on all but d blocks, so for every choice of the other blocks these are moved
to the front and only subtrees below equal front bits need joining. Each such
subtree is small and independent of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from changemart.llm.components import components
from changemart.llm.steps import written

BITS = 64
SEED = 42
#: Shingles whose bits are counted at a time, so that a very long text needs no more memory.
VOTES = 1 << 16
#: Node pairs that are followed at a time.
FRONT = 1 << 19


def simhash(text: bytes | None, shingle_words: int = 4) -> int:
    """Fingerprint of a UTF-8 text as a signed 64-bit integer; 0 without words.

    ASCII letters are lower-cased. Shingles are runs of words joined by spaces,
    repeats included; a shorter text is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.frombuffer(b"".join(map(partial(xxh64_digest, seed=SEED), map(b" ".join, runs))), np.uint8).reshape(-1, 8)
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), VOTES):
        votes += np.unpackbits(hashes[i : i + VOTES], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint as a long) of every row."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text, shingle_words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "print"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(of, f"doc_id {kind}, print long")


def close_pairs(prints: np.ndarray, front_bits: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs that share their first ``front_bits`` bits and differ in 1 to ``most`` others.

    ``prints``: distinct unsigned 64-bit integers in ascending order, so that a
    node of the trie is a range of places and its left child ends where the
    zeros of the next bit end. Pairs come in batches; the node pairs waiting
    to be followed are kept on a stack, deepest first, which bounds memory.
    """
    if len(prints) < 2:
        return
    front = prints >> np.uint64(BITS - front_bits)
    starts = np.flatnonzero(np.concatenate(([True], front[1:] != front[:-1])))
    ends = np.append(starts[1:], len(prints))
    ones = [
        np.concatenate(([0], np.cumsum((prints >> np.uint64(BITS - 1 - depth)) & np.uint64(1), dtype=np.int32)))
        for depth in range(front_bits, BITS)
    ]
    many = ends - starts > 1
    own = (starts[many], ends[many])
    stack = [(front_bits, *own, *own, np.zeros(len(own[0]), np.int8))]
    while stack:
        depth, a, a_end, b, b_end, differ = stack.pop()
        if len(a) > FRONT:
            half = len(a) // 2
            stack += [(depth, *(x[half:] for x in (a, a_end, b, b_end, differ))), (depth, *(x[:half] for x in (a, a_end, b, b_end, differ)))]
            continue
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            one, other = a[single], b[single]
            near = (one != other) & (np.bitwise_count(prints[one] ^ prints[other]) <= most)
            if near.any():
                yield one[near], other[near]
            a, a_end, b, b_end, differ = (x[~single] for x in (a, a_end, b, b_end, differ))
        if not len(a):
            continue
        count = ones[depth - front_bits]
        a_cut, b_cut = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        same = a == b
        children = [
            (a, a_cut, b, b_cut, differ),
            (a_cut, a_end, b_cut, b_end, differ),
            (a, a_cut, b_cut, b_end, differ + 1),
            tuple(x[~same] for x in (a_cut, a_end, b, b_cut, differ + 1)),
        ]
        a, a_end, b, b_end, differ = (np.concatenate(x) for x in zip(*children))
        live = (a < a_end) & (b < b_end) & (differ <= most) & ~((a == b) & (a_end - a == 1))
        if live.any():
            stack.append((depth + 1, *(x[live] for x in (a, a_end, b, b_end, differ))))


def joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after the pairs (a, b) are linked; a label is the smallest place of its group."""
    while True:
        apart = label[a] != label[b]
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]


def reordered(print_: Column, widths: list[int], first: tuple[int, ...]) -> Column:
    """The fingerprint with the blocks ``first`` moved to its front, the others behind them in order."""
    starts = [sum(widths[:i]) for i in range(len(widths))]
    moved, at = F.lit(0).cast("long"), 0
    for i in (*first, *(i for i in range(len(widths)) if i not in first)):
        block = F.shiftrightunsigned(F.shiftleft(print_, starts[i]), BITS - widths[i])
        moved = moved.bitwiseOR(F.shiftleft(block, BITS - at - widths[i]))
        at += widths[i]
    return moved


def links(prints: DataFrame, most: int = 4, crowd: int = 4096, together: int = 16384) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``most`` bits, directly or over others.

    ``prints`` has one column of distinct fingerprints, ``print``. The number of
    blocks follows from their count, so subtrees stay small at any size. Of the
    pairs of a subtree only a spanning star of each group is returned.

    A subtree of over ``crowd`` fingerprints (very many near copies) is not
    joined pair by pair: see `crowd_links`.
    """
    count = prints.count()
    blocks = most + 1
    while count >> (BITS * (blocks - most) // blocks) > 64:
        blocks += 1
    widths = [BITS * (i + 1) // blocks - BITS * i // blocks for i in range(blocks)]
    fronts = list(combinations(range(blocks), blocks - most))
    front_bits = min(sum(widths[i] for i in first) for first in fronts)
    groups = max(1, count // together)
    moved = F.explode(F.array(*(
        F.struct(F.lit(k).alias("choice"), reordered(F.col("print"), widths, first).alias("moved")) for k, first in enumerate(fronts)
    )))
    front = F.shiftrightunsigned("moved", BITS - front_bits)
    placed = prints.select("print", moved.alias("_")).select("print", "_.*").withColumn("front", front)
    crowded = written(placed.groupBy("choice", "front").count().filter(F.col("count") > crowd).drop("count"), "simhash")
    if crowded.isEmpty():
        few, many = placed, None
    else:
        few = placed.join(crowded, ["choice", "front"], "left_anti")
        many = placed.join(crowded, ["choice", "front"], "left_semi").select("print").distinct()

    def join_tries(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(moved=group.moved.to_numpy().view(np.uint64)).sort_values("moved")
        moved, own = group.moved.to_numpy(), group["print"].to_numpy()
        label = np.arange(len(moved))
        for a, b in close_pairs(moved, front_bits, most):
            label = joined(label, a, b)
        linked = label != np.arange(len(moved))
        return pd.DataFrame({"a": own[linked], "b": own[label[linked]]})

    found = (
        few.withColumn("part", F.pmod(F.xxhash64("front"), F.lit(groups)))
        .select("choice", "part", "print", "moved")
        .groupBy("choice", "part")
        .applyInPandas(join_tries, "a long, b long")
    )
    return found if many is None else found.unionByName(crowd_links(many, most))


def crowd_links(prints: DataFrame, most: int) -> DataFrame:
    """Links among fingerprints that crowd together, without comparing pairs.

    Two fingerprints differ in at most 2r bits exactly if some bit string lies
    within r bits of both. So each fingerprint is listed under all strings within
    r bits of it, and neighbours in the list of a string are linked. The lists
    are bounded by the number of such strings, not by the crowd. For an odd limit
    2r + 1 one side reaches a bit further, and links are checked by their bits.
    """
    reach = (most + 1) // 2
    masks = [sum(1 << bit for bit in bits) for r in range(reach + 1) for bits in combinations(range(BITS), r)]
    masks = [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in masks]
    assert len(masks) == sum(comb(BITS, r) for r in range(reach + 1))
    table = F.explode(F.lit(masks).cast("array<long>"))
    near = prints.select("print", table.alias("mask")).select("print", F.col("print").bitwiseXOR(F.col("mask")).alias("string"))
    if most % 2:
        other = near.select("string", F.col("print").alias("b"))
        pairs = near.withColumnRenamed("print", "a").join(other, "string").filter("a > b").select("a", "b")
        return pairs.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most).distinct()
    before = F.lag("print").over(Window.partitionBy("string").orderBy("print"))
    return near.select(F.col("print").alias("a"), before.alias("b")).filter("b is not null").distinct()


def rooted(printed: DataFrame, most: int) -> DataFrame:
    """Every distinct ``print`` with the ``root`` of its component, and ``first``, the smallest ``row`` that has it."""
    classes = written(printed.groupBy("print").agg(F.min("row").alias("first")), "simhash")
    roots = components(links(classes.select("print"), most))
    return classes.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )


def near_duplicates(
    docs: DataFrame, most: int = 4, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The component of every document: the id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links of at most
    ``most`` differing bits, the document's own included. Documents without words
    (NULL, empty or blank) have fingerprint 0 and are linked like any other.
    Repeated rows each get their row. Rows without an id never name a component.
    """
    printed = written(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    classes = rooted(printed.withColumn("row", F.col("doc_id")), most)
    smallest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "root").select("print", "component_id")
    return printed.join(named, "print").select(
        F.col("doc_id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(
    docs: DataFrame, most: int = 4, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of every component: that of its smallest id, of equal ids the one whose text has the smallest digest.

    Rows are told apart by id and text, so neither repeated nor missing ids cost a
    document. Rows without an id stay only if no row of their component has one.
    """
    digest = F.md5(F.coalesce(text_col, F.lit("")))
    keyed = docs.select(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), digest.alias("text")).alias("row"), F.col(text_col).alias("text"))
    printed = written(fingerprints(keyed, "row", "text", shingle_words).select("print", F.col("doc_id").alias("row")), "simhash")
    chosen = rooted(printed, most).groupBy("root").agg(F.min("first").alias("row")).select("row.id", F.col("row.text").alias("digest"))
    copies = Window.partitionBy(id_col, "_digest").orderBy(F.col(text_col).isNull())
    return (
        docs.withColumn("_digest", digest)
        .join(chosen, F.col(id_col).eqNullSafe(F.col("id")) & (F.col("_digest") == F.col("digest")), "left_semi")
        .withColumn("_copy", F.row_number().over(copies))
        .filter("_copy = 1")
        .drop("_copy", "_digest")
    )
