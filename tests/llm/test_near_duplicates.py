"""SimHash near-dedup against all pairs."""

from __future__ import annotations

import random

import numpy as np
from xxhash import xxh64_intdigest

from changemart.llm.components import components
from changemart.llm.simhash import close_pairs, links, near_duplicates, simhash, without_near_duplicates


def crowded_prints(count: int) -> np.ndarray:
    """Distinct fingerprints, many of them a few bits from one another."""
    chance = random.Random(4)
    centres = [chance.getrandbits(64) for _ in range(12)]
    found = set()
    while len(found) < count:
        value = chance.choice(centres)
        for _ in range(chance.randrange(7)):
            value ^= 1 << chance.randrange(64)
        found.add(value)
    return np.array(sorted(found), np.uint64)


def brute_roots(prints: np.ndarray, most: int) -> dict[int, int]:
    signed = prints.view(np.int64)
    root = {int(x): int(x) for x in signed}
    changed = True
    near = [signed[np.bitwise_count(prints ^ x) <= most].tolist() for x in prints]
    while changed:
        changed = False
        for x, others in zip(signed.tolist(), near):
            low = min(root[o] for o in others)
            changed |= low < root[x]
            root[x] = low
    return {x: r for x, r in root.items() if x != r}


def test_trie_join_finds_all_close_pairs():
    prints = crowded_prints(400)
    found = {tuple(sorted(pair)) for a, b in close_pairs(prints, 12, 4) for pair in zip(a.tolist(), b.tolist())}
    want = {
        (i, j)
        for i in range(len(prints))
        for j in range(i + 1, len(prints))
        if prints[i] >> np.uint64(52) == prints[j] >> np.uint64(52) and int(prints[i] ^ prints[j]).bit_count() <= 4
    }
    assert found == want and want


def test_links_connect_what_is_close_crowded_or_not(spark):
    prints = crowded_prints(250)
    table = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "print long")
    for most, crowd in ((4, 4096), (4, 5), (3, 5)):
        got = {r.node: r.root for r in components(links(table, most, crowd=crowd)).collect()}
        assert got == brute_roots(prints, most)


def test_components_of_a_long_path(spark):
    nodes = list(range(60))
    random.Random(1).shuffle(nodes)
    path = spark.createDataFrame(list(zip(nodes, nodes[1:])) + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in components(path).collect()} == {**{i: 0 for i in range(1, 60)}, 101: 100}


def test_odd_documents_get_a_component_each(odd_docs, no_docs):
    got = near_duplicates(odd_docs).toPandas()
    assert len(got) == odd_docs.count()
    blank = got[got.doc_id.isin([0, 1, 2])]
    assert set(blank.fingerprint) == {"0" * 16} and set(blank.component_id) == {0}
    assert set(got[got.doc_id.isin([5, 6])].component_id) == {5}
    assert near_duplicates(no_docs).count() == 0


def test_one_row_of_every_component_stays(spark, odd_docs, no_docs):
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    words = [tuple((r.text or "").split()) for r in kept.collect()]
    assert sorted(words) == sorted({tuple((r.text or "").split()) for r in odd_docs.collect()})
    assert without_near_duplicates(no_docs).count() == 0
    # Made-up rows: ids that are missing or used for several texts.
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (None, texts[3])]
    found = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])]


def test_fingerprints_are_the_majority_of_shingle_hashes():
    text = "The  quick\tbrown Fox jumps over the lazy dog \u00c9t\u00e9"
    words = ["the", "quick", "brown", "fox", "jumps", "over", "the", "lazy", "dog", "\u00c9t\u00e9"]
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(7)]
    want = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 3.5)
    assert simhash(text.encode()) % 2**64 == want
    assert simhash(b"One two") % 2**64 == xxh64_intdigest(b"one two", 42)
