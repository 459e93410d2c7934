"""Runs against a plain search of every period."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from changemart.llm.periodic_runs import collapsed, periodic_runs, runs_of_texts, strongest


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            part = words[start : start + length]
            smallest = not any(part[p:] == part[:-p] for p in range(1, q))
            if end > start and smallest and length >= max(6, 4 * q):
                found.append((start, length, q))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


words = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)
loops = st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c", b"d"]), min_size=1, max_size=40), st.integers(4, 9), st.integers(0, 5))
texts = st.lists(st.tuples(words, loops, words), max_size=5)


@settings(deadline=None, max_examples=300)
@given(texts)
def test_runs_equal_a_plain_search(parts):
    made = [a + (loop * times)[: len(loop) * times - cut] + b for a, (loop, times, cut), b in parts]
    assert runs_of_texts(made) == [plain_runs(text) for text in made]


def test_nested_runs_and_very_frequent_words():
    inner = [b"x"] * 7 + [b"y"]
    text = inner * 5 + [b"z"]
    assert runs_of_texts([text]) == [plain_runs(text)]
    assert (0, 40, 8) in runs_of_texts([text])[0]
    assert runs_of_texts([[b"a"] * 100_000, [b"a"] * 5]) == [[(0, 100_000, 1)], []]


def test_strongest_and_collapsed():
    runs = [(0, 8, 2), (9, 9, 2), (20, 9, 2), (30, 6, 1)]
    assert strongest(runs) == (30, 6, 1)
    assert strongest(runs[:3]) == (9, 9, 2)
    assert strongest([]) is None
    assert collapsed(b"a b a b a b a b c".split(), [(0, 8, 2)]) == b"a b c"


def test_odd_documents(odd_docs, no_docs):
    found = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed, r.strongest is None) for r in periodic_runs(odd_docs).collect())
    want = []
    for r in odd_docs.collect():
        split = (r.text or "").encode().split()
        runs = runs_of_texts([split])[0]
        if len(split) < 200:
            assert runs == plain_runs(split)
        want.append((r.doc_id, runs, collapsed(split, runs).decode(), not runs))
    assert found == sorted(want)
    assert periodic_runs(no_docs).count() == 0
