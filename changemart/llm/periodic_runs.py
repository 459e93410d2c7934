"""Runs of words that repeat with a period: loops of generated text, templates, spam.

A run is a stretch of words in which every word equals the one a period later,
that no neighbouring word extends, and that holds its smallest period at
least four times. Written along diagonals, a run of period q is a match of the
text with itself shifted by q, at least 3q words long. So runs are found as in
sequence alignment: index all k-grams, take places where the same one occurs twice as
seeds, and follow the diagonal of a seed in both directions. A table of how far
each diagonal has been followed keeps a run from being followed again.

k is the shortest match that a run of the periods looked for can have. With k-grams
of almost a period or more, a run's k-grams recur one period later and not
before, so only neighbouring occurrences need pairing: their number grows with the
text, not with the square of a frequent k-gram's. Periods are taken in classes,
each three times as wide as the one before.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least length of a run, in periods and in words.
REPEATS = 4
SHORTEST = 6
#: Words that are searched together.
TOGETHER = 200_000
RUN = "struct<start: bigint, length: bigint, period: bigint>"

Run = tuple[int, int, int]


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every pair of values."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def grams(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of the k words from every place on, built from hashes of half as many."""
    hashes, length = mixed(words.astype(np.uint64), np.uint64(1)), 1
    while 2 * length <= k:
        hashes, length = mixed(hashes[:-length], hashes[length:]), 2 * length
    rest = k - length
    return mixed(hashes[: len(hashes) - rest], hashes[rest:]) if rest else hashes


def neighbours(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of all neighbouring occurrences of equal hashes, i before j."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    return order[:-1][same], order[1:][same]


def repeating_parts(words: np.ndarray, text: np.ndarray, k: int) -> np.ndarray:
    """Which words lie in a k-gram that occurs twice in its text. Runs lie in such parts only."""
    part = np.zeros(len(words) + 1, np.int64)
    if len(words) >= k:
        i, j = neighbours(grams(words, k))
        same = text[i] == text[j]
        starts = np.unique(np.concatenate((i[same], j[same])))
        np.add.at(part, starts, 1)
        np.add.at(part, starts + k, -1)
    return np.cumsum(part[:-1]) > 0


def find_runs(words: np.ndarray, text: np.ndarray) -> list[Run]:
    """All runs of a sequence as (start, length, period).

    ``words`` are numbers, equal for equal words; ``text`` tells the texts apart
    that are searched together. Between two texts lies a number that occurs once.
    """
    guaranteed = min(max(SHORTEST - q, (REPEATS - 1) * q) for q in range(1, SHORTEST))
    places = np.flatnonzero(repeating_parts(words, text, guaranteed))
    runs, period = [], 1
    while len(places):
        k = max(guaranteed, (REPEATS - 1) * period)
        # Parts that a run of this period fits in.
        edges = np.flatnonzero(np.diff(places) > 1) + 1
        starts, ends = np.append(0, edges), np.append(edges, len(places))
        fits = ends - starts >= max(SHORTEST, REPEATS * period)
        places = places[np.repeat(fits, ends - starts)]
        if not len(places):
            break
        # A number of its own after each part keeps k-grams and matches inside it.
        last = np.append(np.diff(places) > 1, True)
        at = np.arange(len(places)) + np.cumsum(last) - last
        row = np.arange(len(places) + last.sum(), dtype=np.int64) + words.max() + 1
        row[at] = words[places]
        origin = np.zeros(len(row), np.int64)
        origin[at] = places
        i, j = neighbours(grams(row, k))
        near = (j - i >= period) & (j - i <= k + 1) & (text[origin[i]] == text[origin[j]])
        seeds = sorted(zip(i[near].tolist(), (j - i)[near].tolist()))
        known, followed = row.tolist(), {}
        for start, lag in seeds:
            if start < followed.get(lag, 0):
                continue
            end = start + k
            while end + lag < len(known) and known[end] == known[end + lag]:
                end += 1
            while start and known[start - 1] == known[start - 1 + lag]:
                start -= 1
            followed[lag] = end
            length = end + lag - start
            if length >= max(SHORTEST, REPEATS * lag):
                runs.append((int(origin[start]), length, lag))
        period = k + 2
    return runs


def runs_of_texts(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of every text, given as its words, by start and then period."""
    numbers: dict[bytes, int] = {}
    starts = list(accumulate((len(words) + 1 for words in texts), initial=0))
    row = np.empty(starts[-1], np.int64)
    for start, words in zip(starts, texts):
        row[start : start + len(words)] = [numbers.setdefault(word, len(numbers)) for word in words]
    row[np.array(starts[1:], np.int64) - 1] = len(numbers) + np.arange(len(texts))
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    found: list[list[Run]] = [[] for _ in texts]
    for start, length, period in sorted(find_runs(row, text)):
        found[text[start]].append((start - starts[text[start]], length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def strongest(runs: list[Run]) -> Run | None:
    """The run that repeats most often; of equals the first, then the one with the shortest period."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The text with every run cut to its first period, words joined by one space."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    kept = np.cumsum(change[:-1]) == 0
    return b" ".join(word for word, keep in zip(words, kept.tolist()) if keep) if runs else b" ".join(words)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``runs``, ``strongest`` and ``collapsed`` of every row.

    ``runs``: start (number of the first word, from 0), length (in words) and period
    of every run, by start and period. ``strongest``: the one with the greatest
    length / period, NULL without runs. ``collapsed``: the text in which of every
    run only the first period is left.

    Words are separated by ASCII white space and compared exactly. A NULL, empty
    or blank text has no runs and collapses to an empty text. Repeated rows each
    get their row; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def searched(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
            runs = runs_of_texts(texts)
            names = ("start", "length", "period")
            records = [[dict(zip(names, run)) for run in found] for found in runs]
            best = [dict(zip(names, run)) if (run := strongest(found)) else None for found in runs]
            fields = pa.struct([(name, pa.int64()) for name in names])
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, id_type),
                    pa.array(records, pa.list_(fields)),
                    pa.array(best, fields),
                    pa.array(map(collapsed, texts, runs), pa.binary()).cast(pa.string()),
                ],
                [id_col, "runs", "strongest", "collapsed"],
            )

        for batch in batches:
            id_type, ids, texts, size = batch.schema.field(0).type, [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append((text.as_py() or b"").split())
                size += len(texts[-1])
                if size >= TOGETHER:
                    yield searched(ids, texts)
                    ids, texts, size = [], [], 0
            if texts:
                yield searched(ids, texts)

    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary"))
    return rows.mapInArrow(of, f"{id_col} {kind}, runs array<{RUN}>, strongest {RUN}, collapsed string")
