"""Score text quality from labelled examples.

Words get vectors by random indexing: every word has a fixed sparse random
vector, and its word vector is the sum of those around it, over the whole corpus.
A document pools the vectors of its words, and a network with one hidden layer
turns that into a probability, calibrated by a temperature on rows kept out of
training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemart.llm.steps import written

#: Words share this many vectors by hash, so the table of vectors has a fixed size (2 MB).
VECTORS = 1 << 14
DIMENSIONS = 32
#: Random entries of a word's own vector, and neighbours on either side that add theirs.
ENTRIES = 2
REACH = 2
TOKEN = re.compile(r"\w+|[^\w\s]+")

_random = np.random.default_rng(5)
PLACES = _random.integers(0, DIMENSIONS, (VECTORS, ENTRIES))
SIGNS = _random.choice([-1.0, 1.0], (VECTORS, ENTRIES))


class _Numbers(dict):
    """The vector number of each word, remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        number = self[word] = crc32(word.encode()) % VECTORS
        return number


_numbers = _Numbers()


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Vector numbers of the words of all texts in one row, and how many each text has."""
    found = [np.fromiter(map(_numbers.__getitem__, TOKEN.findall(text or "")), np.int32) for text in texts]
    return np.concatenate([np.zeros(0, np.int32), *found]), np.array([len(x) for x in found], np.int64)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """One unit vector per number, from the words around it in all texts.

    Each task adds up its own texts; Spark sums the tasks' tables, and the result
    has a fixed size however large the corpus is.
    """
    names = [f"v{i}" for i in range(DIMENSIONS)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(VECTORS * DIMENSIONS)
        for batch in batches:
            words, counts = tokens(batch.column(0).to_pylist())
            text = np.repeat(np.arange(len(counts)), counts)
            for step in range(-REACH, REACH + 1):
                at = np.arange(max(0, -step), len(words) - max(0, step))
                at = at[text[at] == text[at + step]]
                own, near = words[at].astype(np.int64) * DIMENSIONS, words[at + step]
                for entry in range(ENTRIES):
                    total += np.bincount(own + PLACES[near, entry], SIGNS[near, entry], VECTORS * DIMENSIONS)
        table = total.reshape(VECTORS, DIMENSIONS)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *(pa.array(table[used, i]) for i in range(DIMENSIONS))], ["word", *names])

    sums = docs.select(text_col).mapInArrow(add_up, "word int, " + ", ".join(f"{x} double" for x in names))
    rows = sums.groupBy("word").agg(*(F.sum(x).alias(x) for x in names)).toPandas()
    vectors = np.zeros((VECTORS, DIMENSIONS), np.float32)
    vectors[rows.word] = rows[names]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: list[str | None], vectors: np.ndarray) -> np.ndarray:
    """Per text: mean and spread of its word vectors, length of the mean, and the word count's logarithm."""
    words, counts = tokens(texts)
    starts = np.concatenate(([0], np.cumsum(counts)))
    out = np.zeros((len(texts), 2 * DIMENSIONS + 2), np.float32)
    for i, (a, b) in enumerate(zip(starts, starts[1:])):
        if a < b:
            own = vectors[words[a:b]]
            mean = own.mean(axis=0)
            out[i] = [*mean, *own.std(axis=0), np.linalg.norm(mean), np.log1p(b - a)]
    return out


@dataclass
class Network:
    """Two layers of weights; ``temperature`` divides the output before it becomes a probability."""

    middle: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w, b, v, c = self.weights
        return np.tanh((x - self.middle) / self.scale @ w + b) @ v + c

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def trained(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 4000, batch: int = 256, rate: float = 0.003) -> Network:
    """Fit the network on nine tenths of the rows and its temperature on the rest."""
    random = np.random.default_rng(11)
    order = random.permutation(len(x))
    held, used = order[: len(x) // 10], order[len(x) // 10 :]
    net = Network(
        x[used].mean(axis=0), x[used].std(axis=0) + 1e-6,
        [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)],
    )
    inputs, first, second = (x - net.middle) / net.scale, [0.0] * 4, [0.0] * 4
    for step in range(1, steps + 1):
        at = random.choice(used, batch)
        w, b, v, c = net.weights
        inner = np.tanh(inputs[at] @ w + b)
        error = (1 / (1 + np.exp(-np.clip(inner @ v + c, -50, 50))) - y[at]) / batch
        back = np.outer(error, v) * (1 - inner**2)
        slopes = [inputs[at].T @ back + 1e-4 * w, back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):  # Adam
            first[i], second[i] = 0.9 * first[i] + 0.1 * slope, 0.999 * second[i] + 0.001 * slope**2
            net.weights[i] = net.weights[i] - rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits, truth = net.logits(x[held]), y[held]
        loss = lambda t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean()
        net.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))
    return net


def quality_scores(
    docs: DataFrame, labels: DataFrame, most_labels: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """The id, ``held_out`` and ``score`` (probability of label 1) of every row of ``docs``.

    Rows whose crc32 of the id, taken as text, leaves 2 when divided by 4 are held
    out: their labels are never used. Of the other labelled rows at most
    ``most_labels`` train the network, chosen by a hash of the id; word vectors
    come from all texts.

    A NULL or empty text has no words and gets the score of that. Ids labelled
    both ways count as 0. Without labels of both kinds every score is the share of
    label 1, or 0.5 if there are none.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(docs, text_col))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pooled(batch.column(1).to_pylist(), vectors.value)
            lists = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], [id_col, "pooled"])

    known = written(docs.select(id_col, text_col).mapInArrow(pool, f"{id_col} {kind}, pooled array<float>"), "quality_model")
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))
    marked = labels.filter(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.min(label_col).alias("_label"))
    rows = (
        known.filter(~held_out)
        .join(marked, id_col)
        .orderBy(F.xxhash64(id_col), id_col, "pooled")
        .limit(most_labels)
        .select("pooled", "_label")
        .toPandas()
    )
    truth = rows["_label"].to_numpy(float)
    net = trained(np.stack(rows["pooled"]), truth) if len(set(truth)) == 2 else None
    usual = float(truth.mean()) if len(truth) else 0.5

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(2).values.to_numpy().reshape(batch.num_rows, -1)
            scores = net.probability(x) if net else np.full(batch.num_rows, usual)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores, pa.float64())], [id_col, "held_out", "score"])

    return known.select(id_col, held_out.alias("held_out"), "pooled").mapInArrow(score, f"{id_col} {kind}, held_out boolean, score double")
