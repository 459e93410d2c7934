"""Small gradient-boosted trees for yes-or-no labels, over whole-number features."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Features are whole numbers below this.
VALUES = 64
#: Steps in which scores are counted.
STEPS = 10_000


@dataclass
class BoostedTrees:
    """Each tree is a full binary tree: a feature and a cut per inner node, a value per leaf."""

    levels: int
    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def leaves(self, x: np.ndarray, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        for _ in range(self.levels):
            node = 2 * node + 1 + (x[np.arange(len(x)), features[node]] > cuts[node])
        return node - (2**self.levels - 1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for features, cuts, values in self.trees:
            total += values[self.leaves(x, features, cuts)]
        return 1 / (1 + np.exp(-total))


def histogram(x: np.ndarray, y: np.ndarray, weight: np.ndarray, model: BoostedTrees, tree: tuple, level: int) -> np.ndarray:
    """Sums of slope and curvature of the loss, by node of ``level`` of the unfinished ``tree``, feature and value."""
    p = model.probability(x)
    slope, curve = weight * (y - p), weight * p * (1 - p)
    node, (features, cuts) = np.zeros(len(x), np.int64), tree
    for _ in range(level):
        node = 2 * node + 1 + (x[np.arange(len(x)), features[node]] > cuts[node])
    first, width = 2**level - 1, 2**level
    cells = [(node - first) * VALUES + x[:, f] for f in range(x.shape[1])]
    return np.array([[np.bincount(cell, v, width * VALUES).reshape(width, VALUES) for cell in cells] for v in (slope, curve)])


def grown(share: float, sums: Callable, trees: int = 40, levels: int = 3, rate: float = 0.3, least: float = 1.0) -> BoostedTrees:
    """Fit trees one after another to what the ones before leave unexplained.

    ``share`` is that of the positive examples; ``sums`` returns their :func:`histogram` for a model, an
    unfinished tree and its level. A node is cut where the gain in the second-order loss is
    greatest; ``least`` is added to every sum of curvatures.
    """
    share = np.clip(share, 1e-6, 1 - 1e-6)
    model = BoostedTrees(levels, float(np.log(share / (1 - share))))
    inner = 2**levels - 1
    for _ in range(trees):
        features, cuts = np.zeros(inner, np.int64), np.full(inner, VALUES)
        for level in range(levels):
            first, width = 2**level - 1, 2**level
            s, c = sums(model, (features, cuts), level).cumsum(axis=3)
            whole_s, whole_c = s[..., -1:], c[..., -1:]
            gain = s**2 / (c + least) + (whole_s - s) ** 2 / (whole_c - c + least) - whole_s**2 / (whole_c + least)
            best = gain.transpose(1, 0, 2).reshape(width, -1)
            f, cut = np.divmod(best.argmax(axis=1), VALUES)
            none = best.max(axis=1) <= 1e-9
            f[none], cut[none] = 0, VALUES - 1
            features[first : first + width], cuts[first : first + width] = f, cut
        node = np.arange(width)
        left, both = np.array([s[f, node, cut], c[f, node, cut]]), np.array([s[f, node, -1], c[f, node, -1]])
        slope, curve = np.stack([left, both - left], axis=2).reshape(2, -1)  # of the leaves, from left to right
        model.trees.append((features, cuts, rate * slope / (curve + least)))
    return model


def boost(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Trees from examples in memory; ``x`` holds whole numbers from 0 to 63."""
    return grown(y.mean(), partial(histogram, x, y, np.ones(len(x))))


def matrix(features: pa.Array) -> np.ndarray:
    """A column of equally long lists as one array."""
    return features.flatten().to_numpy().reshape(len(features), -1)


def boost_table(examples: DataFrame) -> BoostedTrees:
    """Trees from a table of any size: ``features`` (whole numbers from 0 to 63), ``answer`` (0 or 1) and ``weight``.

    It is read once per level of each tree, so it should be a written table. Every task adds up its
    own examples; only these sums, whose size is fixed, reach the driver.
    """
    rows = examples.select("features", "answer", "weight")
    count, positive = rows.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("answer"))).first()

    def sums(model: BoostedTrees, tree: tuple, level: int) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = (histogram(matrix(b.column(0)), *(c.to_numpy() for c in b.columns[1:]), model, tree, level) for b in batches if b.num_rows)
            total = sum(parts, np.zeros(1))
            if total.ndim > 1:
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

        found = sorted(bytes(r.sums) for r in rows.mapInArrow(add_up, "sums binary").collect())  # in one order, so that reruns agree
        return sum(map(np.frombuffer, found)).reshape(2, -1, 2**level, VALUES)

    return grown(positive / count, sums)


def threshold(probability: np.ndarray, y: np.ndarray, precision: float, weight: np.ndarray | None = None) -> float:
    """The lowest score from which on at least ``precision`` of the rows are positive; above 1 if there is none."""
    order = np.argsort(-probability, kind="stable")
    weight = np.ones(len(y)) if weight is None else weight[order]
    right = np.cumsum(y[order] * weight) / np.cumsum(weight)
    last = np.append(np.diff(probability[order]) != 0, True) if len(y) else np.zeros(0, bool)  # equal scores pass together
    good = np.flatnonzero((right >= precision) & last)
    return float(probability[order][good[-1]]) if len(good) else 2.0


def threshold_of_table(model: BoostedTrees, examples: DataFrame, precision: float) -> float:
    """The same for a table of examples, whose scores are counted in steps of 1/10,000."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                step = pa.array((model.probability(matrix(batch.column(0))) * STEPS).astype(np.int32))
                yield pa.RecordBatch.from_arrays([step, *batch.columns[1:]], ["step", "answer", "weight"])

    steps = examples.select("features", "answer", "weight").mapInArrow(scored, "step int, answer int, weight long")
    rows = steps.groupBy("step", "answer").agg(F.sum("weight")).collect()
    step, answer, weight = np.array(rows, np.int64).reshape(-1, 3).T
    return threshold(step / STEPS, answer, precision, weight)
