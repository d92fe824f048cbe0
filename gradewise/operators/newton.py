"""Multinomial logistic regression by Newton's method, for several settings at once.

Each step needs one pass over the rows, which sums the slope and the curvature of
the likelihood for every setting that is still being fitted.  Steps that use the
curvature need some ten passes where steps along the slope need hundreds, mostly
because rare grades hardly bend the likelihood.  The equations of a step have
one unknown per grade and feature and are solved on the driver.

On large tables the search starts where it ends on every sixteenth block of rows.
From there two or three passes over all rows reach the same optimum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

_BLOCK_ROWS = 10_000
_CHUNK_ROWS = 1024  # rows whose products fit a processor's cache
_STRIDE = 16  # the search starts on one block in so many
_ABSENT = 20.0  # how far below the average margin a grade without rows lies


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for first in range(0, whole.num_rows, _BLOCK_ROWS):
            columns = whole.slice(first, _BLOCK_ROWS).columns
            block = np.stack([x.to_numpy(zero_copy_only=False) for x in columns])
            yield pa.RecordBatch.from_pydict({"block": pa.array([block.tobytes()], pa.binary())})


def _moments(columns: int, classes: int, mean: np.ndarray) -> Callable[[Iterator[bytes]], Iterator[np.ndarray]]:
    """Rows per grade, then each feature's summed squares about its mean."""

    def run(blocks: Iterator[bytes]) -> Iterator[np.ndarray]:
        total = np.zeros(classes + columns - 1)
        for block in blocks:
            rows = np.frombuffer(block).reshape(columns, -1)
            total[:classes] += np.bincount(rows[-1].astype(np.int64), minlength=classes)
            total[classes:] += ((rows[:-1] - mean[:, None]) ** 2).sum(1)
        yield total

    return run


def _derivatives(
    trials: list[tuple[np.ndarray, np.ndarray]], mean: np.ndarray, spread: np.ndarray
) -> Callable[[Iterator[bytes]], Iterator[np.ndarray]]:
    """Per trial (place of each grade, weights): loss, slope and curvature, one after the other."""
    columns = len(mean) + 1
    first, second = np.triu_indices(columns)

    def run(blocks: Iterator[bytes]) -> Iterator[np.ndarray]:
        pairs = [np.triu_indices(len(weights), 1) for _, weights in trials]
        totals = [[0.0, np.zeros(w.shape), np.zeros((len(p[0]), len(first)))] for (_, w), p in zip(trials, pairs)]
        for block in blocks:
            rows = np.frombuffer(block).reshape(columns, -1)
            for start in range(0, rows.shape[1], _CHUNK_ROWS):
                part = rows[:, start : start + _CHUNK_ROWS]
                x = np.ones(part.shape)
                x[:-1] = (part[:-1] - mean[:, None]) / spread[:, None]
                products, grade = (x[first] * x[second]).T, part[-1].astype(np.int64)
                for (places, weights), (left, right), total in zip(trials, pairs, totals):
                    own = places[grade], np.arange(len(grade))
                    margin = weights @ x
                    margin -= margin.max(0)
                    chance = np.exp(margin)
                    sums = chance.sum(0)
                    chance /= sums
                    total[0] += np.log(sums).sum() - margin[own].sum()
                    total[2] += (chance[left] * chance[right]) @ products
                    chance[own] -= 1
                    total[1] += chance @ x.T
        yield np.concatenate([np.ravel(x) for total in totals for x in total])

    return run


def _curvature(sums: np.ndarray, classes: int, columns: int) -> np.ndarray:
    """Second derivatives by (grade, grade, column, column) from the sums per pair of grades."""
    left, right = np.triu_indices(classes, 1)
    first, second = np.triu_indices(columns)
    blocks = np.zeros((len(left), columns, columns))
    blocks[:, first, second] = blocks[:, second, first] = sums
    out = np.zeros((classes, classes, columns, columns))
    out[left, right] = out[right, left] = -blocks
    out[np.arange(classes), np.arange(classes)] = -out.sum(1)
    return out


def _shrunk_minimum(bend: np.ndarray, slope: np.ndarray, at: np.ndarray, pull: np.ndarray) -> np.ndarray:
    """Where a quadratic, known by its derivatives in ``at``, plus ``pull`` times absolute values is least.

    By coordinate descent, which leaves unneeded weights at exactly zero.
    """
    x, slope, diagonal = at.copy(), slope.copy(), np.diag(bend)
    free = np.flatnonzero(diagonal > 1e-14 * diagonal.max(initial=0))
    for _ in range(2000):
        most = 0.0
        for j in free:
            aim = x[j] - slope[j] / diagonal[j]
            move = np.sign(aim) * max(abs(aim) - pull[j] / diagonal[j], 0.0) - x[j]
            if move:
                x[j] += move
                slope += bend[j] * move
                most = max(most, move * move * diagonal[j])
        if most <= 1e-14:
            break
    return x


class _Search:
    """The search for one setting's weights, on features scaled to mean 0 and deviation 1.

    Without intercept the weight of the constant column follows from the others,
    as if the features had not been centred.
    """

    def __init__(self, counts: np.ndarray, mean: np.ndarray, spread: np.ndarray, varies: np.ndarray, setting: Mapping):
        self.intercept, self.steps_left, self.tol = setting["fitIntercept"], setting["maxIter"], setting["tol"]
        self.rows, features = counts.sum(), len(mean)
        # An intercept can rule a grade without rows out; without one, its weights must.
        self.classes = np.flatnonzero(counts) if self.intercept else np.arange(len(counts))
        self.places = np.zeros(len(counts), np.int64)
        self.places[self.classes] = np.arange(len(self.classes))
        scale = varies / (1.0 if setting["standardization"] else spread)
        if self.intercept:
            self.basis, scale = np.eye(features + 1), np.append(scale, 0.0)
        else:
            self.basis = np.column_stack([np.eye(features), varies * mean / spread])
        share = setting["elasticNetParam"]
        self.absolute = np.tile(setting["regParam"] * share * scale, len(self.classes))
        self.squared = np.tile(setting["regParam"] * (1 - share) * scale**2, len(self.classes))
        start = np.zeros((len(self.classes), len(scale)))
        if self.intercept:
            start[:, -1] = np.log(counts[self.classes])
            start[:, -1] -= start[:, -1].mean()
        self.start, self.at, self.step, self.size = start.ravel(), start.ravel(), np.zeros(start.size), 1.0
        self.value, self.gain, self.done = np.inf, 0.0, False
        chances = np.exp(start[:, -1]) / np.exp(start[:, -1]).sum()
        shares = counts[self.classes] / self.rows
        self.first = -(shares @ np.log(chances))  # the loss without any feature

    def shrink(self) -> None:
        """Pull weights towards zero as one row would, so that they stay finite where few rows have a grade."""
        self.squared = self.squared + np.tile(np.arange(self.basis.shape[0]) < self.basis.shape[1] - 1, len(self.classes)) / self.rows

    def begin_at(self, other: _Search) -> None:
        """Go on from where the search for the same setting on fewer rows has ended."""
        self.at, self.steps_left = other.at, other.steps_left

    def _weights(self, at: np.ndarray) -> np.ndarray:
        return at.reshape(len(self.classes), -1) @ self.basis

    def _penalty(self, at: np.ndarray) -> float:
        return self.absolute @ np.abs(at) + self.squared @ at**2 / 2

    def trial(self) -> tuple[np.ndarray, np.ndarray]:
        return self.places, self._weights(self.at + self.size * self.step)

    def length(self) -> int:
        """How many sums a pass gives for this search."""
        k, columns = len(self.classes), self.basis.shape[1]
        return 1 + k * columns + k * (k - 1) // 2 * (columns * (columns + 1) // 2)

    def advance(self, sums: np.ndarray) -> None:
        """Take the trial if it is better, and find the next step; halve the step otherwise."""
        k, columns = len(self.classes), self.basis.shape[1]
        at = self.at + self.size * self.step
        value = sums[0] / self.rows + self._penalty(at)
        if self.value == np.inf and not value <= self.first and not np.array_equal(at, self.start):
            self.at = self.start  # what fewer rows gave is worse than nothing
            return
        if not value <= self.value - 1e-4 * self.size * self.gain:
            self.size /= 2
            self.done = self.size < 1e-6
            return
        self.at, self.value, self.size = at, value, 1.0
        if self.steps_left <= 0:
            self.done = True
            return
        self.steps_left -= 1
        slope = (sums[1 : 1 + k * columns].reshape(k, columns) @ self.basis.T).ravel() / self.rows + self.squared * at
        bend = _curvature(sums[1 + k * columns :].reshape(-1, columns * (columns + 1) // 2), k, columns) / self.rows
        bend = (self.basis @ bend @ self.basis.T).transpose(0, 2, 1, 3).reshape(len(at), len(at)) + np.diag(self.squared)
        if self.absolute.any():
            self.step = _shrunk_minimum(bend, slope, at, self.absolute) - at
        else:
            self.step = -np.linalg.pinv(bend, rcond=1e-13, hermitian=True) @ slope
        lasso = self.absolute @ (np.abs(at + self.step) - np.abs(at))
        self.gain = -(slope @ self.step + self.step @ bend @ self.step / 2 + lasso)
        if self.gain <= self.tol * self.first:
            self.at, self.done = at + self.step, True

    def result(self, grades: int, mean: np.ndarray, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Coefficients (grade by feature) and intercepts for the features as they are."""
        weights = self._weights(self.at)
        own = weights[:, :-1] / spread
        constant = weights[:, -1] - own @ mean if self.intercept else np.zeros(len(own))
        coefficients, intercepts = np.tile(own.mean(0), (grades, 1)), np.full(grades, constant.mean() - _ABSENT)
        coefficients[self.classes], intercepts[self.classes] = own, constant
        return coefficients, intercepts


def _sum(blocks: RDD, sums: Callable[[Iterator[bytes]], Iterator[np.ndarray]]) -> np.ndarray:
    return blocks.mapPartitions(sums).treeReduce(np.add)


def _search(blocks: RDD, searches: Sequence[_Search], mean: np.ndarray, spread: np.ndarray) -> None:
    """Pass over the rows until every search has ended."""
    while going := [x for x in searches if not x.done]:
        alike: dict[tuple[bytes, ...], list[_Search]] = {}  # searches that now try the same weights, as all do at first
        for search in going:
            alike.setdefault(tuple(x.tobytes() for x in search.trial()), []).append(search)
        groups = list(alike.values())
        sums = _sum(blocks, _derivatives([group[0].trial() for group in groups], mean, spread))
        for group, own in zip(groups, np.split(sums, np.cumsum([group[0].length() for group in groups])[:-1])):
            for search in group:
                search.advance(own)


def fit_multinomial(
    rows: DataFrame, means: Sequence[float], classes: int, settings: Sequence[Mapping[str, object]]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Coefficients and intercepts per setting, fitted on ``rows``.

    ``rows`` has one double column per feature, without gaps, then the grade, a whole
    number below ``classes``; ``means`` are the features' means.  A setting has the
    parameters of MLlib's LogisticRegression that shape the optimum (``regParam``,
    ``elasticNetParam``, ``fitIntercept``, ``standardization``), ``maxIter`` steps at most
    and ``tol``: the search ends once a step gains less than this share of the first loss.
    """
    if not settings:
        return []
    mean, columns = np.asarray(means, np.float64), len(means) + 1
    blocks = rows.mapInArrow(_pack, "block binary").rdd.map(lambda row: bytes(row.block))
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts, squares = np.split(_sum(blocks, _moments(columns, classes, mean)), [classes])
        spread = np.sqrt(squares / max(counts.sum() - 1, 1))
        varies = spread > 1e-12 * np.abs(mean)  # a constant feature gets no weight
        spread = np.where(varies, spread, 1.0)
        mean_of_varying = np.where(varies, mean, 0.0)
        searches = [_Search(counts, mean, spread, varies, x) for x in settings]
        if counts.sum() >= _STRIDE // 2 * _BLOCK_ROWS * blocks.getNumPartitions():
            few = blocks.mapPartitions(lambda own: islice(own, 0, None, _STRIDE)).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                some = _sum(few, _moments(columns, classes, mean))[:classes]
                if ((some > 0) == (counts > 0)).all():
                    first = [_Search(some, mean, spread, varies, x) for x in settings]
                    for search in first:
                        search.shrink()
                    _search(few, first, mean, spread)
                    for search, begun in zip(searches, first):
                        search.begin_at(begun)
            finally:
                few.unpersist()
        _search(blocks, searches, mean, spread)
    finally:
        blocks.unpersist()
    return [x.result(classes, mean_of_varying, spread) for x in searches]
