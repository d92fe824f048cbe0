"""Text quality grades by ordinal (cumulative-link) regression.

One weight per hashed text feature is shared by all grades; ordered thresholds
cut the score into grades: P(grade <= j) = sigmoid(threshold_j - score).  The
model gives an expected grade and the probability of reaching a given grade.

Features are the distinct words of the whole text (runs of letters and digits,
A-Z lower-cased), their first four and five bytes, which inflected forms of a
word share, and how much of the text is capitals,
symbols, digits or immediately repeated words, each in steps of 5 %.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.words import mix, text_bytes, word_hashes, word_spans

SLOTS = 1 << 22
_ROWS = 128
_STEMS = (4, 5)
_FIT_ROWS = 500


def _shares(data: np.ndarray, offsets: np.ndarray, marked: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(marked)])
    return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per row, the distinct feature slots of its text; none for a text without words."""
    for first in range(0, len(texts), _ROWS):
        data, offsets = text_bytes(texts.slice(first, _ROWS))
        capital, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
        letter = capital | digit | ((data >= 97) & (data <= 122)) | (data >= 128)
        symbol = ~letter & (data > 32) & ~np.isin(data, np.frombuffer(b".,;:'\"()-?", np.uint8))
        starts, ends, before = word_spans(np.where(letter, data, 32), offsets)
        words = word_hashes(data, starts, ends)
        stems = [mix(word_hashes(data, starts, np.minimum(starts + n, ends)) + np.uint64(n)) for n in _STEMS]
        again = np.concatenate([[0], np.cumsum(np.concatenate([[False], words[1:] == words[:-1]]))]) if len(words) else [0]
        again = np.asarray(again)[before]
        shares = [_shares(data, offsets, x) for x in (capital, digit, symbol)]
        shares.append(np.diff(again) / np.maximum(np.diff(before), 1))
        steps = np.minimum(np.ceil(np.array(shares) * 20), 10).astype(np.uint64)
        style = mix(steps + np.arange(1, 5, dtype=np.uint64)[:, None] * np.uint64(1000))
        for row in range(len(offsets) - 1):
            own = words[before[row] : before[row + 1]]
            if len(own):
                own = np.concatenate([own, *(x[before[row] : before[row + 1]] for x in stems), style[:, row]])
            yield np.unique(own & np.uint64(SLOTS - 1)).astype(np.int64)


@dataclass(frozen=True)
class OrdinalModel:
    """Weights per feature slot and ascending thresholds between ``len(thresholds) + 1`` grades from 0."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """Per score, the probability of each grade from 1 on, or a better one."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.asarray(scores)[:, None], -500, 500)))


def _minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, steps: int) -> np.ndarray:
    """Limited-memory BFGS with a halving line search."""
    value, slope = loss(x)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        way, factors = slope.copy(), []
        for s, y in reversed(moves):
            factors.append((s @ way) / (s @ y))
            way -= factors[-1] * y
        way *= (moves[-1][0] @ moves[-1][1]) / (moves[-1][1] @ moves[-1][1]) if moves else 1 / max(1, np.abs(slope).max())
        for (s, y), factor in zip(moves, reversed(factors)):
            way += (factor - (y @ way) / (s @ y)) * s
        size = 1.0
        while True:
            new, new_slope = loss(x - size * way)
            if new <= value - 1e-4 * size * (slope @ way) or size < 1e-8:
                break
            size /= 2
        step, bend = -size * way, new_slope - slope
        if value - new <= 1e-6 * max(1, abs(value)):
            break
        if step @ bend > 1e-12:
            moves = [*moves[-7:], (step, bend)]
        x, value, slope = x + step, new, new_slope
    return x


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, shrink: float = 0.5, steps: int = 150) -> OrdinalModel:
    """The most likely model for rated texts, weights shrunk towards zero by ``shrink`` / 2 * their squares.

    Slots used by fewer than three texts keep weight zero.  Grades are whole
    numbers from 0; ratings that all agree give a model that always answers
    that grade.
    """
    top = int(max(grades, default=0))
    if len(set(map(int, grades))) < 2:
        return OrdinalModel(np.zeros(SLOTS, np.float32), np.full(top, -500.0))
    slots, ends = np.concatenate(features).astype(np.int32, copy=False), np.cumsum([len(x) for x in features])
    used = np.flatnonzero(np.bincount(slots, minlength=SLOTS) >= 3)
    column_of = np.full(SLOTS, -1, np.int32)
    column_of[used] = np.arange(len(used), dtype=np.int32)
    blocks = []  # texts in blocks, so that only the slots of one block at a time need 64 bits
    for first in range(0, len(features), _FIT_ROWS):
        start, stop = ends[first - 1] if first else 0, ends[min(first + _FIT_ROWS, len(features)) - 1]
        column = column_of[slots[start:stop]]
        of_row = np.repeat(np.arange(min(_FIT_ROWS, len(features) - first), dtype=np.int16), np.diff(ends[first : first + _FIT_ROWS], prepend=start))
        blocks.append((slice(first, first + _FIT_ROWS), column[column >= 0], of_row[column >= 0]))
    del slots, column_of
    shares = np.array([(grades <= j).mean() for j in range(top)]).clip(1e-3, 1 - 1e-3)
    start = np.log(shares / (1 - shares))
    gaps = np.log(np.maximum(np.diff(start), 1e-2))

    def thresholds(x: np.ndarray) -> np.ndarray:
        return x[0] + np.concatenate([[0.0], np.cumsum(np.exp(np.clip(x[1:top], -20, 20)))])

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        weights, cuts = x[top:], thresholds(x)
        scores = np.concatenate([np.bincount(of_row, weights[column], len(grades[rows])) for rows, column, of_row in blocks])
        sigmoid = lambda z: 1 / (1 + np.exp(np.clip(-z, -500, 500)))
        upper = np.where(grades < top, sigmoid(cuts[np.minimum(grades, top - 1)] - scores), 1.0)
        lower = np.where(grades > 0, sigmoid(cuts[np.maximum(grades - 1, 0)] - scores), 0.0)
        p = np.maximum(upper - lower, 1e-12)
        by_cut = np.zeros(top)
        np.add.at(by_cut, np.minimum(grades, top - 1), np.where(grades < top, -upper * (1 - upper) / p, 0))
        np.add.at(by_cut, np.maximum(grades - 1, 0), np.where(grades > 0, lower * (1 - lower) / p, 0))
        slope = np.empty_like(x)
        slope[0] = by_cut.sum()
        slope[1:top] = np.exp(np.clip(x[1:top], -20, 20)) * np.cumsum(by_cut[::-1])[::-1][1:]
        slope[top:], pull = shrink * weights, 1 - upper - lower
        for rows, column, of_row in blocks:
            slope[top:] += np.bincount(column, pull[rows][of_row], len(used))
        return -np.log(p).sum() + shrink / 2 * (weights @ weights), slope

    best = _minimise(loss, np.concatenate([start[:1], gaps, np.zeros(len(used))]), steps)
    weights = np.zeros(SLOTS, np.float32)
    weights[used] = best[top:]
    return OrdinalModel(weights, thresholds(best))


def _slots_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = [x.astype(np.int32).tobytes() for x in text_features(batch["text"])]
        yield pa.RecordBatch.from_pydict({"grade": batch["grade"], "slots": pa.array(slots, pa.binary())})


def train_quality_model(
    docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_ratings: int = 10_000
) -> OrdinalModel:
    """Fit the model on rated documents.

    ``ratings`` holds ``id_col`` and a whole-number ``grade`` from 0.  At most
    ``max_ratings`` of them are used, picked by a hash of the id, so the fit on
    the Spark driver stays bounded (some 1,000 feature slots of 4 bytes each).
    Ratings without id or grade, or without a document, are ignored.
    """
    picked = (
        ratings.select(F.col(id_col).alias("id"), F.col("grade").cast("int").alias("grade"))
        .where("id is not null and grade >= 0")
        .orderBy(F.xxhash64("id"), "id", "grade")
        .limit(max_ratings)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(picked), "id").select("grade", "text").mapInArrow(_slots_of, "grade int, slots binary")
    table = rows.toArrow()
    features = [np.frombuffer(x.as_buffer(), np.int32) for x in table["slots"]]
    return fit_ordinal(features, table["grade"].to_numpy().astype(np.int64))


def grade_documents(
    docs: DataFrame, model: OrdinalModel, reach: int, least: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of grade ``reach`` or better) and ``accepted`` to ``docs``.

    A document is accepted when the tail probability is ``least`` or more.  A
    text without words (empty or null) has null grade and probability and is
    not accepted.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = shared.value
        for texts in batches:
            scores = np.array([weights[x].sum(dtype=np.float64) if len(x) else np.nan for x in text_features(texts)])
            yield pa.array(scores, pa.float64(), from_pandas=True)

    from pyspark.sql.functions import arrow_udf

    cuts = [float(x) for x in model.thresholds]
    chance = lambda cut: 1 / (1 + F.exp(F.lit(cut) - F.col("`#score`")))
    scored = docs.withColumn("#score", arrow_udf(score, "double")(F.col(text_col)))
    expected = sum((chance(x) for x in cuts), F.when(F.col("`#score`").isNotNull(), 0.0))
    tail = chance(cuts[reach - 1]) if 1 <= reach <= len(cuts) else F.when(F.col("`#score`").isNotNull(), float(reach < 1))
    return scored.withColumns({"expected_grade": expected, "tail_probability": tail}).withColumn(
        "accepted", F.coalesce(F.col("tail_probability") >= least, F.lit(False))
    ).drop("#score")
