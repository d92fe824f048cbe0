"""Exact top-k search by integer inner product, term at a time.

Queries meet candidates in cells of one query block and one candidate block,
both of bounded size, so no task holds more than two blocks.  In a cell every
term (vector component) has a posting list of the candidates that carry it;
each query adds its weighted postings into a dense array of scores, and the best
scores are selected from that array.  A window then merges the cells.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LIMIT = float((1 << 63) - 1024)  # the largest double that fits 64 bits
_BATCH = 64


def usable(vector: str) -> Column:
    """Whether a vector column holds only finite numbers, and at least one."""
    return F.expr(
        f"size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A list column as rows of doubles, shorter lists padded with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def best_scores(
    queries: np.ndarray, candidates: np.ndarray, k: int, barred: np.ndarray | None = None
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query, the positions and scores of its ``k`` best candidates, ties to the earlier one.

    ``barred`` gives for each query the first and the end of a range of candidates to leave out.
    """
    barred = np.zeros((len(queries), 2), np.int64) if barred is None else barred
    postings = [np.flatnonzero(candidates[:, t]) for t in range(candidates.shape[1])]
    found = []
    for first in range(0, len(queries), _BATCH):
        batch = queries[first : first + _BATCH]
        scores = np.zeros((len(candidates), len(batch)), np.int64)
        for term, posting in enumerate(postings):
            users = np.flatnonzero(batch[:, term])
            if len(users) and len(posting):
                rows = slice(None) if len(posting) == len(candidates) else posting
                columns = slice(None) if len(users) == len(batch) else users
                block = candidates[rows, term][:, None] * batch[columns, term]
                if isinstance(columns, slice):
                    scores[rows] += block
                else:
                    scores[np.arange(len(candidates))[rows][:, None], columns] += block
        for (start, end), own in zip(barred[first : first + _BATCH], scores.T):
            own = np.concatenate([own[:start], own[end:]])
            if len(own) > k:
                least = np.partition(own, len(own) - k)[len(own) - k]
                above = np.flatnonzero(own > least)
                top = np.concatenate([above, np.flatnonzero(own == least)[: k - len(above)]])
            else:
                top = np.arange(len(own))
            found.append((np.where(top < start, top, top + end - start), own[top]))
    return found


def _search(k: int, scale: int, width: int) -> Callable[[pa.Table], pa.Table]:
    def run(cell: pa.Table) -> pa.Table:
        ids = cell["id"].to_numpy()
        weights = np.clip(np.floor(matrix(cell["vector"], width) * scale), -_LIMIT, _LIMIT).astype(np.int64)
        asks = cell["asks"].to_numpy(zero_copy_only=False).astype(bool)
        order = np.argsort(ids, kind="stable")
        order = order[~asks[order]]
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        known, queries = ids[order], ids[asks]
        same = np.stack([np.searchsorted(known, queries, side) for side in ("left", "right")], axis=1)
        for query, (top, scores) in zip(queries, best_scores(weights[asks], weights[order], k, same)):
            out.append((np.full(len(top), query), known[top], scores))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(x, pa.int64()) for x in columns], names=["query_id", "candidate_id", "score"])

    return run


def exact_top_k(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    scale: int = 256,
    max_block: int = 200_000,
) -> DataFrame:
    """For every row where ``is_query`` holds, the ``k`` other rows with the highest inner product.

    Components become ``floor(scale * x)`` and scores are exact integers, which
    have to fit 64 bits (sums on the way may exceed them).  Returns
    ``(query_id, rank, <id_col>, score)`` with ranks from 1 and ties to the
    smaller id; fewer than ``k`` rows where there are fewer candidates.  Rows
    without id, and vectors that are null, empty or hold a null or non-finite
    component, take no part.  Shorter vectors count as padded with zeros.  Rows
    with the query's own id are no neighbours of it, and an id that several rows
    ask for is searched once, with the smallest of their vectors.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).where(F.col("id").isNotNull() & usable("vector"))
    n, asking, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    size = int(min(max_block, max(4096, 20 * n**0.5)))
    blocks, query_blocks = max(1, -(-n // size)), max(1, -(-asking // size))
    part = lambda count: F.pmod(F.xxhash64("id", "vector"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    cells = rows.select(
        part(blocks).alias("c"), every(query_blocks).alias("q"), "id", "vector", F.lit(False).alias("asks")
    ).unionByName(
        queries.select(every(blocks).alias("c"), part(query_blocks).alias("q"), "id", "vector", F.lit(True).alias("asks"))
    )
    found = cells.groupBy("c", "q").applyInArrow(
        _search(k, scale, width or 1), "query_id long, candidate_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "candidate_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("candidate_id").alias(id_col), "score")
    )
