"""Near-duplicate embeddings by a pivot-permutation index.

Each vector is described by its nearest reference points (pivots), and is listed
under them.  Vectors that share at least two of their nearest pivots meet in the
inverted list of that pivot pair and are compared there by their cosine.  Long
lists are cut into blocks and every two blocks meet in a task of their own, so a
dense region is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.components import connected_components
from gradewise.llm.exact_topk import matrix, usable
from gradewise.llm.stored import stored


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow for very large or small components."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spread_out(sample: np.ndarray, wanted: int, least: int, limit: float) -> np.ndarray:
    """The first ``wanted`` unit vectors of a sample of which no two have a cosine of ``limit`` or more.

    Closer ones are added only to reach ``least``.
    """
    taken, covered = [], np.zeros(len(sample), bool)
    for i in range(len(sample)):
        if len(taken) == wanted:
            break
        if not covered[i]:
            taken.append(i)
            covered |= sample @ sample[i] >= limit
    others = np.setdiff1d(np.arange(len(sample)), taken)
    return sample[taken + others[: max(0, least - len(taken))].tolist()]


def _describe(pivots: Broadcast, nearest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = pivots.value
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                likeness = unit_rows(matrix(part["vector"], points.shape[1])) @ points.T
                ranked = np.argsort(-likeness, axis=1, kind="stable")[:, :nearest].astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    np.arange(0, ranked.size + 1, ranked.shape[1], dtype=np.int32), ranked.ravel()
                )
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "pivots"])

    return run


def _earlier(pivots: np.ndarray, lo: int, hi: int) -> list[np.ndarray]:
    """For each row, the pivots below ``hi`` other than ``lo``, as bits of a few 64-bit words.

    Two rows that have one of them in common also meet under a smaller pair of pivots.
    """
    rows, places = np.nonzero((pivots < hi) & (pivots != lo))
    known, bit = np.unique(pivots[rows, places], return_inverse=True)
    words = np.zeros((-(-len(known) // 64), len(pivots)), np.uint64)
    np.bitwise_or.at(words, (bit // 64, rows), np.uint64(1) << (bit % 64).astype(np.uint64))
    return list(words)


def _compare(threshold: float, width: int) -> Callable[[pa.Table], pa.Table]:
    def run(cell: pa.Table) -> pa.Table:
        ids, copies, block = (cell[x].to_numpy() for x in ("id", "copies", "block"))
        lo, hi, left, right = (cell[x][0].as_py() for x in ("lo", "hi", "left", "right"))
        vectors, pivots = unit_rows(matrix(cell["vector"], width)), matrix(cell["pivots"], len(cell["pivots"][0]))
        rows, columns = np.flatnonzero(block == left), np.flatnonzero(block == right)
        earlier = _earlier(pivots, lo, hi)
        first, second = [], []
        for start in range(0, len(rows), 256):
            some = rows[start : start + 256]
            near = vectors[some] @ vectors[columns].T >= threshold
            if left == right:
                near &= some[:, None] < columns
            for word in earlier if near.any() else []:
                near &= (word[some, None] & word[columns]) == 0
            x, y = np.nonzero(near)
            first.append(some[x])
            second.append(columns[y])
        x, y = (np.concatenate(v) if v else np.zeros(0, np.int64) for v in (first, second))
        links = np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
        label = ids.copy()
        while True:  # the smallest id that each vector reaches inside this cell
            least = np.minimum(label[x], label[y])
            if (label[x] == least).all() and (label[y] == least).all():
                break
            np.minimum.at(label, x, least)
            np.minimum.at(label, y, least)
        linked = links > 0
        return pa.table(
            {"id": ids[linked], "links": links[linked].astype(np.int64), "least": label[linked]},
            schema=pa.schema([("id", pa.int64()), ("links", pa.int64()), ("least", pa.int64())]),
        )

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    nearest: int = 8,
    max_pivots: int = 4096,
    block: int = 1000,
) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more, and group them.

    Returns one row per row of ``vectors``: the id, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable) and ``kept``
    (whether it is that smallest one).  No link below the threshold is
    reported; links between vectors that share fewer than two of their
    ``nearest`` pivots are missed.  The pivots are a sample of the vectors,
    about twice the square root of their number and at most ``max_pivots``.  No
    two of them are closer than twice the angle of ``threshold``: a dense group
    has one pivot of its own and shares the others, so its members agree on them.

    Equal vectors are compared once and counted as often as they occur.
    Vectors that are null, empty, zero or hold a null or non-finite component,
    and rows without id, link with nothing.  Shorter vectors count as padded
    with zeros.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    good = rows.where(F.col("id").isNotNull() & usable("vector") & F.expr("exists(vector, x -> x != 0)"))
    classes = stored(good.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    n, width = classes.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    wanted = int(min(max_pivots, max(32, 2 * n**0.5)))
    sample = classes.orderBy(F.xxhash64("id"), "id").select("vector").limit(4 * wanted).toArrow()
    pivots = spread_out(unit_rows(matrix(sample["vector"], width)), wanted, nearest, 2 * threshold**2 - 1)
    points = spark.sparkContext.broadcast(pivots)

    fields = "vector array<double>, id long, copies long, pivots array<int>"
    described = classes.select(F.col("vector").cast("array<double>"), "id", "copies").mapInArrow(
        _describe(points, nearest), fields
    )
    described = stored(described.withColumn("pivots", F.array_sort("pivots")), "pivots")
    pairs = F.expr(
        "explode(flatten(transform(pivots, (p, i) -> transform(slice(pivots, i + 2, size(pivots)), q -> struct(p as lo, q as hi)))))"
    )
    listed = described.select("id", pairs.alias("key")).select("id", "key.*")
    lengths = listed.groupBy("lo", "hi").agg(F.count("*").alias("length")).where("length > 1")
    blocks = F.ceil(F.col("length") / block)
    cells = (
        listed.join(lengths, ["lo", "hi"])
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("id", "lo", "hi", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
        .join(described, "id")
    )
    found = stored(
        cells.groupBy("lo", "hi", "left", "right").applyInArrow(
            _compare(threshold, width), "id long, links long, least long"
        ),
        "links",
    )
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    per_class = (
        classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(groups, F.expr("id = node"), "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    usual = good.join(per_class, "vector").select("id", "n_links", "component_id")
    odd = rows.where(~F.coalesce(F.col("id").isNotNull() & usable("vector") & F.expr("exists(vector, x -> x != 0)"), F.lit(False)))
    return (
        usual.unionByName(odd.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")))
        .withColumn("kept", F.coalesce(F.expr("id = component_id"), F.lit(True)))
        .withColumnRenamed("id", id_col)
    )
