"""Similarity join of documents on word n-grams, exact for a given Jaccard threshold.

Two shingle sets that are similar enough share most of their members, so they
share at least ``k`` members within the first ``size - needed + k`` of each,
under any common order.  The order puts rare shingles first.  Rare shingles are
indexed one by one; frequent ones only in combinations of ``k``, which far fewer
documents have in common.  Documents that meet in the index are compared in
full, so the index decides the work, never the result.

* Documents with equal sets are represented by one of them.
* Documents that meet under a signature are first compared with one centre of
  that signature, so a large group of copies costs one comparison per member.
  Pairs that still lie in different components afterwards are compared one by one.
* How frequent a shingle is comes from a table of document counts over all
  documents, of fixed size (two megabytes), whatever the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise.llm.components import connected_components
from gradewise.llm.stored import stored
from gradewise.llm.words import mix, shingle_sets

_SLOTS = 1 << 21
_PARTS = 64  # in which the slots are counted
_FREQUENT = 64  # order levels from here on belong to frequent shingles
_CLASSES = 64


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(_SLOTS - 1)).astype(np.int64)


def _count_documents(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SLOTS, np.uint32)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), width):
                counts[_slot(shingles)] += 1
        for part in np.flatnonzero(counts.reshape(_PARTS, -1).any(1)).tolist():
            own = counts.reshape(_PARTS, -1)[part]
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": pa.array([own.tobytes()], pa.binary())})

    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            total = totals.setdefault(part, np.zeros(_SLOTS // _PARTS, np.uint32))
            total += np.frombuffer(counts.as_buffer(), np.uint32)
    for part, total in totals.items():
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})


def slot_counts(texts: DataFrame, width: int) -> DataFrame:
    """Documents per slot of the shingle hash: one row (part, counts) for each part of the slots that is in use.

    Each part is added up in one place, so that who collects them receives every slot once,
    however many partitions ``texts`` has.
    """
    schema = "part int, counts binary"
    return texts.mapInArrow(_count_documents(width), schema).repartition(16, "part").mapInArrow(_add_counts, schema)


def shingle_order(texts: DataFrame, width: int, frequent_docs: int) -> np.ndarray:
    """An order level per slot of the shingle hash: 0 for rare shingles, more for frequent ones.

    Slots are shared by unrelated shingles, so only a count well above the
    average says that one of them is frequent.
    """
    total, levels = np.zeros((_PARTS, _SLOTS // _PARTS), np.uint32), np.empty(_SLOTS, np.uint8)
    for row in slot_counts(texts, width).collect():
        total[row.part] = np.frombuffer(row.counts, np.uint32)
    mean = total.mean()
    noise = 6 * np.sqrt(mean) + 8
    for own, counts in zip(levels.reshape(_PARTS, -1), total):
        excess = counts - mean
        level = np.clip(np.ceil(np.log2(np.maximum(excess, 1) / noise)), 0, _FREQUENT - 1)
        own[:] = level + _FREQUENT * ((excess > frequent_docs) & (level > 0))
    return levels


def combinations(tokens: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """One hash for every choice of ``k`` of the tokens, in their given order, and the last position it uses."""
    chosen, last = tokens, np.arange(len(tokens))
    for _ in range(k - 1):
        left = len(tokens) - 1 - last
        last = np.arange(left.sum()) - np.repeat(np.cumsum(left) - left, left) + np.repeat(last + 1, left)
        chosen = mix(np.repeat(chosen, left)) + tokens[last]
    return chosen, last


def signatures(shingles: np.ndarray, levels: np.ndarray, percent: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """What a set is indexed under: rare shingles of its extended prefix, and combinations of frequent ones.

    With each comes its place in the order, that of its last shingle.
    """
    needed = -(-percent * len(shingles) // 100)
    level = levels[_slot(shingles)]
    prefix = np.argsort(level, kind="stable")[: len(shingles) - needed + k]
    prefix, frequent = shingles[prefix], level[prefix] >= _FREQUENT
    single = np.flatnonzero(~frequent | (needed < k))
    several, last = combinations(prefix[frequent], k)
    return np.concatenate([prefix[single], several]), np.concatenate([single, np.flatnonzero(frequent)[last]])


def _ends(lists: list[np.ndarray]) -> np.ndarray:
    return np.cumsum([0, *map(len, lists)], dtype=np.int32)


def _profile(
    width: int, percent: int, k: int, levels: Broadcast
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    bounds = np.arange(1, _CLASSES, dtype=np.uint64) << np.uint64(58)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                sizes, sums, checks, shapes, signs, places = [], [], [], [], [], []
                for shingles in shingle_sets(batch.column(1), width):
                    sizes.append(len(shingles))
                    sums.append(int(shingles.sum()) - 2**63)
                    checks.append(int(mix(shingles).sum()) - 2**63)
                    shapes.append(np.diff(np.searchsorted(shingles, bounds), prepend=0, append=len(shingles)))
                    own, place = signatures(shingles, levels.value, percent, k)
                    signs.append(own.view(np.int64))
                    places.append(place.astype(np.int32))
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch.column(0),
                        "size": pa.array(sizes, pa.int64()),
                        "sum": pa.array(sums, pa.int64()),
                        "check": pa.array(checks, pa.int64()),
                        "shape": pa.ListArray.from_arrays(
                            np.arange(0, _CLASSES * len(sizes) + 1, _CLASSES, dtype=np.int32),
                            np.concatenate(shapes).astype(np.int32),
                        ),
                        "signs": pa.ListArray.from_arrays(ends := _ends(signs), np.concatenate(signs)),
                        "places": pa.ListArray.from_arrays(ends, np.concatenate(places)),
                    }
                )

    return run


def _sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                sets = [x.view(np.int64) for x in shingle_sets(batch.column(1), width)]
                column = pa.ListArray.from_arrays(_ends(sets), np.concatenate(sets))
                yield pa.RecordBatch.from_pydict({"id": batch.column(0), "shingles": column})

    return run


def _similar(common: str, size_a: str, size_b: str, percent: int) -> str:
    return f"100 * ({common}) >= {percent} * ({size_a} + {size_b} - ({common}))"


def _in_prefix(place: str, size: str, other: str, percent: int, k: int) -> str:
    """Whether a signature stands early enough in a set to be needed for meeting a similar set of another size."""
    return f"{place} < {size} - ceil({percent} * ({size} + {other}) / {100 + percent}) + {k}"


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets are similar enough.

    Sizes and the counts per hash class bound the overlap from above; only
    pairs that pass this bound have their whole sets compared.
    """
    side = lambda x: nodes.select(F.col("id").alias(x), F.col("size").alias(f"size_{x}"), F.col("shape").alias(f"shape_{x}"))
    most = "aggregate(zip_with(shape_a, shape_b, (x, y) -> least(x, y)), 0, (s, x) -> s + x)"
    close = (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
        .where(_similar(most, "size_a", "size_b", percent))
        .select("a", "b")
    )
    close = stored(close.distinct(), "pairs")
    wanted = close.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = stored(texts.join(wanted, "id", "left_semi").mapInArrow(_sets(width), "id long, shingles array<long>"), "sets")
    side = lambda x: sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}"))
    both = close.join(side("a"), "a").join(side("b"), "b")
    common = "size(array_intersect(set_a, set_b))"
    return stored(both.where(_similar(common, "size(set_a)", "size(set_b)", percent)).select("a", "b"), "links")


def _shared(postings: DataFrame) -> DataFrame:
    """Postings of signatures that more than one document has, with the centre, the smallest id that has it early.

    A set shares more with a similar one that is no smaller, so of every two similar
    sets the smaller one has a common signature within a shorter prefix.
    """
    same = Window.partitionBy("sign")
    ends = {"first": F.min("id"), "last": F.max("id"), "centre": F.min(F.when(F.col("early"), F.col("id")))}
    placed = postings.withColumns({name: value.over(same) for name, value in ends.items()})
    return placed.where("first != last and centre is not null").drop("first", "last")


def _across(index: DataFrame, labels: DataFrame, percent: int, combine: int) -> DataFrame:
    """Pairs that share a signature but lie in different components, besides those with the signature's centre.

    Documents with a passage in common share a run of signatures.  They meet under the first
    of a run only: where the signature before is the same in both, they have met under that.
    """
    placed = index.join(labels, F.expr("id = node"), "left").select(
        "sign", "band", "id", "size", "place", "centre", F.coalesce("component", "id").alias("component")
    )
    main = (
        placed.groupBy("sign", "component")
        .agg(F.count("*").alias("members"))
        .groupBy("sign")
        .agg(F.max_by("component", "members").alias("main"), F.count("*").alias("parts"))
        .where("parts > 1")
        .drop("parts")
    )
    in_order = Window.partitionBy("id", "band").orderBy("place", "sign")
    split = placed.where("id != centre").join(main, "sign").withColumn("before", F.lag("sign").over(in_order))
    apart = split.where("component != main").select(
        "sign",
        F.col("id").alias("a"),
        F.col("size").alias("size_a"),
        F.col("place").alias("place_a"),
        F.col("component").alias("of_a"),
        F.col("before").alias("before_a"),
    )
    return (
        apart.join(split, "sign")
        .where("of_a != component and (component = main or a < id)")
        .where("before is null or before_a is null or before != before_a")
        .where(f"100 * least(size_a, size) >= {percent} * greatest(size_a, size)")
        .where(_in_prefix("place_a", "size_a", "size", percent, combine))
        .where(_in_prefix("place", "size", "size_a", percent, combine))
        .select("a", F.col("id").alias("b"))
        .distinct()
    )


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    frequent_docs: int = 1000,
    combine: int = 2,
) -> DataFrame:
    """Group documents whose ``width``-word shingle sets have a Jaccard similarity of ``percent`` % or more.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of its
    set) and ``component_id``, the smallest id reachable by links, its own
    included.  Shingles in more than ``frequent_docs`` documents are indexed in
    combinations of ``combine``.

    A document without words (empty or null text) has no shingles and links
    with nothing.  A row without id links with nothing but still takes the
    component of an equal set.  Rows that share an id count as one document.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    levels = spark.sparkContext.broadcast(shingle_order(texts.select("text"), width, frequent_docs))
    profiles = stored(
        texts.mapInArrow(
            _profile(width, percent, combine, levels),
            "id long, size long, sum long, check long, shape array<int>, signs array<long>, places array<int>",
        ),
        "profiles",
    )
    classes = profiles.where("size > 0").groupBy("size", "sum", "check").agg(F.min("id").alias("first"))
    nodes = profiles.where("size > 0").join(classes, ["size", "sum", "check"]).where("id = first")

    # Similar sets differ in size by less than one band, so they share the band of the smaller one or the next.
    listed = nodes.select("id", "size", F.explode(F.arrays_zip("signs", "places")).alias("posting"))
    postings = listed.select("id", "size", F.col("posting.signs").alias("sign"), F.col("posting.places").alias("place"))
    postings = postings.withColumn("early", F.expr(_in_prefix("place", "size", "size", percent, combine)))
    band = F.floor(F.log("size") / math.log(100 / min(percent, 99)))
    banded = _shared(postings).select(
        "id", "size", "place", "early", F.explode(F.array(band, band + 1)).alias("band"), "sign"
    ).select("id", "size", "place", "early", "band", F.xxhash64("sign", "band").alias("sign"))
    index = stored(_shared(banded), "index")
    nodes = nodes.select("id", "size", "shape")

    stars = (
        index.where("id != centre")
        .groupBy(F.col("centre").alias("a"), F.col("id").alias("b"))
        .agg(F.min("place").alias("place"), F.min("size").alias("size"))
        .join(nodes.select(F.col("id").alias("a"), F.col("size").alias("size_a")), "a")
        .where(f"100 * least(size_a, size) >= {percent} * greatest(size_a, size)")
        .where(_in_prefix("place", "size", "size_a", percent, combine))
        .select("a", "b")
    )
    labels = connected_components(_verified(stars, nodes, texts, width, percent))
    rest = _verified(_across(index, labels, percent, combine), nodes, texts, width, percent)
    label = lambda x: labels.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}"))
    bridges = rest.join(label("a"), "a", "left").join(label("b"), "b", "left")
    joined = connected_components(
        bridges.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    ).select(F.col("node").alias("component"), F.col("component").alias("whole"))
    of_class = (
        classes.join(labels, F.expr("first = node"), "left")
        .withColumn("component", F.coalesce("component", "first"))
        .join(joined, "component", "left")
        .select("size", "sum", "check", F.coalesce("whole", "component").alias("component_id"))
    )
    return profiles.join(of_class, ["size", "sum", "check"], "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
