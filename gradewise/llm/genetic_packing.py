"""Packing whole documents into as few training sequences as possible, by a grouping genetic algorithm.

Only documents longer than a sequence are cut.  Their full pieces are sequences of
their own; all other pieces are dealt at random into blocks of bounded size, which
differ little from one another, so that packing each of them well packs all of
them well.  Several islands work on a block, each breeding a population of its own
in a task of its own; between epochs, each sends its best packing to the next
island.  Packings know lengths only, so little data moves; pieces of the same
length are told apart when the best packing of each block is known.
"""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise.llm.bin_genetics import Packing, evolve, found, least_bins
from gradewise.llm.stored import stored
from gradewise.llm.token_ids import encoder_of, share_tokenizer

_ROWS = 500
_STATE = "block long, island int, bins long, bound long, packing binary"


def cut_documents(
    docs: DataFrame, tokenizer: str, end: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every document, with the id ``end`` behind them, in pieces of at most ``capacity``.

    All pieces but a document's first are full.  Returns ``key`` (a number for
    each piece), the document's id, ``piece``, ``start``, ``length``, ``ids``
    (little-endian unsigned integers of 16 bits, or of 32 where the vocabulary
    needs them) and ``ids_crc32`` (of the same ids in 32 bits).
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, encoder = TaskContext.get().partitionId() << 33, encoder_of(shared)
        width = max(encoder.id_bytes, 2 if end < 1 << 16 else 4)
        rows: list[tuple] = []

        def table() -> pa.RecordBatch:
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names=names)

        names = ["key", "id", "piece", "start", "length", "ids", "ids_crc32"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
        for batch in batches:
            for doc, ids in zip(batch["id"].to_pylist(), encoder.encode(batch["text"], end)):
                start, stop = 0, len(ids) % capacity or min(len(ids), capacity)
                piece = 0
                while start < len(ids):
                    own = ids[start:stop]
                    rows.append((key, doc, piece, start, len(own), own.astype(f"<u{width}").tobytes(), zlib.crc32(own)))
                    start, stop, piece, key = stop, stop + capacity, piece + 1, key + 1
                    if len(rows) >= _ROWS:
                        yield table()
            if rows:
                yield table()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = rows.mapInArrow(cut, "key long, id long, piece int, start long, length long, ids binary, ids_crc32 long")
    return pieces.withColumnRenamed("id", id_col)


def _written(packing: Packing) -> bytes:
    """The lengths of all bins, each bin followed by 0."""
    return np.array([x for _, own in packing for x in (*own, 0)], "<i4").tobytes()


def _read(packing: bytes) -> Packing:
    bins, own = [], []
    for length in np.frombuffer(packing, "<i4").tolist():
        if length:
            own.append(length)
        else:
            bins.append((sum(own), tuple(own)))
            own = []
    return bins


def _slots(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every place in the packings of some blocks; ``nth`` counts those of one length in a block."""
    for frame in rows:
        for block, packing in zip(frame["block"], frame["packing"]):
            slots, seen = [], defaultdict(int)
            for number, (_, own) in enumerate(_read(packing)):
                offset = 0
                for length in own:
                    seen[length] += 1
                    slots.append((block, length, seen[length], (block << 32) + number, offset))
                    offset += length
            yield pd.DataFrame(slots, columns=["block", "length", "nth", "sequence_id", "offset"])


def place_pieces(
    pieces: DataFrame,
    capacity: int,
    block_size: int = 8192,
    islands: int = 3,
    epochs: int = 3,
    generations: int = 4,
    population: int = 6,
) -> DataFrame:
    """A sequence and an offset for every piece ``(key, length)``: ``(key, sequence_id, offset)``.

    ``pieces`` must be a written table.  No sequence exceeds ``capacity``, and
    offsets leave no gaps.  Breeding ends when all blocks have reached the least
    number of sequences that is possible, after ``epochs`` at the latest.
    """
    full = pieces.where(F.col("length") == capacity).select("key", (-1 - F.col("key")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    others = pieces.where(F.col("length") < capacity).select("key", "length")
    n_blocks = max(1, -(-others.count() // block_size))
    others = others.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(n_blocks)))

    def rows_of(block: int, island: int, packings: list[Packing], bound: int) -> pd.DataFrame:
        """An island's population, and its best packing once more for the next island."""
        homes = [island] * len(packings) + [(island + 1) % islands] * (islands > 1)
        rows = [(block, home, len(x), bound, _written(x)) for home, x in zip(homes, [*packings, packings[0]])]
        return pd.DataFrame(rows, columns=["block", "island", "bins", "bound", "packing"])

    def settle(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        counts, draw = counts.sort_values("length"), random.Random(f"{key}")
        lengths = np.repeat(counts["length"], counts["count"]).tolist()
        packings = evolve(found(lengths, draw, capacity, population), draw, capacity, population, generations)
        return rows_of(*map(int, key), packings, least_bins(lengths, capacity))

    def breed(key: tuple, state: pd.DataFrame) -> pd.DataFrame:
        draw = random.Random(f"{key} {sorted(state['bins'])}")
        packings = [_read(x) for x in sorted(state["packing"])]
        return rows_of(*map(int, key), evolve(packings, draw, capacity, population, generations), int(state["bound"].iat[0]))

    counts = others.groupBy("block", "length").count()
    settled = counts.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
    states = [stored(settled.groupBy("block", "island").applyInPandas(settle, _STATE), "packing-islands")]
    for _ in range(epochs - 1):
        open_blocks = states[-1].groupBy("block").agg(F.min(F.col("bins") - F.col("bound")).alias("excess")).where("excess > 0")
        if open_blocks.isEmpty():
            break
        going_on = states[-1].join(open_blocks.select("block"), "block", "left_semi")
        states.append(stored(going_on.groupBy("block", "island").applyInPandas(breed, _STATE), "packing-islands"))
    every = states[0]
    for state in states[1:]:
        every = every.unionByName(state)
    best = every.groupBy("block").agg(F.min(F.struct("bins", "packing")).alias("best")).select("block", "best.packing")
    slots = best.mapInPandas(_slots, "block long, length long, nth long, sequence_id long, offset long")
    nth = F.row_number().over(Window.partitionBy("block", "length").orderBy("key")).cast("long")
    placed = others.withColumn("nth", nth).join(slots, ["block", "length", "nth"])
    return placed.select("key", "sequence_id", "offset").unionByName(full)


def pack_whole_documents(
    docs: DataFrame, tokenizer: str, end: int, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text", **breeding
) -> DataFrame:
    """Encode all documents with a tokenizer file and pack them into as few sequences as possible.

    Returns the pieces of :func:`cut_documents` with ``sequence_id`` and
    ``offset``; see :func:`place_pieces` for what ``breeding`` may set.  A null
    text counts as empty and gives one id; repeated rows and rows without id are
    packed as often as they occur; an empty table gives no rows.
    """
    pieces = stored(cut_documents(docs, tokenizer, end, capacity, id_col, text_col), "pieces")
    return pieces.join(place_pieces(pieces, capacity, **breeding), "key").drop("key")
