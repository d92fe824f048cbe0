"""Packing documents into training sequences by minimum bin slack.

Each task packs the documents that it reads, so nothing is shuffled.  Documents
longer than a sequence fill whole sequences first.  What remains goes to a pool;
for every sequence a subset-sum dynamic program over the pool's lengths (one bit
per reachable fill) finds the multiset that comes closest to the capacity, and
walking back through the program gives how many pieces of each length it takes.
Where no subset fills the sequence, one more piece is cut to fit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewise.llm.token_ids import encoder_of, share_tokenizer

_ROWS = 500


class Piece(NamedTuple):
    """A stretch of one document's ids, from token ``start`` of the ``doc_tokens`` it has."""

    doc: int | None
    start: int
    ids: memoryview
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Both parts look at the same ids; nothing is copied."""
        return self._replace(ids=self.ids[: 4 * length]), self._replace(start=self.start + length, ids=self.ids[4 * length :])


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` best, the longest length among them.

    ``counts`` says how many pieces there are of each length (at most ``capacity``).
    """
    longest = max(counts)
    reached, steps = 1 << longest, []
    for length in sorted(counts, reverse=True):
        left, times = min(counts[length] - (length == longest), capacity // length), 1
        while left and not reached >> capacity:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= (reached << length * times) & ((2 << capacity) - 1)
            left, times = left - times, times * 2
        if reached >> capacity:
            break
    fill, used = reached.bit_length() - 1, defaultdict(int, {longest: 1})
    for length, times, before in reversed(steps):
        if not before >> fill & 1:
            fill -= length * times
            used[length] += times
    return dict(used)


class Packer:
    """Turns a stream of documents into sequences, keeping at most ``pool`` unplaced pieces.

    More are kept only while all of them together don't fill a sequence.
    """

    def __init__(self, capacity: int, pool: int = 4096) -> None:
        self.capacity, self.pool, self.waiting, self.tokens = capacity, pool, 0, 0
        self.by_length: dict[int, list[Piece]] = defaultdict(list)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while piece.length >= self.capacity:
            full, piece = piece.cut(self.capacity)
            yield [full]
        if piece.length:
            self._keep(piece._replace(ids=memoryview(bytes(piece.ids))))  # the rest of a long document may go
        if self.waiting > self.pool and self.tokens >= self.capacity:
            pieces = self._next()
            room = self.capacity - sum(x.length for x in pieces)
            if room:  # every piece left is longer than the room, or it would be in the subset
                longest = self._take(max(self.by_length))
                head, rest = longest.cut(room)
                pieces.append(head)
                self._keep(rest)
            yield pieces

    def _keep(self, piece: Piece) -> None:
        self.by_length[piece.length].append(piece)
        self.waiting += 1
        self.tokens += piece.length

    def _take(self, length: int) -> Piece:
        piece = self.by_length[length].pop()
        if not self.by_length[length]:
            del self.by_length[length]
        self.waiting -= 1
        self.tokens -= length
        return piece

    def _next(self) -> list[Piece]:
        chosen = fullest({k: len(v) for k, v in self.by_length.items()}, self.capacity)
        return [self._take(length) for length, times in chosen.items() for _ in range(times)]

    def finish(self) -> Iterator[list[Piece]]:
        """Place what is left.  Where no subset fills a sequence, pieces are cut to fit.

        The last ids go to sequences whose lengths are powers of two, which need no padding.
        """
        while self.waiting:
            pieces = self._next()
            if sum(x.length for x in pieces) == self.capacity:
                yield pieces
                continue
            rest = pieces + [x for own in self.by_length.values() for x in own]
            self.by_length.clear()
            self.waiting, self.tokens, left, room, pieces = 0, 0, sum(x.length for x in rest), 0, []
            for piece in rest:
                while piece.length:
                    if not room:
                        room = self.capacity if left >= self.capacity else 1 << left.bit_length() - 1
                    head, piece = piece.cut(min(room, piece.length))
                    pieces.append(head)
                    room, left = room - head.length, left - head.length
                    if not room:
                        yield pieces
                        pieces = []


def piece_table(sequences: Iterable[list[Piece]], numbers: Iterator[int]) -> pa.RecordBatch:
    """One row for each piece of the sequences, which take the next ``numbers``."""
    rows = []
    for pieces, number in zip(sequences, numbers):
        offset = 0
        for piece in pieces:
            ids = piece.ids.tobytes()  # Arrow never lets go of a memoryview
            rows.append((piece.doc, piece.start, piece.length, ids, piece.doc_tokens, number, offset))
            offset += piece.length
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names=names)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end: int,
    capacity: int = 4096,
    pool: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every text with a tokenizer file, append the id ``end``, and pack all ids into sequences of at most ``capacity``.

    Returns one row per piece: the document's id, ``start`` (its ids before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens`` (ids of the whole document), ``sequence_id`` and ``offset``
    (position in the sequence, without gaps).  A null text counts as empty and
    gives one id; repeated rows are packed as often as they occur.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, numbers = Packer(capacity, pool), count(TaskContext.get().partitionId() << 33)

        for batch in batches:
            encoded = encoder_of(shared).encode(batch["text"], end)
            for first in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(first, _ROWS)
                full = (
                    sequence
                    for doc, ids in zip(rows["id"].to_pylist(), encoded)
                    for sequence in packer.add(Piece(doc, 0, memoryview(ids.tobytes()), len(ids)))
                )
                yield piece_table(full, numbers)
        yield piece_table(packer.finish(), numbers)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        pack, "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    ).withColumnRenamed("id", id_col)
