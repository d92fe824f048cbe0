"""Repairing the structure of conversations with the cheapest edits, and an audit of them.

A conversation should open with at most one system turn and then alternate between
user and assistant, ending with the assistant.  A dynamic program walks over the
turns and keeps, for each role that the repaired conversation may end with so far,
the cheapest edits.  Edit histories are linked nodes that share their beginnings.
Every node knows its ancestors at distances 1, 2, 4, ... and a rolling hash of all
edits up to it, so that two equally cheap histories are compared by a binary search
for the end of what they have in common.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
# What may follow the last turn so far ("" before the first one) besides a system turn at the start.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_LEGAL = {"su", "ua", "au"}
_SPACE = " \t\n\v\f\r"
_MODULUS = (1 << 61) - 1


class Edit:
    """The last of a history of edits."""

    __slots__ = ("letter", "depth", "hash", "ancestors")

    def __init__(self, before: Edit | None, letter: str, modulus: int = _MODULUS) -> None:
        self.letter, self.ancestors = letter, []
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * 1_000_003 + ord(letter)) % modulus if before else 0
        step = before
        while step:  # the ancestor at distance 2 ** (i + 1) is that of the ancestor at distance 2 ** i
            self.ancestors.append(step)
            i = len(self.ancestors) - 1
            step = step.ancestors[i] if i < len(step.ancestors) else None

    def at(self, depth: int) -> Edit:
        """The ancestor at a depth."""
        node, distance = self, self.depth - depth
        while distance:
            i = distance.bit_length() - 1
            node, distance = node.ancestors[i], distance - (1 << i)
        return node

    def letters(self) -> str:
        found, node = [], self
        while node.depth:
            found.append(node.letter)
            node = node.ancestors[0]
        return "".join(reversed(found))


def earlier(one: Edit, other: Edit) -> bool:
    """Whether the letters of ``one`` sort before those of ``other``."""
    depth = min(one.depth, other.depth)
    a, b = one.at(depth), other.at(depth)
    if a is b or (depth and a.letter == b.letter and a.ancestors[0] is b.ancestors[0]):
        return one.depth < other.depth
    if a.hash != b.hash:
        for i in reversed(range(depth.bit_length())):
            if i < len(a.ancestors) and a.ancestors[i].hash != b.ancestors[i].hash:
                a, b = a.ancestors[i], b.ancestors[i]
        if a.ancestors[0] is b.ancestors[0] and a.letter != b.letter:
            return a.letter < b.letter
    return one.letters() < other.letters()  # equal hashes of different nodes prove nothing


class Turn(NamedTuple):
    role: str
    text: str
    fault: str  # blank, duplicate, truncated or none


class Repair:
    """The cheapest edits of one conversation, whose turns come one by one."""

    def __init__(self, modulus: int = _MODULUS) -> None:
        self.modulus = modulus
        self.best: dict[str, tuple[int, Edit]] = {"": (0, Edit(None, ""))}

    def _offer(self, best: dict[str, tuple[int, Edit]], end: str, cost: int, before: Edit, letter: str) -> None:
        held = best.get(end)
        if held is None or cost <= held[0]:
            edit = Edit(before, letter, self.modulus)
            if held is None or cost < held[0] or earlier(edit, held[1]):
                best[end] = cost, edit

    def _insert(self) -> None:
        """Up to two turns may be inserted here; more would lead back to the same end."""
        for _ in range(2):
            for end, (cost, edit) in list(self.best.items()):
                self._offer(self.best, NEXT[end], cost + INSERT_COST, edit, INSERT)

    def add(self, turn: Turn) -> None:
        self._insert()
        after: dict[str, tuple[int, Edit]] = {}
        for end, (cost, edit) in self.best.items():
            self._offer(after, end, cost + DELETE_COST, edit, DELETE)
            if turn.fault not in ("blank", "duplicate"):
                cost += TRUNCATED_COST * (turn.fault == "truncated")
                self._offer(after, NEXT[end], cost + REROLE_COST, edit, REROLE)
                initial = turn.role[:1]
                if initial == NEXT[end] or (initial == "s" and end == ""):
                    self._offer(after, initial, cost, edit, KEEP)
        self.best = after

    def finish(self) -> tuple[int, str]:
        """Least cost, and of the edits with that cost the letters that sort first."""
        self._insert()
        cost = min(self.best[end][0] for end in ("", "a") if end in self.best)
        edits = [self.best[end][1] for end in ("", "a") if end in self.best and self.best[end][0] == cost]
        first = edits[0] if len(edits) == 1 or earlier(edits[0], edits[1]) else edits[1]
        return cost, first.letters()


def apply_edits(turns: Iterable[Turn], letters: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of the repaired conversation."""
    turns, end = iter(turns), ""
    for letter in letters:
        turn = None if letter == INSERT else next(turns)
        if letter == DELETE:
            continue
        role = turn.role if letter == KEEP else ROLES[NEXT[end]]
        end = role[:1]
        yield role, turn.text if turn else ""


def with_fault(role: str, text: str, seen: set[bytes]) -> Turn:
    """Name the first fault of a turn; ``seen`` holds digests of the turns before it."""
    digest = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
    repeated = digest in seen
    seen.add(digest)
    if not text.strip(_SPACE):
        return Turn(role, text, "blank")
    if repeated:
        return Turn(role, text, "duplicate")
    return Turn(role, text, "" if text.rstrip(_SPACE)[-1] in ".!?" else "truncated")


def repair_conversation(turns: list[Turn], numbers: list[int | None]) -> dict:
    """Audit and repaired turns of a conversation, given the numbers of its turns (null: unknown)."""
    repair, known = Repair(), {x for x in numbers if x is not None}
    for turn in turns:
        repair.add(turn)
    cost, audit = repair.finish()
    faults, initials = [x.fault for x in turns], [x.role[:1] for x in turns]
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        "blank": faults.count("blank"),
        "duplicate": faults.count("duplicate"),
        "truncated": faults.count("truncated"),
        "illegal": sum(a + b not in _LEGAL for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)],
    }


def _repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations whose turns follow one another, and may go on in the next batch."""
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    kinds = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], pa.int64())
    schema = pa.schema({"id": pa.string(), **kinds, "audit": pa.string(), "repaired": pa.list_(turn)})
    started, current, turns, numbers, seen = False, None, [], [], set()
    for batch in batches:
        done = []
        for conversation, number, role, text, real in zip(*(batch[x].to_pylist() for x in ("id", "turn", "role", "text", "real"))):
            if not started or conversation != current:
                if started:
                    done.append({"id": current, **repair_conversation(turns, numbers)})
                started, current, turns, numbers, seen = True, conversation, [], [], set()
            if real:
                turns.append(with_fault(role, text, seen))
                numbers.append(number)
        yield pa.RecordBatch.from_pylist(done, schema)
    if started:
        yield pa.RecordBatch.from_pylist([{"id": current, **repair_conversation(turns, numbers)}], schema)


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """Repair every conversation of a table of turns ``(id, turn, role, text)``.

    Turns that are blank or repeat an earlier one (same role and text) are deleted.
    Others are kept, get another role or are deleted, and turns without text are
    inserted, whatever costs least; keeping a turn whose last sentence is cut off
    costs a little.  Returns one row for each conversation: ``gaps`` in the turn
    numbers, counts of ``blank``, ``duplicate``, ``truncated`` and ``illegal``
    turns (role out of order), ``cost``, ``audit`` (one letter for each edit: K
    keep, R other role, D delete, I insert) and the ``repaired`` turns.

    Turns stand in the order of ``turn``, null first; of equal numbers, by role
    and text.  A null role or text counts as empty.  ``ids`` may name
    conversations that are to be in the result even if no turn of theirs is left.
    A conversation has to fit a task, as its repaired turns are one value.
    """
    text = [F.coalesce(F.col(x), F.lit("")).alias(x) for x in ("role", "text")]
    rows = turns.select(F.col(id_col).cast("string").alias("id"), F.col("turn").cast("long").alias("turn"), *text, F.lit(True).alias("real"))
    if ids is not None:
        listed = ids.select(F.col(id_col).cast("string").alias("id")).distinct()
        rows = rows.unionByName(listed.withColumn("real", F.lit(False)), allowMissingColumns=True)
    together = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    counts = ", ".join(f"{x} long" for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    repaired = together.mapInArrow(_repair_all, f"id string, {counts}, audit string, repaired array<struct<role: string, text: string>>")
    return repaired.select(F.col("id").cast(turns.schema[id_col].dataType).alias(id_col), *repaired.columns[1:])
