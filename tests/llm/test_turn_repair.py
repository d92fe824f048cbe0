import re
import time
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradewise.llm.turn_repair import NEXT, Repair, Turn, apply_edits, repair_conversations, with_fault

SCHEMA = "conv_id long, turn long, role string, text string, audit string, id string"
FAULTS = ["", "", "blank", "duplicate", "truncated"]
turns_of_any_kind = st.lists(st.builds(Turn, st.sampled_from(["system", "user", "assistant", "tool", ""]), st.just("x"), st.sampled_from(FAULTS)), max_size=5)


def cheapest(turns: list[Turn]) -> tuple[int, str]:
    """Try all edits, with up to two inserted turns at every place."""
    found = []
    for edits in product(*[[i + e for i in ("", "I", "II") for e in "KRD"] for _ in turns], ["", "I", "II"]):
        cost, end, left = 0, "", iter(turns)
        for letter in "".join(edits):
            if letter == "I":
                cost, end = cost + 2, NEXT[end]
                continue
            turn = next(left)
            if letter == "D":
                cost += 3
                continue
            role = turn.role[:1]
            if turn.fault in ("blank", "duplicate") or (letter == "K" and role != NEXT[end] and (role, end) != ("s", "")):
                break
            cost += 2 * (letter == "R") + (turn.fault == "truncated")
            end = NEXT[end] if letter == "R" else role
        else:
            if end in ("", "a"):
                found.append((cost, "".join(edits)))
    return min(found)


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 3])
@given(turns=turns_of_any_kind)
@settings(max_examples=150, deadline=None)
def test_edits_equal_brute_force(modulus, turns):
    """With a modulus of 3 most hashes collide, and must not matter."""
    repair = Repair(modulus)
    for turn in turns:
        repair.add(turn)
    cost, audit = repair.finish()
    assert (cost, audit) == cheapest(turns)
    initials = "".join(role[:1] for role, _ in apply_edits(turns, audit))
    assert re.fullmatch("(s?(ua)+)?", initials)


def test_long_conversation_takes_little_more_than_linear_time():
    """Made-up turns that all have the same role, so that ties are everywhere."""
    started, repair = time.monotonic(), Repair()
    for _ in range(20_000):
        repair.add(Turn("user", "x", ""))
    cost, audit = repair.finish()
    assert cost == 20_000 and len(audit) >= 20_000 and time.monotonic() - started < 20


def test_faults():
    seen = set()
    given = [("user", " \t"), ("user", "Hi. \n"), ("user", "Hi. \n"), ("assistant", "Hi. \n"), ("user", " \t"), ("user", "Hi.\xa0"), ("a", "b")]
    assert [with_fault(*x, seen).fault for x in given] == ["blank", "", "duplicate", "", "blank", "truncated", "truncated"]


def test_conversations(spark):
    """Made-up turns, among them nulls, a repeated row, a very long text and a conversation without id."""
    rows = [
        (1, 3, "assistant", "Sure."), (1, 0, "system", "Be kind."), (1, 2, "user", "Hi!"), (1, 2, "user", "Hi!"),
        (2, None, "user", None), (2, None, None, "x."), (2**60 + 1, 5, "user", "long " * 200_000), (None, 1, "assistant", "Yes."),
    ]
    table = spark.createDataFrame([(*r, "own", "") for r in rows], SCHEMA)
    listed = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(table, listed).collect()}
    assert {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()} == {
        1: (1, 0, 1, 0, 1, 3, "KKDK"),
        2: (0, 1, 0, 0, 1, 6, "DD"),
        2**60 + 1: (0, 0, 0, 1, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
        9: (0, 0, 0, 0, 0, 0, ""),
    }
    assert [tuple(x) for x in got[1].repaired] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Sure.")]
    assert [tuple(x) for x in got[None].repaired] == [("user", ""), ("assistant", "Yes.")] and got[9].repaired == []
    assert repair_conversations(table.limit(0)).count() == 0
