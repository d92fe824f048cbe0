"""Plain Python versions that the distributed operators are compared with."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

LOWER = {i: i + 32 for i in range(65, 91)}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    own = words(text)
    if len(own) < width:
        return {tuple(own)} if own else set()
    return {tuple(own[i : i + width]) for i in range(len(own) - width + 1)}


def components(nodes: Iterable[int], links: Iterable[tuple[int, int]]) -> Mapping[int, int]:
    label = {x: x for x in nodes}
    changed = True
    links = list(links)
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label
