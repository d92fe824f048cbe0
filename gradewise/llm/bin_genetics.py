"""A grouping genetic algorithm for bin packing: genes are whole bins.

Pieces are known by their length only, so two bins with the same lengths are the
same gene.  A packing is a list of bins, each a pair of its fill and its lengths.
"""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

Packing = list[tuple[int, tuple[int, ...]]]


def least_bins(lengths: Sequence[int], capacity: int) -> int:
    """A number of bins that no packing can go below (the bound of Martello and Toth)."""
    many = np.bincount(np.asarray(lengths, np.int64), minlength=capacity + 1)
    count, total = np.cumsum(many), np.cumsum(many * np.arange(capacity + 1))
    half, limits = capacity // 2, np.arange(capacity // 2 + 1)
    alone, large = count[-1] - count[capacity - limits], count[capacity - limits] - count[half]
    room = large * capacity - (total[capacity - limits] - total[half])
    small = total[half] - np.concatenate([[0], total])[limits]
    return int(np.max(alone + large + np.maximum(0, -(-(small - room) // capacity))))


def best_fit(lengths: Iterable[int], bins: Packing, capacity: int) -> Packing:
    """Put each length into the fullest bin that has room for it, else into a new one."""
    bins, by_gap, gaps = list(bins), defaultdict(list), 0
    for i, (fill, _) in enumerate(bins):
        by_gap[capacity - fill].append(i)
    for gap in by_gap:
        gaps |= 1 << gap
    for length in lengths:
        fitting = gaps >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            i = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, i = capacity, len(bins)
            bins.append((0, ()))
        fill, own = bins[i]
        bins[i] = fill + length, (*own, length)
        by_gap[gap - length].append(i)
        gaps |= 1 << gap - length
    return bins


def fitness(packing: Packing, capacity: int) -> float:
    """Mean squared fill: of packings with equally many bins, one with full and empty bins is nearer to needing fewer."""
    return sum(fill * fill for fill, _ in packing) / (capacity * capacity * max(1, len(packing)))


def crossover(one: Packing, other: Packing, counts: Sequence[int], draw: random.Random, capacity: int) -> Packing:
    """Inject well-filled bins of ``other`` into ``one``; ``counts`` says how many pieces have each length.

    Bins of ``one`` with pieces that the injected ones hold already are taken
    apart, and what they leave over is placed by best fit, together with the
    pieces of the emptiest bins.
    """
    left = list(counts)
    fullest = sorted(other, reverse=True)[: max(1, len(other) * 2 // 3)]
    first = draw.randrange(len(fullest))
    child = fullest[first : first + draw.randint(1, len(fullest))]
    for _, own in child:
        for length in own:
            left[length] -= 1
    one = sorted(one, reverse=True)
    for gene in one[: len(one) - draw.randint(1, 8)]:
        for i, length in enumerate(gene[1]):
            left[length] -= 1
            if left[length] < 0:
                for taken in gene[1][: i + 1]:
                    left[taken] += 1
                break
        else:
            child.append(gene)
    displaced = [length for length in range(len(left) - 1, 0, -1) for _ in range(left[length])]
    if draw.random() < 0.5:  # large ones first is a good order, but always the same
        displaced.sort(key=lambda length: length * draw.uniform(0.8, 1.25), reverse=True)
    return best_fit(displaced, child, capacity)


def evolve(population: list[Packing], draw: random.Random, capacity: int, size: int, generations: int) -> list[Packing]:
    """Let a population breed until a packing can't get better; its best ``size`` packings, best first."""

    def ranked(packings: list[Packing]) -> list[Packing]:
        return sorted(packings, key=lambda x: (len(x), -fitness(x, capacity)))[:size]

    lengths = [length for _, own in population[0] for length in own]
    bound, counts = least_bins(lengths, capacity), np.bincount(lengths, minlength=capacity + 1).tolist()
    population = ranked(population)
    for _ in range(generations):
        if len(population[0]) <= bound:
            break
        pairs = [(population[min(draw.randrange(len(population)) for _ in range(2))], draw.choice(population)) for _ in range(size)]
        population = ranked(population + [crossover(one, other, counts, draw, capacity) for one, other in pairs])
    return population


def found(lengths: Sequence[int], draw: random.Random, capacity: int, size: int) -> list[Packing]:
    """First packings: best fit with the large pieces first, and in orders that stray from that."""
    lengths = sorted(lengths, reverse=True)
    orders = [lengths] + [sorted(lengths, key=lambda x: x * draw.uniform(0.7, 1.4), reverse=True) for _ in range(size - 1)]
    return [best_fit(order, [], capacity) for order in orders]
