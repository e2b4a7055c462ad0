"""Suffix arrays by linear grouping."""

from __future__ import annotations


def suffix_array(text: list[int]) -> list[int]:
    """Starts of all suffixes of a list of numbers, in ascending order.

    Suffixes are grouped by a common prefix and the groups are taken in
    descending order.  Every suffix points to the previous one in a smaller
    group; the prefix of that one grows by the group's prefix, so it moves to
    a new group.  In the end each group shares the longest Lyndon word its
    suffixes start with, and the order inside a group follows from the order
    of the suffixes behind that word.
    """
    size = len(text)
    length, previous = [1] * size, [-1] * size
    by_symbol: dict[int, list[int]] = {}
    for start, symbol in enumerate(text):
        by_symbol.setdefault(symbol, []).append(start)
    members = [by_symbol[symbol] for symbol in sorted(by_symbol)]
    lower = list(range(-1, len(members) - 1))  # neighbours in the order of groups
    upper = [*range(1, len(members)), -1]
    group = [0] * size
    for number, starts in enumerate(members):
        for start in starts:
            group[start] = number
    done = [False] * size
    descending = []
    current = len(members) - 1
    while current >= 0:
        starts = sorted(start for start in members[current] if group[start] == current)
        if not starts:
            current = lower[current]
            continue
        for start in starts:
            done[start] = True
        grown: dict[int, int] = {}
        for start in starts:
            at = start - 1
            while at >= 0 and done[at]:
                at = previous[at]
            previous[start] = at
            if at >= 0:
                grown[at] = grown.get(at, 0) + 1
        width = length[starts[0]]
        moves: dict[tuple[int, int], list[int]] = {}
        for start, times in grown.items():
            moves.setdefault((group[start], times), []).append(start)
            length[start] += times * width
        descending.append(starts)
        # More repetitions of the greater word make a greater group.
        for old, times in sorted(moves, key=lambda move: move[1], reverse=True):
            moved = moves[old, times]
            number = len(members)
            members.append(moved)
            for start in moved:
                group[start] = number
            above = upper[old]
            lower.append(old)
            upper.append(above)
            lower[above] = upper[old] = number
        current = lower[current]
    return _ordered(descending, length)


def _ordered(descending: list[list[int]], length: list[int]) -> list[int]:
    """Emit each group in the order of the suffixes behind its Lyndon word."""
    size = len(length)
    slot, free = [0] * size, []
    taken = 0
    for number, starts in enumerate(reversed(descending)):
        free.append(taken)
        taken += len(starts)
        for start in starts:
            slot[start] = number
    before: list[list[int]] = [[] for _ in range(size + 1)]
    for start in range(size):
        before[start + length[start]].append(start)
    order = [0] * size
    for rank in range(-1, size):
        for start in before[order[rank] if rank >= 0 else size]:
            order[free[slot[start]]] = start
            free[slot[start]] += 1
    return order
