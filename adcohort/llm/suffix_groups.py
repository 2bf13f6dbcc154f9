"""Suffix arrays by linear grouping.

Suffixes are grouped by their longest Lyndon prefix.  Groups are worked off
from the greatest to the least: each suffix of a group points to the previous
suffix of a lesser group, and that one moves to a new group just above its old
one, since its own prefix now reaches further.  A second pass emits the
suffixes of every group in order along the same pointers.  Nothing is renamed
and no shorter string is sorted in between.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of the suffixes of ``text`` in lexicographic order."""
    n = len(text)
    # Groups form a list from the least to the greatest; 0 stands below all.
    members: list[set[int] | list[int]] = [[]]
    below: list[int] = [0]
    group = [0] * n
    for symbol, places in groupby(sorted(range(n), key=lambda i: (text[i], i)), key=text.__getitem__):
        members.append(list(places))
        below.append(len(members) - 2)
        for i in members[-1]:
            group[i] = len(members) - 1
    above = list(range(1, len(members))) + [0]
    smaller = [-1] * n
    done = bytearray(n)
    at = len(members) - 1
    while at:
        # Suffixes that left this group meanwhile are recognised by their group.
        current = members[at] = sorted(i for i in members[at] if group[i] == at)
        for i in current:
            done[i] = 1
        reached: dict[int, int] = {}
        for i in current:
            j = i - 1
            while j >= 0 and done[j]:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                reached[j] = reached.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in reached.items():
            moves.setdefault((group[j], times), []).append(j)
        # More repetitions of this group's prefix sort higher, so they are put in last.
        for (old, _), moved in sorted(moves.items(), key=lambda x: -x[0][1]):
            new, over = len(members), above[old]
            members.append(moved)
            below.append(old)
            above.append(over)
            above[old] = new
            below[over] = new
            for j in moved:
                group[j] = new
        at = below[at]
    free = [0] * len(members)
    total, at = 0, above[0]
    while at:
        free[at] = total
        total += len(members[at])
        at = above[at]
    order = [0] * n
    placed = bytearray(n)
    for k in range(-1, n):
        i = (order[k] if k >= 0 else n) - 1
        while i >= 0 and not placed[i]:
            placed[i] = 1
            order[free[group[i]]] = i
            free[group[i]] += 1
            i = smaller[i]
    return order


def common_prefixes(text: Sequence[int], order: list[int]) -> list[int]:
    """For each place in ``order``, how many symbols its suffix shares with the one before."""
    n = len(text)
    rank = [0] * n
    for k, i in enumerate(order):
        rank[i] = k
    shared, length = [0] * n, 0
    for i in range(n):
        if rank[i]:
            j = order[rank[i] - 1]
            while i + length < n and j + length < n and text[i + length] == text[j + length]:
                length += 1
            shared[rank[i]] = length
            length = max(0, length - 1)
        else:
            length = 0
    return shared
