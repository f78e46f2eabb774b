"""Longest common subsequences of two sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence


def common(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[int]:
    """Positions in ``left`` of one longest common subsequence with ``right``.

    Walks the positions of equal elements only, so it is fast where most
    elements are rare.
    """
    places: dict[Hashable, list[int]] = {}
    for j in range(len(right) - 1, -1, -1):
        places.setdefault(right[j], []).append(j)
    ends: list[int] = []  # the least end in right of a common subsequence of each length
    chains: list[tuple | None] = []
    for i, x in enumerate(left):
        for j in places.get(x, ()):
            n = bisect_left(ends, j)
            link = (i, chains[n - 1] if n else None)
            if n == len(ends):
                ends.append(j)
                chains.append(link)
            elif j < ends[n]:
                ends[n], chains[n] = j, link
    found, link = [], chains[-1] if chains else None
    while link:
        found.append(link[0])
        link = link[1]
    return found[::-1]
