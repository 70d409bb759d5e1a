"""Suffix arrays in linear grouping steps, without recursion or renaming.

Every suffix starts with a longest Lyndon word.  The first phase sorts suffixes
into groups by that word.  It starts with one group per symbol and takes the
groups in descending order: each suffix of the group extends the nearest
suffix to its left that lies in a lower group, its previous smaller one, and
suffixes that were extended equally often leave their group for a new one just
above it.  The second phase walks the finished order from its smallest suffix:
the suffix before each, and then the chain of previous smaller ones, take the
next places of their groups.
"""

from __future__ import annotations


def suffix_array(symbols: list[int]) -> list[int]:
    """Start positions of all suffixes of ``symbols``, in ascending order."""
    if not symbols:
        return []
    n = len(symbols)
    distinct = sorted(set(symbols))
    number = {s: i for i, s in enumerate(distinct)}
    group = [number[s] for s in symbols]
    members: list[list[int]] = [[] for _ in distinct]
    for i, g in enumerate(group):
        members[g].append(i)
    below = list(range(-1, len(distinct) - 1))
    above = [*range(1, len(distinct)), -1]

    previous = [-1] * n
    to_left = list(range(n))  # of a suffix whose group is done, somewhere left of it; of others, itself
    current = len(distinct) - 1
    while current >= 0:
        own = members[current]
        if len(own) == 1:
            i = own[0]
            if group[i] == current:
                j = to_left[i] = i - 1
                while j >= 0 and to_left[j] != j:
                    j = to_left[j]
                to_left[i] = previous[i] = j
                if j >= 0 and len(members[low := group[j]]) > 1:
                    group[j] = new = len(members)
                    members.append([j])
                    up = above[low]
                    below.append(low)
                    above.append(up)
                    below[up] = above[low] = new
            else:
                members[current] = []
            current = below[current]
            continue
        own = [i for i in own if group[i] == current]
        members[current] = own
        for i in own:
            to_left[i] = i - 1
        extended: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and to_left[j] != j:
                j = to_left[j]
            k = i
            while k > j and to_left[k] != j:
                to_left[k], k = j, to_left[k]
            previous[i] = j
            if j >= 0:
                extended[j] = extended.get(j, 0) + 1
        touched: dict[int, dict[int, list[int]]] = {}
        for j, times in extended.items():
            touched.setdefault(group[j], {}).setdefault(times, []).append(j)
        for low, by_times in touched.items():
            for times in sorted(by_times, reverse=True):
                new = len(members)
                members.append(by_times[times])
                for j in by_times[times]:
                    group[j] = new
                below.append(low)
                above.append(above[low])
                below[above[low]] = new
                above[low] = new
        current = below[current]

    following = [0] * len(members)
    place, g = 1, 0
    while g >= 0:
        following[g] = place
        place += len(members[g])
        g = above[g]
    order = [n] + [-1] * n
    placed = bytearray(n)
    for k in range(n + 1):
        i = order[k] - 1
        while i >= 0 and not placed[i]:
            placed[i] = 1
            g = group[i]
            order[following[g]] = i
            following[g] += 1
            i = previous[i]
    return order[1:]
