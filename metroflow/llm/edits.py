"""Edit distance of two strings, however long."""

from __future__ import annotations

#: Columns of the distance table after which it is looked whether the strings can still be near enough.
CHECKED = 16


def _shared_start(x: str, y: str) -> int:
    """Number of characters at the start that are equal."""
    low, high = 0, min(len(x), len(y))
    while low < high:
        middle = (low + high + 1) // 2
        if x[low:middle] == y[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _cost_by_words(ours: list[str], theirs: list[str], most: int) -> int:
    """Characters to change if words are left out, put in or replaced where the two lists part, which bounds the distance
    from above; anything over ``most`` once it is exceeded."""
    i = j = cost = 0
    n, m = len(ours), len(theirs)
    while i < n and j < m and cost <= most:
        a, b = ours[i], theirs[j]
        if a != b:
            after, then = ours[i + 1] if i + 1 < n else None, theirs[j + 1] if j + 1 < m else None
            if after != then and after == b:
                cost += len(a) + 1
                i += 1
                continue
            if after != then and then == a:
                cost += len(b) + 1
                j += 1
                continue
            cost += max(len(a), len(b))
        i += 1
        j += 1
    return cost + sum(len(a) + 1 for a in ours[i:]) + sum(len(b) + 1 for b in theirs[j:])


def within(x: str, y: str, most: int) -> bool:
    """Whether at most ``most`` characters must be inserted, deleted or replaced to turn ``x`` into ``y``.

    Equal starts and ends cost nothing and are cut off. Of the rest, whole columns of the distance table are held as
    the bits of two integers, so a line of many thousand characters takes well under a second. Strings that have little
    in common are given up once the table exceeds ``most`` on the diagonal that ends in its last corner, since distances
    never fall along a diagonal."""
    start = _shared_start(x, y)
    x, y = x[start:], y[start:]
    end = _shared_start(x[::-1], y[::-1])
    x, y = x[: len(x) - end], y[: len(y) - end]
    if abs(len(x) - len(y)) > most:
        return False
    if max(len(x), len(y)) <= most:
        return True
    # Often some words are changed and no more.
    ours, theirs = x.split(" "), y.split(" ")
    if len(ours) == len(theirs) and sum(max(len(a), len(b)) for a, b in zip(ours, theirs) if a != b) <= most:
        return True
    if _cost_by_words(ours, theirs, most) <= most:
        return True
    places: dict[str, int] = {}
    for k, c in enumerate(x):
        places[c] = places.get(c, 0) | 1 << k
    every = (1 << len(x)) - 1
    last = 1 << (len(x) - 1) if x else 0
    # Bits where the distance grows or falls by one from a row to the next.
    up, down, distance = every, 0, len(x)
    for column, c in enumerate(y, 1):
        equal = places.get(c, 0)
        across = (((equal & up) + up) ^ up) | equal
        grows = down | (every & ~(across | up))
        falls = up & across
        distance += (1 if grows & last else 0) - (1 if falls & last else 0)
        grows = (grows << 1 | 1) & every
        either = equal | down
        up = (falls << 1 & every) | (every & ~(either | grows))
        down = grows & either
        row = len(x) - len(y) + column
        if not column % CHECKED and row > 0:
            above = (1 << row) - 1
            if column + (up & above).bit_count() - (down & above).bit_count() > most:
                return False
    return (distance if x else len(y)) <= most
