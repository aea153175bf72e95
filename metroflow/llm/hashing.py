"""Hashes of all words of a batch of texts at once, for tasks that work on arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A value for each byte, equal for a letter A-Z and its small form; which bytes are white space. With
    ``letters_only``, ASCII digits and marks count for nothing, so words that differ in those at the end are equal."""
    lower = np.arange(256)
    lower[65:91] += 32
    space = np.zeros(256, bool)
    space[[32, *range(9, 14)]] = True
    values = mix(lower.astype(np.uint64) + np.uint64(1))
    if letters_only:
        values[[b for b in range(128) if not chr(b).isalpha()]] = 0
    return values, space


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: list[str], letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in turn, A-Z in lower case, and where each text's words begin and end."""
    parts = [t.encode() for t in texts]
    data = np.frombuffer(b" ".join([*parts, b""]) or b" ", np.uint8)
    values, space = _byte_values(letters_only)
    blank = space[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(12, int(len(data)).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * _powers(_FACTOR, size)[: len(data)], dtype=np.uint64)])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])
    offsets = np.cumsum([0] + [len(p) + 1 for p in parts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words; of the whole text if it has fewer words."""
    words, at = word_hashes(texts)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs = mix(runs + words[k : k + len(runs)])
    out = []
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= width:
            out.append(np.unique(runs[a : b - width + 1]))
        else:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for w in words[a:b]:
                    whole = mix(np.array([whole + w], np.uint64))[0]
            out.append(np.array([whole] if b > a else [], np.uint64))
    return out
