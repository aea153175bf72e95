"""Find every stretch of a text that repeats itself with a fixed period, such as a phrase said over and over.

Two equal passages of a text form a maximal pair if the words before them differ and so do the words after them. If their
starts lie ``q`` words apart, and ``q`` is at most their length, they overlap or touch, and together they are exactly one
run of period ``q``: nothing is left to extend.

The suffixes of the texts are sorted by doubling. Neighbours that share some words form the intervals of a tree, which is
walked from the longest shared beginning to the shortest. An interval keeps its suffixes in text order with the class of
each, its left word; where two intervals join, suffixes of different classes are maximal pairs. Only neighbours in text
order are paired: a third occurrence between the two would give the run a shorter period.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.llm.batches import slabs
from metroflow.llm.hashing import mix

#: Words of the shortest run.
LEAST_LENGTH = 12

Run = tuple[int, int, int]


def sort_suffixes(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Starts of all suffixes in order, and for each k the ranks of the 2**k words from each place. The last word must be unique."""
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    ranks = [rank.astype(np.int32)]
    order = np.argsort(rank)
    step = 1
    while rank[order[-1]] < n - 1:
        key = rank * (n + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key)
        changes = np.diff(key[order]) != 0
        rank[order] = np.concatenate([[0], np.cumsum(changes)])
        ranks.append(rank.astype(np.int32))
        step *= 2
    return order, ranks


def shared_lengths(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Words that each suffix shares with the next in order."""
    a, b = order[:-1], order[1:]
    shared = np.zeros(len(a), np.int64)
    some = np.flatnonzero(ranks[0][a] == ranks[0][b])
    a, b = a[some].copy(), b[some].copy()
    start = a.copy()
    for k in range(len(ranks) - 1, -1, -1):
        more = np.where(ranks[k][a] == ranks[k][b], 1 << k, 0)
        a += more
        b += more
    shared[some] = a - start
    return shared


def _join(one: list[int], other: list[int], shared: int, left: np.ndarray, found: dict[tuple[int, int], int], least: int) -> list[int]:
    """All suffixes of two intervals that share ``shared`` words; runs go to ``found``, by start and end."""
    small, large = sorted((one, other), key=len)
    for i in small:
        k = bisect(large, i)
        for j in large[max(0, k - 1) : k + 1]:
            start, period = min(i, j), abs(i - j)
            if period <= shared and period + shared >= least and left[i] != left[j]:
                key = (start, start + period + shared)
                found[key] = min(period, found.get(key, period))
    for i in small:
        insort(large, i)
    return large


def _walk(places: list[int], shared: list[int], left: np.ndarray, found: dict[tuple[int, int], int], least: int) -> None:
    """Join the suffixes at ``places``, which are in order, from the longest shared beginning to the shortest."""
    waiting: list[tuple[int, list[int]]] = []
    for place, ahead in zip(places, [*shared, 0]):
        interval = [place]
        while waiting and waiting[-1][0] >= ahead:
            length, before = waiting.pop()
            interval = _join(before, interval, length, left, found, least)
        waiting.append((ahead, interval))


def _mixed_groups(group_starts: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Which groups of neighbours have more than one left word."""
    return np.minimum.reduceat(left, group_starts) != np.maximum.reduceat(left, group_starts)


def _may_repeat(words: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Texts in which ``width`` words in a row occur twice, after different words. Each text ends with a unique word."""
    n = len(words) - width + 1
    if n < 2:
        return np.zeros(0, np.int64)
    spread, windows = mix(words.astype(np.uint64)), mix(text[:n].astype(np.uint64))
    for k in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + spread[k : k + n]
    in_order = np.sort(windows)
    twice = np.unique(in_order[1:][in_order[1:] == in_order[:-1]])
    if not len(twice):
        return np.zeros(0, np.int64)
    group = np.searchsorted(twice, windows)
    at = np.flatnonzero(twice[np.minimum(group, len(twice) - 1)] == windows)
    at = at[np.argsort(group[at])]
    starts = np.flatnonzero(np.diff(group[at], prepend=-1))
    return np.unique(text[at[starts]][_mixed_groups(starts, words[at - 1])])


def find_runs(texts: Sequence[Sequence[bytes]], least: int = LEAST_LENGTH) -> list[list[Run]]:
    """Start, length and smallest period of every run of each text, in order. Texts are lists of words."""
    numbers: dict[bytes, int] = dict(zip(dict.fromkeys(w for t in texts for w in t), count()))
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    words = np.empty(int(sizes.sum()), np.int64)
    ends = np.cumsum(sizes)
    words[ends - 1] = len(numbers) + np.arange(len(texts))  # unique, so that no passage crosses from text to text
    inside = np.ones(len(words), bool)
    inside[ends - 1] = False
    words[inside] = np.fromiter((numbers[w] for t in texts for w in t), np.int64, len(words) - len(texts))
    text = np.repeat(np.arange(len(texts)), sizes)
    out: list[list[Run]] = [[] for _ in texts]
    width = (least + 1) // 2  # a run is two overlapping passages, so these have half its words at least
    some = _may_repeat(words, text, width)
    if not len(some):
        return out
    chosen = np.zeros(len(texts), bool)
    chosen[some] = True
    begins, words = np.cumsum(np.where(chosen, sizes, 0)) - sizes, words[chosen[text]]
    text = text[chosen[text]]
    order, ranks = sort_suffixes(words)
    shared = shared_lengths(order, ranks)
    left = np.roll(words, 1)
    together = np.concatenate([[False], shared >= width])
    starts = np.flatnonzero(~together)
    stops = np.append(starts[1:], len(order))
    found: dict[tuple[int, int], int] = {}
    for k in np.flatnonzero(_mixed_groups(starts, left[order])):
        _walk(order[starts[k] : stops[k]].tolist(), shared[starts[k] : stops[k] - 1].tolist(), left, found, least)
    for start, period, end in sorted((start, period, end) for (start, end), period in found.items()):
        t = text[start]
        out[t].append((int(start - begins[t]), end - start, period))
    return out


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` with each run cut down to its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[k] for k in np.flatnonzero(kept)]


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", least: int = LEAST_LENGTH) -> DataFrame:
    """Per row of ``docs``: id, ``runs`` (start, length and smallest period in words, by start) and ``collapsed``, the text
    with each run cut down to its first period and one space between words.

    A run has ``least`` words and two periods at least. A null, empty or blank text has no runs and collapses to nothing.
    Rows with the same id stay apart; other columns are ignored; an empty table gives an empty one."""
    kind = docs.schema[id_column].dataType.simpleString()
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    schema = f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slabs(batch, "text"):
                texts = [(t or "").encode().split() for t in rows.column("text").to_pylist()]
                runs = find_runs(texts, least)
                flat = np.array([r for own in runs for r in own], np.int64).reshape(-1, 3)
                offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                structs = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(run_type))
                collapsed = pa.array([b" ".join(collapse(t, r)) for t, r in zip(texts, runs)], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.ListArray.from_arrays(pa.array(offsets), structs), collapsed], ["id", "runs", "collapsed"])

    return docs.select(F.col(id_column).alias("id"), F.col("text").alias("text")).mapInArrow(run, schema).withColumnRenamed("id", id_column)


def summarize_runs(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document the number of runs, the longest one (nulls without any), and digests of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    rows = collapse_runs(docs, id_column).withColumn("longest", longest)
    return rows.select(
        id_column, F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
