"""Groups of near-equal embeddings by product quantisation over inverted lists.

Unit vectors live in the inverted list of their nearest centre, and what remains after the centre is coded in a few
subspaces. The codes, a few bytes each, travel to every list that is likely to hold a close vector; whole vectors stay in
their own list. There, distances come from a table of each vector's subspace distances and the codes that arrived. Only
vectors whose codes look close enough to some vector of the list are fetched and ranked by exact cosine in double precision.

Both choices rest on one estimate: the difference between two close vectors points anywhere, so its part along a given
direction is hardly ever more than ``SPREAD`` standard deviations, each ``1 / sqrt(dimensions)`` of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.llm.components import components
from metroflow.session import stored

#: Vectors the centres and codebooks are fitted on, at most. Every vector is then coded and searched.
FITTED = 8192
MOST_LISTS = 1024
SPREAD = 2.5
SUBSPACES = 8
CODES = 64
#: Vectors of a list per task, and codes that they are compared with.
SLICE = 2048


def _units(vectors: pd.Series) -> np.ndarray:
    data = np.stack(vectors.to_numpy()).astype(np.float64)
    data /= np.abs(data).max(axis=1, keepdims=True)  # squares of huge or tiny components stay finite
    return data / np.linalg.norm(data, axis=1, keepdims=True)


def _nearest(data: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(data @ centres.T - (centres**2).sum(1) / 2, axis=1)


def _centres(data: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly spaced rows; a centre without rows stays where it is."""
    centres = data[np.linspace(0, len(data) - 1, min(k, len(data))).astype(int)].copy()
    for _ in range(rounds):
        own = _nearest(data, centres)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, data)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


class Quantiser:
    """Coarse centres and a codebook for each subspace."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centres = np.unique(_centres(sample, lists), axis=0)
        rest = sample - self.centres[_nearest(sample, self.centres)]
        self.spans = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [_centres(rest[:, s], CODES, 5) for s in self.spans]
        self.along = min(1.0, SPREAD / sqrt(sample.shape[1]))
        gram = self.centres @ self.centres.T
        self.between = np.sqrt(np.maximum(0, np.diag(gram)[:, None] + np.diag(gram) - 2 * gram))

    def code(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of each vector."""
        own = _nearest(data, self.centres)
        rest = data - self.centres[own]
        codes = np.stack([_nearest(rest[:, s], b) for s, b in zip(self.spans, self.books)], axis=1)
        coded = np.concatenate([b[codes[:, k]] for k, b in enumerate(self.books)], axis=1)
        return own, codes, np.linalg.norm(rest - coded, axis=1)

    def probes(self, data: np.ndarray, radius: float) -> np.ndarray:
        """Which lists are likely to hold a vector within ``radius`` of each vector; its own always is one.

        Such a vector lies beyond the plane between the two centres, so the plane has to be near."""
        away = (self.centres**2).sum(1) - 2 * data @ self.centres.T
        own = _nearest(data, self.centres)
        return away - away[np.arange(len(data)), own][:, None] <= 2 * self.between[own] * radius * self.along + 1e-9

    def close(self, data: np.ndarray, own: np.ndarray, codes: np.ndarray, errors: np.ndarray, radius: float) -> np.ndarray:
        """Which of the coded vectors are likely to lie within ``radius`` of any vector, by table lookup.

        With centre c and coded rest e, the square of |x - c - e| is that of |x - c|, less 2 x·e, plus what c and e
        alone give; so one table of products of x with the codebooks serves the codes of all lists."""
        fixed, products = (errors**2).astype(np.float32), np.zeros((len(data), len(codes)), np.float32)
        for k, (s, b) in enumerate(zip(self.spans, self.books)):
            coded = b[codes[:, k]]
            fixed -= ((coded + 2 * self.centres[own][:, s]) * coded).sum(1)
            products += (data[:, s] @ b.T).astype(np.float32)[:, codes[:, k]]
        away = (data**2).sum(1)[:, None] - 2 * data @ self.centres.T + (self.centres**2).sum(1)
        most = fixed + radius**2 + 2 * self.along * radius * errors + 1e-5
        return (away.astype(np.float32)[:, own] - 2 * products <= most).any(0)


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what all pairs (a, b) connect."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    out = []
    for x, y in zip(a.tolist(), b.tolist()):
        p, q = top(x), top(y)
        if p != q:
            root[max(p, q)] = min(p, q)
            out.append((x, y))
    return out


def link_vectors(vectors: DataFrame, least_cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Per vector: id, ``n_links`` (others with at least that cosine), ``component_id`` (smallest id reachable) and
    ``kept`` (it is that id itself).

    Vectors that are null, empty, zero or hold null or non-finite components link with nothing, nor do vectors of
    different length with each other. Equal vectors are searched once and counted as often as they occur."""
    spark = vectors.sparkSession
    single = vectors.schema[vector_column].dataType.simpleString() == "array<float>"
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<float>" if single else "array<double>").alias("v"))
    fine = F.coalesce(
        F.exists("v", lambda x: x != 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)
    )
    rows = stored(spark, rows.withColumn("fine", fine), "vectors")
    distinct = stored(spark, rows.filter("fine").groupBy("v").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct_vectors")
    lengths = [r[0] for r in distinct.select(F.size("v").alias("n")).distinct().orderBy("n").collect()]  # one, but for faulty rows
    linked = None
    for length in lengths:
        part = _search(distinct.filter(F.size("v") == length), least_cosine)
        linked = part if linked is None else linked.union(part)
    if linked is None:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    linked = stored(spark, linked, "vector_links")
    counts = linked.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    joined = components(linked.filter("b is not null").select("a", "b")).select(F.col("id").alias("first"), "component")
    groups = distinct.join(counts, "first", "left").join(joined, "first", "left")
    groups = groups.select("v", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"), F.coalesce("component", "first").alias("component"))
    named = rows.withColumn("v", F.when(F.col("fine"), F.col("v"))).join(groups, "v", "left")
    component = F.coalesce("component", "id")
    return named.select(F.col("id").alias(id_column), F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))


def _search(distinct: DataFrame, least_cosine: float) -> DataFrame:
    """Rows ``a``, ``n`` (copies of linked vectors) and ``b`` (a linked vector, or null)."""
    spark = distinct.sparkSession
    sample = distinct.orderBy(F.xxhash64("first")).limit(FITTED).select("v").toPandas()
    size = distinct.count()
    quantiser = Quantiser(_units(sample["v"]), min(MOST_LISTS, ceil(sqrt(size))))
    radius = sqrt(2 - 2 * least_cosine) + 1e-6

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 1000):
                rows = frame.iloc[at : at + 1000]
                data = _units(rows["v"])
                own, codes, errors = quantiser.code(data)
                probed = [np.flatnonzero(p) for p in quantiser.probes(data, radius)]
                codes = [c.tobytes() for c in codes.astype(np.uint8)]
                yield pd.DataFrame({"first": rows["first"], "copies": rows["copies"], "own": own, "codes": codes, "error": errors, "probed": probed})

    placed = distinct.mapInPandas(place, "first long, copies long, own int, codes binary, error float, probed array<int>")
    placed = stored(spark, placed, "vector_codes")
    arrived = placed.select(F.explode("probed").alias("list"), "first", "copies", "own", "codes", "error")
    # Long lists are cut into slices of vectors and of codes that arrived; each pair of slices is a task's group.
    sizes = arrived.groupBy("list").agg(
        F.ceil(F.sum((F.col("list") == F.col("own")).cast("int")) / SLICE).cast("int").alias("homes"), F.ceil(F.count("*") / SLICE).cast("int").alias("guests")
    ).filter("homes > 0")
    sizes = stored(spark, sizes, "list_sizes")

    def cut(rows: DataFrame, mine: str, others: str) -> DataFrame:
        """``rows`` in the slice that their id gives, once for each slice of the other side."""
        slices = rows.join(sizes, "list").withColumn(f"{mine[:-1]}", F.pmod(F.xxhash64("first"), mine).cast("int"))
        return slices.withColumn(f"{others[:-1]}", F.explode(F.sequence(F.lit(0), F.col(others) - 1))).drop("homes", "guests")

    group = ["list", "home", "guest"]
    homes = placed.select(F.col("own").alias("list"), "first", "copies", "probed").join(distinct.select("first", "v"), "first")
    homes = stored(spark, cut(homes, "homes", "guests"), "list_vectors")

    def scan(home: pd.DataFrame, guests: pd.DataFrame) -> pd.DataFrame:
        if home.empty or guests.empty:
            return guests.iloc[:0][[*group, "first", "copies", "own"]]
        codes = np.frombuffer(b"".join(guests["codes"]), np.uint8).reshape(len(guests), -1)
        data, own, errors = _units(home["v"]), guests["own"].to_numpy(), guests["error"].to_numpy()
        found = np.zeros(len(guests), bool)
        for at in range(0, len(data), 512):
            found |= quantiser.close(data[at : at + 512], own, codes, errors, radius)
        return guests[found][[*group, "first", "copies", "own"]]

    def compare(home: pd.DataFrame, guests: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"a": [], "n": [], "b": []})]
        if len(home) and len(guests):
            data, ids, copies, own = _units(guests["v"]), guests["first"].to_numpy(), guests["copies"].to_numpy(), guests["own"].to_numpy()
            for at in range(0, len(home), 512):
                some = home.iloc[at : at + 512]
                names = some["first"].to_numpy()
                near = (_units(some["v"]) @ data.T >= least_cosine) & (names[:, None] != ids)
                a, b = np.nonzero(near)
                # A vector whose own list the other's codes do not reach learns of the link here.
                reached = np.zeros((len(some), len(quantiser.centres)), bool)
                reached[np.repeat(np.arange(len(some)), some["probed"].map(len)), np.concatenate(some["probed"].to_list())] = True
                back = some["copies"].to_numpy() @ (near & ~reached[:, own])
                for who, n in ((names, near @ copies), (ids, back)):
                    out.append(pd.DataFrame({"a": who, "n": n, "b": None})[n > 0])
                out.append(pd.DataFrame([(x, 0, y) for x, y in _forest(names[a], ids[b])], columns=["a", "n", "b"]))
        return pd.concat(out).astype({"b": "Int64"})

    guests = cut(arrived, "guests", "homes")
    close = homes.groupBy(group).cogroup(guests.groupBy(group)).applyInPandas(scan, "list int, home int, guest int, first long, copies long, own int")
    close = stored(spark, close, "close_codes").join(distinct.select("first", "v"), "first")
    return homes.groupBy(group).cogroup(close.groupBy(group)).applyInPandas(compare, "a long, n long, b long")
