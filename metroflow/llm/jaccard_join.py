"""Link documents whose sets of word runs overlap by a given Jaccard similarity, without missing a pair.

1. Documents with equal sets form a class; one document stands for it.
2. Classes that might link are brought together. Two sets that reach the similarity differ in at most ``d`` elements,
   so if both are dealt over more than ``d`` parts by hash, some part is equal in both. Sharing an equal part puts two
   classes in one neighbourhood; that needs only one hash per part, not the sets.
3. Within a neighbourhood, a T-occurrence search over inverted lists finds the links. Of a document's lists, the
   longest are set aside; the short ones are merged and count how often each other document occurs. Those that can
   still reach the required overlap are looked up in the long lists by binary search (DivideSkip).

The search skips documents already known to be connected, so a large group of near copies costs about one search per
document. A neighbourhood with many elements is cut into slices. First each slice is searched in a task of its own,
together with the first slice, which connects most near copies. Of the other slices, only those documents stay that have
enough elements in common with other groups to link with one; few do where common phrases alone make a neighbourhood.
They are cut into slices again, and those outside the neighbourhood's largest group are searched for in all of these, so
a large group is not copied once for each of its slices.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.functions.broadcast import bounded_broadcast
from metroflow.llm.components import components
from metroflow.llm.hashing import mix, shingle_sets
from metroflow.session import stored

#: Sizes in one class differ by this factor at most; all of a class are dealt over equally many parts.
STEP = 1.5
#: Set elements per slice of a neighbourhood; a larger set is a slice of its own or shares one.
SLICE = 300_000
#: Elements in common are sent to all tasks if they take no more than this.
COMMON_BYTES = 16_000_000
#: Texts hashed at once.
BATCH = 200


def _most_differences(size: int, percent: int) -> int:
    """Elements in just one of two linked sets, at most, if the smaller set has ``size`` elements."""
    return size * (100 - percent) // percent


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set, such that two linked sets share at least one."""
    n = len(shingles)
    if not n:
        return np.zeros(0, np.uint64)
    own = int(math.log(n + 0.5, STEP))
    # A linked set may be smaller and lie in the class below.
    classes = [own] + [own - 1] * (own > 0 and math.ceil(n * percent / 100) < STEP**own)
    out = []
    for c in classes:
        differences = _most_differences(math.ceil(STEP ** (c + 1)), percent)
        parts = differences + 2 + differences // 4
        part = (shingles >> np.uint64(20)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        filled, starts = np.unique(part[order], return_index=True)
        keys = mix(np.add.reduceat(mix(shingles[order]), starts) + filled * np.uint64(31) + np.uint64(c << 40))
        if parts - len(filled) >= parts - differences:  # so many parts are empty that no other need be equal
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), filled)
            keys = np.concatenate([keys, mix(empty * np.uint64(31) + np.uint64(c << 40))])
        out.append(keys)
    return np.concatenate(out)


def search(sets: list[np.ndarray], queries: int, percent: int, groups: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all similar sets, by index; ``queries``: search only for the first so many, among all.

    Pairs that earlier links connect already, or that are of one group in ``groups``, are left out."""
    sizes = np.array([len(s) for s in sets])
    _, inverse, lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    # All inverted lists in turn, each in order of its sets.
    lists = np.sort(inverse * len(sets) + owner)
    begins = np.cumsum(lengths) - lengths
    # The elements of each query, those with short lists first.
    ends = np.cumsum(sizes[:queries])
    asked = inverse[: ends[-1] if queries else 0]
    asked = asked[np.lexsort((lengths[asked], owner[: len(asked)]))]
    root = np.arange(len(sets)) if groups is None else np.unique(groups, return_inverse=True)[1]
    links = []
    for q, (n, end) in enumerate(zip(sizes.tolist(), ends.tolist())):
        if not n:
            continue
        own = asked[end - n : end]
        least = -(-n * percent // 100)  # overlap that any linked set needs
        long = min(least - 1, int(least / (0.01 * math.log2(lengths[own[-1]] + 1) + 1)))
        short, rest = own[: n - long], own[n - long :]
        short = short[np.searchsorted(lengths[short], 1, side="right") :]  # the others are in no other set
        if not len(short):
            continue
        many = lengths[short]
        places = np.repeat(begins[short] - np.cumsum(many) + many, many) + np.arange(many.sum())
        found = lists[places] % len(sets)
        found = found[root[found] != root[q]]
        if not len(found):
            continue
        found, counts = np.unique(found, return_counts=True)
        # Elements that no other set has were left out; they add nothing to the counts.
        needed = -(-percent * (n + sizes[found]) // (100 + percent))
        likely = np.flatnonzero(counts + long >= needed)
        for k in likely[np.argsort(-counts[likely], kind="stable")]:
            other = found[k]
            if root[other] == root[q]:
                continue
            wanted = rest * len(sets) + other
            at = np.minimum(np.searchsorted(lists, wanted), len(lists) - 1)
            if counts[k] + np.count_nonzero(lists[at] == wanted) >= needed[k]:
                links.append((q, int(other)))
                root[root == root[other]] = root[q]
    return links


def link(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, ``n_shingles`` (set size) and ``component_id``, the smallest id reachable over links.

    Two documents link when ``100 * intersection >= percent * union`` of their sets of ``width``-word runs; a shorter
    text is one run, and a null or blank text has an empty set and links with nothing. Ids must be unique."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BATCH):
                rows = frame.iloc[at : at + BATCH]
                sets = shingle_sets([t or "" for t in rows["text"]], width)
                whole = [int(mix(np.array([s.sum(dtype=np.uint64) + np.uint64(len(s))]))[0].astype(np.int64)) for s in sets]
                yield pd.DataFrame({"id": rows["id"], "n": [len(s) for s in sets], "whole": whole, "keys": [part_keys(s, percent).astype(np.int64) for s in sets]})

    described = stored(spark, texts.mapInPandas(describe, "id long, n long, whole long, keys array<long>"), "shingle_sets")
    classes = described.filter("n > 0").groupBy("whole").agg(F.min(F.struct("id", "n", "keys")).alias("least"))
    classes = stored(spark, classes.select("whole", F.col("least.id").alias("first"), "least.n", "least.keys"), "set_classes")
    found = _search_neighbourhoods(texts, _neighbourhoods(classes), width, percent)
    joined = components(found).select(F.col("id").alias("first"), "component")
    named = described.select("id", "n", "whole").join(classes.select("whole", "first"), "whole", "left").join(joined, "first", "left")
    return named.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id"))


def _neighbourhoods(classes: DataFrame) -> DataFrame:
    """``id``, ``n`` and ``component`` of the classes that share a part with another, over any number of steps."""
    spark = classes.sparkSession
    keys = classes.select(F.col("first").alias("id"), F.explode("keys").alias("key"))
    # Both sides of the join may be split among tasks where many classes share a part.
    shared = keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).filter("a < last").select("key", "a")
    near = keys.join(stored(spark, shared, "shared_parts"), "key").filter("id <> a").select("a", F.col("id").alias("b"))
    return stored(spark, components(near).join(classes.select(F.col("first").alias("id"), "n"), "id"), "neighbourhoods")


def _texts_of(texts: DataFrame, placed: DataFrame) -> DataFrame:
    """``placed`` with the texts of its ids. Most texts have no neighbours; the ids of those that do go to the texts first, so
    that only these texts are moved."""
    return texts.join(bounded_broadcast(placed.select("id")), "id", "left_semi").join(placed, "id")


def _linkable(sets: DataFrame, grouped: DataFrame, percent: int) -> DataFrame:
    """Those rows of ``grouped`` whose sets may link with a set of another group. A linked set has at least ``percent`` of
    their elements."""

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BATCH):
                rows = frame.iloc[at : at + BATCH]
                sizes = [len(e) // 8 for e in rows["elements"]]
                owners = {c: np.repeat(rows[c].to_numpy(), sizes) for c in ("id", "group")}
                yield pd.DataFrame({"element": np.frombuffer(b"".join(rows["elements"]), np.int64)} | owners)

    owned = sets.select("id", "elements").join(bounded_broadcast(grouped.select("id", "group")), "id")
    elements = owned.mapInPandas(spread, "element long, id long, group long")
    common = elements.groupBy("element").agg(F.min("group").alias("least"), F.max("group").alias("most")).filter("least < most")
    common = bounded_broadcast(stored(sets.sparkSession, common.select("element"), "common_elements"), COMMON_BYTES)
    counts = elements.join(common, "element", "left_semi").groupBy("id").agg(F.count("*").alias("common"))
    return grouped.join(counts, "id").filter(F.col("common") * 100 >= F.col("n") * percent).drop("common")


def _search_neighbourhoods(texts: DataFrame, near: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a`` and ``b`` that connect all similar sets of each neighbourhood."""
    spark = texts.sparkSession

    def as_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BATCH):
                rows = frame.iloc[at : at + BATCH]
                yield rows.drop(columns="text").assign(elements=[s.tobytes() for s in shingle_sets(list(rows["text"]), width)])

    def search_group(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["asks", "id"], ascending=[False, True])
        ids, sets = frame["id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in frame["elements"]]
        links = search(sets, int(frame["asks"].sum()), percent, frame["group"].to_numpy())
        return pd.DataFrame([(ids[a], ids[b]) for a, b in links], columns=["a", "b"], dtype="int64")

    def searched(members: DataFrame) -> DataFrame:
        members = members.select("component", "i", "j", "id", "group", "asks", "elements")
        return stored(spark, members.groupBy("component", "i", "j").applyInPandas(search_group, "a long, b long"), "set_links")

    def sliced(members: DataFrame, slice_name: str, count_name: str) -> DataFrame:
        slices = members.groupBy("component").agg(F.ceil(F.sum("n") / SLICE).cast("int").alias(count_name))
        return members.join(slices, "component").withColumn(slice_name, F.pmod(F.xxhash64("id"), F.col(count_name)).cast("int"))

    placed = stored(spark, sliced(near, "slice", "slices"), "set_slices")
    sets = _texts_of(texts, placed).mapInPandas(as_sets, "id long, component long, n long, slices int, slice int, elements binary")
    sets = stored(spark, sets, "near_sets")
    every = F.sequence(F.lit(0), F.col("slices") - 1)
    first = sets.withColumn("i", F.explode(F.when(F.col("slice") == 0, every).otherwise(F.array("slice")))).withColumn("j", F.lit(0))
    found = searched(first.withColumn("asks", F.col("slice") == F.col("i")).withColumn("group", F.col("id")))

    large = sets.filter("slices > 2")
    if large.isEmpty():
        return found
    # The first slice has met all others.
    large = large.filter("slice > 0")
    grouped = large.select("id", "component", "n").join(components(found).toDF("id", "linked"), "id", "left")
    grouped = stored(spark, grouped.withColumn("group", F.coalesce("linked", "id")).drop("linked"), "set_groups")
    grouped = stored(spark, _linkable(large, grouped, percent), "linkable_sets")
    grouped = stored(spark, sliced(grouped, "slice", "slices"), "linkable_slices")
    main = grouped.groupBy("component", "group").count().groupBy("component").agg(F.max_by("group", F.struct("count", "group")).alias("main"))
    rest = stored(spark, sliced(grouped.join(main, "component").filter("group <> main"), "i", "parts"), "sets_apart")
    asking = rest.withColumn("j", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).select("id", "component", "group", "i", "j", F.lit(True).alias("asks"))
    parts = rest.select("component", "parts").distinct()
    asked = grouped.join(parts, "component").withColumn("i", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    asked = asked.select("id", "component", "group", "i", F.col("slice").alias("j"), F.lit(False).alias("asks"))
    return found.union(searched(asking.union(asked).join(large.select("id", "elements"), "id")))
