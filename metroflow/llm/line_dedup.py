"""Drop lines that repeat across a corpus, word for word or nearly so.

Lines that are equal but for case and white space are one kind. Digits and marks count, or all rows of a table would be
one. Kinds are compared if they share a block. One block is the SimHash of the line's words without digits and marks. A
SimHash of few words says little, and in a long line changed words may turn many of its bits, so most blocks come from runs
of letters, the least by two orderings at random in each (MinHash). An edit changes few of the runs, so lines that are
nearly equal have some of these blocks in common, whatever their length.

Each line goes to its blocks with a sketch, four bits for the least run of every ordering. The sketches of two lines agree in
about as many places as the lines share runs, which rules out nearly all pairs before their texts are fetched. A pair that is
left links if the edit similarity of the lines reaches the threshold, and of each group of linked kinds one occurrence stays,
in the document with the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.llm.components import components
from metroflow.llm.edits import within
from metroflow.llm.hashing import mix, word_hashes
from metroflow.session import stored

#: Blocks of 32 bits at each level of a SimHash, the finest first; each number divides the one before.
LEVELS = (1,)
BLOCKS = sum(LEVELS)
#: A block that fewer words vote in says too little; it is 0 and never compared.
LEAST_VOTERS = 4
#: Each ordering gives the least run of letters of a line, and two orderings a block. Lines of few words have blocks of all
#: orderings, longer ones of the first.
ORDERINGS = 48
RUN_BLOCKS = ORDERINGS // 2
LONG_BLOCKS = 10
FEW_WORDS = 12
#: Bytes in a run of letters, and the least number of runs; what is shorter has to be equal to be one.
RUN = 5
LEAST_RUNS = 6
#: Each ordering also gives four bits of a line's sketch; lines without common runs agree in 3 of them. Compared lines agree in
#: this many at least, and in some more if they are long, since those have more runs in common by chance.
LEAST_ALIKE = 14
LONG_LEAST_ALIKE = 18
LONG_LINE = 100
#: In blocks with more lines than the first number, a line may agree with more than the second in nearly all of the sketch. These
#: are compared with each other, and with lines like them, only if they are not in one group by then.
CROWD = 200
FOLLOWERS = 15
NEARLY_ALL = 40
#: Up to this many lines, it is first looked by comparing all pairs whether any line of a crowded block has so many like it.
LARGE_CROWD = 1500
ROWS = 32
#: Lengths of lines are told apart in steps of this ratio.
STEP = 1.05
LONG_SIZE = int(np.log(LONG_LINE) / np.log(STEP))
#: Parts that the blocks are dealt to, each small enough for one task.
PARTS = 512
#: Pairs compared at a time, and texts whose lines are dealt together; both bound the memory of a task.
SLICE = 1 << 14
DEALT = 2000
BATCH = 100
#: Texts whose blocks are made at a time, few enough for a processor's cache.
BLOCK_BATCH = 20
_FACTOR = 0x9FB21C651E98DF25
#: Odd factors, each of which puts hashes in another order.
_ORDERS = mix(np.arange(1, ORDERINGS + 1, dtype=np.uint64)) | np.uint64(1)
#: The bits of each byte, one in each byte of a number.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64)[:, 0]


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])


def _line_blocks(words: np.ndarray, line: np.ndarray, n_lines: int) -> np.ndarray:
    """SimHash blocks of each line, from the hashes of its words; ``line`` tells whose they are."""
    spread = mix(words + np.uint64(1))
    cell = line.astype(np.uint64) * np.uint64(LEVELS[0]) + (spread >> np.uint64(32)) % np.uint64(LEVELS[0])
    voting = np.sort((cell << np.uint64(32)) | (spread & np.uint64(0xFFFFFFFF)))
    # A word votes once, or the most common words would decide alone.
    voting = voting[_runs(voting)]
    cells = (voting >> np.uint64(32)).astype(np.int64)
    # Eight bits are summed at a time, one in each byte of a number, so no sum may have more than 255 voters.
    starts = np.union1d(_runs(cells), np.arange(0, len(cells), 255))
    parts = voting.astype(np.uint32).view(np.uint8).reshape(-1, 4)
    votes = np.stack([np.add.reduceat(_BITS[parts[:, k]], starts) for k in range(4)], axis=1).view(np.uint8).astype(np.int32)
    voters, cells = np.diff(np.append(starts, len(voting))), cells[starts]
    out, at = np.zeros((n_lines, BLOCKS), np.uint32), 0
    for blocks in LEVELS:
        own = cells // (LEVELS[0] // blocks)
        starts = _runs(own)
        votes, voters, cells, own = np.add.reduceat(votes, starts, axis=0), np.add.reduceat(voters, starts), cells[starts], own[starts]
        full = voters >= LEAST_VOTERS
        majority = np.packbits(2 * votes[full] > voters[full][:, None], axis=1).view(np.uint32)[:, 0]
        out[own[full] // blocks, at + own[full] % blocks] = majority
        at += blocks
    return out


def _run_blocks(lines: list[str], n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of each line from its runs of letters, and its sketch. Other characters count as a space."""
    parts = [(line + " ").encode() for line in lines]
    data = np.frombuffer(b"".join(parts), np.uint8)
    line = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    kept = letter | np.concatenate([[False], letter[:-1]])
    data, line = np.where(letter, data, 32)[kept].astype(np.uint64), line[kept]
    n = max(0, len(data) - RUN + 1)
    inside = line[:n] == line[RUN - 1 :]
    runs = np.zeros(n, np.uint64)
    for k in range(RUN):
        runs = (runs << np.uint64(8)) | data[k : k + n]
    runs, line = mix(runs[inside]), line[:n][inside]
    out, sketch = np.zeros((len(lines), RUN_BLOCKS), np.uint32), np.zeros((len(lines), ORDERINGS // 2), np.uint8)
    starts = _runs(line)
    enough = np.diff(np.append(starts, len(line))) >= LEAST_RUNS
    if enough.any():
        least = np.stack([np.minimum.reduceat(runs * f, starts) for f in _ORDERS], axis=1)[enough]
        own = line[starts][enough]
        four = (least >> np.uint64(32)).astype(np.uint8) & 15
        sketch[own] = four[:, ::2] << 4 | four[:, 1::2]
        out[own] = mix((least.reshape(len(own), -1, 2) * _ORDERS[:2]).sum(axis=2, dtype=np.uint64)) >> np.uint64(32)
        out[n_words >= FEW_WORDS, LONG_BLOCKS:] = 0
    return out, sketch.view(np.uint64)


def describe_lines(texts: list[str], fingerprints: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]:
    """For each line of all texts in turn: number of words, hash of the line but for case and white space, place in its text, SimHash blocks."""
    split = [t.split("\n") for t in texts]
    lines = [line for own in split for line in own]
    words, at = word_hashes(lines)
    counts = np.diff(at)
    place = np.concatenate([np.arange(len(own)) for own in split]) if split else np.zeros(0, int)
    keys = np.zeros(len(lines), np.uint64)
    prints = np.zeros((len(lines), BLOCKS), np.uint32) if fingerprints else None
    filled = np.flatnonzero(counts)
    if len(filled):
        starts = at[:-1][filled]
        rank = np.arange(len(words)) - np.repeat(starts, counts[filled])
        keys[filled] = mix(np.add.reduceat(mix(words + rank.astype(np.uint64) * np.uint64(_FACTOR)), starts))
        if fingerprints:
            prints[:] = _line_blocks(word_hashes(lines, letters_only=True)[0], np.repeat(np.arange(len(lines)), counts), len(lines))
    return counts, keys.astype(np.int64), place, prints


#: A line in a block. These are the most that is moved, so they are packed.
_MEMBER = np.dtype([("bits", "<u4"), ("size", "u1"), ("key", "<i8"), ("sketch", "<u8", ORDERINGS // 16)])


def _members(texts: list[str]) -> np.ndarray:
    """Every line of the texts in each of its blocks."""
    counts, keys, _, prints = describe_lines(texts)
    filled = np.flatnonzero(counts)
    # A line that many of the texts have is described once.
    filled = filled[np.unique(keys[filled], return_index=True)[1]]
    lines = [line for text in texts for line in text.split("\n")]
    lines = [lines[k] for k in filled]
    runs, sketch = _run_blocks(lines, counts[filled])
    blocks = np.concatenate([prints[filled], runs], axis=1)
    line, block = np.nonzero(blocks)
    out = np.empty(len(line), _MEMBER)
    out["bits"] = mix(blocks[line, block] + (block.astype(np.uint64) << np.uint64(32))) >> np.uint64(32)
    sizes = np.log([max(1, len(x.lower())) for x in lines]) / np.log(STEP)
    out["size"], out["key"], out["sketch"] = np.minimum(sizes, 255).astype(np.uint8)[line], keys[filled][line], sketch[line]
    return out


def _once(members: np.ndarray) -> np.ndarray:
    """Sorted members without repeats."""
    again = (members["bits"][1:] == members["bits"][:-1]) & (members["key"][1:] == members["key"][:-1])
    return members[np.append(True, ~again)[: len(members)]]


def _alike(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """In how many places sketches agree; each is a column."""
    differ = x ^ y
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    return np.uint8(ORDERINGS) - np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=0, dtype=np.uint8)


def _all_pairs(sketch: np.ndarray, least: np.ndarray, start: int, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Pairs that agree in enough places, of each member from ``start`` on with those after it up to its end; and the most
    that one of them has which agree in nearly all."""
    first, second, most = [], [], 0
    for at in range(0, len(ends), ROWS):
        own = ends[at : at + ROWS, None]
        x, y = np.arange(start + at, start + at + len(own)), np.arange(start + at + 1, own[-1, 0])
        agree = _alike(sketch[:, x, None], sketch[:, None, y])
        agree[(y <= x[:, None]) | (y >= own)] = 0
        a, b = np.nonzero(agree >= least[x, None])
        first.append(x[a])
        second.append(y[b])
        most = max(most, int((agree >= NEARLY_ALL).sum(axis=1).max()))
    return np.concatenate(first), np.concatenate(second), most


def _candidates(members: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of members that share a block and may be similar enough, in pairs, and of those in crowded blocks whose
    other pairs are still to be compared. Members are in order of block and size; ``steps`` is the most that sizes may differ."""
    n = len(members)
    place = members["bits"].astype(np.int64) << 9 | members["size"]
    ends, far = (np.searchsorted(place, place + k * steps, side="right") for k in (1, 2))
    sketch, least = np.ascontiguousarray(members["sketch"].T), np.where(members["size"] > LONG_SIZE, LONG_LEAST_ALIKE, LEAST_ALIKE)
    starts = _runs(members["bits"])
    crowded = np.diff(np.append(starts, n)) > CROWD
    first, second, left = [], [], []
    for start, end in zip(starts[crowded], np.append(starts, n)[1:][crowded]):
        if end - start <= LARGE_CROWD:
            x, y, most = _all_pairs(sketch, least, start, ends[start:end])
            if most <= FOLLOWERS:
                first.append(x)
                second.append(y)
                ends[start:end] = np.arange(start, end) + 1
                continue
        follows, seen = np.zeros(end - start, bool), np.zeros(end - start, bool)
        for k in range(start, end):
            if follows[k - start]:
                continue
            others = k + 1 + np.flatnonzero(~follows[k + 1 - start : far[k] - start])
            agree = _alike(sketch[:, k, None], sketch[:, others])
            near = (agree >= least[k]) & (others < ends[k])
            nearest = near & (agree >= NEARLY_ALL)
            first.append(np.full(near.sum(), k))
            second.append(others[near])
            if nearest.sum() > FOLLOWERS:
                follows[others[nearest] - start] = True
                seen[k - start] = seen[others[near] - start] = True
                # Those unlike this line may still be like one that follows it, if they agree with this one in so many places.
                few, many = sorted((others[nearest], others[~near & (agree >= LEAST_ALIKE + NEARLY_ALL - ORDERINGS)]), key=len)
                for x in few:
                    like = many[_alike(sketch[:, x, None], sketch[:, many]) >= np.minimum(least[x], least[many])]
                    first.append(np.full(len(like), x))
                    second.append(like)
        if follows.any():
            left.append(np.flatnonzero(seen) + start)
        ends[start:end] = np.arange(start, end) + 1
    after = ends - np.arange(n) - 1
    total = np.cumsum(after)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + SLICE, side="right")))
        x = np.repeat(np.arange(at, to), after[at:to])
        y = x + 1 + np.arange(len(x)) - np.repeat(total[at:to] - after[at:to] - (total[at - 1] if at else 0), after[at:to])
        near = _alike(sketch[:, x], sketch[:, y]) >= least[x]
        first.append(x[near])
        second.append(y[near])
        at = to
    none = [np.zeros(0, np.int64)]
    return np.concatenate(none + first), np.concatenate(none + second), np.concatenate(none + left)


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``id`` and ``keys``, the kinds of lines to drop from that document. ``docs`` has ``id`` and ``text``."""
    spark = docs.sparkSession
    steps = int(-np.log(max(similarity, 1e-9)) / np.log(STEP)) + 1

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BATCH):
                rows = frame.iloc[at : at + BATCH]
                counts, keys, place, _ = describe_lines([t or "" for t in rows["text"]], fingerprints=False)
                owner = rows["id"].to_numpy()[np.cumsum(place == 0) - 1]
                yield pd.DataFrame({"id": owner, "key": keys, "line": place})[counts > 0].drop_duplicates(["id", "key"])

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in (frame["text"].iloc[at : at + DEALT] for frame in frames for at in range(0, len(frame), DEALT)):
            texts = [t or "" for t in texts]
            members = np.concatenate([_members(texts[at : at + BLOCK_BATCH]) for at in range(0, len(texts), BLOCK_BATCH)])
            # Once for each line and block, however many of the texts have it.
            members = _once(members[np.lexsort((members["key"], members["bits"]))])
            part = members["bits"] % PARTS
            members, part = members[np.argsort(part, kind="stable")], np.sort(part)
            starts = _runs(part)
            yield pd.DataFrame({"part": part[starts].astype(np.int32), "members": [members[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(part)])]})

    def compare(part: pa.Table) -> pa.Table:
        members = np.frombuffer(b"".join(part["members"].to_pylist()), _MEMBER)
        members = _once(members[np.lexsort((members["key"], members["size"], members["bits"]))])
        x, y, left = _candidates(members, steps)
        keys, more = members["key"], members[left]
        columns = {"a": (keys[x], more["key"]), "b": (keys[y], None)} | {c: (None, more[c].astype(np.int64)) for c in ("bits", "size")}
        columns |= {f"s{k}": (None, np.ascontiguousarray(more["sketch"][:, k]).view(np.int64)) for k in range(ORDERINGS // 16)}
        sizes = len(x), len(more)
        return pa.table({c: pa.chunked_array([pa.nulls(n, pa.int64()) if v is None else pa.array(v) for v, n in zip(values, sizes)]) for c, values in columns.items()})

    texts = docs.select("id", "text")
    lines = stored(spark, texts.mapInPandas(places, "id long, key long, line int"), "lines")
    place = F.min(F.struct("id", "line")).alias("place")
    kinds = stored(spark, lines.groupBy("key").agg(place, F.count("*").alias("n")).select("key", F.col("place.id").alias("first"), "place.line", "n"), "line_kinds")

    @F.pandas_udf("boolean")
    def near(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([within(a, b, int((1 - similarity) * max(len(a), len(b)) + 1e-9)) for a, b in zip(x, y)], dtype=bool)

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the pairs ``a`` and ``b`` whose lines are similar enough."""
        pairs = stored(spark, pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "line_pairs")
        wanted = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct().join(kinds, "key")
        # Each text is split once, however many of its lines are wanted. The list is stored, so that a short one is not
        # joined by moving all texts.
        wanted = stored(spark, wanted.groupBy(F.col("first").alias("id")).agg(F.collect_list(F.struct("key", "line")).alias("places")), "line_places")
        found = texts.select("id", F.split("text", "\n").alias("lines")).join(wanted, "id").select("lines", F.explode("places").alias("place"))
        found = found.select("place.key", F.lower(F.element_at("lines", F.col("place.line") + 1)).alias("line"))
        found = stored(spark, found, "line_texts")
        return pairs.join(found.toDF("a", "x"), "a").join(found.toDF("b", "y"), "b").filter(near("x", "y")).select("a", "b")

    parts = texts.mapInPandas(deal, "part int, members binary").groupBy("part")
    compared = stored(spark, parts.applyInArrow(compare, "a long, b long, bits long, size long, s0 long, s1 long, s2 long"), "compared_lines")
    groups = components(linked(compared.filter("b is not null").select("a", "b"))).toDF("key", "group")
    grouped = kinds.select("key", "first", "n").join(groups, "key", "left").withColumn("linked", F.col("group").isNotNull())
    grouped = stored(spark, grouped.withColumn("group", F.coalesce("group", "key")), "line_groups")

    # In crowded blocks, all pairs from different groups. Each side of the join can be split among tasks.
    crowd = compared.filter("b is null").drop("b").withColumnRenamed("a", "key").join(grouped.select("key", "group"), "key")
    crowd = stored(spark, crowd, "crowded_blocks")
    x, y = crowd.alias("x"), crowd.alias("y")
    differ = F.lit(0)
    for part in ("s0", "s1", "s2"):
        bits = F.col(f"x.{part}").bitwiseXOR(F.col(f"y.{part}"))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        differ = differ + F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x1111111111111111)))
    most = ORDERINGS - F.when(F.least("x.size", "y.size") > LONG_SIZE, LONG_LEAST_ALIKE).otherwise(LEAST_ALIKE)
    apart = (F.col("x.key") > F.col("y.key")) & (F.col("x.group") != F.col("y.group")) & (F.abs(F.col("x.size") - F.col("y.size")) <= steps)
    rest = x.join(y, (F.col("x.bits") == F.col("y.bits")) & apart & (differ <= most))
    more = linked(rest.select(F.col("x.key").alias("a"), F.col("y.key").alias("b")))
    own = grouped.select("key", "group")
    more = more.join(own.toDF("a", "x"), "a").join(own.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    merged = components(more).toDF("group", "merged")
    grouped = grouped.join(merged, "group", "left").withColumn("linked", F.col("linked") | F.col("merged").isNotNull())
    members = grouped.withColumn("group", F.coalesce("merged", "group")).filter("n > 1 or linked")
    best = members.groupBy("group").agg(F.min("first").alias("keeper"))
    winner = members.join(best, "group").filter("first = keeper").groupBy("group", "keeper").agg(F.min("key").alias("winner"))
    # The kind that stays does so in one document; the others of its group go everywhere.
    keep = members.join(winner, "group").select("key", F.when(F.col("key") == F.col("winner"), F.col("keeper")).alias("keeper"))
    dropped = lines.select("id", "key").join(keep, "key").filter("keeper is null or id <> keeper")
    return dropped.groupBy("id").agg(F.collect_list("key").alias("keys"))


def dedup_lines(docs: DataFrame, similarity: float = 0.8, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with repeated lines gone from ``text``, and ``n_lines`` and ``n_dropped`` added.

    Ids must be unique. A null text stays null and has no lines; blank lines stay.
    Columns that ``docs`` already has under the added names are replaced."""
    kept = docs.drop("n_lines", "n_dropped", "_keys")
    dropped = repeated_lines(docs.select(F.col(id_column).cast("long").alias("id"), "text"), similarity)
    # Stored, so that a short list is not joined by moving all texts.
    dropped = stored(docs.sparkSession, dropped, "dropped_lines")
    marked = kept.join(dropped.select(F.col("id").alias("_id"), F.col("keys").alias("_keys")), kept[id_column] == F.col("_id"), "left").drop("_id")

    @F.pandas_udf("text string, n_lines int, n_dropped int")
    def clean(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        out = []
        for at in range(0, len(texts), BATCH):
            own = [t or "" for t in texts.iloc[at : at + BATCH]]
            counts, keys, place, _ = describe_lines(own, fingerprints=False)
            starts = [*np.flatnonzero(place == 0), len(place)]
            for k, text in enumerate(own):
                part = slice(starts[k], starts[k + 1])
                mine, drop = keys[part], dropped.iloc[at + k]
                again = np.ones(len(mine), bool)
                again[np.unique(mine, return_index=True)[1]] = False
                gone = (counts[part] > 0) & (again if drop is None else again | np.isin(mine, drop))
                lines = text.split("\n") if gone.any() else []
                left = "\n".join(x for x, g in zip(lines, gone) if not g) if gone.any() else texts.iloc[at + k]
                out.append((left, 0 if texts.iloc[at + k] is None else len(mine), int(gone.sum())))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    # Marked so that a filter on the result does not make Spark clean every text twice, in two workers for each task.
    cleaned = marked.withColumn("_clean", clean.asNondeterministic()("text", "_keys"))
    return cleaned.select(*[F.col("_clean.text").alias(c) if c == "text" else F.col(c) for c in kept.columns], "_clean.n_lines", "_clean.n_dropped")
