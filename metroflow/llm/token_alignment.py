"""Align the tokens of two tokenizers over the same texts, and tell which tokens of one usually stand for which of the other.

Both tokenizers spell a text byte by byte, so each token covers a range of bytes. Every token's start is looked up among the
starts of the other side, by an as-of merge keyed by document: the last start up to it belongs to the token that covers it. Two
tokens overlap if one covers the other's start, so the lookups in both directions give all links. Where tokens of both sides
end at the same byte, a group of tokens ends that says the same in both vocabularies.

How many documents link a pair of tokens is counted over the whole corpus. A task gathers its documents in slabs of some
megabytes and reports each pair once for a slab, with the number of its documents that link it. The totals return to the slabs,
not to single documents.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.llm.batches import slabs
from metroflow.llm.shared_files import share_file
from metroflow.session import stored

#: Bytes of text that a task aligns at once, and that share one list of pairs.
BATCH, SLAB = 1_500_000, 12_000_000
#: Distinct parts a worker remembers before it starts afresh; bounds its memory, not the result.
REMEMBERED = 700_000
#: A part begins with white space and holds no further space or line break after other characters: neither vocabulary has
#: tokens that cross such a place.
_PART = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")


class Vocabulary:
    """Ids of a tokenizer, and the bytes that each id spells."""

    def __init__(self, spelling: list[bytes], encode: Callable[[list[str]], list[list[int]]]):
        self.spelling, self.encode = spelling, encode
        self.lengths = np.array([len(s) for s in spelling], np.int64)
        self.forget()

    def forget(self) -> None:
        self.ids, self.at = array("i"), array("q", [0])

    def learn(self, parts: list[str]) -> list[bool]:
        """Remember the ids of new parts; returns which of them are spelled exactly. No id spells more than its text."""
        coded = self.encode(parts)
        ids = np.fromiter(chain.from_iterable(coded), np.int32)
        sizes = np.fromiter(map(len, coded), np.int64, len(parts))
        self.at.frombytes((np.cumsum(sizes) + len(self.ids)).tobytes())
        self.ids.frombytes(ids.tobytes())
        spelled = list(map(self.spelling.__getitem__, ids.tolist()))
        if b"".join(spelled) == "".join(parts).encode():
            return [True] * len(parts)
        ends = np.cumsum(sizes).tolist()
        return [b"".join(spelled[a:b]) == p.encode() for a, b, p in zip([0, *ends], ends, parts)]

    def tokens(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of remembered parts in turn, and how many each part has."""
        at = np.frombuffer(self.at, np.int64)
        sizes = at[parts + 1] - at[parts]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(at[parts] - ends + sizes, sizes)
        return np.frombuffer(self.ids, np.int32)[places].astype(np.int64), sizes


def byte_vocabulary(file: str) -> Vocabulary:
    """A byte-level vocabulary: printable bytes stand for themselves, the others for the characters from U+0100 on."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    values = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}
    entries = tokenizer.get_vocab(with_added_tokens=True)
    spelling = [b""] * (max(entries.values()) + 1)
    for entry, i in entries.items():
        spelling[i] = bytes(values[c] for c in entry) if all(c in values for c in entry) else entry.encode()
    return Vocabulary(spelling, lambda parts: [e.ids for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)])


def piece_vocabulary(file: str) -> Vocabulary:
    """A SentencePiece vocabulary, which puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=file)
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    spelling = [bytes([int(p[3:-1], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    if any("▁" in p.lstrip("▁") or "\n" in p for p in pieces):
        raise ValueError("pieces of this vocabulary cross word boundaries")
    head = len(library.encode("a"))  # a part follows this letter as it follows others inside a text
    return Vocabulary(spelling, lambda parts: [ids[head:] for ids in library.encode(["a" + p for p in parts], num_threads=1)])


class Aligner:
    """Aligns texts in vocabularies ``a`` and ``b``."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.sides = (a, b)
        self.numbers: dict[str, int] = {}
        self.exact = bytearray()
        size = max(len(v.spelling) for v in self.sides)
        digits = np.array([list(f"{i:0{len(str(size))}d},".encode()) for i in range(size)], np.uint8)
        self.digits, self.shown = digits, np.cumsum(digits != ord("0"), axis=1) > 0
        self.shown[0, -2] = True

    def _encode(self, texts: list[str]) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Ids of all texts and their number in each, for both sides; which texts both sides spell exactly."""
        if len(self.numbers) > REMEMBERED:
            self.numbers, self.exact = {}, bytearray()
            for side in self.sides:
                side.forget()
        parts = [_PART.findall(" " + t) if t else [] for t in texts]
        if new := list(set(chain.from_iterable(parts)).difference(self.numbers)):
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.exact.extend(map(all, zip(*(side.learn(new) for side in self.sides))))
        sizes = np.array([len(p) for p in parts], np.int64)
        found = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(parts)), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(texts)), sizes)
        exact = np.bincount(owner, np.frombuffer(self.exact, np.uint8)[found] == 0, len(texts)) == 0
        found, owner = found[exact[owner]], owner[exact[owner]]
        out = []
        for side in self.sides:
            ids, n = side.tokens(found)
            out.append((ids, np.repeat(owner, n)))
        return out, exact

    def align(self, texts: list[str]) -> tuple[pd.DataFrame, np.ndarray]:
        """Per text its numbers of tokens, groups and links and the digest of its groups; and all links as rows of text, id of
        ``a``, id of ``b`` and how often."""
        sides, _ = self._encode(texts)
        frames = []
        for (ids, owner), vocabulary in zip(sides, self.sides):
            ends = np.cumsum(vocabulary.lengths[ids])
            frames.append(pd.DataFrame({"start": ends - vocabulary.lengths[ids], "doc": owner, "token": np.arange(len(ids))}))
            sides[len(frames) - 1] = (ids, owner, ends)
        (ids_a, doc_a, ends_a), (ids_b, doc_b, ends_b) = sides
        starts_a, starts_b = (f["start"].to_numpy() for f in frames)
        over_a = pd.merge_asof(frames[0], frames[1], on="start", by="doc", suffixes=("_a", "_b"))
        over_b = pd.merge_asof(frames[1], frames[0], on="start", by="doc", suffixes=("_b", "_a"))
        over_b = over_b[starts_a[over_b["token_a"].to_numpy()] < starts_b]  # equal starts are found from both sides
        token_a, token_b = (np.concatenate([f[c].to_numpy() for f in (over_a, over_b)]).astype(np.int64) for c in ("token_a", "token_b"))
        n_a, n_b = len(self.sides[0].lengths), len(self.sides[1].lengths)
        links = np.sort((doc_a[token_a] * n_a + ids_a[token_a]) * n_b + ids_b[token_b])
        first = np.flatnonzero(np.diff(links, prepend=-1))
        times = np.diff(first, append=len(links))
        doc, pair = np.divmod(links[first], n_a * n_b)

        last_a = ends_b[np.minimum(np.searchsorted(ends_b, ends_a), max(0, len(ends_b) - 1))] == ends_a if len(ends_b) else np.zeros(0, bool)
        last_b = ends_a[np.minimum(np.searchsorted(ends_a, ends_b), max(0, len(ends_a) - 1))] == ends_b if len(ends_a) else np.zeros(0, bool)
        counts = {"n_a": doc_a, "n_b": doc_b, "n_groups": doc_a[last_a], "n_links": doc_a[token_a]}
        rows = pd.DataFrame({k: np.bincount(v, minlength=len(texts)) for k, v in counts.items()})
        rows["groups_sha256"] = self._digests(rows["n_a"].to_numpy() + rows["n_b"].to_numpy(), ids_a, last_a, ids_b, last_b)
        return rows, np.stack([doc, pair, times])

    def _digests(self, sizes: np.ndarray, ids_a: np.ndarray, last_a: np.ndarray, ids_b: np.ndarray, last_b: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2``; nothing for texts without tokens."""
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        first_b = np.concatenate([[0], np.flatnonzero(last_b) + 1])
        next_a = np.flatnonzero(last_a) + 1
        at_a = np.arange(len(ids_a)) + first_b[group_a]
        at_b = np.arange(len(ids_b)) + next_a[group_b]
        ids = np.empty(len(ids_a) + len(ids_b), np.int64)
        ids[at_a], ids[at_b] = ids_a, ids_b
        written, shown = self.digits[ids], self.shown[ids]
        written[at_a[last_a], -1], written[at_b[last_b], -1] = ord("|"), ord(";")
        ends = np.concatenate([[0], np.cumsum(shown.sum(axis=1))])[np.concatenate([[0], np.cumsum(sizes)])]
        text = written[shown].tobytes()
        return [hashlib.sha256(text[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(ends[:-1], ends[1:])]


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_vocabulary(byte_file), piece_vocabulary(piece_file))


def _pack(numbers: np.ndarray) -> bytes:
    """Small numbers in few bytes."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _slab(number: int, ids: list, rows: list[pd.DataFrame], links: list[np.ndarray]) -> pa.RecordBatch:
    """One row for all documents of a slab. Their links point into the slab's sorted list of pairs."""
    table, (doc, pair, times) = pd.concat(rows), np.concatenate(links, axis=1)
    pairs, place = np.unique(pair, return_inverse=True)
    steps = np.diff(place, prepend=0) % max(1, len(pairs))  # places rise within a document
    columns = {"slab": [number], "ids": pa.ListArray.from_arrays([0, len(table)], pa.concat_arrays(ids)), "digests": [table["groups_sha256"].tolist()]}
    columns |= {c: [table[c].to_numpy()] for c in COUNTS}
    columns |= {"n_pairs": [np.bincount(doc, minlength=len(table))], "steps": [_pack(steps)], "times": [_pack(times)]}
    columns |= {"pairs": [pairs], "held": [np.bincount(place, minlength=len(pairs))]}
    return pa.RecordBatch.from_pydict(columns)


def _rate(slab: dict, totals: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per document of a slab: links that are the best of their ``a`` token, and the sum of all links' totals."""
    sizes = np.array(slab["n_pairs"], np.int64)
    n = int(sizes.sum())
    place = np.cumsum(_unpack(slab["steps"], n)) % max(1, len(totals))
    times, owner = _unpack(slab["times"], n), np.repeat(np.arange(len(sizes)), sizes)
    sums = []
    for value in (best, totals):
        ends = np.concatenate([[0], np.cumsum(value[place] * times)])
        at = np.concatenate([[0], np.cumsum(sizes)])
        sums.append(ends[at[1:]] - ends[at[:-1]])
    return sums[0], sums[1]


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id") -> DataFrame:
    """Per document: tokens of both sides, groups, links, ``n_best`` (links whose pair is linked by the most documents of all
    pairs of its ``a`` token, ties included), ``count_sum`` (documents that link each link's pair, summed) and
    ``groups_sha256``.

    ``byte_file`` is the vocabulary of side ``a``, which gets a space before the text; ``piece_file`` that of side ``b``. Texts that
    are null or empty, or that one of the two does not spell exactly, have no tokens: all numbers are 0 and the digest is
    empty. Rows with the same id count as documents of their own; other columns are ignored; an empty table gives an empty one."""
    spark = docs.sparkSession
    names = [share_file(docs, f) for f in (byte_file, piece_file)]
    kind = docs.schema[id_column].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*map(SparkFiles.get, names))
        number, size = TaskContext.get().partitionId() << 32, 0
        ids, rows, links, n = [], [], [], 0
        for batch in batches:
            for part in slabs(batch, "text", BATCH):
                texts = part.column("text").to_pylist()
                table, found = aligner.align(texts)
                found[0] += n
                ids.append(part.column("id"))
                rows.append(table)
                links.append(found)
                n, size = n + len(texts), size + part.column("text").nbytes
                if size >= SLAB:
                    yield _slab(number, ids, rows, links)
                    ids, rows, links, n, size, number = [], [], [], 0, 0, number + 1
        if n:
            yield _slab(number, ids, rows, links)

    counts = ", ".join(f"{c} array<long>" for c in COUNTS)
    schema = f"slab long, ids array<{kind}>, digests array<string>, {counts}, n_pairs array<long>, steps binary, times binary, pairs array<long>, held array<long>"
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    done = stored(spark, texts.mapInArrow(align, schema), "aligned_slabs")

    size_b = len(piece_vocabulary(piece_file).spelling)
    listed = done.select("slab", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "x")).select("slab", "place", F.col("x.pairs").alias("pair"), F.col("x.held").alias("held"))
    totals = stored(spark, listed.groupBy("pair").agg(F.sum("held").alias("total")), "pair_totals")
    token = F.expr(f"pair div {size_b}")
    most = totals.groupBy(token.alias("token")).agg(F.max("total").alias("most"))
    rated = totals.join(most, token == F.col("token")).select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    back = listed.select("slab", "place", "pair").join(rated, "pair").groupBy("slab").agg(F.sort_array(F.collect_list(F.struct("place", "total", "best"))).alias("x"))
    joined = done.drop("pairs", "held").join(back.select("slab", F.col("x.total").alias("totals"), F.col("x.best").alias("best")), "slab", "left")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                column = lambda name: batch.column(name).slice(k, 1)
                flat = lambda name: column(name).flatten()
                slab = {"n_pairs": flat("n_pairs").to_numpy(), "steps": column("steps")[0].as_py(), "times": column("times")[0].as_py()}
                totals, best = (flat(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("totals", "best"))
                n_best, count_sum = _rate(slab, totals, best)
                yield pa.RecordBatch.from_arrays([flat("ids"), *map(flat, COUNTS), pa.array(n_best), pa.array(count_sum), flat("digests")], ["id", *COUNTS, "n_best", "count_sum", "groups_sha256"])

    numbers = ", ".join(f"{c} long" for c in [*COUNTS, "n_best", "count_sum"])
    return joined.mapInArrow(rate, f"id {kind}, {numbers}, groups_sha256 string").withColumnRenamed("id", id_column)
