"""Tell good texts from bad ones by a factorisation machine.

A text is described by its words, hashed to buckets, by what it is made of (capitals, marks, digits, breaks, repeated words,
length) and by numbers known about it. Every feature has a weight and a short vector. Two features that occur together add
the product of their vectors, so the machine learns, say, that capitals are fine in short texts only. All pairs together cost
no more than one pass over the features: half the difference between the square of their sum and the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metroflow.llm.batches import slabs
from metroflow.llm.hashing import word_hashes

#: Buckets of words, and steps of each statistic.
WORD_BITS = 14
STEPS = 24
#: Length of a feature's vector.
FACTORS = 8
#: Labelled texts to learn from, at most; they are chosen by a hash of their id. Bounds the driver's memory.
SAMPLE = 10_000
EPOCHS, BATCH, RATE, DECAY = 8, 128, 0.02, 1e-5

#: Upper case, lower case, digits, spaces, line breaks, sentence marks, other marks, all else.
_KINDS = np.full(256, 7)
_KINDS[33:127] = 6
_KINDS[65:91], _KINDS[97:123], _KINDS[48:58] = 0, 1, 2
_KINDS[[9, 11, 12, 13, 32]], _KINDS[10] = 3, 4
_KINDS[[ord(c) for c in ".,;:!?'\"()-"]] = 5


@dataclass
class Features:
    """Rows of features: those of row ``r`` are ``index[at[r]:at[r + 1]]`` with values ``value``. No row is empty."""

    index: np.ndarray
    value: np.ndarray
    at: np.ndarray

    def pick(self, rows: np.ndarray) -> Features:
        sizes = np.diff(self.at)[rows]
        at = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(at[-1]) + np.repeat(self.at[rows] - at[:-1], sizes)
        return Features(self.index[places], self.value[places], at)


def _share_steps(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Shares on a doubling scale: 0 for all or most, one more for each halving, the last step for none."""
    share = part / np.maximum(whole, 1)
    return np.where(part == 0, STEPS - 1, np.clip(-np.log2(np.maximum(share, 1e-9)), 0, STEPS - 2)).astype(np.int64)


def _size_steps(size: np.ndarray) -> np.ndarray:
    return np.clip(np.log2(1 + np.maximum(size, 0)), 0, STEPS - 1).astype(np.int64)


def describe(texts: list[str], numbers: list[np.ndarray]) -> Features:
    """Features of texts; ``numbers`` holds an array for each known number, with NaN where it is missing."""
    n = len(texts)
    hashes, at = word_hashes(texts)
    n_words = np.diff(at)
    owner = np.repeat(np.arange(n), n_words)
    kinds = np.unique((owner << WORD_BITS) | (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64))
    owner, bucket = kinds >> WORD_BITS, kinds & ((1 << WORD_BITS) - 1)
    n_kinds = np.bincount(owner, minlength=n)

    parts = [t.encode() for t in texts]
    sizes = np.array([len(p) for p in parts])
    data = _KINDS[np.frombuffer(b"".join(parts), np.uint8)]
    made_of = np.bincount(np.repeat(np.arange(n) * 8, sizes) + data, minlength=8 * n).reshape(n, 8).T
    statistics = [_share_steps(made_of[k], sizes) for k in range(8)]
    statistics += [_share_steps(made_of[0], made_of[0] + made_of[1]), _share_steps(n_words - n_kinds, n_words)]
    statistics += [_size_steps(n_words), _size_steps(4 * sizes / np.maximum(n_words, 1))]
    statistics += [np.where(np.isnan(x), STEPS - 1, np.minimum(_size_steps(np.nan_to_num(x)), STEPS - 2)) for x in numbers]

    first = 1 << WORD_BITS
    rest = np.stack([first + STEPS * k + s for k, s in enumerate(statistics)], axis=1)
    index = np.concatenate([bucket, rest.ravel()])
    owner = np.concatenate([owner, np.repeat(np.arange(n), rest.shape[1])])
    value = np.concatenate([1 / np.sqrt(n_kinds[owner[: len(bucket)]]), np.full(rest.size, 1 / np.sqrt(rest.shape[1]))])
    order = np.argsort(owner, kind="stable")
    return Features(index[order], value[order].astype(np.float32), np.concatenate([[0], np.cumsum(n_kinds + rest.shape[1])]))


def n_features(n_numbers: int) -> int:
    return (1 << WORD_BITS) + STEPS * (12 + n_numbers)


@dataclass
class FactorMachine:
    """``weights`` has a row for each feature: its own weight, then its vector."""

    bias: float
    weights: np.ndarray

    def _sums(self, rows: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.weights[rows.index] * rows.value[:, None]
        sums = np.add.reduceat(terms, rows.at[:-1])
        squares = np.add.reduceat(np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.at[:-1])
        return terms, sums, self.bias + sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - squares) / 2

    def score(self, rows: Features) -> np.ndarray:
        """Probability of label 1."""
        return 1 / (1 + np.exp(-np.clip(self._sums(rows)[2], -30, 30)))

    def gradient(self, rows: Features, labels: np.ndarray) -> tuple[float, np.ndarray]:
        terms, sums, margin = self._sums(rows)
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(labels)
        spread = np.repeat(np.arange(len(labels)), np.diff(rows.at))
        part = sums[spread] - terms
        part[:, 0] = 1
        part *= (error[spread] * rows.value)[:, None]
        return float(error.sum()), np.stack([np.bincount(rows.index, part[:, f], len(self.weights)) for f in range(part.shape[1])], axis=1)


def fit(rows: Features, labels: np.ndarray, size: int) -> FactorMachine:
    """Learn from labels 0 and 1 by steps scaled to each weight's own gradients. Without labels every score is 0.5."""
    random = np.random.default_rng(7)
    weights = random.normal(0, 0.05, (size, 1 + FACTORS))
    weights[:, 0] = 0
    machine = FactorMachine(float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), weights)
    if not len(labels):
        machine.weights[:] = 0
        return machine
    mean, square, step = np.zeros_like(weights), np.zeros_like(weights), 0
    for _ in range(EPOCHS):
        order = random.permutation(len(labels))
        for k in range(0, len(order), BATCH):
            chosen = order[k : k + BATCH]
            bias, slope = machine.gradient(rows.pick(chosen), labels[chosen])
            slope += DECAY * weights
            step += 1
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            machine.bias -= RATE * bias
    machine.weights = weights.astype(np.float32)
    return machine


def _numbers(rows: pa.RecordBatch, n: int) -> list[np.ndarray]:
    return [rows.column(f"number_{k}").to_numpy(zero_copy_only=False).astype(float) for k in range(n)]


def _inputs(docs: DataFrame, id_column: str, numbers: tuple[str, ...]) -> DataFrame:
    return docs.select(F.col(id_column).alias("id"), F.coalesce("text", F.lit("")).alias("text"), *[F.col(c).cast("double").alias(f"number_{k}") for k, c in enumerate(numbers)])


def train(docs: DataFrame, labels: DataFrame, label_column: str, id_column: str = "doc_id", numbers: tuple[str, ...] = ("n_chars",)) -> FactorMachine:
    """Learn ``label_column`` of ``labels`` from the texts of ``docs`` with the same id.

    Rows with a null label or without a text row are skipped. At most ``SAMPLE`` labels are used."""
    known = labels.select(F.col(id_column).alias("label_id"), F.col(label_column).cast("double").alias("label")).filter("label is not null and label_id is not null")
    chosen = known.orderBy(F.xxhash64("label_id"), "label_id", "label").limit(SAMPLE)
    labelled = _inputs(docs, id_column, numbers).join(F.broadcast(chosen), F.col("id") == F.col("label_id"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slabs(batch, "text"):
                found = describe(rows.column("text").to_pylist(), _numbers(rows, len(numbers)))
                offsets = pa.array(found.at.astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (found.index.astype(np.int32), found.value)]
                yield pa.RecordBatch.from_arrays([rows.column("order"), rows.column("label"), *lists], ["order", "label", "index", "value"])

    rows = labelled.withColumn("order", F.xxhash64("id", "text")).mapInArrow(features, "order long, label double, index array<int>, value array<float>").toArrow().sort_by("order")
    index, value = (rows.column(c).combine_chunks() for c in ("index", "value"))
    at = np.concatenate([[0], np.cumsum(index.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    found = Features(index.flatten().to_numpy().astype(np.int64), value.flatten().to_numpy(), at)
    return fit(found, rows.column("label").to_numpy(), n_features(len(numbers)))


def score_texts(docs: DataFrame, machine: FactorMachine, id_column: str = "doc_id", numbers: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """Id and ``score``, the probability of label 1, of every row of ``docs``.

    A null text counts as an empty one, which has a score like any other; missing numbers are a feature of their own. Rows with
    the same id stay apart; other columns are ignored; an empty table gives an empty one."""
    schema = StructType().add("id", docs.schema[id_column].dataType).add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slabs(batch, "text"):
                found = machine.score(describe(rows.column("text").to_pylist(), _numbers(rows, len(numbers))))
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(found.astype(float))], ["id", "score"])

    return _inputs(docs, id_column, numbers).mapInArrow(score, schema).withColumnRenamed("id", id_column)
