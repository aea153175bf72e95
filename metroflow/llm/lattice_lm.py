"""Score documents by the probability of their words, each word summed over all ways to cut it into pieces.

A lattice of vocabulary pieces holds all segmentations of a word. The pieces' probabilities weight them, and a forward
recursion in log space sums them up, so every string has a probability. The vocabulary is given and its scores set the
first weights; two rounds of expectation maximisation fit them to the training words, each as often as it occurs.

Work is done once per distinct word, not per occurrence. Documents are dealt into slabs; a slab meets the scores of
its own distinct words in one task, so neither all words nor all scores gather anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.llm.hashing import mix, word_hashes
from metroflow.session import stored

#: Documents in a slab, on average.
SLAB = 4000
ROUNDS = 2
#: Stands for the end of a text among the words' hashes, and among the pieces as a byte that no word has.
END, END_PIECE = -1, b"\n"
_BASE = np.uint64(0x100000001B3)
_CELLS = 1 << 20


class Lattice:
    """Pieces as byte strings with log weights; a leading space marks a piece that begins a word."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        self.longest = max(map(len, pieces))
        names = [self._hash(np.frombuffer(p, np.uint8)[None])[0] for p in pieces]
        order = np.argsort(np.array(names, np.uint64))
        self.names, self.order = np.array(names, np.uint64)[order], order
        self.weights = np.asarray(weights, float)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.names >> np.uint64(42)] = True

    @staticmethod
    def _hash(rows: np.ndarray) -> np.ndarray:
        h = np.zeros(len(rows), np.uint64)
        for column in rows.T:
            h = h * _BASE + column + np.uint64(1)
        return mix(h)

    def _arcs(self, text: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Begin, end, rows and pieces of all arcs, by begin."""
        for i in range(text.shape[1]):
            h = np.zeros(len(text), np.uint64)
            for j in range(i, min(text.shape[1], i + self.longest)):
                h = h * _BASE + text[:, j] + np.uint64(1)
                name = mix(h)
                rows = np.flatnonzero(self.seen[name >> np.uint64(42)] & (lengths > j))
                at = np.minimum(np.searchsorted(self.names, name[rows]), len(self.names) - 1)
                hit = self.names[at] == name[rows]
                if hit.any():
                    yield i, j + 1, rows[hit], self.order[at[hit]]

    def _blocks(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Words of like length as rows of bytes; each block has a bounded number of cells."""
        sizes = np.array([len(w) for w in words])
        order = np.argsort(sizes, kind="stable")
        at = 0
        while at < len(order):
            width = sizes[order[at]]
            stop = np.searchsorted(sizes[order], width + 2, side="right")
            picked = order[at : min(stop, at + max(1, _CELLS // (width + 2)))]
            width = sizes[picked].max()
            yield picked, np.frombuffer(b"".join(words[k].ljust(width, b"\0") for k in picked), np.uint8).reshape(-1, width), sizes[picked]
            at += len(picked)

    def log_probabilities(self, words: list[bytes], expected: np.ndarray | None = None, times: np.ndarray | None = None) -> np.ndarray:
        """Natural log of each word's probability; adds the expected uses of each piece to ``expected``,
        for words that occur so many ``times``, or else once."""
        out = np.full(len(words), -np.inf)
        for picked, text, lengths in self._blocks(words):
            forward = np.full((text.shape[1] + 1, len(text)), -np.inf)
            forward[0] = 0
            arcs = []
            for i, j, rows, pieces in self._arcs(text, lengths):
                forward[j, rows] = np.logaddexp(forward[j, rows], forward[i, rows] + self.weights[pieces])
                if expected is not None:
                    arcs.append((i, j, rows, pieces))
            total = out[picked] = forward[lengths, np.arange(len(text))]
            if expected is not None:
                backward = np.full(forward.shape, -np.inf)
                backward[lengths, np.arange(len(text))] = 0
                for i, j, rows, pieces in reversed(arcs):
                    through = self.weights[pieces] + backward[j, rows]
                    backward[i, rows] = np.logaddexp(backward[i, rows], through)
                    uses = np.exp(forward[i, rows] + through - total[rows])
                    expected += np.bincount(pieces, uses if times is None else uses * times[picked][rows], len(expected))
        return out


def read_vocabulary(model_file: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces within a word, single bytes among them, and log weights from their scores.

    Scores of a merge-type vocabulary are ranks, which turn into weights by Zipf's law."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model_file)
    scores = {bytes([b]): -float(library.get_piece_size()) for b in range(256)}
    for i in range(library.get_piece_size()):
        piece = library.id_to_piece(i).replace("▁", " ")
        if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i)) and " " not in piece[1:]:
            scores[piece.encode()] = library.get_score(i)
    weights = -np.log(50 - np.array(list(scores.values())))
    return list(scores), weights - np.log(np.exp(weights).sum())


def score(docs: DataFrame, model_file: str, id_column: str = "doc_id") -> DataFrame:
    """Per document: id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``, both log10.

    Tokens are words, A-Z in lower case, and one end per text; a null text is empty and has its end only. One document
    in ten, by checksum of the id, is held out of training. ``base_score`` comes from word counts with 0.1 added;
    ``score`` sums over all segmentations. Without any training document the vocabulary's own scores weight the pieces."""
    spark = docs.sparkSession
    slabs = max(1, -(-docs.count() // SLAB))
    held_out = F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(10)) == 0
    dealt = docs.select(F.col(id_column).alias("id"), F.coalesce("text", F.lit("")).alias("text"), held_out.alias("held_out"))
    dealt = dealt.withColumn("slab", F.pmod(F.xxhash64("id"), F.lit(slabs)).cast("int")).repartition(slabs, "slab")

    def list_words(frame: pd.DataFrame) -> pd.DataFrame:
        """Distinct words of a slab with their training counts."""
        out = []
        for at in range(0, len(frame), 1000):
            rows = frame.iloc[at : at + 1000]
            hashes, begins = word_hashes(list(rows["text"]))
            trains = ~rows["held_out"].to_numpy()
            own, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
            words = np.array(" ".join(rows["text"]).encode().split(), object)[first]
            n = np.bincount(inverse, np.repeat(trains, np.diff(begins)), len(own)).astype(np.int64)
            out += [pd.DataFrame({"hash": own.astype(np.int64), "word": words, "n": n}), pd.DataFrame({"hash": [END], "word": [END_PIECE], "n": [int(trains.sum())]})]
        return pd.concat(out).groupby("hash", as_index=False).agg({"word": "first", "n": "sum"}).assign(slab=frame["slab"].iloc[0])

    listed = stored(spark, dealt.groupBy("slab").applyInPandas(list_words, "hash long, word binary, n long, slab int"), "slab_words")
    counts = stored(spark, listed.groupBy("hash").agg(F.first("word").alias("word"), F.sum("n").alias("n")), "word_counts")
    # Tokens and distinct tokens in training.
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()

    pieces, weights = read_vocabulary(model_file)

    def lower(words: pd.Series) -> list[bytes]:
        return [w if w == END_PIECE else b" " + w.lower() for w in words]

    for _ in range(ROUNDS if distinct > 1 else 0):
        lattice = Lattice(pieces, weights)

        def expect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            expected = np.zeros(len(pieces))
            for frame in frames:
                lattice.log_probabilities(lower(frame["word"]), expected, frame["n"].to_numpy(float))
            used = np.flatnonzero(expected)
            yield pd.DataFrame({"piece": used, "n": expected[used]})

        trained = counts.filter("n > 0").select("word", "n")
        fitted = np.full(len(pieces), 0.01)
        for row in trained.mapInPandas(expect, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect():  # a row per piece
            fitted[row.piece] += row.n
        weights = np.log(fitted / fitted.sum())
    lattice = Lattice(pieces, weights)

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.drop(columns="word").assign(pieced=lattice.log_probabilities(lower(frame["word"])))

    weighed = counts.mapInPandas(weigh, "hash long, n long, pieced double")
    scores = listed.select("hash", "slab").join(weighed, "hash")

    def rate(scores: pd.DataFrame) -> np.ndarray:
        """Columns: known, base and the model, as log10."""
        n = scores["n"].to_numpy(float)
        base = np.log10((n + 0.1) / (total + 0.1 * (distinct + 1)))
        return np.stack([n > 0, base, scores["pieced"] / np.log(10)], axis=1)

    def add_up(rows: pd.DataFrame, scores: pd.DataFrame) -> pd.DataFrame:
        scores = scores.sort_values("hash")
        known_hashes, columns = scores["hash"].to_numpy(), rate(scores)
        out, end = [], columns[np.searchsorted(known_hashes, END)]
        for at in range(0, len(rows), 1000):
            part = rows.iloc[at : at + 1000]
            hashes, begins = word_hashes(list(part["text"]))
            own = columns[np.searchsorted(known_hashes, hashes.astype(np.int64))]
            sums = np.stack([np.add.reduce(own[a:b], axis=0) for a, b in zip(begins[:-1], begins[1:])]) + end
            out.append(pd.DataFrame({"id": part["id"], "held_out": part["held_out"], "n_tokens": np.diff(begins) + 1, "n_known": sums[:, 0].astype(np.int64), "base": sums[:, 1], "model": sums[:, 2]}))
        return pd.concat(out)

    added = dealt.groupBy("slab").cogroup(scores.groupBy("slab")).applyInPandas(
        add_up, f"id {docs.schema[id_column].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, base double, model double"
    )
    return added.select(
        F.col("id").alias(id_column), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), F.col("model").alias("score"),
    )
