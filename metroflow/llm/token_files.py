"""Token ids in files that give any token without decoding its neighbours.

A file uses directly addressable codes. Each id is split into chunks of eight bits, lowest first. Level 0 holds the
first chunk of every id, level 1 the second chunk of those ids that have one, and so on; a bitmap per level marks the
ids that continue. The place of an id in the next level is the number of marks before it, which a directory of running
counts and one partly counted word of the bitmap give in constant time.

Documents lie in ascending id order, within each file and from file to file.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroflow.llm.shared_files import open_folder, share_file

#: Ids per entry of the rank directory.
STRIDE = 512
MAGIC = b"DACIDS1\n"
#: Distinct words, and distinct stems of words, a worker remembers before it starts afresh; bounds its memory, not the
#: result. Stems cost a call to the library, words are put together from them.
REMEMBERED = 500_000
REMEMBERED_STEMS = 1_500_000
_SIMPLE_END = (".", ",", ";", ":", "!", "?")


def pack(ids: np.ndarray) -> list[dict[str, np.ndarray]]:
    """Levels of chunks, continuation bits and rank directories for unsigned ids."""
    levels, rest = [], np.ascontiguousarray(ids)
    while True:
        more = rest > 0xFF
        marks = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), STRIDE), dtype=np.uint64) if len(more) else np.zeros(0, np.uint64)
        ranks = np.concatenate([np.zeros(1, np.uint64), np.cumsum(counts, dtype=np.uint64)])
        levels.append({"chunks": rest.astype(np.uint8), "marks": marks, "ranks": ranks})
        rest = rest[more] >> 8
        if not len(rest):
            return levels


def unpack(levels: list[dict[str, np.ndarray]], start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop``, read from just their part of each level."""
    stop = len(levels[0]["chunks"]) if stop is None else stop
    out, at, shift = np.zeros(stop - start, np.uint32), slice(None), 0
    for level in levels:
        if stop <= start:
            break
        out[at] |= level["chunks"][start:stop].astype(np.uint32) << shift
        first = start // 8
        more = np.unpackbits(level["marks"][first : (stop + 7) // 8], bitorder="little")[start - 8 * first : stop - 8 * first].astype(bool)
        at = np.flatnonzero(more) if shift == 0 else at[more]
        block = start // STRIDE
        head = np.unpackbits(level["marks"][block * STRIDE // 8 : (start + 7) // 8], bitorder="little")[: start - block * STRIDE]
        start = int(level["ranks"][block]) + int(head.sum())
        stop, shift = start + len(at), shift + 8
    return out


def write_file(folder: str, name: str, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
    """One file, complete or absent: it is written under a name of this attempt and then moved to its place."""
    arrays = {"doc_ids": doc_ids.astype(np.int64), "ends": np.cumsum(lengths, dtype=np.int64)}
    for k, level in enumerate(pack(ids)):
        arrays |= {f"{part}{k}": a for part, a in level.items()}
    index = json.dumps([[key, a.dtype.str, len(a)] for key, a in arrays.items()]).encode()
    system, path = open_folder(folder)
    attempt = f"{path}/_{name}.{TaskContext.get().taskAttemptId() if TaskContext.get() else os.getpid()}"
    with system.open_output_stream(attempt) as out:
        out.write(MAGIC + len(index).to_bytes(8, "little") + index)
        for a in arrays.values():
            out.write(a.data)
    system.move(attempt, f"{path}/{name}")


class TokenFile:
    """A written file. Level arrays are read whole; single documents and tokens are then cut out of them."""

    def __init__(self, folder: str, name: str):
        system, path = open_folder(folder)
        with system.open_input_file(f"{path}/{name}") as f:
            if f.read(len(MAGIC)) != MAGIC:
                raise ValueError(f"{name} is no token file")
            index = json.loads(f.read(int.from_bytes(f.read(8), "little")))
            arrays = {key: np.frombuffer(f.read(n * np.dtype(kind).itemsize), kind) for key, kind, n in index}
        self.doc_ids, self.ends = arrays["doc_ids"], arrays["ends"]
        self.levels = [{part: arrays[f"{part}{k}"] for part in ("chunks", "marks", "ranks")} for k in range((len(arrays) - 2) // 3)]

    def token(self, i: int) -> int:
        return int(unpack(self.levels, i, i + 1)[0])

    def document(self, k: int) -> np.ndarray:
        return unpack(self.levels, int(self.ends[k - 1]) if k else 0, int(self.ends[k]))


class WordEncoder:
    """Encodes with the tokenizers library, each distinct word once.

    The vocabulary drops white space before anything else, so a text's ids are its words' ids in turn; likewise a
    word's letters and the punctuation after it never share a token."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer_file)
        self.known: dict[bytes, bytes] = {}
        self.stems: dict[str, bytes] = {}

    @staticmethod
    def _split(word: bytes) -> tuple[str, str]:
        text = word.decode()
        stem, end = (text[:-1], text[-1]) if text.endswith(_SIMPLE_END) else (text, "")
        # Simple letters may drop their case here; others, such as a capital that becomes a letter and a mark, are left
        # to the library's own rules.
        return (stem.lower(), end) if stem.isalpha() and max(stem) < "Ā" else (text, "")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 16-bit or 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        if len(self.stems) > REMEMBERED_STEMS:
            self.stems = {}
        split = [t.encode().split() for t in texts]
        new = {w: self._split(w) for w in set().union(*split) if w not in self.known}
        stems = list({part for pair in new.values() for part in pair if part and part not in self.stems})
        for stem, code in zip(stems, self.library.encode_batch_fast(stems, add_special_tokens=False)):
            self.stems[stem] = np.array(code.ids, self.kind).tobytes()
        self.stems[""] = b""
        for word, (stem, end) in new.items():
            self.known[word] = self.stems[stem] + self.stems[end]
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    @property
    def kind(self) -> str:
        return "<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4"


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_file)


def write_documents(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1, id_column: str = "doc_id") -> DataFrame:
    """Encode every text, append ``end_id`` to each document and write files to ``folder``, a shared folder.

    Returns the files in order: ``file``, ``documents``, ``tokens`` and ``start``, the number of ids in the files before it.
    A null text has the end id only; an empty table writes no file."""
    name = share_file(docs, tokenizer_file)
    spread = docs.select(F.col(id_column).cast("long").alias("id"), F.col("text")).repartitionByRange("id").sortWithinPartitions("id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        kind = encoder.kind
        end = np.array([end_id], kind).tobytes()
        doc_ids, lengths, codes = [], [], []
        for batch in batches:
            doc_ids.append(batch.column("id").to_numpy(zero_copy_only=False))
            for at in range(0, batch.num_rows, 500):
                own = [c + end for c in encoder.encode([t or "" for t in batch.column("text").slice(at, 500).to_pylist()])]
                lengths += [len(c) // len(end) for c in own]
                codes.append(b"".join(own))
        if lengths:
            file, all_ids = f"part-{TaskContext.get().partitionId():06d}.ids", np.concatenate(doc_ids)
            write_file(folder, file, all_ids, np.array(lengths), np.frombuffer(b"".join(codes), kind))
            yield pa.RecordBatch.from_pydict({"file": [file], "first": [int(all_ids[0])], "documents": [len(lengths)], "tokens": [sum(lengths)]})

    return spread.mapInArrow(run, "file string, first long, documents long, tokens long")


def add_starts(files: DataFrame) -> DataFrame:
    """``files``, a stored row for each, with the number of ids in the files before."""
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_documents(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``
    over its ids as little-endian unsigned 32-bit integers."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                file = TokenFile(folder, row.file)
                starts = np.concatenate([[0], file.ends[:-1]])
                sums = [zlib.crc32(file.document(k).data) for k in range(len(starts))]
                yield pd.DataFrame({"doc_id": file.doc_ids, "start": row.start + starts, "n_tokens": file.ends - starts, "ids_crc32": sums})

    # One file per task; a row is only a name and an offset.
    spread = files.select("file", "start").repartition(max(1, files.count()), "file")
    return spread.mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
