"""Count the tokens of each section of a text as they fall when the whole text is encoded once.

Encoding sections one by one gives other tokens at their edges, so the counts would not add up to the whole. Byte-level
tokens spell the text exactly: their lengths give every token's span, and the spans are joined to the sections. A token
that crosses an edge belongs to the section that holds most of it, to the earlier one on a tie.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.llm.shared_files import share_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def read_ranks(rank_file: str):
    """Encoder and byte length of each token of a file of merge ranks."""
    import tiktoken

    with open(rank_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def attribute(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Tokens per section. Both cover the text from its start without gaps; ends are byte offsets in order."""
    starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    for t in np.flatnonzero(last > first):
        edges = np.concatenate([[starts[t]], section_ends[first[t] : last[t]], [token_ends[t]]])
        first[t] += int(np.argmax(np.diff(edges)))
    return np.bincount(first, minlength=len(section_ends))


def count_tokens(docs: DataFrame, rank_file: str, id_column: str = "doc_id") -> DataFrame:
    """Per document: id, ``n_tokens`` of the whole text and ``line_tokens``, those of each line in order.

    A section is a line with the break that ends it. A null or empty text has no tokens and no lines."""
    name = share_file(docs, rank_file)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, lengths = read_ranks(SparkFiles.get(name))
        for frame in frames:
            counts = []
            for text in frame["text"]:
                if not text:
                    counts.append(np.zeros(0, np.int64))
                    continue
                ends = np.cumsum(lengths[np.array(encoding.encode_ordinary(text))])
                breaks = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == 10) + 1
                counts.append(attribute(ends, breaks if len(breaks) and breaks[-1] == ends[-1] else np.append(breaks, ends[-1])))
            yield pd.DataFrame({"id": frame["id"], "n_tokens": [int(c.sum()) for c in counts], "line_tokens": counts})

    kind = docs.schema[id_column].dataType.simpleString()
    counted = docs.select(F.col(id_column).alias("id"), "text").mapInPandas(count, f"id {kind}, n_tokens long, line_tokens array<long>")
    return counted.withColumnRenamed("id", id_column)
