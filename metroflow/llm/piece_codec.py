"""Encode text into the pieces of a merge-type SentencePiece vocabulary, and decode it again.

A text starts as single characters. An agenda holds every pair of neighbours whose union is a piece; the pair with the
best score merges first, the leftmost on ties, and its union forms new pairs, until no pair is a piece. Characters
that are no piece fall back to their UTF-8 bytes.

Merges cannot cross a place where no piece has those two characters side by side, so a text is cut there and each
distinct part is encoded once per worker. Every part is compared with the sentencepiece library when it is first
encoded, all new parts of an Arrow batch in one call; a difference is an error, not a silent wrong result.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from metroflow.llm.shared_files import share_file

SPACE = "▁"
#: Distinct parts a worker remembers before it starts afresh; bounds its memory, not the result.
REMEMBERED = 600_000
_PART = re.compile(r"\n *[^ \n]*| +[^ \n]*|[^ \n]+")


class PieceCodec:
    """Encoder for one vocabulary file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=model_file)
        size = self.library.get_piece_size()
        plain = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ids = {self.library.id_to_piece(i): i for i in plain}
        self.scores = {p: -self.library.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(self.library.id_to_piece(i)[3:-1], 16): i for i in range(size) if self.library.is_byte(i)}
        self.joints = {p[k : k + 2] for p in self.ids for k in range(len(p) - 1)}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids) or any("\n" in p for p in self.ids):
            raise ValueError("pieces of this vocabulary cross word boundaries")
        self.parts: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.unchecked: dict[str, bytes] = {}

    def merge(self, part: str) -> list[str]:
        """The pieces of one part, by the agenda."""
        scores = self.scores
        symbols: list[str | None] = list(part)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(scores[a + b], k, a + b) for k, (a, b) in enumerate(zip(part, part[1:])) if a + b in scores]
        heapq.heapify(agenda)
        while agenda:
            _, k, union = heapq.heappop(agenda)
            left = symbols[k]
            j = after[k]
            if left is None or j >= n or left + symbols[j] != union:
                continue  # one of the two has merged otherwise
            symbols[k], symbols[j] = union, None
            after[k] = j = after[j]
            if j < n:
                before[j] = k
                if (wider := union + symbols[j]) in scores:
                    heapq.heappush(agenda, (scores[wider], k, wider))
            if (i := before[k]) >= 0 and (wider := symbols[i] + union) in scores:
                heapq.heappush(agenda, (scores[wider], i, wider))
        return [s for s in symbols if s is not None]

    def _part(self, part: str) -> bytes:
        if (code := self.parts.get(part)) is None:
            ids: list[int] = []
            for piece in self.merge(part):
                ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
            code = self.parts[part] = b"".join(i.to_bytes(4, "little") for i in ids)
        return code

    def _word(self, word: str) -> bytes:
        """Ids of a word that a space precedes, or of a line break and the word right after it."""
        marked = word.replace(" ", SPACE) if word[:1] in ("\n", " ") else SPACE + word
        start, code = 0, []
        if marked[1:].isalpha():  # no cut is likely inside letters
            whole = self.words[word] = self.unchecked[word] = self._part(marked)
            return whole
        for k in range(1, len(marked)):
            if marked[k - 1 : k + 1] not in self.joints:
                code.append(self._part(marked[start:k]))
                start = k
        code.append(self._part(marked[start:]))
        whole = self.words[word] = self.unchecked[word] = b"".join(code)
        return whole

    def encode(self, text: str) -> bytes:
        """Ids of the whole text, each as four little-endian bytes, without begin and end."""
        if not text:
            return b""
        text = text.replace(SPACE, " ")  # the vocabulary cannot tell the two apart
        spaced = text.replace("\n", " \n")
        if "  " not in spaced and spaced[0] != " " and spaced[-1] != " ":
            words = spaced.split(" ")  # the common case: single spaces only
        else:
            words = _PART.findall(" " + text)
        known, word = self.words.get, self._word
        return b"".join([known(w) or word(w) for w in words])

    def check(self) -> None:
        """Compare all words encoded since the last check with the library."""
        words = list(self.unchecked)
        # After a letter, a word follows as it would inside a text; the library puts a space before the letter.
        texts = ["a" + (w if w[:1] in ("\n", " ") else " " + w) for w in words]
        head = self._part(SPACE + "a")
        for word, ids in zip(words, self.library.encode(texts, num_threads=1)):
            if b"".join(i.to_bytes(4, "little") for i in ids) != head + self.unchecked[word]:
                raise ValueError(f"the library encodes {word!r} otherwise")
        self.unchecked = {}
        if len(self.words) > REMEMBERED:
            self.words, self.parts = {}, {}


@lru_cache(maxsize=1)
def _codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def encode_documents(docs: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (begin, pieces, end; little-endian unsigned 32-bit integers) and ``decoded`` text.

    A null text encodes as an empty one. Columns that ``docs`` already has under these names are replaced."""
    name = share_file(docs, model_file)
    kept = docs.drop("ids", "decoded")
    schema = StructType(list(kept.schema)).add("ids", "binary").add("decoded", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(SparkFiles.get(name))
        begin, end = (i.to_bytes(4, "little") for i in (codec.library.bos_id(), codec.library.eos_id()))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = [begin + codec.encode(t or "") + end for t in rows.column(text_column).to_pylist()]
                codec.check()
                decoded = [codec.library.decode(memoryview(x).cast("I").tolist()) for x in ids]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], [*rows.schema.names, "ids", "decoded"])

    return kept.mapInArrow(run, schema)
