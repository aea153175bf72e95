"""Alignment of two tokenizers against a plain walk over the tokens of whole texts, as the two libraries give them."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from metroflow.llm import token_alignment

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = [
    "a", "b", "the", " ", "  ", "\n", "\n\n", "\t", "▁", "é", "日本", "☃", "\x1c", "\x85", " ", "　", "'s", "'", "123", "<s>", "</s>",
    "<|endoftext|>", ".", ",", "!!!", "İ", "\x00", "word", "Ünder", "\r", "\x0b", " x", "🙂", "​", "<0x0A>",
]


@pytest.fixture(scope="module")
def libraries():
    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=PIECES), token_alignment.byte_vocabulary(BYTES).spelling, token_alignment.piece_vocabulary(PIECES).spelling


def _walk(text, libraries):
    """Counts and digest of one text, and how often it links each pair of ids."""
    tokenizer, pieces, spelling_a, spelling_b = libraries
    a, b = (tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
    whole = f" {text}".encode()
    if not text or b"".join(spelling_a[i] for i in a) != whole or b"".join(spelling_b[i] for i in b) != whole:
        return (0, 0, 0, 0, ""), Counter()
    links, groups, i, j, end_a, end_b = Counter(), [([], [])], 0, 0, 0, 0
    while i < len(a):
        links[a[i], b[j]] += 1
        next_a, next_b = end_a + len(spelling_a[a[i]]), end_b + len(spelling_b[b[j]])
        if next_a <= next_b:
            groups[-1][0].append(str(a[i]))
            i, end_a = i + 1, next_a
        if next_b <= next_a:
            groups[-1][1].append(str(b[j]))
            j, end_b = j + 1, next_b
        if next_a == next_b:
            groups.append(([], []))
    written = ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups[:-1])
    return (len(a), len(b), len(groups) - 1, sum(links.values()), hashlib.sha256(written.encode()).hexdigest()), links


def _odd_texts(n):
    r = random.Random(4)
    return [None, "", " ", "\n"] + ["".join(r.choice(ODD) for _ in range(r.randint(1, 14))) for _ in range(n)]


def test_texts_equal_a_walk_over_their_tokens(libraries):
    texts = [t or "" for t in _odd_texts(5000)]
    aligner = token_alignment.Aligner(token_alignment.byte_vocabulary(BYTES), token_alignment.piece_vocabulary(PIECES))
    rows, links = aligner.align(texts)
    found = defaultdict(Counter)
    for doc, pair, times in links.T.tolist():
        found[doc][divmod(pair, len(libraries[3]))] = times
    for k, row in enumerate(rows.itertuples(index=False)):
        assert (tuple(row), found[k]) == _walk(texts[k], libraries), texts[k]


def test_counts_cover_the_whole_table(spark, libraries, monkeypatch):
    monkeypatch.setattr(token_alignment, "BATCH", 300)
    monkeypatch.setattr(token_alignment, "SLAB", 1000)  # many slabs, so that counts must meet
    texts = _odd_texts(300) + ["The same text, twice. " * 40] * 2
    docs = spark.createDataFrame([(k // 2, t, k) for k, t in enumerate(texts)], "doc_id int, text string, n_a int").repartition(3)
    walked = [_walk(t, libraries) for t in texts]
    held = Counter(pair for _, links in walked for pair in links)
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    expected = []
    for k, ((*counts, digest), links) in enumerate(walked):
        best = sum(n for pair, n in links.items() if held[pair] == most[pair[0]])
        expected.append((k // 2, *counts, best, sum(n * held[pair] for pair, n in links.items()), digest))
    assert sorted(map(tuple, token_alignment.align_documents(docs, BYTES, PIECES).collect())) == sorted(expected)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_documents(docs, BYTES, PIECES).collect() == []
