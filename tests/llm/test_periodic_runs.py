"""Periodic runs against a search of every period, on made-up texts."""

import hashlib
import random

from metroflow.llm.periodic_runs import collapse, collapse_runs, find_runs, summarize_runs


def _every_period(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, q, n) for (s, n), q in found.items())


def _texts(seed, n):
    r = random.Random(seed)
    for _ in range(n):
        words = [r.choice("abcdefgh"[: r.randint(1, 8)]).encode() for _ in range(r.randint(0, 70))]
        if words and r.random() < 0.5:  # repeat a part to the end
            a, p = r.randrange(len(words)), r.randint(1, 9)
            words = words[:a] + (words[a : a + p] * 70)[: len(words) - a]
        yield words


def test_runs_equal_a_search_of_every_period():
    for least in (2, 5, 12):
        texts = list(_texts(least, 600))
        expected = [[(s, n, q) for s, q, n in _every_period(t, least)] for t in texts]
        assert sum(map(len, expected)) > 100
        assert find_runs(texts, least) == expected


def test_one_phrase_after_many_different_words():
    log = [w for k in range(3000) for w in (str(k).encode(), *b"server has started and listens at port".split())]
    assert find_runs([log]) == [[]]
    assert find_runs([log + [b"x"] * 5000]) == [[(len(log), 5000, 1)]]


def test_documents_with_odd_texts(spark):
    say = "Stop it . " * 5
    rows = [(1, None, 7), (2, "", 7), (3, " \n\t", 7), (4, f"He said {say}\nand left", 7), (4, "no\x00thing here", 7), (5, say.lower() + say, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect())
    assert found == [
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "no\x00thing here"), (4, [(2, 15, 3)], "He said Stop it . and left"),
        (5, [(0, 15, 3), (13, 17, 3)], "stop it . Stop"),
    ]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_summary(spark):
    docs = spark.createDataFrame([(1, "a b " * 9 + "c " * 18), (2, "a")], "doc_id long, text string")
    one, two = sorted(summarize_runs(docs).collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(one) == (1, 2, 0, 18, 2, 9000, digest("0,18,2\n18,18,1\n"), digest("a b c"))
    assert tuple(two) == (2, 0, None, None, None, None, digest(""), digest("a"))


def test_collapse_keeps_what_lies_in_no_run():
    assert collapse(list("xababy"), [(1, 4, 2)]) == list("xaby")
