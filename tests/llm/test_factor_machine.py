"""The factorisation machine against sums over all pairs, and on held-out texts that the test makes up."""

import random

import numpy as np
import pytest

from metroflow.llm import factor_machine
from metroflow.llm.factor_machine import FactorMachine, Features


def _machine_and_rows():
    r = np.random.default_rng(3)
    return FactorMachine(0.3, r.normal(size=(20, 5))), Features(r.integers(0, 20, 12), r.random(12), np.array([0, 1, 5, 12]))


def _margin(machine, index, value):
    pairs = [machine.weights[i, 1:] @ machine.weights[j, 1:] * x * y for k, (i, x) in enumerate(zip(index, value)) for j, y in zip(index[:k], value[:k])]
    return machine.bias + sum(machine.weights[i, 0] * x for i, x in zip(index, value)) + sum(pairs)


def test_score_equals_the_sum_over_all_pairs():
    machine, rows = _machine_and_rows()
    expected = [_margin(machine, rows.index[a:b], rows.value[a:b]) for a, b in zip(rows.at[:-1], rows.at[1:])]
    assert machine.score(rows) == pytest.approx(1 / (1 + np.exp(-np.array(expected))))


def test_gradient_equals_small_steps():
    machine, rows = _machine_and_rows()
    labels = np.array([1.0, 0.0, 1.0])

    def loss():
        p = machine.score(rows)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    slope = machine.gradient(rows, labels)[1]
    for place in [(int(i), f) for i in rows.index[:6] for f in (0, 2)]:
        before = machine.weights[place]
        machine.weights[place] = before + 1e-5
        more = loss()
        machine.weights[place] = before - 1e-5
        assert slope[place] == pytest.approx((more - loss()) / 2e-5, abs=1e-7)
        machine.weights[place] = before


def test_held_out_texts_and_odd_rows(spark):
    r = random.Random(1)
    words = "the of and to in is that for it was on are".split()

    def text(good):
        chosen = [r.choice(words) + r.choice(["", "a", "ing"]) for _ in range(r.randint(5, 60))]
        return " ".join(w if good else w.upper() + "!!" for w in chosen)

    rows = [(k, text(k % 3 > 0), None if k % 7 == 0 else k, "x") for k in range(900)]
    docs = spark.createDataFrame(rows + [(2000, None, None, "x"), (2000, "", 3, "x")], "doc_id long, text string, n_chars int, score string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(600)] + [(601, None), (5000, 1), (None, 0)], "doc_id long, quality int")
    machine = factor_machine.train(docs, labels, "quality")
    found = [(x.doc_id, x.score) for x in factor_machine.score_texts(docs, machine).collect()]
    assert len(found) == 902 and all(0 <= s <= 1 for _, s in found)
    assert np.mean([(s >= 0.5) == (k % 3 > 0) for k, s in found if 600 <= k < 900]) > 0.97
    assert factor_machine.score_texts(docs.limit(0), machine).count() == 0


def test_no_labels_say_nothing(spark):
    docs = spark.createDataFrame([(1, "some text", 9)], "doc_id long, text string, n_chars int")
    machine = factor_machine.train(docs, spark.createDataFrame([], "doc_id long, quality int"), "quality")
    assert factor_machine.score_texts(docs, machine).first().score == 0.5
