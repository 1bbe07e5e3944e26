"""Repeated passages, conversation prefixes and whitening by brute force, on made-up rows."""

import collections
import hashlib
import itertools
import math
import random

import numpy as np
import pytest

from tillwise.llm.prefix_trie import RangeMinimum, gather_turns, prefix_trie
from tillwise.llm.substrings import WINDOW_WORDS, remove_repeats, super_windows
from tillwise.llm.whitening import whiten

DOCS = "doc_id long, text string"


def without_repeats(texts):
    words = {i: (t or "").split() for i, t in texts.items()}
    windows = {(i, at): tuple(w[at : at + WINDOW_WORDS]) for i, w in words.items() for at in range(len(w) - WINDOW_WORDS + 1)}
    counts = collections.Counter(windows.values())
    covered = {(i, at + k) for (i, at), w in windows.items() if counts[w] > 1 for k in range(WINDOW_WORDS)}
    return {i: " ".join(w for at, w in enumerate(ws) if (i, at) not in covered) for i, ws in words.items()}


@pytest.mark.parametrize("crowd", [1000, 2])
def test_repeated_passages_by_brute_force(spark, crowd):
    rng = random.Random(1)
    words = lambda n, letters="abcdefgh": [rng.choice(letters) + rng.choice(letters) for _ in range(n)]
    notice, line = words(50), words(12)
    texts = [" ".join(words(rng.randint(0, 90)) + notice[rng.randint(0, 20) :] + line + words(60)) for _ in range(40)]
    texts += [texts[0], texts[1].replace(" ", " \n\t "), " ".join(words(200, "ab")), " ".join(["again"] * 99), " ".join(words(30) * 4), None, "", "é " * 40]
    expected = without_repeats(dict(enumerate(texts)))
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).selectExpr("*", "1 AS doc", "'x' AS spans").repartition(5)
    got = {r["doc_id"]: r for r in remove_repeats(docs, crowd).collect()}
    assert {i: r["text"] for i, r in got.items()} == expected
    assert all(r["n_removed"] == r["n_words"] - len(r["text"].split()) for r in got.values())
    assert 0 < sum(r["n_removed"] for r in got.values()) < sum(r["n_words"] for r in got.values())


def test_texts_without_windows_stay(spark):
    assert remove_repeats(spark.createDataFrame([], DOCS)).count() == 0
    assert [tuple(r) for r in remove_repeats(spark.createDataFrame([(1, None)], DOCS)).collect()] == [(1, "", 0, 0)]


def test_every_window_is_in_one_run():
    words = [str(i % 11 * i % 7).encode() for i in range(300)]
    _, first, last = super_windows(words)
    assert first[0] == 0 and last[-1] == 300 - WINDOW_WORDS and (first[1:] == last[:-1] + 1).all()
    assert len(super_windows(words[: WINDOW_WORDS - 1])[0]) == 0


def trie(conversations):
    members, children = collections.defaultdict(list), collections.Counter()
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    for p in members:
        children[p[:-1]] += bool(p)
    leaves, saved = collections.Counter(), collections.Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1].encode()) if p else 0
    ends = lambda p: ",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p))
    return {
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], hashlib.sha256(ends(p).encode()).hexdigest())
        for p, m in members.items()
    }


@pytest.mark.parametrize("batch", [10_000, 3])
def test_trie_by_brute_force(spark, batch):
    rng = random.Random(2)
    turns = [("user", "a"), ("user", "é" * 9), ("bot", "a"), ("", "")]
    conversations = {c: tuple(rng.choices(turns, weights=(6, 1, 1, 1), k=rng.randint(0, 6))) for c in range(90)} | {200: (("user", "a"),) * 300}
    rows = spark.createDataFrame([(c, list(t)) for c, t in conversations.items()], "conv_id long, turns array<struct<role: string, text: string>>")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = [tuple(r) for r in prefix_trie(rows).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(set(got)) and set(got) == trie(conversations)


def test_turns_in_order_and_odd_conversations(spark):
    rows = [(1, 2, "b", "second"), (1, None, "a", None), (1, 2, "a", "tie"), (2, 0, None, "x"), (2, 0, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in gather_turns(turns).collect()}
    assert got == {1: [("a", ""), ("a", "tie"), ("b", "second")], 2: [("", "x"), ("", "x")]}
    assert prefix_trie(gather_turns(turns.where("false"))).count() == 0
    none = spark.createDataFrame([(5, None), (4, [])], "conv_id long, turns array<struct<role: string, text: string>>")
    assert [tuple(r)[:7] for r in prefix_trie(none).collect()] == [(4, 0, None, 2, 0, 1, 0)]


def test_range_minima():
    values = np.array([3, 1, 4, 1, 5, 9, 2, 6])
    minima = RangeMinimum(values)
    first, last = map(np.array, zip(*itertools.combinations_with_replacement(range(8), 2)))
    assert minima.between(first, last).tolist() == [values[a : b + 1].min() for a, b in zip(first, last)]
    assert minima.reach(np.array([4, 0, 7]), np.array([2, 2, 9]), forward=True).tolist() == [4, 1, 0]
    assert minima.reach(np.array([5, 2, -1]), np.array([5, 1, 0]), forward=False).tolist() == [2, 3, 0]


def test_whitened_vectors_by_plain_algebra(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(80, 3)) @ rng.normal(size=(3, 5))).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate([*vectors, *vectors[:30]])]
    left_out = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [math.nan] * 5), (903, [math.inf] * 5)]
    got = whiten(spark.createDataFrame([*rows, *left_out], "vec_id long, embedding array<double>").selectExpr("*", "1 AS row", "2 AS x"), 4).toPandas()
    x = {i: np.floor(64 * np.array(v)).astype(int) + 1_000_000 for i, v in rows}
    fit = np.unique(list(x.values()), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    variances, directions = np.linalg.eigh((fit - total / n).T @ (fit - total / n) / n)
    assert set(got["n"]) == {n} and len(got) == 110 * 4 and got["identity_error"].max() < 1e-9
    for k in range(1, 5):
        part = got[got["component"] == k].set_index("vec_id")
        plain = {i: (v - total / n) @ directions[:, -k] / math.sqrt(variances[-k]) for i, v in x.items()}
        sign = np.sign(sum(plain[i] * part["whitened"][i] for i in x))
        assert max(abs(sign * plain[i] - part["whitened"][i]) for i in x) < 1e-6
        assert abs(part["explained"] - variances[-k] / variances.sum()).max() < 1e-9
        assert all(part["deviation"][i] == ((n * v - total) ** 2).sum() for i, v in x.items())


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, []), (2, [])], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]])
def test_vectors_without_variance_have_no_component(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0


def test_short_vectors_are_filled_up(spark):
    got = whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0]), (3, [])], "vec_id long, embedding array<float>"))
    assert got.select("vec_id").distinct().count() == 3 and got.agg({"component": "max"}).first()[0] == 2
