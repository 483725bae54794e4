"""Periodic runs of small made-up texts, against a search that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from claimforge.llm import repetitions


def plain_runs(words, min_words):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end > start and end - start + p >= max(2 * p, min_words):
                found.setdefault((start, end - start + p), p)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def repeating(r, n, vocabulary):
    words = [r.randrange(vocabulary) for _ in range(n)]
    if n > 5 and r.random() < 0.6:
        a = r.randrange(n)
        p = r.randrange(1, n - a + 1)
        words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
    return words


@pytest.mark.parametrize("min_words", [2, 6, 12, 20])
def test_runs_equal_a_plain_search(min_words):
    r = random.Random(min_words)
    for _ in range(150):
        texts = [repeating(r, r.choice([0, 1, 5, 12, 13, 40, 150]), r.choice([1, 2, 3, 50])) for _ in range(r.randrange(1, 6))]
        got = repetitions.runs_of([np.array(t, np.int64) for t in texts], min_words)
        assert [[tuple(x) for x in g.tolist()] for g in got] == [plain_runs(t, min_words) for t in texts]


def test_long_and_uniform_texts():
    r = np.random.default_rng(3)
    tail = np.tile(r.integers(0, 9000, 7001), 4)[:25_000]
    long = np.concatenate([r.integers(9000, 99_000, 40_000), tail])
    same, found = repetitions.runs_of([np.zeros(60_000, np.int64), long])
    assert same.tolist() == [[0, 60_000, 1]] and found.tolist() == [[40_000, 25_000, 7001]]


def test_texts_lose_their_repeats(spark):
    phrase = "one two\tthree\n\nfour " * 4
    rows = [(1, f"start {phrase}end", 0), (1, f"start {phrase}end", 1), (2, None, 0), (3, "", 0), (4, " \n ", 0), (None, "a b c", 0),
            (5, "x " * 12, 0), (6, "x " * 11, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted(((r.doc_id or 0, r.collapsed, [tuple(x) for x in r.runs]) for r in repetitions.find_runs(docs).collect()))
    whole = (1, "start one two three four end", [(1, 16, 4)])
    assert got == [(0, "a b c", []), whole, whole, (2, "", []), (3, "", []), (4, "", []), (5, "x", [(0, 12, 1)]),
                   (6, " ".join("x" * 11), [])]
    assert repetitions.find_runs(docs.limit(0)).count() == 0
