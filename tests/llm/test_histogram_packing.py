"""Packing planned from counts of lengths: every slot is used once, and hardly any room is lost."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np

from claimforge.llm import histogram_packing


def plain_best_fit(lengths, size):
    """Free tokens of each sequence after placing every text by itself."""
    free = []
    for n in sorted(lengths, reverse=True):
        fits = [k for k, f in enumerate(free) if f >= n]
        k = min(fits, key=free.__getitem__) if fits else len(free)
        if k == len(free):
            free.append(size)
        free[k] -= n
    return free


def test_plan_equals_best_fit_of_single_texts():
    r = random.Random(4)
    for _ in range(200):
        size = r.choice([5, 16, 100])
        counts = {n: r.choice([1, 2, 9, 40]) for n in r.sample(range(1, size + 1), min(size, r.choice([1, 4, 12])))}
        slots, used = list(histogram_packing.plan(counts, size).itertuples()), defaultdict(list)
        for row, after in zip(slots, [*slots[1:], None], strict=True):
            end = after.rank if after and after.length == row.length else counts[row.length]
            for k in range(end - row.rank):
                used[row.sequence + k // row.each].append((row.offset + k % row.each * row.length, row.length))
        for places in used.values():
            places.sort()
            assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        free = [size - sum(n for _, n in places) for places in used.values()]
        assert sorted(free) == sorted(plain_best_fit([n for n, c in counts.items() for _ in range(c)], size))


def test_plan_does_not_grow_with_the_number_of_texts():
    r = random.Random(5)
    for scale in (1, 10 ** 9):
        assert len(histogram_packing.plan({n: r.randrange(1, 40) * scale for n in range(1, 2049)})) < 20_000


def test_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    r = random.Random(6)
    texts = ["word " * n for n in (0, 1, 2, 2, 2, 62, 63, 64, 127, 500)] + [None, "<|endoftext|>", "é  \n\n x"]
    texts += ["".join(r.choice("ab c") for _ in range(r.randrange(90))) for _ in range(60)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, length string")
    pieces, used = defaultdict(list), defaultdict(list)
    for p in histogram_packing.pack(docs.repartition(3), size=64).collect():
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length <= 64
        pieces[p.doc_id].append((p.piece, p.start, ids))
        used[p.sequence_id].append((p.offset, p.length))
    for k, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted(pieces[k])
        assert [i for _, _, ids in own for i in ids] == want
        assert [(n, s) for n, s, _ in own] == [(n, sum(len(x) for _, _, x in own[:n])) for n in range(len(own))]
        assert all(len(ids) == 64 for _, _, ids in own[1:])
    for places in used.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert histogram_packing.pack(docs.limit(0)).count() == 0
