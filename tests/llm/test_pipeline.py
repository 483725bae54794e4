"""The corpus pipeline, stage by stage, on clean and on odd tables."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tests.conftest import data_root

import corpus_pipeline
from claimforge.llm import near_copies
from claimforge.llm.queries import corpus_table


def shingle_sets(texts) -> list[set]:
    hashes = near_copies.WordHashes()
    return [set(near_copies.shingles(t or "", hashes).tolist()) for t in texts]


def alike(a: set, b: set) -> bool:
    return bool(a and b) and len(a & b) >= near_copies.SIMILARITY * len(a | b)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_stage_keeps_what_it_should(spark, folder, tmp_path):
    from tokenizers import Tokenizer

    sf_dir = os.path.join(data_root(), folder)
    docs, rows = corpus_table(spark, sf_dir, "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        rows[name] = docs.collect()
        stage(spark, docs, sf_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert name == "packing" or docs.columns == columns

    # Filters only take rows away.
    whole, graded, distinct = ({(r.doc_id, r.text) for r in rows[n]}
                               for n in ("quality classifier", "n-gram Jaccard join", "PII"))
    assert distinct <= graded <= whole <= {(r.doc_id, r.text) for r in rows["toxicity"]}
    # No two kept texts are near copies, and each text that went has one.
    kept = shingle_sets(t for _, t in distinct)
    assert not any(alike(a, b) for k, a in enumerate(kept) for b in kept[:k])
    before, ids = shingle_sets(t for _, t in graded), {i for i, _ in distinct}
    for (doc_id, _), words in zip(graded, before, strict=True):
        assert doc_id in ids or sum(alike(words, other) for other in before) > 1
    # Every token of the texts with pseudonyms is packed once.
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    for r in docs.collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    assert len(rows["packing"]) == len(pieces) == len(rows["PII"])
    for r in rows["packing"]:
        assert r.n_chars == (None if r.text is None else len(r.text))
        want = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        assert [i for _, ids in sorted(pieces[r.doc_id]) for i in ids] == want
