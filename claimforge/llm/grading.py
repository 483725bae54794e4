"""Grade texts with an ordinal regression on hashed text.

Ratings are ordered grades.  One set of weights for hashed words, word shapes
and a few traits of the whole text gives each text one number; ordered
thresholds on that line separate the grades (a cumulative-link model).  So a
text gets a probability for each grade, an expected grade, and the probability
of at least a wanted grade, by which texts are selected.

A null or empty text has no features beyond its traits and is graded by them.
With fewer than two grades among the ratings, every text gets the only grade, or
0, and is kept.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.samples import labelled_sample

BUCKETS = 1 << 16
MAX_TRAINING_ROWS = 10_000
STEPS = 200
RIDGE = 1e-4
#: In a word's shape every run of small letters, capitals or digits is one sign; other characters stay.
SHAPES = [(re.compile(r"[^\W\d_]+"), lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a"),
          (re.compile(r"\d+"), lambda m: "0")]


def bucket(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) % BUCKETS


def word_buckets(word: str) -> tuple[int, int]:
    """The buckets of a word and of its shape."""
    shape = word
    for pattern, sign in SHAPES:
        shape = pattern.sub(sign, shape)
    return bucket("w:" + word.lower()), bucket("s:" + shape)


def traits(text: str, words: list[str]) -> list[int]:
    """Buckets of a text's length, its repeated lines, how varied its words are and how often one follows itself."""
    lines = [line for line in text.split("\n") if line.strip()]
    again = 1 - len(set(lines)) / len(lines) if lines else 0
    varied = len(set(words)) / len(words) if words else 0
    same = sum(map(str.__eq__, words, words[1:])) / len(words) if words else 0
    return [bucket(f"length:{len(words).bit_length()}"), bucket(f"again:{round(8 * again)}"),
            bucket(f"varied:{round(8 * varied)}"), bucket(f"same:{round(8 * same)}")]


def sparse_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values: the shares of words and shapes, and 1 for each trait."""
    words = text.split()
    own = traits(text, words)
    found = np.array([b for w in words for b in word_buckets(w)], int)
    kinds, n = np.unique(found, return_counts=True)
    return np.concatenate([kinds, own]), np.concatenate([n / max(1, len(words)), np.full(len(own), 0.2)])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class GradeModel:
    """Shared weights and, for each grade but the lowest, its threshold."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, line: np.ndarray) -> np.ndarray:
        """P(grade >= each grade but the lowest), one row a text."""
        return sigmoid(line[:, None] - self.thresholds[None, :])

    def grade(self, docs: DataFrame, wanted: int, text_col: str = "text") -> DataFrame:
        """Add expected_grade and tail_probability, that of at least the grade ``wanted``, in place of columns of that name."""
        model = self
        memo: dict[str, float] = {}

        def weight(word: str) -> float:
            found = memo.get(word)
            if found is None:
                a, b = word_buckets(word)
                found = float(model.weights[a] + model.weights[b])
                if len(memo) >= 1_000_000:
                    memo.clear()
                memo[word] = found
            return found

        @F.pandas_udf("expected_grade double, tail_probability double")
        def graded(texts: pd.Series) -> pd.DataFrame:
            line = np.zeros(len(texts))
            for k, text in enumerate(texts):
                words = (text or "").split()
                line[k] = sum(map(weight, words)) / max(1, len(words)) + 0.2 * sum(model.weights[traits(text or "", words)])
            tails = model.tails(line)
            steps = np.diff(model.grades)
            at_least = next((k for k, g in enumerate(model.grades) if g >= wanted), None)
            tail = (np.zeros(len(line)) if at_least is None else
                    np.ones(len(line)) if at_least == 0 else tails[:, at_least - 1])
            return pd.DataFrame({"expected_grade": model.grades[0] + tails @ steps, "tail_probability": tail})

        kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("expected_grade", "tail_probability")]
        rows = docs.select(F.struct(*kept).alias("doc"), graded(text_col).alias("graded"))
        return rows.select("doc.*", "graded.expected_grade", "graded.tail_probability")


def fit_rows(index: list[np.ndarray], value: list[np.ndarray], ratings: np.ndarray) -> GradeModel:
    """Maximum likelihood with a ridge, by gradient steps with adapted sizes (Adam)."""
    grades = sorted(set(ratings.tolist()))
    level = np.searchsorted(grades, ratings)
    k = len(grades) - 1
    shares = np.array([(level > j).mean() for j in range(k)])
    if k < 1:
        return GradeModel(grades or [0], np.zeros(BUCKETS), np.zeros(0))
    idx, val = np.concatenate(index), np.concatenate(value)
    row = np.repeat(np.arange(len(index)), [len(x) for x in index])
    # Thresholds are a first one and positive gaps, which keeps them in order.
    start = -np.log(shares / (1 - shares))
    params = np.concatenate([np.zeros(BUCKETS), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    m, v = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        gaps = np.exp(params[BUCKETS + 1:])
        cuts = params[BUCKETS] + np.concatenate([[0.0], np.cumsum(gaps)])
        line = np.bincount(row, val * params[idx], len(index))
        tail = np.hstack([np.ones((len(line), 1)), sigmoid(line[:, None] - cuts), np.zeros((len(line), 1))])
        slope = tail * (1 - tail)
        at = np.arange(len(line))
        p = np.maximum(tail[at, level] - tail[at, level + 1], 1e-12)
        up, down = slope[at, level] / p / len(line), slope[at, level + 1] / p / len(line)
        by_cut = np.array([up[level == j + 1].sum() - down[level == j].sum() for j in range(k)])
        grad = np.concatenate([
            np.bincount(idx, val * (down - up)[row], BUCKETS) + RIDGE * params[:BUCKETS],
            [by_cut.sum()], gaps * (by_cut[::-1].cumsum()[::-1][1:])])
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad ** 2
        params -= 0.3 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8) / (1 + step / 50)
    cuts = params[BUCKETS] + np.concatenate([[0.0], np.cumsum(np.exp(params[BUCKETS + 1:]))])
    return GradeModel(grades, params[:BUCKETS], cuts)


def fit(docs: DataFrame, labels: DataFrame, rating: str = "quality", max_rows: int = MAX_TRAINING_ROWS,
        id_col: str = "doc_id", text_col: str = "text") -> GradeModel:
    """Fit on about ``max_rows`` rated texts outside the held-out fold.

    Only their sparse features, a few thousand numbers each, meet on the driver.
    """

    @F.pandas_udf("buckets binary, shares binary")
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(b.astype("<i4").tobytes(), s.astype("<f4").tobytes()) for b, s in map(sparse_features, texts)],
                            columns=["buckets", "shares"])

    # As bytes, the numbers take a fraction of the memory that Python objects would.
    rows = (labelled_sample(docs, labels, rating, max_rows, id_col, text_col)
            .select("label", features("text").alias("f")).select("label", "f.buckets", "f.shares").toPandas())
    return fit_rows([np.frombuffer(b, "<i4") for b in rows.buckets], [np.frombuffer(s, "<f4") for s in rows.shares],
                    rows.label.to_numpy(int))


def grade_documents(docs: DataFrame, labels: DataFrame, wanted: int = 1, min_probability: float = 0.5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add expected_grade, tail_probability and ``kept`` to every document."""
    graded = fit(docs, labels, id_col=id_col, text_col=text_col).grade(docs, wanted, text_col)
    return graded.withColumn("kept", F.col("tail_probability") >= min_probability)
