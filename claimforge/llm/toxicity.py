"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

The features are densities and counts of abusive words, how often they stand
near a second-person word, and the rates of capitals, of exclamation and
question marks and of disguised spellings.  Abusive words come from a list of
common insults in four languages and from word stems that the labelled toxic
texts have far more often than the others.  An isotonic fit on texts that the
trees have not seen turns their margin into a probability.

A null or empty text has zero features and gets the score that goes with them.
Without labels of both kinds every text gets the share of toxic labels, or 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.samples import fold, labelled_sample

#: Common insults in English, French, German and Spanish.
INSULTS = """
    bastard bitch clown coward creep cretin disgusting dumb dumbass fool freak garbage idiot imbecile jerk loser
    moron pathetic pig scum shit stupid trash ugly vermin worthless
    abruti andouille bouffon connard crétin débile imbécile minable ordure pourriture salaud salope stupide
    abschaum arschloch depp drecksau dummkopf schwachkopf schwein trottel vollidiot wertlos widerlich
    asqueroso basura cabrón escoria estúpido gilipollas idiota imbécil inútil patético payaso
    """.split()
#: Words that address the reader, in the same languages.
SECOND_PERSON = """
    you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine euch ihr ti tú tus usted
    ustedes vosotros
    """.split()
#: Signs that stand for letters in disguised spellings.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
FEATURES = ["insult_density", "insults", "stem_density", "stems", "near_you", "capitals", "marks", "disguised", "log_words"]
STEM_LENGTHS = (4, 5, 6)
NEAR = 5
INSULT, STEM, YOU, CAPITALS, DISGUISED = 1, 2, 4, 8, 16
MAX_TRAINING_ROWS = 20_000
EDGES = re.compile(r"^[\W_]+|[\W_]+$")


class WordKinds(dict):
    """What each word is, as bits; a word is looked at once."""

    def __init__(self, stems: frozenset[str]):
        super().__init__()
        self.stems, self.insults, self.you = stems, frozenset(INSULTS), frozenset(SECOND_PERSON)

    def __missing__(self, word: str) -> int:
        bare = EDGES.sub("", word)
        low = bare.lower()
        kind = CAPITALS * (len(bare) > 1 and bare.isupper()) | YOU * (low in self.you)
        plain = low.translate(DISGUISES).replace("*", "").replace(".", "").replace("-", "")
        if plain != low and any(c.isalpha() for c in low):
            kind |= DISGUISED
        if low in self.insults or plain in self.insults or (plain.endswith("s") and plain[:-1] in self.insults):
            kind |= INSULT
        if any(low[:n] in self.stems for n in STEM_LENGTHS if len(low) >= n):
            kind |= STEM
        if len(self) >= 1_000_000:
            self.clear()
        self[word] = kind
        return kind


def text_features(text: str, kinds: WordKinds) -> list[float]:
    """The numbers of FEATURES for one text."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    kind = np.fromiter(map(kinds.__getitem__, words), np.uint8, n)
    insult, stem, you = (np.flatnonzero(kind & bit) for bit in (INSULT, STEM, YOU))
    near = 0
    if len(you) and len(insult) + len(stem):
        bad = np.union1d(insult, stem)
        near = int((np.searchsorted(you, bad + NEAR, "right") > np.searchsorted(you, bad - NEAR)).sum())
    marks = text.count("!") + text.count("?")
    return [len(insult) / n, math.log1p(len(insult)), len(stem) / n, math.log1p(len(stem)), near / n,
            np.count_nonzero(kind & CAPITALS) / n, marks / n, np.count_nonzero(kind & DISGUISED) / n, math.log1p(n)]


def learn_stems(sample: DataFrame) -> frozenset[str]:
    """Word beginnings that mark toxic texts: common among them and at least 50 times rarer in the others."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for frame in frames:
            for text, label in zip(frame.text, frame.label, strict=True):
                words = {EDGES.sub("", w) for w in text.lower().split()}
                both[int(label > 0)].update({w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n})
        for label, counts in both.items():
            yield pd.DataFrame({"stem": pd.Series(list(counts), dtype=object), "label": label, "n": list(counts.values())})

    texts = {r.toxic: r.n for r in sample.groupBy((F.col("label") > 0).alias("toxic")).agg(F.count("*").alias("n")).collect()}
    toxic, other = texts.get(True, 0), texts.get(False, 0)
    if not toxic or not other:
        return frozenset()
    counts = (sample.select("text", "label").mapInPandas(counted, "stem string, label int, n long").groupBy("stem")
              .agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("t"),
                   F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("c")))
    ratio = (F.col("t") / toxic) / ((F.col("c") + 0.5) / other)
    found = counts.where((F.col("t") >= max(3, 0.01 * toxic)) & (ratio >= min(50, other / 3)))
    # Each text of the bounded sample holds few stems that are this rare elsewhere.
    return frozenset(r.stem for r in found.select("stem").collect())


@dataclass
class ToxicityModel:
    """Stems, trees and calibration; without trees every text gets ``share``."""

    stems: frozenset[str]
    trees: Any = None
    calibration: Any = None
    share: float = 0.0

    def with_features(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        stems = self.stems
        kinds: list[WordKinds] = []

        @F.pandas_udf("array<double>")
        def features(texts: pd.Series) -> pd.Series:
            if not kinds:
                kinds.append(WordKinds(stems))
            return pd.Series([text_features(t or "", kinds[0]) for t in texts])

        return docs.withColumn("_features", array_to_vector(features(text_col)))

    def margins(self, rows: DataFrame) -> DataFrame:
        return self.trees.transform(rows).withColumn("_margin", vector_to_array("_raw")[1])

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability that a text is toxic, to every row, in place of a column of that name."""
        if self.trees is None:
            return docs.withColumn("score", F.lit(float(self.share)))
        scored = self.calibration.transform(self.margins(self.with_features(docs, text_col)))
        return scored.select(*[F.col(f"`{c}`") for c in docs.columns if c != "score"],
                             F.least(F.lit(1.0), F.greatest(F.lit(0.0), "_score")).alias("score"))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS,
        id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on about ``max_rows`` labelled texts outside the held-out fold.

    Fold 1 calibrates the trees; stems and trees are learnt on the others, so its labels have shaped nothing
    before.  With too few toxic texts for that, all steps use all texts.
    """
    sample = labelled_sample(docs, labels, label, max_rows, id_col, text_col).checkpoint()
    is_toxic, in_1 = (F.col("label") > 0).cast("double"), F.col("fold") == 1
    share, toxic, toxic_1, n_1 = sample.agg(F.avg(is_toxic), F.sum(is_toxic), F.sum(F.when(in_1, is_toxic)), F.count_if(in_1)).first()
    if not 0 < (share or 0) < 1:
        return ToxicityModel(frozenset(), share=share or 0.0)
    apart = (toxic_1 or 0) >= 5 and n_1 - toxic_1 >= 5 and toxic - toxic_1 >= 5
    model = ToxicityModel(learn_stems(sample.where("fold <> 1") if apart else sample), share=share)
    rows = model.with_features(sample).select("_features", is_toxic.alias("label"), "fold").checkpoint()
    grown, kept = (rows.where("fold <> 1"), rows.where("fold = 1")) if apart else (rows, rows)
    model.trees = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_tree", maxIter=12, maxDepth=3,
                                stepSize=0.3, seed=7).fit(grown)
    model.trees.setRawPredictionCol("_raw").setProbabilityCol("_prob")
    model.calibration = IsotonicRegression(featuresCol="_margin", labelCol="label", predictionCol="_score").fit(
        model.margins(kept))
    return model


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's held_out, score and predicted (1 from a score of 0.5)."""
    scored = fit(docs, labels, id_col=id_col, text_col=text_col).score(docs.select(id_col, text_col), text_col)
    return scored.select(id_col, (fold(id_col) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
