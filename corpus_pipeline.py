"""Turn raw documents into packed training sequences, stage by stage.

Toxic documents go, then poor ones, then all but one of each group of near
copies.  The personal data of the rest is replaced, and their tokens are packed.
Each stage's result is stored before the next one reads it, so a lost executor
costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimforge.llm import grading, near_copies, packing, pseudonyms, toxicity
from claimforge.llm.queries import corpus_table, pseudonym_key
from claimforge.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    model = toxicity.fit(docs, corpus_table(spark, sf_dir, "labels"))
    return model.score(docs.select(F.struct("*").alias("doc"), "text")).where("score < 0.5").select("doc.*")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than not."""
    model = grading.fit(docs, corpus_table(spark, sf_dir, "labels"))
    graded = model.grade(docs.select(F.struct("*").alias("doc"), "text"), wanted=1)
    return graded.where("tail_probability >= 0.5").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; repeated rows once; rows without id stay."""
    gone = near_copies.link_texts(docs).where("class_id <> doc_id").select("doc_id").distinct()
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    kept = docs.where("doc_id is not null").join(gone, "doc_id", "left_anti").withColumn("_row", first).where("_row = 1")
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data and n_chars as it then is."""
    new = pseudonyms.pseudonymise(docs, pseudonym_key(spark), count_col="_replaced").drop("_replaced")
    return new.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of all documents, in sequences of at most 1,024."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("n-gram Jaccard join", drop_near_copies),
    ("PII", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, folder = corpus_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
