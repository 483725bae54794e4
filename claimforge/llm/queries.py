"""The corpus jobs over a folder of tables: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.llm import (archives, fingerprints, grading, histogram_packing, host_rules, licences, near_copies, packing,
                            pseudonyms, subwords, toxicity)
from claimforge.sources.tables import table_path

KEY_CONF = "claimforge.pseudonym.key"


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def subword_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's subword ids by chunk, and the text that they decode to."""
    return subwords.encode(corpus_table(spark, folder, "documents"), decoded=True)


def file_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of every web page and document.

    A page's path is its URL without scheme, query and fragment.  Documents have no path, so they inherit nothing.
    """
    url = F.regexp_replace(F.regexp_replace("url", r"^[a-zA-Z]+://", ""), r"[?#].*$", "")
    pages = corpus_table(spark, folder, "pages").select(
        "page_id", F.lit(None).cast("long").alias("doc_id"), url.alias("path"),
        F.regexp_replace("html", "<[^>]*>", "\n").alias("text"))
    documents = corpus_table(spark, folder, "documents").select(
        F.lit(None).cast("long").alias("page_id"), "doc_id",
        F.lit(None).cast("string").alias("path"), "text")
    return licences.scan(pages.unionByName(documents))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, its links to different texts and its exact copies."""
    return near_copies.link_texts(corpus_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.score_documents(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade, its probability of a good one, and whether it is kept."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    return grading.grade_documents(docs, corpus_table(spark, folder, "labels")).drop("text")


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document judged by plain rules and by its host's record."""
    return host_rules.judge(corpus_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    packed = packing.pack(corpus_table(spark, folder, "documents"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def length_planned_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in as few sequences as possible, whole documents where they fit."""
    packed = histogram_packing.pack(corpus_table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and read every record back through the index."""
    pages = corpus_table(spark, folder, "pages").withColumnRenamed("html", "payload")
    place = archives.archive_folder(spark)
    return archives.read_records(archives.write_archives(pages, place), place).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret key of the session; without one, a fixed key that is fit for trials only."""
    return spark.conf.get(KEY_CONF, "trial key, not secret").encode()


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by keyed pseudonyms."""
    return pseudonyms.pseudonymise(corpus_table(spark, folder, "documents").select("doc_id", "text"), pseudonym_key(spark))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, with their likeness."""
    return fingerprints.compare_edits(corpus_table(spark, folder, "documents"))
