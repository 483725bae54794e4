"""Bounded samples of labelled texts, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(id_col: str) -> Column:
    """A document's fold, 0 to 4, by the checksum of its id as text; fold 0 is held out from all fitting."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")), F.lit(FOLDS))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """About ``max_rows`` labelled texts outside the held-out fold, or all if there are fewer.

    Returns ``id_col``, text, label and fold.  Rows without a label or an id are left out, and a document
    with several labels counts with its largest.
    """
    usable = (labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull() & (fold(id_col) > 0))
              .groupBy(id_col).agg(F.max(label).cast("int").alias("label")))
    share = max_rows / max(usable.count(), max_rows)
    chosen = usable.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < round(share * 1_000_000))
    # At most about max_rows ids and labels are broadcast.
    return (docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), id_col).withColumn("fold", fold(id_col)))
