"""Load rejected claims whose only fault is their formatting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimforge.functions.cleaning import cleaned_texts
from claimforge.operators import audit
from claimforge.operators.enrich import with_lake_columns
from claimforge.operators.validate import ERRORS, annotate, is_valid
from claimforge.plans.feed import rules_of
from claimforge.plans.intake import outcome_rows, run_paths
from claimforge.rules import DEFAULT_AS_OF, ClaimRules
from claimforge.schema import CHECKED, CHECKED_PARTITIONS, CLAIM_FIELDS, LAKE
from claimforge.sources import versions
from claimforge.sources.lake import by_partition
from claimforge.sources.tables import read_table, spread

REPAIR_PHASE = "reparacion"
STORED = T.StructType([*CHECKED.fields, T.StructField("repaired", T.ArrayType(T.StringType()))])


def rechecked(raw: DataFrame, rules: ClaimRules) -> DataFrame:
    """All raw rows as valid claims or quarantined rows, after the rejected ones were cleaned and checked again.

    ``repaired`` names the fields whose text changed, in field order; it is empty for rows that were valid.
    """
    # The cleaned texts are columns of their own first, as each is used for the comparison and for the new check.
    clean = {f"_clean_{c}": F.when(~is_valid(), text).otherwise(F.col(c)) for c, text in cleaned_texts().items()}
    both = annotate(raw, rules).select("batch_id", "line_no", F.struct(*CLAIM_FIELDS).alias("original"),
                                       *[text.alias(c) for c, text in clean.items()])
    changed = [F.when(~F.col(f"_clean_{c}").eqNullSafe(F.col(f"original.{c}")), F.lit(c)) for c in CLAIM_FIELDS]
    texts = both.select("batch_id", "line_no", F.col("original").alias("given"), F.array_compact(F.array(*changed)).alias("repaired"),
                        *[F.col(f"_clean_{c}").alias(c) for c in CLAIM_FIELDS])
    out = outcome_rows(annotate(texts, rules), ("batch_id", "line_no", "given", "repaired"))
    return out.withColumn("original", F.when(F.col("status") != "valid", F.col("given"))).drop("given")


def repair_quarantined_claims(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                              out_dir: str | None = None) -> DataFrame:
    """Clean and check the rejected claims again, write the lake with those that now pass, and return them."""
    paths = run_paths(spark, "repair_quarantined_claims", out_dir)
    rows = rechecked(spread(read_table(spark, base_dir, "raw_claims")), rules_of(spark, base_dir, as_of))
    counts, valid = Observation("repair"), F.col("status") == "valid"
    rows = with_lake_columns(rows).observe(counts, F.count_if(valid).alias("valid"), F.count_if(valid & (F.size("repaired") > 0)).alias("repaired"),
                        F.count_if(~valid).alias("failing"))
    folder = versions.write(by_partition(rows.select(*STORED.fieldNames())), f"{paths.root}/records", 0, CHECKED_PARTITIONS)
    m = counts.get
    audit.append_records(spark, [{
        "fase": REPAIR_PHASE, "timestamp": audit.now_text(), "registros_entrada": m["repaired"] + m["failing"],
        "registros_validos": m["repaired"], "registros_invalidos": m["failing"], "registros_salida": m["valid"],
        "output_path": folder, "formato": "parquet", "estado": "ok"}], paths.trace)
    stored = spark.read.schema(STORED).parquet(folder)
    return stored.filter((F.col("status") == "valid") & (F.size("repaired") > 0)).select(*LAKE.fieldNames(), "repaired")
