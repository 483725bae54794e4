"""Merge export batches of both formats into a lake that holds one current row per claim.

A batch sets the state of every claim that it holds a valid row of; the batch
that was loaded last wins, and within it the last line.  Each lake row keeps its
place in that order, so a merge is one aggregate: of all rows of a claim, the
largest place.  Merging a batch again, or batches in another order, gives the
same lake.

New batches are validated and stored once, in a few parts by load time.  Every
part becomes a new version of the lake, followed by the audit records of its
batches.  A rerun goes on with the first part whose batches have no records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimforge.functions.codes import codes_of
from claimforge.operators import audit
from claimforge.operators.enrich import to_lake
from claimforge.operators.legacy import line_outcome, parse_lines
from claimforge.operators.sequence import time_part
from claimforge.operators.validate import ERRORS, annotate
from claimforge.plans.feed import rules_of
from claimforge.plans.intake import RunPaths, outcome_rows, run_paths
from claimforge.rules import DEFAULT_AS_OF, ClaimRules
from claimforge.schema import LAKE, LAKE_PARTITIONS, VALID_CLAIMS
from claimforge.sources import versions
from claimforge.sources.files import exists
from claimforge.sources.lake import by_partition
from claimforge.sources.tables import read_table, spread

MERGE_PHASE = "fusion_lote"
PARTS = 4
MERGED_LAKE = T.StructType([*LAKE.fields, T.StructField("loaded_at", T.TimestampType())])


def _lake_root(paths: RunPaths) -> str:
    return f"{paths.root}/merged_lake"


def checked_batches(spark: SparkSession, base_dir: str, batches: DataFrame, rules: ClaimRules) -> DataFrame:
    """The rows of table and JSON-lines batches as valid claims or quarantined rows, told apart by ``status``.

    ``batches`` has batch_id, source_format and further columns, which every row gets.  Quarantined rows keep
    their codes, and their six original values or their original line.
    """

    def rows_of(table: str, source_format: str) -> DataFrame:
        own = batches.filter(F.col("source_format") == source_format).drop("source_format")
        return spread(read_table(spark, base_dir, table)).join(own, "batch_id")

    extra = tuple(c for c in batches.columns if c not in ("batch_id", "source_format"))
    table = outcome_rows(annotate(rows_of("raw_claims", "table"), rules), ("batch_id", "line_no", *extra))
    lines = annotate(parse_lines(rows_of("claim_lines", "jsonl")), rules)
    return (table.withColumn("codes", codes_of(F.col(ERRORS))).drop("raw_claim_id", ERRORS)
            .unionByName(line_outcome(lines, extra), allowMissingColumns=True))


def stage_new_batches(spark: SparkSession, base_dir: str, paths: RunPaths, as_of: dt.date, parts: int) -> list[str]:
    """Validate and store the loaded batches that no earlier run has stored; return the plans of all runs.

    A plan has one row per batch: its part and its counts.  It is written after the rows.
    """
    root = f"{paths.root}/batch_plans"
    loaded = (read_table(spark, base_dir, "claim_batches").filter(F.col("loaded_at").isNotNull())
              .select("batch_id", "source_format", "loaded_at"))
    known = versions.complete(spark, root)
    if known:
        loaded = loaded.join(versions.read_all(spark, root).select("batch_id"), "batch_id", "left_anti")
    part = time_part(loaded, "loaded_at", parts)
    if part is None:  # no new batch
        return known
    loaded = loaded.withColumn("part", part)
    rows = versions.write(checked_batches(spark, base_dir, loaded, rules_of(spark, base_dir, as_of)),
                          paths.validation, len(known), ("status", "part"))
    counts = spark.read.parquet(rows).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(F.col("status") == "valid").alias("valid"),
        F.count_distinct("claim_id").alias("claims"))
    plan = loaded.join(counts, "batch_id", "left").fillna(0, ["rows_in", "valid", "claims"]).withColumn("rows", F.lit(rows))
    return [*known, versions.write(plan, root, len(known))]


def merged(lake: DataFrame, valid: DataFrame) -> DataFrame:
    """One row per claim of both frames: the one loaded last, then with the largest batch and line."""
    place = ["loaded_at", "batch_id", "line_no"]
    rest = [c for c in MERGED_LAKE.fieldNames() if c not in (*place, "claim_id")]
    rows = lake.unionByName(valid).groupBy("claim_id").agg(F.max(F.struct(*place, *rest)).alias("last"))
    return rows.select("claim_id", "last.*").select(*MERGED_LAKE.fieldNames())


def stored_lake(spark: SparkSession, paths: RunPaths) -> DataFrame:
    """The current version of the merged lake, with each row's load time."""
    path = versions.latest(spark, _lake_root(paths))
    return spark.read.schema(MERGED_LAKE).parquet(path).select(*MERGED_LAKE.fieldNames()) if path else \
        spark.createDataFrame([], MERGED_LAKE)


def merge_into(spark: SparkSession, base_dir: str, paths: RunPaths, as_of: dt.date = DEFAULT_AS_OF, parts: int = PARTS,
               stop_after: int | None = None) -> DataFrame:
    """Merge all loaded batches that aren't in the lake yet; return the lake.

    ``stop_after`` ends the run after that many parts, as an interrupted run would.
    """
    n_merged = 0
    for plan_path in stage_new_batches(spark, base_dir, paths, as_of, parts):
        plan = spark.read.parquet(plan_path)
        if exists(spark, paths.trace):
            recorded = audit.parsed_records(audit.read_trail(spark, paths.trace)).filter(F.col("fase") == MERGE_PHASE)
            plan = plan.join(recorded.select(F.col("lote").alias("batch_id")), "batch_id", "left_anti")
        # One row per open part, at most ``parts``.
        for part, rows in sorted(plan.select("part", "rows").distinct().collect()):
            if stop_after is not None and n_merged >= stop_after:
                return stored_lake(spark, paths).select(*LAKE.fieldNames())
            valid = (spark.read.parquet(rows).filter((F.col("status") == "valid") & (F.col("part") == part))
                     .select(*VALID_CLAIMS.fieldNames(), "loaded_at"))
            number = len(versions.complete(spark, _lake_root(paths)))
            target = versions.write(by_partition(merged(stored_lake(spark, paths), to_lake(valid))), _lake_root(paths), number,
                                    LAKE_PARTITIONS)
            _record(plan.filter(F.col("part") == part), target, number, paths)
            n_merged += 1
    return stored_lake(spark, paths).select(*LAKE.fieldNames())


def _record(plan: DataFrame, target: str, number: int, paths: RunPaths) -> None:
    """Append one audit record per batch, all in one file, so that a part has all its records or none."""
    record = F.struct(
        F.lit(MERGE_PHASE).alias("fase"), F.col("batch_id").alias("lote"), F.lit(audit.now_text()).alias("timestamp"),
        F.col("rows_in").alias("registros_entrada"), F.col("valid").alias("registros_validos"),
        (F.col("rows_in") - F.col("valid")).alias("registros_invalidos"), F.col("claims").alias("registros_salida"),
        F.lit(target).alias("output_path"), F.lit("parquet").alias("formato"), F.lit(number).alias("delta_version"),
        F.lit("MERGE").alias("delta_operacion"), F.lit("ok").alias("estado"))
    plan.select(F.to_json(record).alias("value")).coalesce(1).write.mode("append").text(paths.trace)


def merge_batch_loads(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """Merge every loaded batch, table or JSON lines, into a lake with one current row per claim."""
    return merge_into(spark, base_dir, run_paths(spark, "merge_batch_loads", out_dir), as_of)
