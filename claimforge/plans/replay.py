"""Batch-by-batch intake replay with every lake load kept readable by version.

Loaded export batches are replayed in intake order (loaded_at, then
batch_id).  Each batch whose rows include a valid claim replaces the lake;
a batch without one leaves it.  The n-th replacement is lake version n - 1.

One job validates the feed and stores every row once, as lake rows and
quarantine, in a few parts by load time and sorted by batch.  Their counts give the
plan of the loads, which tells the batch and the folder of every version.  A load is
committed by its audit record.  A rerun keeps the parts that are complete and skips
loads already committed in the trail.  A snapshot reads the rows of one batch in
one folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.operators import audit
from claimforge.operators.enrich import with_lake_columns
from claimforge.operators.sequence import time_part, with_running_counts
from claimforge.operators.validate import annotate, is_valid
from claimforge.plans.feed import rules_of
from claimforge.plans.intake import RunPaths, outcome_rows, run_paths
from claimforge.rules import DEFAULT_AS_OF
from claimforge.schema import CHECKED, CHECKED_PARTITIONS, LAKE
from claimforge.sources import versions
from claimforge.sources.files import exists
from claimforge.sources.lake import by_partition
from claimforge.sources.tables import read_table, spread

LOAD_PHASE = "carga_lote"
PARTS = 4
PLAN_COLUMNS = ["load_seq", "batch_id", "rows_in", "valid", "invalid", "written", "lake_version"]


def _versions_path(paths: RunPaths) -> str:
    return f"{paths.root}/lake_versions"


def loaded_tables(batches: DataFrame) -> DataFrame:
    """The batches that the replay loads, with their load times."""
    return batches.filter((F.col("source_format") == "table") & F.col("loaded_at").isNotNull()).select(
        "batch_id", "loaded_at")


def load_plan(batches: DataFrame, checked: DataFrame, valid: Column | None = None) -> DataFrame:
    """One row per loaded batch: order, counts and the lake version after it."""
    return plan_of(loaded_tables(batches), checked, valid)


def plan_of(loads: DataFrame, checked: DataFrame, valid: Column | None = None) -> DataFrame:
    """:func:`load_plan` of given loads, whose further columns are kept.

    ``valid`` tells the valid rows of ``checked``; by default those without errors.  Counts are aggregated per
    batch before meeting the batch table, so a batch holding much of the feed is reduced map-side first.
    """
    valid = is_valid() if valid is None else valid
    per = checked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(valid).alias("valid"), F.count_if(~valid).alias("invalid"))
    j = loads.join(per, "batch_id", "left").select(
        *loads.columns, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                          for c in ("rows_in", "valid", "invalid")])
    j = j.withColumn("written", F.col("valid") > 0)
    seq = with_running_counts(j, ["loaded_at", "batch_id"], "written", "load_seq", "_writes")
    return seq.select(F.col("load_seq").cast("int").alias("load_seq"), *loads.columns, "rows_in",
                      "valid", "invalid", "written",
                      F.when(F.col("_writes") > 0, F.col("_writes") - 1).cast("bigint").alias("lake_version"))


def committed_loads(spark: SparkSession, paths: RunPaths) -> DataFrame | None:
    """The audit records of committed loads (None when there is no trail)."""
    if not exists(spark, paths.trace):
        return None
    rec = audit.parsed_records(audit.read_trail(spark, paths.trace))
    return rec.filter((F.col("fase") == LOAD_PHASE) & (F.col("estado") == "ok"))


def committed_through(spark: SparkSession, paths: RunPaths) -> int:
    """Highest load_seq whose audit record is in the trail (0 when none)."""
    done = committed_loads(spark, paths)
    return 0 if done is None else int(done.agg(F.max("lote")).first()[0] or 0)


def parted_loads(spark: SparkSession, base_dir: str, paths: RunPaths, parts: int) -> DataFrame:
    """The loads with the part that each belongs to, settled once for a run and all its repetitions."""
    root = f"{paths.root}/loads"
    stored = versions.latest(spark, root)
    if stored is None:
        loads = loaded_tables(read_table(spark, base_dir, "claim_batches"))
        part = time_part(loads, "loaded_at", parts)
        stored = versions.write(loads.withColumn("part", F.lit(0) if part is None else part), root, 0)
    return spark.read.parquet(stored)


def store_loads(spark: SparkSession, base_dir: str, paths: RunPaths, as_of: dt.date, parts: int) -> DataFrame:
    """Validate and store the rows of all loads in one job; return the plan of the loads.

    The plan names the folder of each load's rows.  Parts that an earlier, stopped run has stored are kept.
    """
    loads, root = parted_loads(spark, base_dir, paths, parts), _versions_path(paths)
    # At most ``parts`` rows.
    needed = {row.part for row in loads.select("part").distinct().collect()}
    missing = sorted(needed - versions.by_number(spark, root).keys())
    if missing:
        rows = spread(read_table(spark, base_dir, "raw_claims")).join(
            loads.filter(F.col("part").isin(missing)).select("batch_id", "part"), "batch_id")
        checked = outcome_rows(annotate(rows, rules_of(spark, base_dir, as_of)), ("batch_id", "line_no", "part"))
        stored = by_partition(with_lake_columns(checked).select(*CHECKED.fieldNames(), "part"), "part")
        versions.write_several(stored, root, "part", missing, CHECKED_PARTITIONS, ("batch_id",))
    folders = versions.by_number(spark, root)
    counted, folder = spark.createDataFrame([], CHECKED), F.lit(None).cast("string")
    for part in needed:
        folder = F.when(F.col("part") == part, folders[part]).otherwise(folder)
    if needed:
        counted = spark.read.schema(CHECKED).option("basePath", root).parquet(*[folders[part] for part in needed])
    return plan_of(loads, counted, F.col("status") == "valid").withColumn("folder", folder)


def replay_into(spark: SparkSession, base_dir: str, paths: RunPaths, as_of: dt.date = DEFAULT_AS_OF,
                parts: int = PARTS, stop_after: int | None = None) -> DataFrame:
    """Replay the loads into ``paths``; return the per-batch plan.

    ``stop_after`` ends the run after that many load_seq positions, as an
    interrupted run would; calling again resumes after the last committed batch.
    """
    plan_path = f"{paths.root}/load_plan"
    if not exists(spark, f"{plan_path}/_SUCCESS"):
        store_loads(spark, base_dir, paths, as_of, parts).write.mode("overwrite").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    wanted = F.lit(True) if stop_after is None else F.col("load_seq") <= stop_after
    todo = plan.filter(wanted & (F.col("load_seq") > committed_through(spark, paths)))
    if not todo.isEmpty():
        _record(todo, paths)
    return plan.filter(wanted).select(*PLAN_COLUMNS)


def _record(loads: DataFrame, paths: RunPaths) -> None:
    """Append one audit record per load, all in one file, so that either all are there or none."""
    records = loads.orderBy("load_seq").select(F.to_json(F.struct(
        F.lit(LOAD_PHASE).alias("fase"), F.lit(audit.now_text()).alias("timestamp"),
        F.col("load_seq").cast("bigint").alias("lote"),
        F.col("rows_in").alias("registros_entrada"), F.col("valid").alias("registros_validos"),
        F.col("invalid").alias("registros_invalidos"),
        F.when(F.col("written"), F.col("valid")).otherwise(F.lit(0)).alias("registros_salida"),
        F.col("folder").alias("output_path"), F.lit("parquet").alias("formato"),
        F.when(F.col("written"), F.col("lake_version")).alias("delta_version"),
        F.when(F.col("written"), F.lit("WRITE")).alias("delta_operacion"),
        F.lit("ok").alias("estado"))).alias("value"))
    records.coalesce(1).write.mode("append").text(paths.trace)


def replay_batch_loads(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Replay the raw feed batch by batch; one row per loaded batch."""
    paths = run_paths(spark, "replay_batch_loads", out_dir)
    return replay_into(spark, base_dir, paths, as_of)


def committed_writes(spark: SparkSession, paths: RunPaths) -> DataFrame | None:
    """The plan of the committed loads that wrote the lake (None when no replay has planned any)."""
    plan_path = f"{paths.root}/load_plan"
    if not exists(spark, plan_path):
        return None
    return spark.read.parquet(plan_path).filter(F.col("written") & (F.col("load_seq") <= committed_through(spark, paths)))


def read_version(spark: SparkSession, paths: RunPaths, version: int) -> DataFrame:
    """The lake as written by one version (empty when there is no such version)."""
    return stored_snapshot(spark, paths, version=version)


def version_at(plan: DataFrame, at: dt.datetime) -> int | None:
    """The lake version current at time ``at``: the last write loaded by then."""
    row = plan.filter(F.col("written") & (F.col("loaded_at") <= F.lit(at))).agg(
        F.max("lake_version").alias("v")).first()
    return None if row["v"] is None else int(row["v"])


def stored_snapshot(spark: SparkSession, paths: RunPaths, at: dt.datetime | None = None,
                    version: int | None = None) -> DataFrame:
    """The lake at time ``at`` or at ``version``, from the loads that a replay has committed to ``paths``.

    Only the folder of that version is read.  A load that was stopped half way has no audit record and
    doesn't count.
    """
    done = committed_writes(spark, paths)
    if done is not None and version is None:
        version = version_at(done, at)
    load = None if done is None or version is None else done.filter(F.col("lake_version") == version).first()
    if load is None:
        return spark.createDataFrame([], LAKE)
    # The run folder may have moved since.
    folder = _versions_path(paths) + load.folder.rpartition("/lake_versions")[2]
    rows = spark.read.schema(CHECKED).parquet(folder)
    return rows.filter((F.col("status") == "valid") & (F.col("batch_id") == load.batch_id)).select(*LAKE.fieldNames())


def lake_snapshot_as_of(spark: SparkSession, base_dir: str,
                        at: dt.datetime | None = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc),
                        version: int | None = None, as_of: dt.date = DEFAULT_AS_OF,
                        out_dir: str | None = None, stored_dir: str | None = None) -> DataFrame:
    """The lake as it stood at time ``at`` (UTC) or at ``version`` of the replayed intake.

    With ``stored_dir``, the folder of an earlier replay, its stored versions are read and nothing is replayed.
    """
    if stored_dir:
        return stored_snapshot(spark, RunPaths(stored_dir.rstrip("/")), at, version)
    paths = run_paths(spark, "lake_snapshot_as_of", out_dir)
    replay_into(spark, base_dir, paths, as_of)
    return stored_snapshot(spark, paths, at, version)


def lake_version_history(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """One row per replayed lake version: the batch that wrote it, when it was loaded, its rows.

    This is the table history a snapshot reader picks versions or times from.
    """
    paths = run_paths(spark, "lake_version_history", out_dir)
    annotated = annotate(spread(read_table(spark, base_dir, "raw_claims")), rules_of(spark, base_dir, as_of))
    plan = load_plan(read_table(spark, base_dir, "claim_batches"), annotated)
    return (plan.filter("written")
            .select("lake_version", "load_seq", "batch_id", "loaded_at", F.col("valid").alias("rows"),
                    F.lit("WRITE").alias("operation"))
            .orderBy("lake_version"))
