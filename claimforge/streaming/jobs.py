"""Streaming intake jobs over arriving claim files.

Every job reads its source table as a file stream, applies the same Column
expressions as the batch jobs, and writes through an exactly-once sink with
a checkpoint: the file sink (its commit log decides which files count) for
row outputs, and complete-mode aggregates rewritten per micro-batch for
running figures.  Runs use ``availableNow``: everything that has arrived is
processed, then the query stops; starting it again with the same folder
resumes from the checkpoint without losing or repeating a row.

Lateness never drops a row: no watermark is set, because a late claim must
still count, and the running aggregates keep one state row per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimforge.functions.codes import codes_of
from claimforge.operators import gold
from claimforge.operators.enrich import silver_model, to_lake, with_lake_columns
from claimforge.operators.legacy import line_outcome, parse_lines
from claimforge.operators.stats import histogram_kpis
from claimforge.operators.validate import ERRORS, annotate, money_sum, valid_claims
from claimforge.plans.feed import rules_of
from claimforge.plans.intake import RunPaths, outcome_rows, run_paths
from claimforge.rules import DEFAULT_AS_OF
from claimforge.schema import CHECKED, CHECKED_PARTITIONS, LAKE, QUARANTINE, VALID_CLAIMS
from claimforge.sources.files import read_or_empty
from claimforge.sources.tables import read_stream_table


def _checkpoint(paths: RunPaths, name: str) -> str:
    return f"{paths.root}/_checkpoints/{name}"


def _run_file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Append the stream to ``path`` and return all that the sink holds, empty if nothing ever arrived."""
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.trigger(availableNow=True).start(path).awaitTermination()
    return read_or_empty(df.sparkSession, path, df.schema)


def _run_complete(df: DataFrame, path: str, checkpoint: str, finish=None) -> None:
    """Keep ``path`` equal to the complete aggregate after every micro-batch."""

    def rewrite(batch: DataFrame, epoch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(path)

    (df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
     .foreachBatch(rewrite).trigger(availableNow=True).start().awaitTermination())


def _dealt_out(arriving: DataFrame) -> DataFrame:
    """Arriving rows dealt out by their place in the feed, for sinks that sort each task's rows by partition.

    Otherwise a task takes all rows of a large file, and its memory grows with the file.
    """
    return arriving.hint("rebalance", "batch_id", "line_no")


def _raw_stream(spark: SparkSession, base_dir: str, as_of: dt.date) -> DataFrame:
    return annotate(read_stream_table(spark, base_dir, "raw_claims"),
                    rules_of(spark, base_dir, as_of))


def _dealt_raw_stream(spark: SparkSession, base_dir: str, as_of: dt.date) -> DataFrame:
    return annotate(_dealt_out(read_stream_table(spark, base_dir, "raw_claims")), rules_of(spark, base_dir, as_of))


def validate_stream_into(spark: SparkSession, base_dir: str, paths: RunPaths,
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Append valid claims and quarantined rows of the arriving feed to one status-split sink."""
    return _run_file_sink(outcome_rows(_dealt_raw_stream(spark, base_dir, as_of), ("batch_id", "line_no")),
                          paths.validation, _checkpoint(paths, "validation"), ("status",))


def stream_validate_claims(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                           out_dir: str | None = None) -> DataFrame:
    """Validate the raw feed as a stream; return the valid sink's rows."""
    paths = run_paths(spark, "stream_validate_claims", out_dir)
    sink = validate_stream_into(spark, base_dir, paths, as_of)
    return sink.filter(F.col("status") == "valid").select(*VALID_CLAIMS.fieldNames())


def stream_quarantine(spark: SparkSession, paths: RunPaths) -> DataFrame:
    """The quarantine sink of a streamed validation."""
    schema = T.StructType([*QUARANTINE.fields, T.StructField("status", T.StringType())])
    sink = read_or_empty(spark, paths.validation, schema)
    return sink.filter(F.col("status") == "quarantined").select(*QUARANTINE.fieldNames())


def stream_load_lake(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Stream the feed into the partitioned lake and the quarantine beside it; return the lake."""
    paths = run_paths(spark, "stream_load_lake", out_dir)
    rows = with_lake_columns(outcome_rows(_dealt_raw_stream(spark, base_dir, as_of), ("batch_id", "line_no"))).select(*CHECKED.fieldNames())
    sink = _run_file_sink(rows, f"{paths.root}/records", _checkpoint(paths, "records"), CHECKED_PARTITIONS)
    return sink.filter(F.col("status") == "valid").select(*LAKE.fieldNames())


def stream_legacy_json_export(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                              out_dir: str | None = None) -> DataFrame:
    """Stream the JSON-lines export through parsing and validation; return valid claims."""
    paths = run_paths(spark, "stream_legacy_json_export", out_dir)
    lines = parse_lines(_dealt_out(read_stream_table(spark, base_dir, "claim_lines")))
    out = line_outcome(annotate(lines, rules_of(spark, base_dir, as_of)))
    sink = _run_file_sink(out, paths.validation, _checkpoint(paths, "validation"), ("status",))
    return sink.filter(F.col("status") == "valid").select(*VALID_CLAIMS.fieldNames())


def stream_rejection_counts(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                            out_dir: str | None = None) -> DataFrame:
    """Running error counts per reason code over the arriving feed."""
    paths = run_paths(spark, "stream_rejection_counts", out_dir)
    errors = _raw_stream(spark, base_dir, as_of).select(F.explode(codes_of(F.col(ERRORS))).alias("code"))
    counts = errors.groupBy("code").agg(F.count(F.lit(1)).alias("errors"))
    target = f"{paths.root}/rejection_counts"
    _run_complete(counts, target, _checkpoint(paths, "rejection_counts"))
    return read_or_empty(spark, target, counts.schema)


def stream_cost_by_type(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """The cost KPI per policy type, kept current as valid claims arrive."""
    paths = run_paths(spark, "stream_cost_by_type", out_dir)
    lake = to_lake(valid_claims(_raw_stream(spark, base_dir, as_of)))
    state = lake.groupBy("policy_type").agg(F.count(F.lit(1)).alias("claims"), money_sum("amount").alias("total_cost"))

    def finish(batch: DataFrame) -> DataFrame:
        # The complete state holds one row per policy type.
        return gold.cost_from_totals(batch)

    target = f"{paths.root}/cost_by_type"
    _run_complete(state, target, _checkpoint(paths, "cost_by_type"), finish)
    schema = finish(spark.createDataFrame([], state.schema)).schema
    return read_or_empty(spark, target, schema).orderBy(F.desc("total_cost"), "policy_type")


def _merge_touched_months(spark: SparkSession, changed: DataFrame, root: str, epoch_id: int) -> None:
    """Fold a micro-batch's changed histogram rows into the stored histogram and mart.

    ``changed`` carries running totals for the (month, type, amount, provider)
    cells this micro-batch touched.  Only the months it touches are read,
    merged (changed cells replace stored ones), written back and turned into
    mart rows; a replayed micro-batch produces the same merge.
    """
    from claimforge.sources.files import delete_own, exists

    keys = ["year_month", "policy_type", "accident_month", "amount", "provider_code"]
    hist_path, mart_path, stage = f"{root}/histogram", f"{root}/monthly_kpis", f"{root}/_stage/{epoch_id}"
    # The touched months: at most one per month of accident dates, a small bounded list.
    months = [r.year_month for r in changed.select("year_month").distinct().collect()]
    if not months:
        return
    merged = changed
    if exists(spark, hist_path):
        stored = spark.read.parquet(hist_path).filter(F.col("year_month").isin(months)).select(*keys, "n")
        merged = stored.join(changed.select(*keys), [stored[k].eqNullSafe(changed[k]) for k in keys],
                             "left_anti").unionByName(changed.select(*keys, "n"))
    merged.write.mode("overwrite").parquet(stage)
    staged = spark.read.parquet(stage)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year_month")
     .parquet(hist_path))
    (histogram_kpis(staged, materialize=False).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year_month").parquet(mart_path))
    delete_own(spark, stage)


def stream_monthly_kpis(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """The monthly KPI mart, exact median included, kept current as claims arrive.

    The streaming state is a histogram: rows counted per (month, type,
    amount, provider).  In update mode each micro-batch emits only the cells
    it changed; the months they belong to are merged into a stored histogram
    and their mart rows recomputed, so a late claim updates its old month and
    no micro-batch rereads untouched months.
    """
    paths = run_paths(spark, "stream_monthly_kpis", out_dir)
    silver = silver_model(to_lake(valid_claims(_raw_stream(spark, base_dir, as_of))))
    hist = (silver.groupBy("year_month", F.col("policy_type_norm").alias("policy_type"), "accident_month",
                           "amount", "provider_code")
            .agg(F.count(F.lit(1)).alias("n")))
    root = f"{paths.root}/kpi_store"

    def merge(batch: DataFrame, epoch: int) -> None:
        # Several steps read the changed cells; without this each would run the source and the state again.
        batch.persist()
        try:
            _merge_touched_months(spark, batch, root, epoch)
        finally:
            batch.unpersist()

    (hist.writeStream.outputMode("update").option("checkpointLocation", _checkpoint(paths, "monthly_kpis"))
     .foreachBatch(merge)
     .trigger(availableNow=True).start().awaitTermination())
    schema = histogram_kpis(spark.createDataFrame([], hist.schema), materialize=False).schema
    mart = read_or_empty(spark, f"{root}/monthly_kpis", schema)
    columns = ["year_month", "policy_type", "accident_month", "claims", "amount_total", "amount_avg",
               "amount_min", "amount_max", "amount_median", "claims_high", "claims_medium", "claims_low",
               "claims_over_10k", "distinct_providers"]
    return mart.select(*columns).orderBy(F.desc("year_month"), "policy_type", "accident_month")
