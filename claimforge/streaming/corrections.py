"""Corrections applied to the stored lake while they arrive.

The lake itself can be far larger than what is corrected, so a micro-batch
doesn't rewrite it.  It replaces a small table beside it: the correction that
counts for each claim corrected so far, at most one row per legal claim id.  A
reader combines both, and as that table changes from one complete version to the
next, no claim is ever without its row.  When all that has arrived is applied,
the combined rows are stored as a new version of the lake.

A correction counts by its time and id, not by its arrival, so order and split of
the stream don't matter, and a micro-batch that is repeated after a stop changes
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimforge.operators.corrections import UPSERT_COLUMNS, WINNER, latest, latest_valid, upsert
from claimforge.operators.validate import annotate
from claimforge.plans.feed import lake_rows, rules_of
from claimforge.plans.intake import RunPaths, correction_rejects, run_paths
from claimforge.rules import DEFAULT_AS_OF, ClaimRules
from claimforge.schema import LAKE, LAKE_PARTITIONS
from claimforge.sources import versions
from claimforge.sources.lake import by_partition
from claimforge.sources.tables import read_stream_table


def _winners_root(paths: RunPaths) -> str:
    return f"{paths.root}/corrections"


def stored_winners(spark: SparkSession, paths: RunPaths) -> DataFrame:
    """The correction that counts for each claim corrected so far."""
    path = versions.latest(spark, _winners_root(paths))
    return spark.read.schema(WINNER).parquet(path) if path else spark.createDataFrame([], WINNER)


def corrected_lake(spark: SparkSession, paths: RunPaths, rules: ClaimRules) -> DataFrame:
    """The lake with every correction applied so far; readable at any time while the stream runs."""
    # Rows of claims without correction come from the stored lake, which has no correction id for them.
    lake = spark.read.schema(LAKE).parquet(versions.latest(spark, paths.lake)).select(*LAKE.fieldNames())
    return upsert(lake, stored_winners(spark, paths), rules)


def apply_corrections(arrived: DataFrame, epoch: int, paths: RunPaths, rules: ClaimRules) -> None:
    """Quarantine the failing ones of the arrived corrections and let the others replace older ones."""
    spark = arrived.sparkSession
    checked = annotate(arrived, rules).persist()
    try:
        correction_rejects(checked).write.mode("overwrite").parquet(f"{paths.root}/corrections_quarantine/epoch={epoch}")
        winners = latest(stored_winners(spark, paths).unionByName(latest_valid(checked)))
        versions.write(winners.coalesce(1), _winners_root(paths), epoch)
    finally:
        checked.unpersist()


def stream_upsert_corrections(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                              out_dir: str | None = None) -> DataFrame:
    """Apply each claim's latest valid correction to the stored lake as corrections arrive."""
    paths, rules = run_paths(spark, "stream_upsert_corrections", out_dir), rules_of(spark, base_dir, as_of)
    if versions.latest(spark, paths.lake) is None:
        versions.write(by_partition(lake_rows(spark, base_dir, as_of)), paths.lake, 0, LAKE_PARTITIONS)
    before = versions.latest(spark, _winners_root(paths))
    (read_stream_table(spark, base_dir, "claim_corrections").writeStream
     .option("checkpointLocation", f"{paths.root}/_checkpoints/corrections")
     .foreachBatch(lambda arrived, epoch: apply_corrections(arrived, epoch, paths, rules))
     .trigger(availableNow=True).start().awaitTermination())
    n = len(versions.complete(spark, paths.lake))
    if n == 1 or versions.latest(spark, _winners_root(paths)) != before:
        versions.write(by_partition(corrected_lake(spark, paths, rules)), paths.lake, n, LAKE_PARTITIONS)
    schema = corrected_lake(spark, paths, rules).schema
    return spark.read.schema(schema).parquet(versions.latest(spark, paths.lake)).select(*UPSERT_COLUMNS)
