"""The intake as a stream that loads every record once, however often it is delivered.

(batch_id, line_no) identifies a record.  The stream's state keeps one bit for
each record seen, in blocks of lines, so a batch of any size is dealt to many
tasks and a copy is recognised however late it comes.

A micro-batch is stored in a folder of its own, and its audit record, which names
the folder, is written last.  What has no record doesn't count: after a stop the
micro-batch is done again, unless its record is there already.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from claimforge.operators import audit
from claimforge.operators.enrich import with_lake_columns
from claimforge.operators.validate import annotate
from claimforge.plans.feed import rules_of
from claimforge.plans.intake import ALL_CODES, RunPaths, half_up, observed_counts, outcome_rows, run_paths
from claimforge.rules import DEFAULT_AS_OF, ClaimRules
from claimforge.schema import CHECKED, CHECKED_PARTITIONS, CLAIM_FIELDS, LAKE, RAW_CLAIMS
from claimforge.sources import versions
from claimforge.sources.files import exists
from claimforge.sources.lake import by_partition
from claimforge.sources.tables import read_stream_table

LOAD_PHASE = "carga_flujo"
BLOCK_LINES = 8192
REPEATED = "repeated"
MARKED = T.StructType([*[RAW_CLAIMS[c] for c in ("batch_id", "line_no", *CLAIM_FIELDS)], T.StructField(REPEATED, T.BooleanType())])


def mark_repeats(raw: DataFrame) -> DataFrame:
    """All records of a raw stream, with ``repeated`` false for the first delivery of each only."""

    def mark(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = np.unpackbits(np.frombuffer(state.get[0], "u1")).astype(bool) if state.exists else np.zeros(BLOCK_LINES, bool)
        for frame in frames:
            line = frame.line_no % BLOCK_LINES
            yield frame[MARKED.fieldNames()[:-1]].assign(repeated=seen[line] | line.duplicated().to_numpy())
            seen[line] = True
        state.update((np.packbits(seen).tobytes(),))

    fields = raw.select(*MARKED.fieldNames()[:-1], F.floor(F.col("line_no") / BLOCK_LINES).alias("block"))
    return fields.groupBy("batch_id", "block").applyInPandasWithState(
        mark, MARKED, "seen binary", "append", GroupStateTimeout.NoTimeout)


def _records(spark: SparkSession, paths: RunPaths) -> DataFrame:
    return audit.parsed_records(audit.read_trail(spark, paths.trace)).filter(F.col("fase") == LOAD_PHASE)


def load_part(marked: DataFrame, epoch: int, paths: RunPaths, rules: ClaimRules) -> None:
    """Store one micro-batch of marked records, valid and quarantined, and append its audit record."""
    spark = marked.sparkSession
    if exists(spark, paths.trace) and not _records(spark, paths).filter(F.col("lote") == epoch).isEmpty():
        return
    arrived = Observation("arrived")
    fresh = marked.observe(arrived, F.count(F.lit(1)).alias("rows"), F.count_if(REPEATED).alias("repeats")).filter(~F.col(REPEATED))
    checked, outcome = observed_counts(outcome_rows(annotate(fresh, rules), ("batch_id", "line_no")), "checked")
    rows = with_lake_columns(checked).select(*CHECKED.fieldNames())
    folder = versions.write(by_partition(rows), f"{paths.root}/records", epoch, CHECKED_PARTITIONS)
    m = outcome.get
    audit.append_records(spark, [{
        "fase": LOAD_PHASE, "lote": epoch, "timestamp": audit.now_text(), "registros_entrada": arrived.get["rows"],
        "registros_repetidos": arrived.get["repeats"], "registros_validos": m["valid"], "registros_invalidos": m["invalid"],
        "registros_salida": m["valid"], "tasa_rechazo": half_up(m["invalid"] / m["rows_in"], 4) if m["rows_in"] else None,
        "motivos_rechazo": {c: m[c] for c in ALL_CODES if m[c]}, "output_path": folder, "formato": "parquet",
        "estado": "ok"}], paths.trace)


def stored_records(spark: SparkSession, paths: RunPaths, status: str) -> DataFrame:
    """The 'valid' or 'quarantined' records of all micro-batches that have an audit record."""
    # One folder per micro-batch.
    folders = [r.output_path for r in _records(spark, paths).select("output_path").collect()] if exists(spark, paths.trace) else []
    if not folders:
        return spark.createDataFrame([], CHECKED).drop("status")
    stored = spark.read.schema(CHECKED).option("basePath", f"{paths.root}/records").parquet(*folders)
    return stored.filter(F.col("status") == status).select(*CHECKED.fieldNames()[:-1])


def stream_intake_once(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Load the arriving feed into the lake, each record once, with one audit record per micro-batch."""
    paths, rules = run_paths(spark, "stream_intake_once", out_dir), rules_of(spark, base_dir, as_of)
    (mark_repeats(read_stream_table(spark, base_dir, "raw_claims")).writeStream.outputMode("append")
     .option("checkpointLocation", f"{paths.root}/_checkpoints/intake")
     .foreachBatch(lambda marked, epoch: load_part(marked, epoch, paths, rules))
     .trigger(availableNow=True).start().awaitTermination())
    return stored_records(spark, paths, "valid").select(*LAKE.fieldNames())
