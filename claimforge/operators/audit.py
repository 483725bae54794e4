"""The audit trail: phase records appended as JSON lines, and queries over it.

Records keep the trail's own field names (``fase``, ``registros_entrada``,
``motivos_rechazo`` ...), so earlier runs and new ones read alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimforge.functions.codes import codes_of
from claimforge.functions.parsing import one_json_object
from claimforge.operators.sequence import with_running_counts

TRACE_RECORD = T.StructType([
    T.StructField("fase", T.StringType()),
    T.StructField("lote", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("registros_generados", T.LongType()),
    T.StructField("tasa_error_configurada", T.DoubleType()),
    T.StructField("registros_entrada", T.LongType()),
    T.StructField("registros_repetidos", T.LongType()),
    T.StructField("registros_validos", T.LongType()),
    T.StructField("registros_invalidos", T.LongType()),
    T.StructField("registros_salida", T.LongType()),
    T.StructField("tasa_rechazo", T.DoubleType()),
    T.StructField("motivos_rechazo", T.MapType(T.StringType(), T.LongType())),
    T.StructField("columnas_añadidas", T.ArrayType(T.StringType())),
    T.StructField("particiones_generadas", T.ArrayType(T.StringType())),
    T.StructField("output_path", T.StringType()),
    T.StructField("formato", T.StringType()),
    T.StructField("delta_version", T.LongType()),
    T.StructField("delta_operacion", T.StringType()),
    T.StructField("estado", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])


def now_text() -> str:
    """Naive ISO timestamp (UTC) of a trace record."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(timespec="seconds")


def append_records(spark: SparkSession, records: list[dict], trace_path: str) -> None:
    """Append phase records to the trail as JSON lines; earlier lines are never touched.

    Records hold a handful of figures already aggregated by Spark.
    """
    rows = [{k: r.get(k) for k in TRACE_RECORD.fieldNames() if k != "_corrupt_record"} for r in records]
    schema = T.StructType([f for f in TRACE_RECORD.fields if f.name != "_corrupt_record"])
    df = spark.createDataFrame(rows, schema)
    # Only the fields a record carries are written, like the trail's own lines.
    (df.select(F.to_json(F.struct(*[F.col(c) for c in schema.fieldNames()])).alias("value"))
     .coalesce(1).write.mode("append").text(trace_path))


def read_trail(spark: SparkSession, trace_path: str) -> DataFrame:
    """Appended trail lines as (trace_line, line); order within a file is kept."""
    lines = spark.read.text(trace_path)
    return lines.select(F.monotonically_increasing_id().alias("trace_line"), F.col("value").alias("line"))


def parsed_records(trace: DataFrame) -> DataFrame:
    """Distinct trail lines that are JSON objects, parsed, with their first trace_line.

    Every field is read as text first, so a count written as text or with a fraction of zero keeps its
    record, and a value that can't be read is NULL.
    """
    distinct = trace.groupBy("line").agg(F.min("trace_line").alias("trace_line"))
    fields = [f for f in TRACE_RECORD.fields if f.name != "_corrupt_record"]
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in fields])

    def typed(f: T.StructField) -> F.Column:
        text = F.col(f"r.`{f.name}`")
        if isinstance(f.dataType, T.MapType):
            counts = F.from_json(text, T.MapType(T.StringType(), T.StringType()))
            return F.transform_values(counts, lambda _, v: v.try_cast("double").try_cast(f.dataType.valueType))
        if isinstance(f.dataType, T.LongType):
            return text.try_cast("decimal(38,6)").try_cast("bigint")
        return F.from_json(text, f.dataType) if isinstance(f.dataType, T.ArrayType) else text.try_cast(f.dataType)

    return (distinct.select("trace_line", one_json_object(F.col("line"), texts).alias("r")).filter(F.col("r").isNotNull())
            .select("trace_line", *[typed(f).alias(f.name) for f in fields]))


def history(trace: DataFrame) -> DataFrame:
    """The trail's three record shapes flattened into one typed table of phases."""
    r = parsed_records(trace)
    reasons = F.array_sort(F.transform(F.map_entries("motivos_rechazo"),
                                       lambda e: F.struct(e["key"].alias("message"), e["value"].alias("n"))))
    return r.select(
        "trace_line", F.col("fase").alias("phase"),
        F.col("timestamp").try_cast("timestamp_ntz").alias("logged_at"),
        F.when(F.col("fase") == "ingesta", F.coalesce("registros_generados", "registros_entrada"))
        .otherwise(F.col("registros_entrada")).alias("rows_in"),
        F.col("registros_validos").alias("rows_valid"), F.col("registros_invalidos").alias("rows_invalid"),
        F.col("registros_salida").alias("rows_out"), F.col("tasa_rechazo").alias("rejection_rate"),
        "output_path", F.col("formato").alias("format"), F.col("delta_version").alias("version"),
        F.col("delta_operacion").alias("operation"), F.col("estado").alias("status"),
        F.when(F.col("motivos_rechazo").isNotNull(), reasons).alias("reasons"))


def latest_load(trace: DataFrame) -> DataFrame:
    """Per lake path: latest committed version, its operation and the last write time."""
    r = parsed_records(trace).filter(F.col("fase").startswith("transformacion") & F.col("output_path").isNotNull())
    ts = F.col("timestamp").try_cast("timestamp_ntz")
    committed = (F.col("estado") == "ok") & F.col("delta_version").isNotNull()
    best = F.max(F.when(committed, F.struct(F.col("delta_version").alias("v"), ts.alias("t"),
                                            F.col("delta_operacion").alias("op"))))
    agg = r.groupBy("output_path").agg(best.alias("b"), F.max(ts).alias("last_write_at"))
    has = F.col("b").isNotNull()
    return agg.select("output_path",
                      F.when(has, F.col("b.v")).otherwise(F.lit(0)).cast("bigint").alias("latest_version"),
                      F.when(has, F.col("b.op")).otherwise(F.lit("WRITE")).alias("operation"),
                      "last_write_at")


def reconciled_runs(trace: DataFrame) -> DataFrame:
    """One row per intake run of the trail, with its figures from intake to lake write and an outcome.

    A run begins at each intake record and ends before the next.  Its outcome is failed (a phase was not
    ok), incomplete (no validation or no write), mismatch (rows were lost between phases) or ok.
    """
    phases = history(trace).withColumn("_starts", F.coalesce(F.col("phase") == "ingesta", F.lit(False)))
    numbered = with_running_counts(phases, ["trace_line"], "_starts", "_seq", "_run").filter(F.col("_run") > 0)

    def last(is_phase: Column, *columns: str) -> Column:
        return F.max_by(F.struct(*columns), F.when(is_phase, F.col("trace_line")))

    runs = numbered.groupBy("_run").agg(
        last(F.col("_starts"), "trace_line", "logged_at", "rows_in").alias("begin"),
        last(F.col("phase") == "validacion", "rows_in", "rows_valid", "rows_invalid").alias("check"),
        last(F.col("phase").startswith("transformacion"), "rows_in", "rows_out", "output_path", "version").alias("write"),
        F.max("logged_at").alias("finished_at"), F.bool_and(F.col("status").eqNullSafe("ok")).alias("ok"))
    whole = ((F.col("begin.rows_in") == F.col("check.rows_in"))
             & (F.col("check.rows_in") == F.col("check.rows_valid") + F.col("check.rows_invalid"))
             & (F.col("check.rows_valid") == F.col("write.rows_in")) & (F.col("write.rows_in") == F.col("write.rows_out")))
    outcome = (F.when(~F.col("ok"), "failed").when(F.col("check").isNull() | F.col("write").isNull(), "incomplete")
               .when(whole, "ok").otherwise("mismatch"))
    return runs.select(
        F.col("begin.trace_line").alias("run_line"), F.col("begin.logged_at").alias("started_at"), "finished_at",
        F.col("begin.rows_in").alias("ingested"), F.col("check.rows_valid").alias("valid"),
        F.col("check.rows_invalid").alias("invalid"), F.col("write.rows_out").alias("written"),
        "write.output_path", "write.version", outcome.alias("outcome"))


def partitions(lake: DataFrame) -> DataFrame:
    """Per policy type: its year partitions (sorted text) and row count."""
    return lake.groupBy("policy_type").agg(F.array_sort(F.collect_set("accident_year")).alias("years"),
                                           F.count(F.lit(1)).alias("rows"))


def samples(quarantined: DataFrame, n: int = 3) -> DataFrame:
    """The first n quarantined rows by (batch_id, line_no), with their codes."""
    return (quarantined.orderBy("batch_id", "line_no").limit(n)
            .select("batch_id", "line_no", "raw_claim_id", codes_of(F.col("errors")).alias("codes")))
