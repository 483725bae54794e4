"""The intake jobs that write: validation, lake load, models, data tests, exports.

Every job writes under one run folder (by default a fresh one below the
session's shared folder) and appends its phase records to the run's audit
trail.  Figures for the records are observed while the data is written, so
no extra pass over the data is made to count it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimforge.functions.codes import codes_of
from claimforge.operators import audit, checks, marts
from claimforge.operators.enrich import ADDED_LAKE_COLUMNS, silver_model, to_lake
from claimforge.operators.legacy import line_outcome
from claimforge.operators.validate import ERRORS, annotate, is_rejected, typed_claim_columns
from claimforge.plans.feed import lake_rows, rules_of, validated_lines
from claimforge.rules import DEFAULT_AS_OF, ClaimRules
from claimforge.schema import CLAIM_FIELDS, LAKE_PARTITIONS, QUARANTINE, VALID_CLAIMS
from claimforge.session import new_run_dir
from claimforge.sources import jsonl
from claimforge.sources.files import exists, read_or_empty
from claimforge.sources.lake import SchemaMismatch, by_partition, read_lake, read_lake_partition, write_lake
from claimforge.sources.tables import read_table, spread

# Every reason code, in field order; malformed_json is the export's own.
ALL_CODES = ("id_missing", "id_not_integer", "id_out_of_range", "date_missing", "date_unparseable",
             "date_in_future", "type_missing", "type_not_allowed", "amount_missing", "amount_not_numeric",
             "amount_not_positive", "amount_over_cap", "nid_missing", "nid_length", "nid_format",
             "nid_check_letter", "provider_not_allowed", "malformed_json")

MODEL_NAMES = ("silver_claims_model", "monthly_kpi_mart", "provider_scorecard_mart")


@dataclass(frozen=True)
class RunPaths:
    """Where one intake run keeps its outputs."""

    root: str

    @property
    def validation(self) -> str:
        return f"{self.root}/validation"

    @property
    def valid(self) -> str:
        return f"{self.validation}/status=valid"

    @property
    def quarantine(self) -> str:
        return f"{self.validation}/status=quarantined"

    @property
    def lake(self) -> str:
        return f"{self.root}/lake"

    @property
    def models(self) -> str:
        return f"{self.root}/models"

    @property
    def trace(self) -> str:
        return f"{self.root}/audit_trail"

    def model(self, name: str) -> str:
        return f"{self.models}/{name}"


def run_paths(spark: SparkSession, job: str, out_dir: str | None = None) -> RunPaths:
    return RunPaths(out_dir.rstrip("/") if out_dir else new_run_dir(spark, job))


def half_up(x: float | None, places: int) -> float | None:
    if x is None:
        return None
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


# Validation -------------------------------------------------------------------

def outcome_rows(annotated: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Valid and quarantined rows in one frame, told apart by ``status``.

    Writing it partitioned by status splits the feed into both outputs in a
    single pass over the input.
    """
    ok = F.size(ERRORS) == 0
    typed = [F.when(ok, col).alias(name) for col, name in zip(typed_claim_columns(), VALID_CLAIMS.fieldNames()[2:])]
    return annotated.select(
        *keys, *typed,
        F.when(~ok, F.col("claim_id")).alias("raw_claim_id"),
        F.when(~ok, F.col(ERRORS)).alias(ERRORS),
        F.when(~ok, F.struct(*[F.col(c) for c in CLAIM_FIELDS])).alias("original"),
        F.when(ok, "valid").otherwise("quarantined").alias("status"))


def observed_counts(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """:func:`outcome_rows` that count themselves, by outcome and by reason code, while they are written."""
    obs = Observation(name)
    codes = codes_of(F.col(ERRORS))
    metrics = [F.count(F.lit(1)).alias("rows_in"),
               F.count_if(F.col("status") == "valid").alias("valid"),
               F.count_if(F.col("status") != "valid").alias("invalid"),
               F.coalesce(F.sum(F.size(F.coalesce(F.col(ERRORS), F.array()))), F.lit(0)).alias("errors")]
    metrics += [F.count_if(F.coalesce(F.array_contains(codes, c), F.lit(False))).alias(c) for c in ALL_CODES]
    return df.observe(obs, *metrics), obs


def validation_records(m: dict, configured_error_rate: float | None = None) -> list[dict]:
    """The ingestion and validation phase records of one validation run."""
    ts = audit.now_text()
    rate = half_up(m["invalid"] / m["rows_in"], 4) if m["rows_in"] else None
    reasons = {c: int(m[c]) for c in ALL_CODES if m.get(c)}
    return [{"fase": "ingesta", "timestamp": ts, "registros_generados": m["rows_in"],
             "tasa_error_configurada": configured_error_rate, "estado": "ok"},
            {"fase": "validacion", "timestamp": ts, "registros_entrada": m["rows_in"],
             "registros_validos": m["valid"], "registros_invalidos": m["invalid"], "tasa_rechazo": rate,
             "motivos_rechazo": reasons, "estado": "ok"}]


def validate_into(spark: SparkSession, raw: DataFrame, rules: ClaimRules, paths: RunPaths,
                  keys: tuple[str, ...] = ("batch_id", "line_no")) -> dict:
    """Validate raw rows, write valid claims and quarantine, append the two records."""
    outcome, obs = observed_counts(outcome_rows(annotate(raw, rules), keys), "validation")
    outcome.write.mode("overwrite").partitionBy("status").parquet(paths.validation)
    m = {k: int(v) for k, v in obs.get.items()}
    audit.append_records(spark, validation_records(m), paths.trace)
    return m


def read_valid(spark: SparkSession, paths: RunPaths) -> DataFrame:
    """Valid claims of a run, read back with their fixed schema."""
    return read_or_empty(spark, paths.valid, VALID_CLAIMS)


def read_quarantine(spark: SparkSession, paths: RunPaths) -> DataFrame:
    """Quarantined rows of a run: key, raw id, errors and original values."""
    return read_or_empty(spark, paths.quarantine, QUARANTINE)


def validate_claim_batch(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """Check every raw claim, write valid claims and quarantine, audit, return the valid claims."""
    paths = run_paths(spark, "validate_claim_batch", out_dir)
    raw = spread(read_table(spark, base_dir, "raw_claims"))
    validate_into(spark, raw, rules_of(spark, base_dir, as_of), paths)
    return read_valid(spark, paths)


def validate_legacy_json_export(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                                out_dir: str | None = None) -> DataFrame:
    """Parse the JSON-lines export, quarantine malformed or failing lines, return valid claims.

    The quarantine keeps batch_id, line_no, the codes and the original line.
    """
    paths = run_paths(spark, "validate_legacy_json_export", out_dir)
    out = line_outcome(validated_lines(spark, base_dir, as_of))
    out.write.mode("overwrite").partitionBy("status").parquet(paths.validation)
    return read_valid(spark, paths)


# Lake -----------------------------------------------------------------------------

def load_into(spark: SparkSession, valid: DataFrame, lake_path: str, trace_path: str,
              fmt: str = "parquet") -> dict | None:
    """Enrich valid claims and replace the lake with them; append the write record.

    With no valid row nothing is written, the previous table stays and None
    is returned.
    """
    if valid.isEmpty():
        return None
    obs_in, obs_out = Observation("lake_in"), Observation("lake_out")
    src = valid.observe(obs_in, F.count(F.lit(1)).alias("rows"))
    enriched = to_lake(src).observe(obs_out, F.count(F.lit(1)).alias("rows"),
                                    F.array_sort(F.collect_set("policy_type")).alias("types"))
    write_lake(enriched, lake_path, fmt)
    metrics = {"rows_in": int(obs_in.get["rows"]), "rows_out": int(obs_out.get["rows"]),
               "added_columns": list(ADDED_LAKE_COLUMNS), "partitions": list(obs_out.get["types"]),
               "output_path": lake_path, "format": fmt, "status": "ok"}
    audit.append_records(spark, [{
        "fase": "transformacion_spark", "timestamp": audit.now_text(), "registros_entrada": metrics["rows_in"],
        "registros_salida": metrics["rows_out"], "columnas_añadidas": metrics["added_columns"],
        "particiones_generadas": metrics["partitions"], "output_path": lake_path, "formato": fmt,
        "estado": "ok"}], trace_path)
    return metrics


def _validated_and_loaded(spark, base_dir, as_of, job, out_dir, fmt="parquet"):
    paths = run_paths(spark, job, out_dir)
    raw = spread(read_table(spark, base_dir, "raw_claims"))
    vm = validate_into(spark, raw, rules_of(spark, base_dir, as_of), paths)
    lm = load_into(spark, read_valid(spark, paths), paths.lake, paths.trace, fmt)
    return paths, vm, lm


def load_claims_lake(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                     out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Validate the raw feed, write the lake partitioned by type and year, return it read back."""
    paths, _, _ = _validated_and_loaded(spark, base_dir, as_of, "load_claims_lake", out_dir, fmt)
    return read_lake(spark, paths.lake, fmt)


def audit_write_metrics(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                        out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The lake write's audit figures, as observed during the write."""
    _, _, lm = _validated_and_loaded(spark, base_dir, as_of, "audit_write_metrics", out_dir, fmt)
    schema = ("rows_in bigint, rows_out bigint, added_columns array<string>, partitions array<string>, "
              "output_path string, format string, status string")
    rows = [] if lm is None else [(lm["rows_in"], lm["rows_out"], lm["added_columns"], lm["partitions"],
                                   lm["output_path"], lm["format"], lm["status"])]
    return spark.createDataFrame(rows, schema)


def read_lake_partitions(spark: SparkSession, base_dir: str, policy_type: str = "SALUD",
                         accident_year: str = "2025", as_of: dt.date = DEFAULT_AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """Load the lake, then read one (type, year) partition by its folder values."""
    paths, _, _ = _validated_and_loaded(spark, base_dir, as_of, "read_lake_partitions", out_dir)
    return read_lake_partition(spark, paths.lake, policy_type, accident_year)


# Models and data tests ---------------------------------------------------------------

def build_models(spark: SparkSession, lake: DataFrame, paths: RunPaths, layer: str | None = None) -> DataFrame:
    """Write the silver model, then both gold marts from the stored silver table.

    ``layer`` 'silver' or 'gold' rebuilds one layer only.  Returns (model, rows).
    """
    if layer not in (None, "silver", "gold"):
        raise ValueError(f"unknown layer {layer!r}")
    built: list[tuple[str, int]] = []

    def save(name: str, df: DataFrame) -> None:
        obs = Observation(name)
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(paths.model(name))
        built.append((name, int(obs.get["rows"])))

    if layer in (None, "silver"):
        save("silver_claims_model", silver_model(lake))
    if layer in (None, "gold"):
        silver = spark.read.parquet(paths.model("silver_claims_model"))
        save("monthly_kpi_mart", marts.monthly_kpis(silver))
        save("provider_scorecard_mart", marts.provider_scorecard(silver))
    audit.append_records(spark, [{"fase": "modelos", "timestamp": audit.now_text(),
                                  "registros_entrada": sum(n for _, n in built), "estado": "ok"}], paths.trace)
    return spark.createDataFrame(built, "model string, rows bigint")


def stored_models(spark: SparkSession, paths: RunPaths) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(paths.model(name)) for name in MODEL_NAMES}


def build_claim_models(spark: SparkSession, base_dir: str, layer: str | None = None,
                       as_of: dt.date = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Load the lake and rebuild the model tables from it."""
    paths, _, _ = _validated_and_loaded(spark, base_dir, as_of, "build_claim_models", out_dir)
    if layer == "gold" and not exists(spark, paths.model("silver_claims_model")):
        build_models(spark, read_lake(spark, paths.lake), paths, "silver")
    return build_models(spark, read_lake(spark, paths.lake), paths, layer)


def test_models(spark: SparkSession, paths: RunPaths) -> DataFrame:
    """Run the data tests on the stored models, store and audit their results."""
    results = checks.data_test_suite(stored_models(spark, paths))
    obs = Observation("data_tests")
    results.observe(obs, F.count_if(~F.col("passed")).alias("failed"), F.count(F.lit(1)).alias("tests")) \
        .write.mode("overwrite").parquet(f"{paths.models}/_data_tests")
    audit.append_records(spark, [{"fase": "pruebas", "timestamp": audit.now_text(),
                                  "registros_entrada": int(obs.get["tests"]),
                                  "registros_invalidos": int(obs.get["failed"]), "estado": "ok"}], paths.trace)
    return spark.read.parquet(f"{paths.models}/_data_tests")


def run_data_tests(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                   out_dir: str | None = None) -> DataFrame:
    """Build the models and run the eight declared data tests on them."""
    paths, _, _ = _validated_and_loaded(spark, base_dir, as_of, "run_data_tests", out_dir)
    build_models(spark, read_lake(spark, paths.lake), paths)
    return test_models(spark, paths)


def claims_end_to_end(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """Validate, quarantine, load, build models, test, audit; report the run summary.

    Run again with the same ``out_dir`` it replaces lake and models and
    appends a new set of audit records.
    """
    paths, vm, lm = _validated_and_loaded(spark, base_dir, as_of, "claims_end_to_end", out_dir)
    lake = read_lake(spark, paths.lake)
    build_models(spark, lake, paths)
    test_models(spark, paths)
    ingested, validated = vm["rows_in"], (lm["rows_out"] if lm else 0)
    return spark.createDataFrame([("TOTAL INGESTADOS", ingested), ("TOTAL VALIDADOS", validated),
                                  ("TOTAL RECHAZADOS", ingested - validated)], "metric string, value bigint")


# Exports and views ----------------------------------------------------------------------

def write_claims_jsonl(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Write raw, valid and quarantined rows as JSON lines; read the valid file back."""
    paths = run_paths(spark, "write_claims_jsonl", out_dir)
    raw = spread(read_table(spark, base_dir, "raw_claims"))
    validate_into(spark, raw, rules_of(spark, base_dir, as_of), paths)
    jsonl.write_jsonl(raw, f"{paths.root}/jsonl/raw")
    jsonl.write_jsonl(read_valid(spark, paths), f"{paths.root}/jsonl/valid")
    jsonl.write_jsonl(read_quarantine(spark, paths), f"{paths.root}/jsonl/quarantine")
    return jsonl.read_typed_jsonl(spark, f"{paths.root}/jsonl/valid", VALID_CLAIMS)


def layer_views(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                out_dir: str | None = None) -> DataFrame:
    """Register bronze, silver and gold views over the raw feed and the stored lake."""
    from claimforge.operators.bronze import bronze
    from claimforge.operators.enrich import with_int_year

    paths, _, _ = _validated_and_loaded(spark, base_dir, as_of, "layer_views", out_dir)
    lake = read_lake(spark, paths.lake)
    bronze(read_table(spark, base_dir, "raw_claims")).createOrReplaceTempView("bronze")
    with_int_year(lake).createOrReplaceTempView("silver")
    spark.table("silver").createOrReplaceTempView("gold")
    return spark.sql("SELECT 'bronze' AS view, count(*) AS rows FROM bronze UNION ALL "
                     "SELECT 'silver', count(*) FROM silver UNION ALL SELECT 'gold', count(*) FROM gold")


def enforce_lake_schema(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Try three writes to the lake and report which are refused.

    The valid claims are accepted and written; the same rows with an extra column or
    with the amount narrowed to float are refused before any row is read, and leave the lake as it was.
    """
    paths = run_paths(spark, "enforce_lake_schema", out_dir)
    lake = lake_rows(spark, base_dir, as_of)
    attempts = [("as stored", lake), ("extra column", lake.withColumn("note", F.lit("x"))),
                ("amount as float", lake.withColumn("amount", F.col("amount").cast("float")))]
    rows = []
    for label, df in attempts:
        try:
            write_lake(df, paths.lake)
            rows.append((label, True, None))
        except SchemaMismatch as err:
            rows.append((label, False, str(err)))
    return spark.createDataFrame(rows, "attempt string, accepted boolean, reason string")


# Corrections ----------------------------------------------------------------------------

def upsert_claim_corrections(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                             out_dir: str | None = None, lake_path: str | None = None) -> DataFrame:
    """Apply each claim's latest valid correction to the lake, writing the result as a new table.

    The target is the lake as loading the raw feed makes it, or the stored
    one at ``lake_path``; failing corrections go to their own quarantine.  The merged table is written to a
    new folder, so the current lake stays readable until it is complete.
    """
    from claimforge.operators.corrections import latest_valid, upsert

    paths = run_paths(spark, "upsert_claim_corrections", out_dir)
    rules = rules_of(spark, base_dir, as_of)
    corrections = annotate(spread(read_table(spark, base_dir, "claim_corrections")), rules)
    correction_rejects(corrections).write.mode("overwrite").parquet(f"{paths.root}/corrections_quarantine")
    merged = upsert(lake_rows(spark, base_dir, as_of, lake_path), latest_valid(corrections), rules)
    target = f"{paths.root}/lake_corrected"
    by_partition(merged).write.mode("overwrite").partitionBy(*LAKE_PARTITIONS).parquet(target)
    return read_or_empty(spark, target, merged.schema)


def correction_rejects(annotated_corrections: DataFrame) -> DataFrame:
    """Corrections that fail the claim rules, with their errors and original values."""
    return annotated_corrections.filter(is_rejected()).select(
        "correction_id", "corrected_at", F.col("claim_id").alias("raw_claim_id"), ERRORS,
        F.struct(*[F.col(c) for c in CLAIM_FIELDS]).alias("original"))
