"""Read-only reports over a folder of source tables, one function per report.

Each takes ``(spark, base_dir)`` and returns a DataFrame.  Most start no job by
themselves; those that need their rows more than once store them first.
Reports over the lake derive its rows from the raw feed in the same plan, or,
given ``lake_path``, read a lake a load has already written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.operators import approx, audit, bronze, checks, corrections, gold, legacy, marts, reserves, silver, validate
from claimforge.plans.feed import (lake_rows, rules_of, silver_rows, stored_once, validated_corrections,
                                   validated_feed)
from claimforge.rules import DEFAULT_AS_OF
from claimforge.sources.tables import read_table, spread

AsOf = dt.date


# Validation reports -------------------------------------------------------

def claim_rule_codes(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every raw claim row with its reason codes in field order (empty when valid)."""
    return validate.rule_codes(validated_feed(spark, base_dir, as_of))


def quarantine_claims(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Rejected raw rows with each error and the untouched original record."""
    return validate.quarantine(validated_feed(spark, base_dir, as_of))


def validation_error_list(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """One row per validation error."""
    return validate.error_list(validated_feed(spark, base_dir, as_of))


def rejection_reason_counts(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Errors per reason code over the whole feed."""
    return validate.reason_counts(validated_feed(spark, base_dir, as_of))


def validation_run_metrics(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Rows in, valid, invalid, errors and rejection rate of the validation phase."""
    return validate.run_metrics(validated_feed(spark, base_dir, as_of))


def batch_quality_report(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Per export batch: rejection rate against the declared rate, and the top error."""
    return gold.batch_quality(validated_feed(spark, base_dir, as_of), read_table(spark, base_dir, "claim_batches"))


def rejections_by_type_and_code(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Errors per policy type as sent and reason code."""
    return gold.rejections_by_type_and_code(validated_feed(spark, base_dir, as_of))


def intake_reconciliation_by_type(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Ingested, validated and rejected rows per policy type as sent."""
    return gold.intake_by_type(validated_feed(spark, base_dir, as_of))


def rejection_rate_by_month(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Feed quality per month of arrival."""
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return gold.rejection_rate_by_month(validated_feed(spark, base_dir, as_of), tz)


def provider_mismatch_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows whose (exact) provider is not allowed for their (exact) policy type."""
    raw = read_table(spark, base_dir, "raw_claims")
    return silver.provider_mismatch(raw, rules_of(spark, base_dir))


def audit_samples(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The first three rejected rows with their reason codes."""
    return audit.samples(validate.quarantine(validated_feed(spark, base_dir, as_of)))


# Bronze ---------------------------------------------------------------------

def _bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    return bronze.bronze(read_table(spark, base_dir, "raw_claims"))


def bronze_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows carrying any policy type, id and amount read as numbers."""
    return bronze.overview(_bronze(spark, base_dir))


def bronze_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows by whether the policy type is one of the allowed three."""
    return bronze.status_counts(read_table(spark, base_dir, "raw_claims"))


def bronze_bad_policy_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose policy type is missing or not allowed."""
    return bronze.bad_policy_type(_bronze(spark, base_dir))


def bronze_suspect_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with a missing or placeholder provider code."""
    return bronze.suspect_provider(_bronze(spark, base_dir))


def bronze_bad_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose amount is missing, unreadable, zero or negative."""
    return bronze.bad_amount(_bronze(spark, base_dir))


def bronze_error_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policy-type error rate of the feed."""
    return bronze.error_rate(read_table(spark, base_dir, "raw_claims"))


# Silver -----------------------------------------------------------------------

def silver_base(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Lake claims with integer accident year and month."""
    return silver.base(lake_rows(spark, base_dir, as_of, lake_path))


def silver_amount_by_type_year(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Mean, min and max amount per type and year."""
    return silver.amount_by_type_year(lake_rows(spark, base_dir, as_of, lake_path))


def silver_seasonality(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Claims per calendar month and type."""
    return silver.seasonality(lake_rows(spark, base_dir, as_of, lake_path))


def silver_provider_activity(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Claims and amount per type and provider."""
    return silver.provider_activity(lake_rows(spark, base_dir, as_of, lake_path))


def silver_amount_segments(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Claims per type and four-way amount segment."""
    return silver.amount_segments(lake_rows(spark, base_dir, as_of, lake_path))


def silver_provider_mismatch(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Lake claims whose provider is not allowed for their type (should be empty)."""
    return silver.provider_mismatch(lake_rows(spark, base_dir, as_of, lake_path), rules_of(spark, base_dir, as_of))


def count_by_policy_type(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Lake rows per policy type."""
    return silver.count_by_type(lake_rows(spark, base_dir, as_of, lake_path))


def monthly_seasonal_index(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Each calendar month's share of its type's claimed amount."""
    return silver.seasonal_index(lake_rows(spark, base_dir, as_of, lake_path))


def macro_amount_band_counts(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Claims and amount per type under the three-way banding."""
    return silver.macro_band_counts(lake_rows(spark, base_dir, as_of, lake_path))


def lake_partition_profile(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Rows, amount and row share per lake partition."""
    return silver.partition_profile(lake_rows(spark, base_dir, as_of, lake_path))


def silver_claims_model(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """The silver claims model."""
    return silver_rows(spark, base_dir, as_of, lake_path)


def duplicate_claim_ids(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Claim ids occurring in more than one silver row."""
    return checks.duplicates(silver_rows(spark, base_dir, as_of, lake_path), "claim_id")


# Gold -------------------------------------------------------------------------

def gold_cost_by_type(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Claims, cost, mean cost and share of cost per policy type."""
    return gold.cost_by_type(lake_rows(spark, base_dir, as_of, lake_path))


def gold_yearly_change(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Yearly cost per type and change from the previous year present."""
    return gold.yearly_change(lake_rows(spark, base_dir, as_of, lake_path))


def gold_provider_rank(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Providers ranked by cost within each type."""
    return gold.provider_rank(lake_rows(spark, base_dir, as_of, lake_path))


def gold_outliers_2sigma(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Claims more than two deviations above their type's mean."""
    lake = lake_rows(spark, base_dir, as_of, lake_path)
    if not lake_path:
        lake = stored_once(lake.select("batch_id", "line_no", "claim_id", "policy_type", "amount"), "gold_outliers_2sigma")
    return gold.outliers_2sigma(lake, rules_of(spark, base_dir, as_of))


def claims_ultimate_cost(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """What each quarter's accidents will finally cost, as claims arrive long after the accident."""
    day = gold.utc_text(F.col("received_at"), spark.conf.get("spark.sql.session.timeZone", "UTC"), "yyyy-MM-dd").cast("date")
    claims = validate.valid_claims(validated_feed(spark, base_dir, as_of).withColumn("received", day), ("batch_id", "line_no", "received"))
    return reserves.ultimate_cost(claims.filter(F.col("received") < F.lit(as_of)).dropDuplicates(["batch_id", "line_no"]), as_of)


def gold_intake_summary(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Rows ingested, validated and rejected."""
    return gold.intake_summary(validated_feed(spark, base_dir, as_of))


def monthly_kpi_mart(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Monthly KPIs per normalised policy type."""
    return marts.monthly_kpis(silver_rows(spark, base_dir, as_of, lake_path))


def provider_scorecard_mart(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Provider scorecard per normalised policy type."""
    return marts.provider_scorecard(silver_rows(spark, base_dir, as_of, lake_path))


def outliers_3sigma(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Claims outside three deviations of their normalised type's mean."""
    rows = silver_rows(spark, base_dir, as_of, lake_path)
    if not lake_path:
        rows = stored_once(rows.select("batch_id", "line_no", "claim_id", "policy_type_norm", "amount", "provider_code"),
                           "outliers_3sigma")
    return marts.outliers_3sigma(rows, rules_of(spark, base_dir, as_of))


def top_providers(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """The ten provider groups with the largest claimed amount."""
    return marts.top_providers(marts.provider_scorecard(silver_rows(spark, base_dir, as_of, lake_path)))


# Approximate -------------------------------------------------------------------

def approx_monthly_median(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Monthly claims and sketch median amount per normalised type."""
    return approx.monthly_median(silver_rows(spark, base_dir, as_of, lake_path))


def approx_amount_quantiles(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Sketch 50/90/99th amount percentiles per type."""
    return approx.amount_quantiles(lake_rows(spark, base_dir, as_of, lake_path))


def approx_distinct_insured(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Estimated distinct insured persons per type and accident year."""
    return approx.distinct_insured(lake_rows(spark, base_dir, as_of, lake_path))


def legacy_export_quarantine(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Quarantined lines of the JSON-lines export: key, codes and the original line."""
    from claimforge.operators.legacy import line_outcome
    from claimforge.plans.feed import validated_lines

    out = line_outcome(validated_lines(spark, base_dir, as_of))
    return out.filter(F.col("status") == "quarantined").select("batch_id", "line_no", "codes", "line")


# Corrections and audit trail -----------------------------------------------------

def correction_quarantine(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Corrections that fail the claim rules, with their errors and original values."""
    from claimforge.plans.intake import correction_rejects

    return correction_rejects(validated_corrections(spark, base_dir, as_of))


def latest_valid_corrections(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The winning valid correction of each corrected claim."""
    return corrections.latest_valid(validated_corrections(spark, base_dir, as_of))


def read_raw_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of the JSON exports, lines and array files, as untyped claims; malformed text is kept."""
    lines, files = (spread(read_table(spark, base_dir, name)) for name in ("claim_lines", "claim_files"))
    return legacy.raw_line_records(lines).unionByName(legacy.raw_file_records(files))


def reconcile_run_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run of the audit trail from intake to lake write, flagged if it failed, stopped or lost rows."""
    return audit.reconciled_runs(read_table(spark, base_dir, "run_trace"))


def run_trace_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit trail's records as one typed table of phases."""
    return audit.history(read_table(spark, base_dir, "run_trace"))


def audit_latest_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each lake path's latest version, operation and last write time."""
    return audit.latest_load(read_table(spark, base_dir, "run_trace"))


def audit_partitions(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Lake partitions by policy type with their years and rows."""
    return audit.partitions(lake_rows(spark, base_dir, as_of, lake_path))


def check_accepted_values(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """Silver values outside their accepted lists."""
    return checks.unaccepted_values(silver_rows(spark, base_dir, as_of, lake_path))


def _models(spark: SparkSession, base_dir: str, as_of: AsOf,
            lake_path: str | None = None) -> dict[str, DataFrame]:
    s = silver_rows(spark, base_dir, as_of, lake_path)
    if not lake_path:
        s = stored_once(s.select("claim_id", "amount", "year_month", "policy_type_norm", "accident_month", "accident_date",
                                 "provider_code"), "model_checks")
    return {"silver_claims_model": s, "monthly_kpi_mart": marts.monthly_kpis(s),
            "provider_scorecard_mart": marts.provider_scorecard(s)}


def check_not_null(spark: SparkSession, base_dir: str, as_of: AsOf = DEFAULT_AS_OF,
        lake_path: str | None = None) -> DataFrame:
    """NULL counts in the columns declared not null."""
    return checks.not_null_report(_models(spark, base_dir, as_of, lake_path))


