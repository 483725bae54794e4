"""Gold KPIs over lake rows and intake reconciliation over validated raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.operators.stats import type_moments
from claimforge.operators.validate import ERRORS, money_sum, error_list, rate
from claimforge.rules import ClaimRules


def bounded_broadcast(df: DataFrame, rules: ClaimRules) -> DataFrame:
    """Broadcast a per-policy-type table when the rule set bounds its size.

    Lake rows only carry allowed policy types, so a per-type table of lake rows
    has at most as many rows as the (inlined, size-checked) rule set has types.
    Without that bound the join is left to the planner.
    """
    return F.broadcast(df) if rules.table is None else df


def cost_from_totals(per_type: DataFrame) -> DataFrame:
    """Cost KPI rows from per-type (claims, total_cost) totals."""
    # The global window runs over one row per policy type.
    all_cost = F.sum("total_cost").over(Window.partitionBy())
    avg = F.col("total_cost") / F.col("claims")
    return (per_type.select("policy_type", F.col("claims").cast("bigint").alias("claims"), "total_cost",
                            F.round(avg, 2).alias("avg_cost"),
                            rate(F.col("total_cost") * 100, all_cost, 2).alias("pct_of_total"))
            .orderBy(F.desc("total_cost"), "policy_type"))


def cost_by_type(lake: DataFrame) -> DataFrame:
    """Claims, total and mean cost, and share of all cost per policy type."""
    return cost_from_totals(lake.groupBy("policy_type").agg(
        F.count(F.lit(1)).alias("claims"), money_sum("amount").alias("total_cost")))


def yearly_change(lake: DataFrame) -> DataFrame:
    """Yearly cost per type and its change (%) from the type's previous year present."""
    yearly = lake.groupBy("policy_type", F.year("accident_date").alias("accident_year")).agg(
        F.count(F.lit(1)).alias("claims"), money_sum("amount").alias("total_cost"))
    prev = F.lag("total_cost").over(Window.partitionBy("policy_type").orderBy("accident_year"))
    return (yearly.select("policy_type", "accident_year", "claims", "total_cost",
                          rate((F.col("total_cost") - prev) * 100, prev, 2).alias("change_pct"))
            .orderBy("policy_type", "accident_year"))


def provider_rank(lake: DataFrame) -> DataFrame:
    """Providers ranked by total cost within each type (ties share, next rank skips)."""
    per = lake.groupBy("policy_type", "provider_code").agg(
        F.count(F.lit(1)).alias("claims"), money_sum("amount").alias("total_cost"))
    rk = F.rank().over(Window.partitionBy("policy_type").orderBy(F.desc("total_cost")))
    return (per.select("policy_type", "provider_code", "claims", "total_cost", rk.cast("int").alias("rank"))
            .orderBy("policy_type", "rank", "provider_code"))


def outliers_2sigma(lake: DataFrame, rules: ClaimRules) -> DataFrame:
    """Claims above their type's mean + 2 sample deviations (unrounded comparison).

    Statistics are aggregated per type and joined back, instead of a window
    over the fact rows that would put a whole policy type in one task.
    """
    stats = bounded_broadcast(type_moments(lake, "policy_type", "amount"), rules)
    return (lake.join(stats, "policy_type")
            .filter(F.col("amount") > F.col("_mean") + 2 * F.col("_sd"))
            .select("batch_id", "line_no", "claim_id", "policy_type", "amount",
                    F.round("_mean", 2).alias("type_mean"), F.round("_sd", 2).alias("type_stddev"))
            .orderBy("policy_type", F.desc("amount"), "batch_id", "line_no"))


def intake_counts(annotated: DataFrame) -> DataFrame:
    """One row: rows ingested and rows validated, in a single pass."""
    return annotated.agg(F.count(F.lit(1)).alias("ingested"),
                         F.count_if(F.size(ERRORS) == 0).alias("validated"))


def intake_summary(annotated: DataFrame) -> DataFrame:
    """TOTAL INGESTADOS, TOTAL VALIDADOS and TOTAL RECHAZADOS as (metric, value) rows."""
    c = intake_counts(annotated)
    return c.select(F.inline(F.array(
        F.struct(F.lit("TOTAL INGESTADOS").alias("metric"), F.col("ingested").alias("value")),
        F.struct(F.lit("TOTAL VALIDADOS").alias("metric"), F.col("validated").alias("value")),
        F.struct(F.lit("TOTAL RECHAZADOS").alias("metric"),
                 (F.col("ingested") - F.col("validated")).alias("value")))))


def intake_by_type(annotated: DataFrame) -> DataFrame:
    """Ingested, validated and rejected rows per policy type as sent."""
    per = annotated.groupBy("policy_type").agg(
        F.count(F.lit(1)).alias("ingested"), F.count_if(F.size(ERRORS) == 0).alias("validated"))
    return per.select("policy_type", "ingested", "validated",
                      (F.col("ingested") - F.col("validated")).alias("rejected"))


def rejections_by_type_and_code(annotated: DataFrame) -> DataFrame:
    """Errors per policy type as sent and reason code."""
    errs = error_list(annotated, extra=("policy_type",))
    return errs.groupBy("policy_type", "code").agg(F.count(F.lit(1)).alias("errors"))


def utc_text(ts, spark_tz: str, fmt: str):
    """Render a timestamp in UTC whatever the session time zone."""
    shifted = ts if spark_tz in ("UTC", "Etc/UTC", "GMT", "Z") else F.to_utc_timestamp(ts, spark_tz)
    return F.date_format(shifted, fmt)


def rejection_rate_by_month(annotated: DataFrame, session_tz: str = "UTC") -> DataFrame:
    """Rows, rejected rows and rejection rate per month of arrival (UTC)."""
    month = utc_text(F.col("received_at"), session_tz, "yyyy-MM")
    per = annotated.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(F.size(ERRORS) > 0).alias("invalid"))
    return (per.select("month", "rows_in", "invalid",
                       rate(F.col("invalid"), F.col("rows_in"), 4).alias("rejection_rate"))
            .orderBy("month"))


def batch_quality(annotated: DataFrame, batches: DataFrame) -> DataFrame:
    """Per table-format export batch: rejection rate vs declared rate and top error.

    One pass over the feed: each row's codes are exploded (a valid row gives
    one row with no code), counted per (batch, code) map-side, then rolled up
    per batch.  Only per-batch rows meet the batch table, so a batch holding
    a large share of the feed is reduced before the join.
    """
    from claimforge.functions.codes import codes_of

    exploded = annotated.select("batch_id", F.posexplode_outer(codes_of(F.col(ERRORS))).alias("pos", "code"))
    first_of_row = F.col("pos").isNull() | (F.col("pos") == 0)
    per_code = exploded.groupBy("batch_id", "code").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(first_of_row).alias("rows"))
    per_batch = per_code.groupBy("batch_id").agg(
        F.sum("rows").alias("rows_in"), F.sum(F.when(F.col("code").isNull(), F.col("rows"))).alias("valid"),
        F.min_by("code", F.when(F.col("code").isNotNull(), F.struct(-F.col("n"), F.col("code")))).alias("top_code"))
    table_batches = batches.filter(F.col("source_format") == "table").select(
        "batch_id", "source_system", "configured_error_rate")
    j = table_batches.join(per_batch, "batch_id", "left")
    rows_in = F.coalesce(F.col("rows_in"), F.lit(0)).cast("bigint")
    valid = F.coalesce(F.col("valid"), F.lit(0)).cast("bigint")
    return j.select("batch_id", "source_system", rows_in.alias("rows_in"), valid.alias("valid"),
                    (rows_in - valid).alias("invalid"), rate(rows_in - valid, rows_in, 4).alias("rejection_rate"),
                    "configured_error_rate", "top_code")
