"""Gold marts over the silver claims model: monthly KPIs, provider scorecard, outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.operators.gold import bounded_broadcast
from claimforge.operators.stats import histogram_kpis, type_moments
from claimforge.operators.validate import money_sum, rate
from claimforge.rules import ClaimRules

def monthly_kpis(silver: DataFrame) -> DataFrame:
    """Monthly KPIs per normalised type, exact interpolated median included.

    The silver rows are reduced once, map-side, to a histogram of
    (month keys, amount, provider) -> rows; every figure, the median among
    them, is derived from that histogram, so the rows are read once.
    """
    hist = (silver.groupBy("year_month", F.col("policy_type_norm").alias("policy_type"), "accident_month",
                           "amount", "provider_code")
            .agg(F.count(F.lit(1)).alias("n")))
    return histogram_kpis(hist).orderBy(F.desc("year_month"), "policy_type", "accident_month")


def provider_scorecard(silver: DataFrame) -> DataFrame:
    """Per provider and normalised type: volume, amounts, months, dates, share of claims."""
    per = silver.groupBy("provider_code", F.col("policy_type_norm").alias("policy_type")).agg(
        F.count(F.lit(1)).alias("claims"), money_sum("amount").alias("amount_total"),
        F.avg("amount").alias("amount_avg"), F.max("amount").alias("amount_max"),
        F.count_distinct("year_month").alias("months_with_claims"),
        F.min("accident_date").alias("first_claim"), F.max("accident_date").alias("last_claim"))
    type_claims = F.sum("claims").over(Window.partitionBy("policy_type"))
    return (per.select("*", rate(F.col("claims") * 100, type_claims, 2).alias("pct_of_type"))
            .orderBy("policy_type", F.desc("amount_total"), F.asc_nulls_last("provider_code")))


def outliers_3sigma(silver: DataFrame, rules: ClaimRules) -> DataFrame:
    """Claims outside mean +/- 3 sample deviations of their normalised type."""
    stats = bounded_broadcast(type_moments(silver, "policy_type_norm", "amount"), rules)
    a, m, sd = F.col("amount"), F.col("_mean"), F.col("_sd")
    label = F.when(a > m + 3 * sd, "OUTLIER_SUPERIOR").when(a < m - 3 * sd, "OUTLIER_INFERIOR")
    return (silver.join(stats, "policy_type_norm")
            .select("batch_id", "line_no", "claim_id", "policy_type_norm", "amount", "provider_code",
                    m.alias("mean_amount"), sd.alias("stddev_amount"), label.alias("outlier_type"))
            .filter(F.col("outlier_type").isNotNull())
            .orderBy(F.desc("amount"), "policy_type_norm", "batch_id", "line_no"))


def top_providers(scorecard: DataFrame, n: int = 10) -> DataFrame:
    """The n scorecard rows with the largest total amount (a top-k report)."""
    return (scorecard.orderBy(F.desc("amount_total"), F.asc_nulls_last("provider_code"), "policy_type")
            .limit(n).select("provider_code", "policy_type", "claims", "amount_total"))
