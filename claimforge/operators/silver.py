"""Silver analytics over lake rows: profiles per type, year, month and provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.functions.bands import macro_band, segment
from claimforge.operators.validate import rate
from claimforge.rules import ClaimRules


def base(lake: DataFrame) -> DataFrame:
    """Claim fields with integer accident year and month."""
    d = F.col("accident_date")
    return lake.select("claim_id", "policy_type", "accident_date",
                       F.year(d).alias("accident_year"), F.month(d).alias("accident_month"),
                       "amount", "national_id", "provider_code")


def amount_by_type_year(lake: DataFrame) -> DataFrame:
    """Unrounded mean, min and max amount per type and integer year."""
    return (lake.groupBy("policy_type", F.year("accident_date").alias("year"))
            .agg(F.avg("amount").alias("avg_amount"), F.min("amount").alias("min_amount"),
                 F.max("amount").alias("max_amount"))
            .orderBy(F.desc("year"), "policy_type"))


def seasonality(lake: DataFrame) -> DataFrame:
    """Claims per calendar month (years pooled) and type."""
    return (lake.groupBy(F.month("accident_date").alias("month"), "policy_type")
            .agg(F.count(F.lit(1)).alias("claims")).orderBy("month", "policy_type"))


def provider_activity(lake: DataFrame) -> DataFrame:
    """Claims and amount per type and provider; a NULL provider is one group."""
    return (lake.groupBy("policy_type", "provider_code")
            .agg(F.count(F.lit(1)).alias("claims"), F.sum("amount").alias("total_amount"))
            .orderBy("policy_type", F.desc("claims"), "provider_code"))


def amount_segments(lake: DataFrame) -> DataFrame:
    """Claims per type and four-way amount segment."""
    return (lake.groupBy("policy_type", segment(F.col("amount")).alias("segment"))
            .agg(F.count(F.lit(1)).alias("total")).orderBy("policy_type", "segment"))


def provider_mismatch(lake: DataFrame, rules: ClaimRules) -> DataFrame:
    """Claims whose provider is not allowed for their (known) type.

    NULL providers and types without rules drop out; the check is a filter on
    the rule literals, so no join or shuffle of the lake is needed.
    """
    df, type_ok, _, providers = rules.attach(lake)
    p = F.col("provider_code")
    bad = p.isNotNull() & type_ok & ~F.coalesce(F.array_contains(providers, p), F.lit(False))
    return (df.filter(bad).groupBy("policy_type", "provider_code")
            .agg(F.count(F.lit(1)).alias("total")))


def count_by_type(lake: DataFrame) -> DataFrame:
    """Rows per policy type: the load check."""
    return lake.groupBy("policy_type").agg(F.count(F.lit(1)).alias("total"))


def seasonal_index(lake: DataFrame) -> DataFrame:
    """Each calendar month's share (percent, 2 places) of its type's amount."""
    monthly = lake.groupBy("policy_type", F.month("accident_date").alias("month")).agg(
        F.sum("amount").alias("amount_total"))
    type_total = F.sum("amount_total").over(Window.partitionBy("policy_type"))
    return monthly.select("policy_type", "month", "amount_total",
                          rate(F.col("amount_total") * 100, type_total, 2).alias("seasonal_index"))


def macro_band_counts(lake: DataFrame) -> DataFrame:
    """Claims and amount per type under the three-way macro banding."""
    return (lake.groupBy("policy_type", macro_band(F.col("amount")).alias("band"))
            .agg(F.count(F.lit(1)).alias("claims"), F.sum("amount").alias("amount_total")))


def partition_profile(lake: DataFrame) -> DataFrame:
    """Rows, amount and row share per (type, year) lake partition, to spot skew."""
    parts = lake.groupBy("policy_type", "accident_year").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount_total"))
    # The window runs over one row per partition of the lake, not over claims.
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy())
    return parts.select("policy_type", "accident_year", "rows", "amount_total", share.alias("row_share"))
