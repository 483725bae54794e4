"""Enrichment: lake columns of valid claims and the silver claims model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.functions.bands import lake_band, model_category
from claimforge.schema import LAKE

ADDED_LAKE_COLUMNS = ("accident_year", "amount_band")


def accident_year_text(date_col) -> "F.Column":
    """Four-digit year of the accident date as text, 'unknown' when NULL."""
    return F.coalesce(F.lpad(F.year(date_col).cast("string"), 4, "0"), F.lit("unknown"))


def with_lake_columns(claims: DataFrame) -> DataFrame:
    """Claims plus ``accident_year`` and ``amount_band``."""
    return claims.select("*", accident_year_text(F.col("accident_date")).alias("accident_year"),
                         lake_band(F.col("amount")).alias("amount_band"))


def to_lake(valid: DataFrame) -> DataFrame:
    """Valid claims plus ``accident_year`` and ``amount_band``, in lake order."""
    out = with_lake_columns(valid)
    extra = [c for c in out.columns if c not in LAKE.fieldNames()]
    return out.select(*LAKE.fieldNames(), *extra)


def silver_model(lake: DataFrame) -> DataFrame:
    """The silver claims model: lake rows plus category, month keys, flag, norm type.

    Rows need a positive amount and a claim id (every valid claim has both).
    """
    amount = F.col("amount")
    return (lake.filter((amount > 0) & F.col("claim_id").isNotNull())
            .select(*LAKE.fieldNames(),
                    model_category(amount).alias("amount_category"),
                    F.date_format("accident_date", "MM").alias("accident_month"),
                    F.date_format("accident_date", "yyyy-MM").alias("year_month"),
                    F.coalesce(amount > 10000, F.lit(False)).alias("is_high_amount"),
                    F.upper(F.trim(F.col("policy_type"))).alias("policy_type_norm")))


def with_int_year(lake: DataFrame) -> DataFrame:
    """Lake rows with ``accident_year`` replaced by the integer year of the date."""
    return lake.withColumn("accident_year", F.year("accident_date"))
